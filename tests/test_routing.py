from sensorflow.operators import ingest, routing
from tests.helpers import SAMPLE_LINES, feed_rows, readings_df, sorted_rows


def sample(spark):
    return ingest.readings(feed_rows(spark, SAMPLE_LINES))


def test_prefix_filter_includes_longer_ids(spark):
    assert [r.seq for r in routing.prefix_filter(sample(spark)).orderBy("seq").collect()] == [1, 4, 5, 6]


def test_split_and_select(spark):
    tagged = routing.split_by_threshold(sample(spark))
    high = [r.seq for r in routing.select_route(tagged, "high").orderBy("seq").collect()]
    low = [r.seq for r in routing.select_route(tagged, "low").orderBy("seq").collect()]
    assert high == [1, 4, 5, 6] and low == [2, 3]


def test_thresholds(spark):
    rows = readings_df(spark, [(1, "a", 0, 30.0, 0), (2, "a", 0, 31.0, 0), (3, "a", 0, 32.0, 0)])
    routes = sorted_rows(routing.split_by_threshold(rows), ["seq", "route"])
    assert routes == [(1, "low"), (2, "high"), (3, "high")]
    side = sorted_rows(routing.freezing_warnings(rows), ["seq"])
    assert side == [(1,), (2,)]


def test_connect_comap_shapes(spark):
    rows = sorted_rows(routing.connect_comap(sample(spark)), ["seq", "temperature", "status"])
    assert [r[2] for r in rows].count("healthy") == 2
    assert all(r[1] is None for r in rows if r[2] == "healthy")


def test_freezing_monitor_single_pass(spark):
    out = routing.freezing_monitor(sample(spark))
    main = out.filter("channel = 'main'").count()
    side = sorted_rows(out.filter("channel = 'side'"), ["seq", "id", "message"])
    assert main == 6
    assert side == [(2, None, "Freezing warning"), (3, None, "Freezing warning")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1 or "Union" not in plan
