"""Order-dependent per-key computations that survive hot keys.

Rolling aggregates, count windows, previous-value comparisons and watermarks
all need rows in arrival order.  A plain ``Window.partitionBy(key)`` sorts
each key in one task, which breaks when one sensor (or word) holds a large
share of all rows.

``plan_layout`` counts rows per key and names the *hot* keys: those with more
than ``rows_per_bucket`` rows.  A hot key is cut into *segments* of consecutive
``seq`` ranges (buckets holding about ``rows_per_bucket`` rows of the whole input,
however unevenly ``seq`` is spread); every other key is one segment.  Without hot
keys one window per key does all the work.  Otherwise it takes two levels:

1. inside each ``(key, bucket)`` segment, a window ordered by ``seq``;
2. for hot keys only, a per-segment summary (counts, sums, first and last
   values) combined by a window over the key's buckets, and joined back.

No task holds more than one segment.  The input is shuffled once, on
``(key, bucket)``: redelivered copies share ``id`` and ``seq`` and therefore land
in the same partition, so de-duplication and the segment windows share that
exchange, and the small summary is the only side that moves for the join.

Bucketing all rows by ``seq`` alone gives a global running maximum in arrival
order (the event-time watermark shared by all sensors): in-bucket running
maxima, per-bucket maxima, and an exclusive running maximum over buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.ingest import drop_rejected
from sensorflow.session import checkpoint_root, work_dir

BUCKET = "__bucket"
COLD = -1
DEFAULT_ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class SeqLayout:
    """Ranges of the order column with about equal row counts, and the keys to cut by them.

    ``edges`` are the first values of all buckets but the lowest.  ``hot`` is a small table of
    the keys that are cut into segments; it is ``None`` when no key needs to be, and ``every_key``
    is set when all keys (or the whole input, for global orders) are bucketed.
    """

    edges: tuple[int, ...] = ()
    hot: DataFrame | None = None
    every_key: bool = False

    @property
    def buckets(self) -> int:
        return len(self.edges) + 1

    @property
    def segmented(self) -> bool:
        """Whether any key may have more than one segment."""
        return self.every_key or self.hot is not None

    def bucket(self, seq: Column) -> Column:
        """The number of edges at or below ``seq``, by binary search."""
        if not self.edges:
            return F.lit(0).cast("bigint")
        edges = F.lit(np.array(self.edges, dtype=np.int64))
        steps = [1 << i for i in reversed(range(len(self.edges).bit_length()))]
        found = F.aggregate(F.lit(steps), F.lit(0),
                            lambda at, step: F.when(F.get(edges, at + step - 1) <= seq, at + step)
                            .otherwise(at))
        return found.cast("bigint")


def even_edges(df: DataFrame, seq: str, buckets: int) -> tuple[int, ...]:
    """Values of ``seq`` that cut ``df`` into ``buckets`` ranges of about equal row counts."""
    if buckets < 2:
        return ()
    shares = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(seq), shares, max(10_000, 10 * buckets)).alias("at")).first()
    return tuple(sorted(set(row["at"] or [])))


def plan_layout(df: DataFrame, seq: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                min_buckets: int | None = None, key: str | None = None) -> SeqLayout:
    """Choose bucket ranges (and, with ``key``, the hot keys) with small aggregates.

    The bucket count grows with the data (``count / rows_per_bucket``).  For a
    global order it is at least ``min_buckets`` (default: the session's
    shuffle partitions) so that small inputs still spread over all cores.
    With ``key``, keys with more than ``rows_per_bucket`` rows are hot; they are
    kept as a table in the shared work folder, so Spark knows its size.
    """
    spark = df.sparkSession
    rows_per_bucket = max(1, rows_per_bucket)
    hot = None
    if key is None:
        if min_buckets is None:
            min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    else:
        path = work_dir(spark, "hot-keys")
        (df.filter(F.col(key).isNotNull()).groupBy(key).count()
         .filter(F.col("count") > rows_per_bucket).select(key).write.parquet(path))
        hot = spark.read.schema(df.select(key).schema).parquet(path)
        if hot.isEmpty():
            return SeqLayout()
    buckets = max(1, min_buckets or 1, math.ceil(df.count() / rows_per_bucket))
    return SeqLayout(even_edges(df, seq, buckets), hot, every_key=key is None)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count.

    Segment exchanges use an explicit count so that adaptive execution keeps
    their hash partitioning intact; the checkpointed frame then still reports
    it, and later joins and windows on the same keys need no new shuffle.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one shuffled frame feeds several branches of a plan (a segment
    summary and the segment rows): each branch prunes columns differently, so
    Spark would otherwise recompute the scan and the exchange per branch.  The
    reliable checkpoint also cuts lineage, so a lost executor costs a re-read,
    not a recomputation from the raw input.  The frame's partitioning is kept.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tag_segments(rows: DataFrame, layout: SeqLayout, key: str, seq: str = "seq") -> DataFrame:
    """Add ``__bucket``: the ``seq`` bucket for hot keys, ``-1`` for all others.

    Rows without a key are rejected lines, of which there may be many; each gets a bucket of its own.
    """
    if layout.every_key:
        return rows.withColumn(BUCKET, layout.bucket(F.col(seq)))
    cold = F.when(F.col(key).isNull(), F.col(seq)).otherwise(F.lit(COLD)).cast("bigint")
    if layout.hot is None:
        return rows.withColumn(BUCKET, cold)
    marked = rows.join(layout.hot.select(key, F.lit(True).alias("__hot")), key, "left")
    return (marked.withColumn(BUCKET, F.when(F.col("__hot"), layout.bucket(F.col(seq))).otherwise(cold))
            .drop("__hot"))


def segment(rows: DataFrame, layout: SeqLayout, key: str | list[str], seq: str = "seq",
            dedupe: bool = True) -> DataFrame:
    """Add ``__bucket`` and shuffle once on ``(key, bucket)``; drop repeated ``seq``.

    Rows with a ``reason`` (rejected lines) are dropped after the
    de-duplication, so the parse above is not evaluated twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = tag_segments(rows, layout, keys[0], seq).repartition(shuffle_partitions(rows), *keys, BUCKET)
    if dedupe:
        out = out.dropDuplicates([*keys, BUCKET, seq])
    return drop_rejected(out)


def keyed_sequence(rows: DataFrame, layout: SeqLayout, key: str = "id",
                   order: tuple[str, ...] = ("seq",), seq: str = "seq",
                   value: str | None = "temperature", time: str | None = "timestamp",
                   initial_prev: float | None = 0.0, dedupe: bool = True,
                   keep_bucket: bool = False) -> DataFrame:
    """Add per-key arrival-order columns to ``rows``.

    Adds ``n`` (1-based position within the key), and when ``value`` is given
    ``run_sum`` (sum of values up to and including the row) and ``prev_value``
    (the key's previous value, ``initial_prev`` for its first row), and when
    ``time`` is given ``first_time`` (``time`` of the key's first row).
    Columns that a caller does not use are pruned by the optimizer.  With
    ``keep_bucket`` the ``__bucket`` column is kept, and the result stays
    partitioned by ``(key, __bucket)`` for further per-segment work.
    """
    seg = segment(rows, layout, key, seq, dedupe)
    sort_cols = [F.col(c) for c in order]
    # A single order column keeps min_by/max_by on the hash-aggregate path.
    order_key = sort_cols[0] if len(sort_cols) == 1 else F.struct(*sort_cols)
    base = [c for c in rows.columns if c != "reason"]

    # Level 1: windows inside each (key, bucket) segment, in arrival order.
    in_segment = Window.partitionBy(key, BUCKET).orderBy(*sort_cols)
    running = in_segment.rowsBetween(Window.unboundedPreceding, 0)
    local_cols = [*base, BUCKET, F.row_number().over(in_segment).cast("bigint").alias("__rn")]
    if value:
        local_cols += [F.sum(value).over(running).alias("__lsum"),
                       F.lag(value).over(in_segment).alias("__lprev")]
    if time:
        local_cols += [F.first(time).over(running).alias("__lfirst")]
    local = seg.select(*local_cols)
    if not layout.segmented:
        out = [*base, *([BUCKET] if keep_bucket else []), F.col("__rn").alias("n")]
        if value:
            prev = F.col("__lprev")
            if initial_prev is not None:
                prev = F.coalesce(prev, F.lit(initial_prev))
            out += [F.col("__lsum").alias("run_sum"), prev.alias("prev_value")]
        if time:
            out += [F.col("__lfirst").alias("first_time")]
        return local.select(*out)
    local = materialize(local)

    # Level 2: one summary row per segment (totals taken from the ordered
    # running values, so they do not depend on shuffle order), combined over
    # the key's buckets in order.
    aggs = [F.max("__rn").alias("__cnt")]
    if value:
        aggs += [F.max_by("__lsum", order_key).alias("__sum"),
                 F.max_by(F.col(value), order_key).alias("__last_value")]
    if time:
        aggs += [F.min_by(F.col(time), order_key).alias("__first_time")]
    summary = local.filter(F.col(BUCKET) != COLD).groupBy(key, BUCKET).agg(*aggs)
    over_buckets = Window.partitionBy(key).orderBy(BUCKET)
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    upto = over_buckets.rowsBetween(Window.unboundedPreceding, 0)
    cols = [key, BUCKET,
            F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__cnt_before")]
    if value:
        cols += [F.coalesce(F.sum("__sum").over(before), F.lit(0.0)).alias("__sum_before"),
                 F.lag("__last_value").over(over_buckets).alias("__prev_last")]
    if time:
        cols += [F.first("__first_time").over(upto).alias("__key_first_time")]
    offsets = summary.select(*cols)

    # Cold keys are one segment and have no summary row: their offsets are zero.
    joined = local.join(offsets, [key, BUCKET], "left")
    out = [*base, *([BUCKET] if keep_bucket else []),
           (F.coalesce(F.col("__cnt_before"), F.lit(0)) + F.col("__rn")).cast("bigint").alias("n")]
    if value:
        prev = F.coalesce(F.col("__lprev"), F.col("__prev_last"))
        if initial_prev is not None:
            prev = F.coalesce(prev, F.lit(initial_prev))
        out += [(F.coalesce(F.col("__sum_before"), F.lit(0.0)) + F.col("__lsum")).alias("run_sum"),
                prev.alias("prev_value")]
    if time:
        out += [F.coalesce(F.col("__key_first_time"), F.col("__lfirst")).alias("first_time")]
    return joined.select(*out)


def global_running_max(rows: DataFrame, layout: SeqLayout, candidate: Column,
                       seq: str = "seq", out: str = "running_max",
                       dedupe: bool = True, checkpoint: bool = True) -> DataFrame:
    """Add ``out`` = max of ``candidate`` over all rows with a lower ``seq`` (null if none).

    Rows are shuffled on their ``seq`` bucket only; the per-bucket maxima form
    a table of ``layout.buckets`` rows, whose exclusive running maximum is a
    single small window.
    ``checkpoint=False`` skips writing the bucketed rows once (for inputs that
    are already materialized, such as a persisted micro-batch).
    """
    cand = "__candidate"
    x = rows.withColumn(cand, candidate).withColumn(BUCKET, layout.bucket(F.col(seq)))
    x = x.repartition(shuffle_partitions(rows), BUCKET)
    if dedupe:
        x = x.dropDuplicates([BUCKET, seq])
    x = drop_rejected(x)
    in_bucket = Window.partitionBy(BUCKET).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("__within", F.max(cand).over(in_bucket))
    if checkpoint:
        x = materialize(x)
    per_bucket = x.groupBy(BUCKET).agg(F.max(cand).alias("__bmax"))
    ordered = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(BUCKET, F.max("__bmax").over(ordered).alias("__before"))
    return (x.join(prefix, BUCKET, "left")
            .withColumn(out, F.greatest(F.col("__before"), F.col("__within")))
            .select(*[c for c in rows.columns if c != "reason"], out))
