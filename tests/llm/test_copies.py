"""Copies, near copies, shared lines and benchmark passages against brute force on small made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sensorflow.llm import golomb
from sensorflow.llm.decontamination import benchmark_hits
from sensorflow.llm.exact_dedup import exact_duplicates
from sensorflow.llm.line_dedup import drop_repeated_lines, first_occurrences
from sensorflow.llm.simhash import near_stars, simhash_groups

PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
# Made up for the tests: copies, case variants, blank and missing texts, a repeated row, a row without id.
ROWS = [(1, PROSE), (2, PROSE.upper()), (3, PROSE + " x"), (4, ""), (5, None), (6, "Été"), (7, "été"),
        (8, "a\n\nMenu \n b"), (8, "a\n\nMenu \n b"), (9, " menu\r\nlast"), (10, "MENU"), (None, "menu\t"),
        (11, PROSE * 900)]


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with further columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, id string, kept int")


def test_golomb_codes_round_trip():
    for count, span in [(0, 9), (1, 1), (500, 3), (500, 1 << 40)]:
        values = np.sort(np.random.default_rng(1).integers(0, span, count))
        k = golomb.rice_bits(count, span)
        assert (golomb.decode(golomb.encode(values, k), count, k) == values).all()


def test_exact_duplicates(docs):
    got = sorted(map(tuple, exact_duplicates(docs).collect()), key=str)
    expected = []
    for i, text in ROWS:
        group = [j for j, t in ROWS if lower(t) == lower(text)]
        keep = max((j for j in group if j is not None), default=None)
        expected.append((i, keep, len(group), i == keep, hashlib.sha256(lower(text).encode()).hexdigest()))
    assert got == sorted(expected, key=str)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("unit_rows", [20_000, 2])
def test_simhash_groups(docs, unit_rows):
    prints = [brute_fingerprint(t) for _, t in ROWS]
    reach = [{j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4} for p in prints]
    for _ in ROWS:
        reach = [set().union(*(reach[j] for j in group)) for group in reach]
    expected = [(i, f"{p:016x}", min(ROWS[j][0] for j in group if ROWS[j][0] is not None))
                for (i, _), p, group in zip(ROWS, prints, reach)]
    got = map(tuple, simhash_groups(docs, unit_rows=unit_rows).collect())
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_near_stars_join_chains_and_skip_far_tiles():
    rng = np.random.default_rng(2)
    chain = np.cumsum([0, *(15 << 4 * i for i in range(9))]).astype(np.int64)
    prints = np.concatenate([chain, rng.integers(1 << 40, 1 << 62, 2500)])
    stars = near_stars(prints, 4)
    assert {a for a, b in stars.T.tolist() if b == 0} >= set(chain[1:].tolist())


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_shared_by_documents(docs, keep_first):
    key = lambda line: lower(line).strip(" \t\n\x0b\f\r")
    once = {(i, t or "") for i, t in ROWS}
    counts = Counter(k for _, t in once for k in {key(line) for line in t.split("\n")})
    expected, seen = [], {}
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        kept = []
        for at, line in enumerate(lines):
            shared = key(line) and counts[key(line)] >= 3
            if not shared or (keep_first and seen.setdefault(key(line), (i, at)) == (i, at)):
                kept.append(line)
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = map(tuple, drop_repeated_lines(docs, min_documents=3, keep_first=keep_first).collect())
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_first_occurrences_are_read_from_sorted_lines(spark):
    # Made-up places of lines: the first of each line in each document, whatever the order of arrival.
    rows = [(h, 0, d, 0, p) for h in (5, 7) for d in (1, 2, None) for p in (4, 2, 9)]
    first = first_occurrences(spark.createDataFrame(rows, "hash long, check int, id long, text_hash long, position int"))
    assert sorted(map(tuple, first.collect()), key=str) == sorted({(h, 0, d, 0, 2) for h, _, d, _, _ in rows}, key=str)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "Sort [hash" in plan and "hashpartitioning" not in plan


def test_benchmark_hits(spark, docs):
    items = [(1, "ZERO one two-three four five six seven eight nine ten"), (2, "Été"), (3, "a, menu"), (None, "last"),
             (4, None), (5, "!"), (2, "Été")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).update({str(item)} if item else ())
    expected = []
    for i, text in ROWS:
        words, hit, found = word.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        expected.append((i, len(words), len(hit), sorted(found), bool(hit)))
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_phrase_in_thousands_of_benchmark_items(spark):
    # Made-up items that all hold one phrase, and hundreds with a second one.
    phrase, second = " ".join(f"common{i}" for i in range(14)), " ".join(f"other{i}" for i in range(12))
    items = [(i, f"item{i} {phrase}" + (f" {second}" if i % 10 == 0 else "")) for i in range(3000)]
    texts = [(i, f"x {phrase} y") for i in range(300)] + [(300, f"{second}. {phrase}"), (301, second[:60])]
    got = benchmark_hits(spark.createDataFrame(texts, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"))
    every, tenth = sorted(str(i) for i, _ in items), sorted(str(i) for i, _ in items[::10])
    found = {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()}
    assert all(found[i] == (14, every) for i in range(300))
    assert found[300] == (26, every) and found[301] == (0, [])
    second_only = benchmark_hits(spark.createDataFrame([(1, second)], "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string")).first()
    assert (second_only.n_hit, second_only["items"]) == (12, tenth)


@pytest.mark.parametrize("operator", [exact_duplicates, simhash_groups, drop_repeated_lines,
                                      lambda d: benchmark_hits(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).collect() == []
