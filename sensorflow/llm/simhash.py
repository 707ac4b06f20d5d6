"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; documents are linked when theirs differ in at most ``max_distance``
bits, and the connected components of these links are the groups.  Distinct fingerprints are
dealt out by each of ``max_distance + 1`` bit fields: two within the distance agree in one field at
least, so they meet there.  Within a field's value they are compared in tiles with exclusive-or and
bit counts; tiles whose population counts lie further apart than the distance are skipped.  Values
with very many fingerprints are cut by population count into units of bounded size, and again only
pairs of units within the distance meet.  A unit returns a star for each group it finds, not all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm.components import connected_components
from sensorflow.llm.tables import WorkTables, join_sized
from sensorflow.llm.text import whole

ship_by_value(__name__)

TILE = 1024


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 4, max_distance: int = 4, unit_rows: int = 20_000) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in its group (null only if all ids of the group are null).  Texts without words, null
    and empty ones included, have fingerprint zero and are linked like any other.  Repeated rows each
    get their row.  An empty table gives an empty result.
    """
    tables = WorkTables(docs.sparkSession, "simhash")
    prints = tables.keep(simhash(docs, id_col, text_col, shingle_words), "prints")
    nodes = tables.keep(prints.groupBy("print").agg(F.min("id").alias("low_id")), "nodes")
    links = tables.keep(_links(nodes.select("print"), max_distance, unit_rows, tables), "links")
    roots = connected_components(links, tables)
    roots = tables.keep(roots.union(roots.select("root", "root").distinct()).toDF("print", "root"), "roots")
    members = join_sized(nodes, roots, ["print"], "inner")
    lowest = members.groupBy("root").agg(F.min("low_id").alias("group_id"))
    grouped = tables.keep(members.join(lowest, "root").select("print", "group_id"), "grouped")
    labelled = join_sized(nodes, grouped, ["print"], "left").select(
        "print", F.coalesce("group_id", "low_id").alias("component_id"))
    return prints.join(labelled, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, print)``: a bit is set when more than half of the shingle hashes (XXH64, seed 42) have it.

    Words are separated by ASCII white space, A-Z count as lower case, and a text of fewer words than
    a shingle is one shingle.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole(text_col).cast("binary").alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("print")).schema
    return rows.mapInArrow(_fingerprints(shingle_words), schema)


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    return run


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    last = max(1, len(words) - shingle_words + 1)
    begins, ends = starts[:last].tolist(), (starts[min(shingle_words, len(words)):] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 14):
        hashes = np.array([xxhash.xxh64_intdigest(line[b:e], 42)
                           for b, e in zip(begins[at:at + (1 << 14)], ends[at:at + (1 << 14)])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def _links(nodes: DataFrame, max_distance: int, unit_rows: int, tables: WorkTables) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within the distance into their groups."""
    edges = np.linspace(0, 64, max_distance + 2).astype(int).tolist()
    bits = F.lpad(F.bin("print"), 64, "0")
    fields = F.array(*[F.xxhash64(F.lit(i), F.substring(bits, lo + 1, hi - lo))
                       for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    dealt = nodes.select(F.explode(fields).alias("value"), F.bit_count("print").alias("ones"), "print")
    cells = dealt.groupBy("value", "ones").agg(F.count("*").alias("n"))
    large = tables.keep(cells.groupBy("value").agg(F.sum("n").alias("total"))
                        .filter(F.col("total") > unit_rows).select("value"), "large-values")
    units = dealt.join(large, "value", "left_anti").select(F.col("value").alias("unit"), "print")
    if not large.isEmpty():
        units = units.union(_cut(dealt.join(large, "value", "left_semi"), cells.join(large, "value", "left_semi"),
                                 max_distance, unit_rows))
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _compare(max_distance), "a long, b long")


def _cut(dealt: DataFrame, cells: DataFrame, max_distance: int, unit_rows: int) -> DataFrame:
    """Deal the fingerprints of large field values out to all pairs of slices that can hold a link.

    A slice has one population count and about ``unit_rows / 2`` fingerprints.
    """
    sliced = cells.select("value", "ones", F.ceil(F.col("n") * 2 / unit_rows).cast("int").alias("slices"))
    slices = sliced.select("value", "ones", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    # Each slice meets those with as many bits or up to max_distance more.
    reach = slices.select("value", F.struct("ones", "slice").alias("first"),
                          F.explode(F.sequence("ones", F.col("ones") + max_distance)).alias("ones"))
    pairs = (reach.join(slices, ["value", "ones"])
             .select("value", "first", F.struct("ones", "slice").alias("second")).filter("first <= second"))
    ends = pairs.select("value", F.xxhash64("value", "first", "second").alias("unit"),
                        F.explode(F.array_distinct(F.array("first", "second"))).alias("at"))
    placed = dealt.join(sliced, ["value", "ones"]).select(
        "value", "ones", F.pmod(F.xxhash64("print"), "slices").cast("int").alias("slice"), "print")
    return (placed.join(ends.select("value", "at.ones", "at.slice", "unit"), ["value", "ones", "slice"])
            .select("unit", "print"))


def _compare(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            units = np.concatenate([units, batch["unit"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            # The last unit may go on in the next batch.
            done = int(np.searchsorted(units, units[-1])) if len(units) else 0
            yield stars(units[:done], prints[:done])
            units, prints = units[done:], prints[done:]
        yield stars(units, prints)

    def stars(units: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = [0, *(np.flatnonzero(np.diff(units)) + 1).tolist(), len(units)]
        found = [near_stars(prints[lo:hi], max_distance) for lo, hi in zip(cuts, cuts[1:]) if hi - lo > 1]
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_stars(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Two rows: each fingerprint that is linked to a group, and the member that stands for the group."""
    ones = np.bitwise_count(prints.view(np.uint64))
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(int)
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        most = ones[min(i + TILE, len(prints)) - 1]
        for j in range(i, len(prints), TILE):
            if ones[j] - most > max_distance:
                break
            apart = np.bitwise_count((prints[i:i + TILE, None] ^ prints[None, j:j + TILE]).view(np.uint64))
            a, b = np.nonzero(apart <= max_distance)
            root = _joined(root, a + i, b + j)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([prints[linked], prints[root[linked]]])


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Point all nodes of each component at its first node, given new links from ``a`` to ``b``."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    return root
