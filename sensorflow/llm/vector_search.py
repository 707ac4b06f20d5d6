"""Nearest neighbours of vectors by cross-polytope hashing.

A pseudo-rotation, three rounds of random signs and a fast Hadamard transform, carries a unit vector to a
random direction; its hash is the nearest signed axis (Andoni et al., "Practical and Optimal LSH for
Angular Distance", 2015).  Two rotations make a cell, and each table has two of its own.  A query probes
the cells whose axes lie nearest to it, in every table, and all vectors found there are compared exactly.

How many cells to probe is measured on a bounded sample: as many as find the wanted share of true
neighbours there.  Neighbours lie closer in the whole table than in a sample and are found more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm.tables import WorkTables, join_sized

ship_by_value(__name__)

CHUNK = 4096


@dataclass
class CrossPolytope:
    """Two pseudo-rotations for each table, given by their signs: tables x 2 x 3 x width."""

    signs: np.ndarray

    @staticmethod
    def drawn(dimension: int, tables: int, seed: int = 1) -> CrossPolytope:
        width = 1 << max(0, dimension - 1).bit_length()
        return CrossPolytope(np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, width)))

    @property
    def axes(self) -> int:
        return 2 * self.signs.shape[-1]

    def nearness(self, vectors: np.ndarray, table: int, which: int) -> np.ndarray:
        """Each unit vector's component along every signed axis after the rotation."""
        width = self.signs.shape[-1]
        turned = np.zeros((len(vectors), width))
        turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for signs in self.signs[table, which]:
            turned = _hadamard(turned * signs)
        return np.concatenate([turned, -turned], axis=1)

    def cells(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        first, second = (self.nearness(vectors, table, which).argmax(axis=1) for which in (0, 1))
        return first, second

    def reach(self, vectors: np.ndarray, table: int, probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearness to the axes of both rotations, and how near a cell must be to be among the best ``probes``."""
        first, second = (self.nearness(vectors, table, which) for which in (0, 1))
        least = np.empty(len(vectors))
        for at in range(0, len(vectors), 64):
            both = (first[at:at + 64, :, None] + second[at:at + 64, None, :]).reshape(-1, self.axes ** 2)
            least[at:at + 64] = -np.partition(-both, probes - 1, axis=1)[:, probes - 1]
        return first, second, least


def _hadamard(x: np.ndarray) -> np.ndarray:
    half, width = 1, x.shape[1]
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10, tables: int = 2, recall: float = 0.95, sample_rows: int = 10_000,
                    unit_rows: int = 250_000) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by Euclidean distance.

    Queries are the rows for which ``is_query`` holds; ids are whole numbers.  Returns ``query_id``, ``rank``
    from 1, the neighbour's id and ``score``, the distance of the original vectors; ties go to the smaller
    id.  Vectors that are null, zero, of another length than most, or hold null or non-finite components take
    no part, nor do rows without an id.  A row with the query's id is never its neighbour, and repeated rows
    count once.  A query has fewer neighbours only if too few vectors lie in the probed cells.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "vector-search")
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter(F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    # Equal vectors have equal marks of 128 bits.
    rows = rows.withColumn("mark", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    dimension = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    if dimension is None:
        return _answers(rows.select("id", "mark").limit(0), rows.selectExpr("mark", "array(struct(0D AS score, id)) AS near"), id_col, k)
    rows = rows.filter(F.size("vector") == dimension)
    hashing = CrossPolytope.drawn(dimension, tables)
    probes = _calibrated(rows, hashing, k, recall, sample_rows)

    # Of equal vectors only the k + 1 with the smallest ids can be among the neighbours of anything.
    by_id = F.row_number().over(Window.partitionBy("mark").orderBy("id"))
    last = work.keep(rows.select("mark", "id").distinct().withColumn("nth", by_id).filter(F.col("nth") <= k + 1)
                     .groupBy("mark").agg(F.max("id").alias("last"), F.count("*").alias("n")).filter(F.col("n") > k)
                     .select("mark", "last"), "copies")
    held = join_sized(rows, last, ["mark"], "left").filter("last is null or id <= last")
    dealt = held.select("id", "mark", "vector").mapInArrow(
        _placed(hashing), rows.selectExpr("0 AS unit", "0 AS cell", "id", "mark", "vector").schema)
    asked = rows.filter("asks").groupBy("mark").agg(F.any_value("vector").alias("vector"))
    sent = asked.mapInArrow(_probing(hashing, probes), asked.selectExpr("0 AS unit", "0D AS least", "mark", "vector").schema)

    # A unit is one axis of a table; a large one is cut into parts, each of which meets all its queries.
    parts = work.keep(dealt.groupBy("unit").count().select(
        "unit", F.ceil(F.col("count") / unit_rows).cast("int").alias("parts")), "parts")
    dealt = dealt.join(F.broadcast(parts), "unit").select(
        "unit", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(False).alias("asks"), "cell",
        F.lit(0.0).alias("least"), "id", "mark", "vector")
    sent = sent.join(F.broadcast(parts), "unit").select(
        "unit", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"),
        F.lit(0).alias("cell"), "least", F.lit(0).cast("long").alias("id"), "mark", "vector")
    met = dealt.union(sent).repartition("unit", "part").sortWithinPartitions("unit", "part", "asks", "cell")
    near = met.mapInArrow(_compared(hashing, k), rows.selectExpr("mark", "id", "0D AS score").schema)
    near = near.groupBy("mark").agg(F.array_sort(F.collect_set(F.struct("score", "id"))).alias("near"))
    found = work.keep(near.select("mark", F.slice("near", 1, k + 1).alias("near")), "near")
    return _answers(rows.filter("asks").select("id", "mark").distinct(), found, id_col, k)


def _answers(queries: DataFrame, found: DataFrame, id_col: str, k: int) -> DataFrame:
    others = F.slice(F.filter("near", lambda x: x.id != F.col("query_id")), 1, k)
    return (join_sized(queries.withColumnRenamed("id", "query_id"), found, ["mark"], "inner")
            .select("query_id", F.posexplode(others).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias(id_col), "other.score"))


def _calibrated(rows: DataFrame, hashing: CrossPolytope, k: int, recall: float, sample_rows: int) -> int:
    """The number of cells to probe in each table, measured on at most about ``sample_rows`` vectors."""
    drawn = rows.select("vector").sample(min(1.0, sample_rows / max(1, rows.count())), seed=1).toArrow()
    vectors = _matrix(drawn["vector"].combine_chunks())
    asked = vectors[:: max(1, len(vectors) // 200)]
    if len(vectors) <= k + 1:
        return hashing.axes ** 2
    apart = _squared(asked, vectors)
    nearest = np.argpartition(apart, k, axis=1)[:, :k + 1]
    # The place of each true neighbour's cell in the order of probes, in the table where it comes first.
    place = np.full(nearest.shape, hashing.axes ** 2)
    for table in range(len(hashing.signs)):
        first, second = hashing.nearness(asked, table, 0), hashing.nearness(asked, table, 1)
        a, b = hashing.cells(vectors, table)
        for i, near in enumerate(nearest):
            order = np.sort((first[i][:, None] + second[i]).ravel())
            there = first[i][a[near]] + second[i][b[near]]
            place[i] = np.minimum(place[i], len(order) - np.searchsorted(order, there, side="left"))
    # Each query finds itself, which says nothing.
    return max(1, int(np.quantile(np.sort(place, axis=1)[:, 1:], recall, method="higher")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def _placed(hashing: CrossPolytope):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"])
            for table in range(len(hashing.signs)):
                first, second = hashing.cells(vectors, table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((table * hashing.axes + first).astype(np.int32)), pa.array(second.astype(np.int32)),
                     batch["id"], batch["mark"], batch["vector"]], ["unit", "cell", "id", "mark", "vector"])

    return place


def _probing(hashing: CrossPolytope, probes: int):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for table in range(len(hashing.signs)):
                    first, second, least = hashing.reach(_matrix(part["vector"]), table, probes)
                    query, axis = np.nonzero(first + second.max(axis=1, keepdims=True) >= least[:, None])
                    chosen = pa.array(query)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((table * hashing.axes + axis).astype(np.int32)), pa.array(least[query]),
                         part["mark"].take(chosen), part["vector"].take(chosen)], ["unit", "least", "mark", "vector"])

    return probe


def _compared(hashing: CrossPolytope, k: int):
    """Stream each part of a unit: first its vectors, which are held, then the queries that probe it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held, base = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("unit", "part", "asks")]).astype(int)
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                if (keys[0, lo], keys[1, lo]) != unit:
                    unit, held, base = (keys[0, lo], keys[1, lo]), [], None
                part = batch.slice(lo, hi - lo)
                if not keys[2, lo]:
                    held.append(part)
                    continue
                if not held:
                    continue
                base = base or _base(held)
                for at in range(0, part.num_rows, 250):
                    yield _nearest(hashing, int(unit[0]), base, part.slice(at, 250), k)

    return compare


def _base(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells, ids and vectors of a unit without repeated rows, in order of the cells."""
    table = pa.Table.from_batches(held).combine_chunks()
    marks = table["mark"].combine_chunks().field("a").to_numpy()
    cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
    order = np.lexsort([marks, ids, cells])
    again = (np.diff(ids[order]) == 0) & (np.diff(marks[order]) == 0)
    order = order[np.concatenate([[True], ~again])]
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return cells[order], ids[order], values[order]


def _nearest(hashing: CrossPolytope, unit: int, base: tuple, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Candidates for the ``k`` nearest of each query and itself, with exact distances."""
    cells, ids, vectors = base
    table, axis = divmod(unit, hashing.axes)
    asked = _matrix(queries["vector"])
    near = hashing.nearness(asked, table, 0)[:, [axis]] + hashing.nearness(asked, table, 1)
    # Sums may be rounded in another way than when the probes were chosen.
    probed = near >= queries["least"].to_numpy()[:, None] - 1e-9
    limit = np.full((len(asked), k + 1), np.inf)
    found = []
    for at in range(0, len(ids), CHUNK):
        there = cells[at:at + CHUNK]
        asking = np.flatnonzero(probed[:, there[0]:there[-1] + 1].any(axis=1))
        if not len(asking):
            continue
        apart = np.where(probed[asking][:, there], _squared(asked[asking], vectors[at:at + CHUNK].astype(np.float64)), np.inf)
        both = np.concatenate([limit[asking], apart], axis=1)
        limit[asking] = np.partition(both, k, axis=1)[:, :k + 1]
        # Rounding must not decide between ties.
        within = apart <= limit[asking].max(axis=1, keepdims=True) * (1 + 1e-9) + 1e-9
        query, place = np.nonzero(within & np.isfinite(apart))
        found.append(np.stack([asking[query], place + at]))
    query, place = np.concatenate(found or [np.zeros((2, 0), int)], axis=1)
    score = np.sqrt(((asked[query] - vectors[place].astype(np.float64)) ** 2).sum(axis=1))
    kept = score <= np.sqrt(np.maximum(limit.max(axis=1), 0) + 1e-8)[query] + 1e-9
    return pa.RecordBatch.from_arrays(
        [queries["mark"].take(pa.array(query[kept])), pa.array(ids[place[kept]]), pa.array(score[kept])],
        ["mark", "id", "score"])
