"""Ranked search for documents by the words of an item.

Documents are indexed in blocks.  A block is a grid of terms and documents that holds the impact of each
term on each document, kept as a K2-treap (see ``treap``).  A search descends through the treap of every
block, and a task carries the best scores from one block to the next, so that later blocks are mostly
skipped.  All arithmetic is in whole numbers, so scores don't depend on how documents are dealt out.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sensorflow.executor import ship_by_value
from sensorflow.llm import treap
from sensorflow.llm.tables import WorkTables
from sensorflow.llm.text import ascii_lower, whole
from sensorflow.llm.treap import PackedTreap, Treap, pack_treap

ship_by_value(__name__)
ship_by_value(treap.__name__)

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as lower case.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BARE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# A block has megabytes.  By default a file's writer first looks at its size after a hundred rows, and its reader
# then takes them all at once.
SMALL_GROUPS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1",
                "parquet.page.size.row.check.max": "1"}

BLOCK = "terms binary, counts binary, top long, quarters array<binary>, drops array<binary>, ids array<long>"


@dataclass
class LexicalIndex:
    """Blocks of documents in a table, and the number of documents with terms."""

    blocks: DataFrame
    documents: int


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_docs: int = 1024,
                    block_bytes: int = 8 << 20) -> LexicalIndex:
    """Index every document with all terms of its whole text.

    Ids are whole numbers.  Null and empty texts have no terms and are never found.  Repeated rows are
    documents of their own.  A block has at most ``block_docs`` documents, and ends after ``block_bytes`` of text.
    """
    tables = WorkTables(docs.sparkSession, "lexical-index")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole(text_col).cast("binary").alias("text"))
    counted = rows.select("text").mapInArrow(_term_counts, "documents long, terms long")
    documents, total = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("documents", "terms")]).first()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(documents, total)
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                block.add(name.as_py(), text.as_py())
                if len(block.ids) >= block_docs or block.bytes >= block_bytes:
                    yield block.packed()
                    block = _Block(documents, total)
        if block.ids:
            yield block.packed()

    return LexicalIndex(tables.keep(rows.mapInArrow(build, BLOCK), "blocks", **SMALL_GROUPS), documents)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have terms, and how many terms they have together."""
    for batch in batches:
        sizes = [len(text.as_py().translate(BARE).split()) for text in batch["text"]]
        yield pa.RecordBatch.from_pylist([{"documents": sum(n > 0 for n in sizes), "terms": sum(sizes)}])


class _Block:
    def __init__(self, documents: int, total: int):
        self.documents, self.total = documents, total
        self.numbers: dict[bytes, int] = {}
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.found, self.times = array("I"), array("I")
        self.sizes: list[int] = []
        self.bytes = 0

    def add(self, name: int | None, text: bytes) -> None:
        words = text.translate(BARE).split()
        if not words:
            return
        counts = Counter(words)
        numbers = self.numbers
        self.found.extend([numbers.setdefault(word, len(numbers)) for word in counts])
        self.times.extend(counts.values())
        self.sizes.append(len(counts))
        self.ids.append(name)
        self.lengths.append(len(words))
        self.bytes += len(text)

    def packed(self) -> pa.RecordBatch:
        times, found = np.array(self.times, np.int64), np.array(self.found, np.int32)
        # Long documents count for less; the product may pass 64 bits before the division.
        damping = np.array([50 + 50 * n * self.documents // self.total for n in self.lengths], np.int64)
        columns = np.repeat(np.arange(len(self.ids)), self.sizes)
        impacts = 1_000_000_000 * times // (1000 * times + 20 * damping[columns])
        # Frequent terms side by side make full cells, and rare ones empty cells.
        counts = np.bincount(found)
        order = np.argsort(-counts, kind="stable")
        row = np.empty_like(order)
        row[order] = np.arange(len(order))
        height = max(1, max(len(counts), len(self.ids)) - 1).bit_length()
        some = impacts > 0
        tree = pack_treap(row[found][some], columns[some], impacts[some], height) if some.any() else PackedTreap(0, [], [])
        terms = list(self.numbers)
        block = {"terms": b" ".join(terms[i] for i in order), "counts": counts[order].astype("<u4").tobytes(),
                 "top": tree.top, "quarters": tree.quarters, "drops": tree.drops, "ids": self.ids}
        return pa.RecordBatch.from_pylist([block], schema=pa.schema([
            ("terms", pa.binary()), ("counts", pa.binary()), ("top", pa.int64()), ("quarters", pa.list_(pa.binary())),
            ("drops", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64()))]))


def search_index(index: LexicalIndex, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 doc_col: str = "doc_id", k: int = 50, group_terms: int = 200_000) -> DataFrame:
    """The ``k`` best documents for each item: its id, ``rank`` from 1, the document's id and ``score``.

    A term counts once per item, and more the fewer documents hold it.  Equal scores are ranked by document
    id, those without one last.  Scores are above zero, so an item may have fewer documents or none.  Rows
    that share an id, null included, are one item with the terms of all.  Items are searched for in groups of
    about ``group_terms`` terms, one group after another.
    """
    spark = items.sparkSession
    tables = WorkTables(spark, "lexical-search")
    terms = items.select(F.col(id_col).alias("item"), F.explode(
        F.array_distinct(F.regexp_extract_all(ascii_lower(whole(text_col)), F.lit(TERM), F.lit(0)))).alias("term"))
    asked = tables.keep(terms.groupBy("item").agg(F.collect_set("term").alias("terms")), "items")
    groups = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / group_terms)
    schema = asked.selectExpr("item", "CAST(NULL AS LONG) AS doc", "0L AS score").schema
    kinds = to_arrow_schema(schema).types
    found = spark.createDataFrame([], schema)
    for group in range(groups):
        part = asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect()
        questions = _weighted(index, [(r["item"], [t.encode() for t in r["terms"]]) for r in part])
        found = found.union(index.blocks.mapInArrow(_searching(spark.sparkContext.broadcast(questions), k, kinds), schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(id_col), "rank", F.col("doc").alias(doc_col), "score"))


def _weighted(index: LexicalIndex, questions: list[tuple]) -> list[tuple]:
    """Give each item's terms their weights, from the number of documents that hold them."""
    wanted = index.blocks.sparkSession.sparkContext.broadcast({t for _, terms in questions for t in terms})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for terms, counts in zip(batch["terms"], batch["counts"]):
                for term, n in zip(terms.as_py().split(b" "), np.frombuffer(counts.as_py(), "<u4").tolist()):
                    if term in wanted.value:
                        held[term] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                         ["term", "n"])

    counted = index.blocks.select("terms", "counts").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n"))
    # As many rows as the group of items has terms.
    weights = {bytes(term): math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1)))
               for term, n in counted.collect()}
    return [(item, {t: weights[t] for t in terms if weights.get(t)}) for item, terms in questions]


def _searching(questions: Broadcast, k: int, kinds: list[pa.DataType]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in questions.value]
        for batch in batches:
            for at in range(batch.num_rows):
                block, = batch.slice(at, 1).to_pylist()
                if not block["top"]:
                    continue
                numbers = {term: row for row, term in enumerate(block["terms"].split(b" "))}
                tree = Treap(PackedTreap(block["top"], block["quarters"], block["drops"]))
                for (_, weights), top in zip(questions.value, best):
                    known = [(numbers[t], w) for t, w in weights.items() if t in numbers]
                    if known:
                        rows, factors = np.array(known, np.int64).T
                        top.add(block["ids"], *tree.heaviest(rows, factors, k, top.least))
        rows = [(item, None if unnamed else doc, -score) for (item, _), top in zip(questions.value, best)
                for score, unnamed, doc in top.found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         ["item", "doc", "score"])

    return search


class _Best:
    """The best documents that a task has met for one item, as ``(-score, has no id, id)``."""

    def __init__(self, k: int):
        self.k, self.found, self.least = k, [], 1

    def add(self, ids: list[int | None], columns: np.ndarray, scores: np.ndarray) -> None:
        new = [(-score, ids[c] is None, ids[c] or 0) for c, score in zip(columns.tolist(), scores.tolist())]
        self.found = sorted(self.found + new)[:self.k]
        if len(self.found) == self.k:
            self.least = -self.found[-1][0]
