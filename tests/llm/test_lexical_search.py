"""Ranked search against a plain evaluation of every document, on texts that the test makes."""

import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorflow.llm.lexical_search import index_documents, search_index
from sensorflow.llm.treap import Treap, pack_treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def ranked(docs, items, k):
    """Every document's score by the formula, in plain Python."""
    words = [(i, terms(t)) for i, t in docs if terms(t)]
    n, total = len(words), sum(len(w) for _, w in words)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = {}
    for item, wanted in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in w for _, w in words) + 1))) for t in wanted}
        scores = []
        for i, w in words:
            damping = 50 + 50 * len(w) * n // total
            scores.append((-sum(weights[t] * (10 ** 9 * w.count(t) // (1000 * w.count(t) + 20 * damping)) for t in wanted),
                           i is None, i or 0))
        best = [(None if none else i, -s) for s, none, i in sorted(scores) if s][:k]
        if best:
            out[item] = best
    return out


@pytest.mark.parametrize("block_docs", [4096, 7])
def test_ranking(spark, block_docs):
    # Invented words, some beyond ASCII; copies of texts tie, and some rows lack text, id or words.
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)] + ["été", "ÉTÉ", "日本", "x_y", "It's"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "/"]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(60)] + [(i, "w1 W2 w1") for i in range(60, 75)]
    docs += [(75, None), (76, ""), (77, "?!"), (None, "w1 w2 w1"), (3, "w5"), (3, "w5"), (78, "w7 " * 9000)]
    items = [(1, text(20)), (2, "w1 w2"), (3, None), (None, "W7 été"), (4, "w9"), (4, "w9 w3"), (5, "unheard")]
    index = index_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, n int"),
                            block_docs=block_docs)
    for k, group_terms in ((10, 200_000), (50, 8)):
        got = {}
        found = search_index(index, spark.createDataFrame(items, "item_id long, text string"), k=k, group_terms=group_terms)
        for r in sorted(found.collect(), key=lambda r: r["rank"]):
            got.setdefault(r.item_id, []).append((r.doc_id, r.score))
            assert r["rank"] == len(got[r.item_id])
        assert got == ranked(docs, items, k)


def test_treap_finds_the_heaviest_columns():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 300):
        grid = rng.integers(1, 1000, (size, size)) * (rng.random((size, size)) < 0.2)
        grid[0, 0] = 5
        rows, columns = np.nonzero(grid)
        tree = Treap(pack_treap(rows, columns, grid[rows, columns], max(1, (size - 1).bit_length())))
        asked = rng.choice(size, min(size, 6), replace=False)
        factors = rng.integers(1, 9, len(asked))
        sums = factors @ grid[asked]
        found, got = tree.heaviest(asked, factors, 5)
        order = np.lexsort([found, -got])[:5]
        want = [c for c in np.lexsort([np.arange(size), -sums])[:5] if sums[c]]
        assert found[order].tolist() == want and got[order].tolist() == sums[want].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_index(index_documents(none), items).collect() == []
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id long, text string")
    assert search_index(index_documents(docs), items.limit(0)).collect() == []
    assert [r.doc_id for r in search_index(index_documents(docs), items).collect()] == [1]


def test_blocks_are_stored_in_small_groups(spark):
    # Made-up words, nearly all different, so that the blocks are as large as the texts.
    rng = random.Random(2)
    docs = [(i, rng.randbytes(300_000).hex(" ", 8)) for i in range(40)]
    index = index_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), block_docs=2)
    groups = []
    for path in index.blocks.inputFiles():
        file = pq.ParquetFile(path.removeprefix("file://")).metadata
        groups += [file.row_group(i).total_byte_size for i in range(file.num_row_groups)]
    assert sum(groups) > 20 << 20 and max(groups) < 16 << 20
    word = docs[7][1].split()[5]
    found = search_index(index, spark.createDataFrame([(1, word)], "item_id long, text string"))
    assert [r["doc_id"] for r in found.collect()] == [7]
