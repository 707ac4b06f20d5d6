"""Token counts and packing against the tokenizer library, on small made-up texts."""

import os
import random

import numpy as np
import pytest
import tokenizers

from sensorflow.llm.packing import bucketed, pack_documents, piece_lengths
from sensorflow.llm.token_counts import count_tokens
from sensorflow.llm.tokenizers import TokenEncoder

TEXTS = ["", None, "Don't stop", "a<|endoftext|> b", "日本 été\n\n  x", "word " * 9000, "x" * 3000]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(file):
    library = tokenizers.Tokenizer.from_file(file)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_spliced_chunks_give_the_ids_of_the_whole_text(file, ids):
    encoder, rng = TokenEncoder(file), random.Random(1)
    for _ in range(200):
        letters = rng.choice([["a", "b", " "], ["a"], ["é", "日", "\n", " "], ["ab", "  ", "<|endoftext|>", "1!"]])
        text = "".join(rng.choices(letters, k=rng.randint(0, 200)))
        assert encoder.encode(text, chunk=rng.choice([1, 7, 40]), overlap=rng.choice([1, 5])).tolist() == ids(text)


@pytest.mark.parametrize("text", [" " * 1_200_000 + "x", "a\t" + "\t" * 1_200_000, "b" + "\n" * 1_200_000 + " y", " \n\t" * 500_000 + "z end"])
def test_very_long_white_space(file, ids, text):
    assert TokenEncoder(file).encode(text).tolist() == ids(text)


def test_count_tokens(spark, file, ids):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "a")], "doc_id long, text string")
    got = sorted(map(tuple, count_tokens(docs, file, limit=3).collect()), key=str)
    rows = [*enumerate(TEXTS), (None, "a")]
    assert got == sorted([(i, len((t or "").encode()), len(ids(t)), len(ids(t)) > 3) for i, t in rows], key=str)


def test_packed_pieces_cover_each_document_once(spark, file, ids, scratch):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    rows = bucketed(pack_documents(docs, file, sequence_length=64), f"{scratch}/buckets").collect()
    lengths = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert lengths == sorted(lengths) and f"length={lengths[0]}" in os.listdir(f"{scratch}/buckets")
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*ids(text), 0]
        assert [r.length for r in pieces] == piece_lengths(len(ids(text)) + 1, 64)
        assert all(r.length & (r.length - 1) == 0 and r.offset == 0 and r.doc_tokens == len(ids(text)) + 1 for r in pieces)
    assert pack_documents(docs.limit(0), file).collect() == []
