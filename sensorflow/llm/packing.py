"""Packing of documents into training sequences without padding, by binary decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two: as many of the full
length as fit, then one for each bit of the rest, longest first.  Every piece is a sequence of its
own, so no sequence crosses documents and none needs padding.  Sequences of equal length form a
bucket from which batches are drawn (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm.text import whole
from sensorflow.llm.tokenizers import TokenEncoder

ship_by_value(__name__)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: the id, ``start`` in the document's ids, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    A document's ids end with ``end_id``, which ``doc_tokens`` counts, so null and empty texts have
    one piece of one id.  ``ids`` holds little-endian unsigned 32-bit numbers.  ``sequence_length``
    is a power of two.  Sequence ids ascend from bucket to bucket.  Repeated rows are packed each; an empty table gives no pieces.
    """
    encoder = TokenEncoder(tokenizer, docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [np.append(encoder.encode(t), np.uint32(end_id)) for t in part["text"].to_pylist()]
                yield _pieces(part["id"], ids, sequence_length)

    rows = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    schema = rows.selectExpr("id", "0L AS start", "0L AS length", "binary('') AS ids", "0L AS doc_tokens").schema
    # The bucket stands above the bits that up to eight million tasks number their rows with.
    bucket = F.shiftleft(F.log2("length").cast("long"), 56)
    return rows.mapInArrow(pack, schema).select(
        F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens",
        (bucket + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def bucketed(pieces: DataFrame, path: str) -> DataFrame:
    """Write packed sequences with one folder for each length, from which batches can be drawn, and read them back."""
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(*pieces.columns)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that sum to ``tokens``, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1]


def _pieces(doc: pa.Array, ids: list[np.ndarray], longest: int) -> pa.RecordBatch:
    lengths = [piece_lengths(len(x), longest) for x in ids]
    of_doc = np.repeat(np.arange(len(ids)), [len(x) for x in lengths])
    doc_tokens = np.array([len(x) for x in ids], np.int64)
    length = np.concatenate([np.array(x, np.int64) for x in lengths])
    ends = np.cumsum(length)
    start = ends - length - (np.cumsum(doc_tokens) - doc_tokens)[of_doc]
    # The pieces cover all ids in order, so they share one buffer.
    cuts = np.concatenate([[0], ends * 4]).astype(np.int32)
    data = np.concatenate(ids).astype("<u4")
    packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [doc.take(pa.array(of_doc)), pa.array(start), pa.array(length), packed, pa.array(doc_tokens[of_doc])],
        ["id", "start", "length", "ids", "doc_tokens"])
