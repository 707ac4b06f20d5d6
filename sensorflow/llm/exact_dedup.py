"""Exact de-duplication by an exchange of compressed fingerprints.

Each partition sends the sorted fingerprints of its documents, Golomb-coded, to the owners of the
fingerprint ranges.  An owner answers each sender with a bitmap that marks the fingerprints which
another partition sent too.  Only the texts of documents marked in this way are then shuffled and
compared byte by byte, so a corpus with few copies moves few texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm import golomb
from sensorflow.llm.tables import WorkTables, join_sized
from sensorflow.llm.text import ascii_lower, whole

ship_by_value(__name__)
ship_by_value(golomb.__name__)

FINGERPRINT_BITS = 40
BLOCK = "owner int, block string, n int, k int, code binary, runs binary, rows binary"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rows_per_owner: int = 1_000_000) -> DataFrame:
    """Which documents are copies of one another, and which of each group stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Returns one row
    per input row: the id, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Rows that repeat an id count as members each, and all
    rows of the id that stays are marked as kept.  Rows with a null id never outlive a row with an
    id; a group of nothing but null ids keeps them all.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(whole(text_col)).alias("text"))
    digests = tables.keep(
        texts.select(F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("sha")),
        "digests")
    suspects = tables.keep(_exchange(tables, digests, rows_per_owner), "suspects")
    suspect_ids = tables.keep(join_sized(digests, suspects, ["row"], "left_semi").select("id").distinct(),
                              "suspect-ids")

    same_id = F.col("id").eqNullSafe(F.col("suspect_id"))
    groups = tables.keep(
        join_sized(texts, suspect_ids.withColumnRenamed("id", "suspect_id"), same_id, "left_semi")
        # Grouping by the text itself is the comparison of bytes; copies meet once per task first.
        .groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1").select(F.sha2("text", 256).alias("sha"), "keep_id", "group_size"),
        "groups")
    found = join_sized(digests, groups, ["sha"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha").alias("text_sha256"))


def _exchange(tables: WorkTables, digests: DataFrame, rows_per_owner: int) -> DataFrame:
    """Row numbers of the documents whose fingerprint occurs more than once."""
    parallel = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    owners = max(parallel, -(-digests.count() // rows_per_owner))
    fingerprint = F.conv(F.substring("sha", 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")
    sent = tables.keep(
        digests.select("row", fingerprint.alias("fingerprint")).mapInArrow(_senders(owners), BLOCK),
        "sent")
    answers = (sent.select("owner", "block", "n", "k", "code").groupBy("owner")
               .applyInPandas(_answer, "owner int, block string, marks binary"))
    return sent.join(answers, ["owner", "block"]).select("n", "runs", "rows", "marks").mapInArrow(
        _marked_rows, "row long")


def _senders(owners: int, block_rows: int = 1_000_000):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block_rows:
                yield from pack(held)
                held = []
        yield from pack(held)

    def pack(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held)
        rows, prints = table["row"].to_numpy(), table["fingerprint"].to_numpy()
        order = np.argsort(prints, kind="stable")
        rows, prints = rows[order], prints[order]
        owner = prints // span
        out = []
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(owner)) + 1):
            values, runs = np.unique(prints[part], return_counts=True)
            k = golomb.rice_bits(len(values), span)
            out.append({"owner": int(owner[part[0]]), "block": str(rows.min()), "n": len(values), "k": k,
                        "code": golomb.encode(values - owner[part[0]] * span, k),
                        "runs": runs.astype(np.uint32).tobytes(), "rows": rows[part].tobytes()})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("owner", pa.int32()), ("block", pa.string()), ("n", pa.int32()), ("k", pa.int32()),
            ("code", pa.binary()), ("runs", pa.binary()), ("rows", pa.binary())]))

    return send


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """Mark, for each sender, the fingerprints that some other sender has as well."""
    lists = [golomb.decode(*x) for x in zip(sent["code"], sent["n"], sent["k"])]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[counts > 1]
    marks = [np.packbits(np.isin(x, repeated, assume_unique=True)).tobytes() for x in lists]
    return pd.DataFrame({"owner": sent["owner"], "block": sent["block"], "marks": marks})


def _marked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in batch.to_pylist():
            runs = np.frombuffer(x["runs"], np.uint32)
            marked = np.unpackbits(np.frombuffer(x["marks"], np.uint8))[:x["n"]].astype(bool)
            rows = np.frombuffer(x["rows"], np.int64)[np.repeat(marked | (runs > 1), runs)]
            yield pa.RecordBatch.from_arrays([pa.array(rows)], ["row"])
