"""From raw documents to training sequences, one stage after another.

``run(spark, folder)`` applies the stages to the folder's ``documents``.  Each stage takes
``(spark, docs, folder)``, and its result is written as Parquet under ``spark.checkpoint.dir`` and read
again for the next one, so that a lost executor costs no more than the stage at work.  All stages but
the last return the columns of ``documents``.

Documents are told apart by id and text together, so ids may be missing or shared by different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import jobs
from sensorflow.llm.decontamination import benchmark_hits
from sensorflow.llm.exact_dedup import exact_duplicates
from sensorflow.llm.packing import pack_documents
from sensorflow.llm.simhash import simhash_groups
from sensorflow.llm.tables import WorkTables, join_sized, read_table
from sensorflow.llm.text import whole


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return docs.filter(jobs.toxicity_model(spark, folder).score(F.col("text")) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal documents, keep the one with the largest id."""
    keyed = _keyed(docs)
    found = WorkTables(spark, "copies").keep(exact_duplicates(keyed, "document_key"), "found")
    repeated = found.filter("kept and group_size > 1").groupBy("document_key").count().filter("count > 1")
    if not repeated.isEmpty():
        docs = keyed.dropDuplicates(["document_key"]).drop("document_key")
    return _without(docs, found.filter("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with near fingerprints, keep the one with the smallest id."""
    # Documents without an id come last.
    groups = simhash_groups(_keyed(docs, F.col("doc_id").isNull().alias("unnamed")), "document_key")
    return _without(docs, groups.filter("document_key != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = benchmark_hits(_keyed(docs), read_table(spark, folder, "benchmark"), "document_key")
    return _without(docs, hits.filter("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining documents into training sequences."""
    return pack_documents(docs, jobs.byte_bpe_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    tables = WorkTables(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.keep(stage(spark, docs, folder), f"stage-{number}")
    return docs


def _keyed(docs: DataFrame, *first: Column) -> DataFrame:
    """Add ``document_key``, which is never null and orders documents by ``first``, id and hash of the text."""
    return docs.withColumn("document_key", F.struct(*first, "doc_id", F.xxhash64(whole("text")).alias("text_hash")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for those whose key is rejected."""
    keys = WorkTables(docs.sparkSession, "rejected").keep(
        rejected.select(F.col("document_key.doc_id").alias("rejected_id"),
                        F.col("document_key.text_hash").alias("rejected_hash")).distinct(), "keys")
    same = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (F.xxhash64(whole("text")) == F.col("rejected_hash"))
    return join_sized(docs, keys, same, "left_anti")
