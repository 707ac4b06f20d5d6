"""The corpus operators applied to a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads ``documents``, ``labels``, ``benchmark`` or ``pages`` from the
folder and returns a table that carries the integer id of every row.  Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.conversations import repair_conversations
from sensorflow.llm.decontamination import benchmark_hits
from sensorflow.llm.digests import joined_sha256
from sensorflow.llm.exact_dedup import exact_duplicates
from sensorflow.llm.lexical_search import index_documents, search_index
from sensorflow.llm.licences import scan_licences
from sensorflow.llm.line_dedup import drop_repeated_lines
from sensorflow.llm.packing import bucketed, pack_documents
from sensorflow.llm.quality import QualityModel, fit_quality, score_quality
from sensorflow.llm.simhash import simhash_groups
from sensorflow.llm.tables import read_table
from sensorflow.llm.token_counts import count_tokens
from sensorflow.llm.toxicity import ToxicityModel, fit_toxicity
from sensorflow.llm.vector_search import nearest_vectors
from sensorflow.llm.web_archives import read_captures, write_archives
from sensorflow.session import work_dir


def byte_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences declared in documents, by their sentences."""
    return scan_licences(read_table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    return fit_quality(read_table(spark, folder, "documents"),
                       read_table(spark, folder, "labels").filter(fold(3) != 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    scored = score_quality(read_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document, against a limit of 512."""
    return count_tokens(read_table(spark, folder, "documents"), byte_bpe_file())


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(read_table(spark, folder, "documents"),
                        read_table(spark, folder, "labels").filter(fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from training."""
    model = toxicity_model(spark, folder)
    return (read_table(spark, folder, "documents").select("doc_id", model.score(F.col("text")).alias("score"))
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written as WARC archives and read back as one ordered index.

    The pages carry no capture time.  Their ids count up in the order of capture, so they stand in as
    seconds.
    """
    archives = f"{work_dir(spark, 'warc')}/archives"
    write_archives(read_table(spark, folder, "pages"), archives, F.timestamp_seconds("page_id"))
    return read_captures(spark, archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive", "offset", "length")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut into training sequences of 1024 tokens or a smaller power of two."""
    pieces = pack_documents(read_table(spark, folder, "documents"), byte_bpe_file())
    return with_checksums(bucketed(pieces, f"{work_dir(spark, 'packing')}/buckets"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, grouped at up to four differing bits."""
    return simhash_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations(conv_id)``, which may have no ``turns`` left."""
    report, repaired = repair_conversations(turns)
    lines = repaired.withColumn("line", F.concat("role", F.lit(":"), "text"))
    hashed = joined_sha256(lines, "conv_id", "place", "line", "repaired_sha256")
    found = report.join(hashed.withColumnRenamed("conv_id", "same_id"), F.col("conv_id").eqNullSafe(F.col("same_id")),
                        "left").drop("same_id")
    known = conversations.select(F.col("conv_id").alias("known_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return known.join(found, F.col("known_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("known_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    index = index_documents(read_table(spark, folder, "documents"))
    return search_index(index, read_table(spark, folder, "benchmark"))
