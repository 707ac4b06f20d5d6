"""Intermediate tables in the shared working folder, and joins against a side of checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import work_dir
from sensorflow.storage import delete

# A side is broadcast if it has at most this many rows and bytes of files.
BROADCAST_ROWS = 400_000
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, which may be in any store that the engine reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class WorkTables:
    """Tables of one job run under ``spark.checkpoint.dir``.

    A written table cuts the lineage and survives lost executors.  ``drop`` removes a table that
    this run wrote and no later step reads; the others stay until the folder is cleaned, because
    the job's lazy result may still read them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)

    def keep(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        df.write.options(**options).parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        delete(self.spark, f"{self.root}/{name}")


def join_sized(big: DataFrame, small: DataFrame, on: Column | list[str], how: str,
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a written table ``small``: broadcast it if its rows and bytes allow, else shuffle both.

    The shuffled form leaves a hot key to the engine's skew handling, which splits it over tasks.
    """
    held = int(str(small._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    fits = held <= BROADCAST_BYTES and small.count() <= max_rows
    return big.join(F.broadcast(small) if fits else small, on, how)


def labelled_sample(tables: WorkTables, docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                    label_col: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most about ``rows`` documents, drawn at random from the labelled ones.

    The labels are drawn first, so that only the texts in the sample leave the scan.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    drawn = tables.keep(known.sample(min(1.0, rows / max(1, known.count())), seed=1), "labels")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return join_sized(texts, drawn, ["id"], "inner").select("text", "label")
