"""Plain text inputs: folders of text files read as numbered lines.

Spark splits files and reads the pieces in any order.  Each line therefore carries its file and the start of
its piece, from which ``numbered`` recovers the order of the lines without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_place(lines: DataFrame) -> DataFrame:
    """Text rows with their place: ``path, block_start, value``."""
    return lines.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("block_start"), "value")


def read_text_dir(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: ``path, block_start, value``; a line feed ends a line."""
    return with_place(spark.read.option("lineSep", "\n").text(path))


def numbered(placed: DataFrame, first: int = 1) -> DataFrame:
    """Add ``seq``: consecutive numbers from ``first`` by file name and place in the file.

    ``placed`` must come straight from the files and be read the same way twice (a saved or cached
    frame, or a plain scan).  Rows of one piece are read one after another, so it takes only the count of
    lines per piece, a table with one row per piece of a file.
    """
    marked = placed.withColumn("__at", F.monotonically_increasing_id())
    pieces = marked.groupBy("path", "block_start").agg(F.min("__at").alias("__start"),
                                                       F.count(F.lit(1)).alias("__lines"))
    earlier = Window.orderBy("path", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("__before", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)))
    return (marked.join(offsets, ["path", "block_start"])
            .withColumn("seq", F.col("__at") - F.col("__start") + F.col("__before") + F.lit(first))
            .select("seq", *placed.columns))
