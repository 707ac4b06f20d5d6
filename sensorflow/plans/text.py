"""Word-count jobs over landed text lines (and the sensor feed as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import words
from sensorflow.operators.sequence import keyed_sequence, plan_layout
from sensorflow.sources import read_table
from sensorflow.sources.text_files import read_text_dir


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(text_lines(spark, folder))


def word_count_input_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over the text files and the raw feed file of one input directory."""
    lines = words.lines_of((text_lines(spark, folder), "line"),
                           (read_table(spark, folder, "reading_lines"), "line"))
    return words.word_count(lines)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(text_lines(spark, folder))


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which words stand on which lines of which text file."""
    return words.word_index(text_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the streaming running count: count so far per non-empty word occurrence.

    Occurrences are ordered by ``(line_id, position)``; a word holding a large
    share of all tokens is spread over ``(word, line_id bucket)`` segments.
    """
    lines = text_lines(spark, folder)
    toks = words.tokenize(lines).filter(F.col("word") != "")
    layout = plan_layout(toks, seq="line_id", key="word")
    seq = keyed_sequence(toks, layout, key="word", order=("line_id", "position"), seq="line_id",
                         value=None, time=None, dedupe=False)
    return seq.select("line_id", "position", "word", F.col("n").alias("count"))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per non-empty word (the final state of the streaming totals table)."""
    return words.word_count(text_lines(spark, folder), drop_empty=True)


def count_folder(spark: SparkSession, source: str, output: str) -> None:
    """Count the words of every text file under ``source`` and write the counts to ``output``."""
    words.word_count(read_text_dir(spark, source), "value").write.parquet(output)
