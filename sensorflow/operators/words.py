"""Word counts over text lines.

Tokens follow the JVM ``split(" ")`` rule (see ``sensorflow.functions.text``):
case, punctuation and other white space stay inside tokens, trailing empty
tokens are dropped and the empty token is a word.  Counting is a
``groupBy(word)`` with map-side partial counts, so a word holding a large
share of all tokens still ships one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import plain_words, tokens


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(F.col(line))).alias("position", "word"))


def word_count(lines: DataFrame, line: str = "line", drop_empty: bool = False) -> DataFrame:
    """``(word, count)`` over all tokens of all lines."""
    words = lines.select(F.explode(tokens(F.col(line))).alias("word"))
    if drop_empty:
        words = words.filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_index(lines: DataFrame, splitter: Callable[[Column], Column] = plain_words, line: str = "line",
               path: str = "path", line_no: str = "line_no") -> DataFrame:
    """For each word and file, how often the word occurs and on which lines.

    ``splitter`` gives the array of a line's words; ``functions.text.table_function`` makes one of a plain function.
    """
    found = lines.select(path, line_no, F.explode(splitter(F.col(line))).alias("word"))
    return (found.groupBy("word", path)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set(line_no)).alias("line_nos")))


def lines_of(*frames: tuple[DataFrame, str]) -> DataFrame:
    """Union the text columns of several inputs into one ``line`` column."""
    parts = [df.select(F.col(col).alias("line")) for df, col in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
