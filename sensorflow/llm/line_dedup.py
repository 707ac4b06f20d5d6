"""Removal of lines that many documents share, such as menus, notices and footers.

Only hashes of lines are dealt out, by ranges of ``(hash, document)`` and sorted by document and
position, so that a line found everywhere spreads over many tasks.  The answer to each document is a
bitmap of the lines it keeps, 64 lines to a word, with only the words that lose a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import WorkTables, join_sized
from sensorflow.llm.text import ASCII_SPACE, ascii_lower, whole

DOC = ["id", "text_hash"]
LINE = ["hash", "check"]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` documents contain.

    Lines end at a line feed and are equal if they are so without white space at the ends and with
    A-Z in lower case; blank lines never count as repeated.  With ``keep_first``, the occurrence in
    the smallest document id (null first) stays.  Returns one row per input row: the id, ``n_lines``
    before and ``n_dropped``, and the remaining ``text``.  Null and empty texts have one blank line.
    Rows that repeat both id and text count as one document.
    """
    tables = WorkTables(docs.sparkSession, "line-dedup")
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    keys = tables.keep(texts.select(*DOC, _line_keys(F.col("text")).alias("keys")), "keys")
    keep = tables.keep(keep_bitmaps(keys, tables, min_documents, keep_first), "bitmaps")

    lines = F.split("text", "\n", -1)
    word = lambda i: F.coalesce(F.try_element_at("keep", (i / 64).cast("int")), F.lit(-1))
    kept = F.filter(lines, lambda _, i: F.getbit(word(i), i % 64) == 1)
    return (join_sized(texts, keep.select(F.col("id").alias("doc"), F.col("text_hash").alias("doc_hash"),
                                          "keep", "n_dropped"),
                       F.col("id").eqNullSafe(F.col("doc")) & (F.col("text_hash") == F.col("doc_hash")), "left")
            .select(F.col("id").alias(id_col), F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))


def _line_keys(text: Column) -> Column:
    """Two hashes, 96 bits together, for every line; null for blank lines."""
    lines = F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    return F.transform(lines, lambda line: F.when(
        line != "", F.struct(F.xxhash64(line).alias("hash"), F.hash(line).alias("check"))))


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Where each line first stands in each document.

    Ranges of ``(hash, document)`` spread a line that is found everywhere over many tasks.  Each task reads its
    lines in order of document and position, and passes on the first of every run.
    """
    in_order = Window.partitionBy(*LINE, *DOC).orderBy("position")
    dealt = lines.repartitionByRange(*LINE, *DOC)
    return dealt.withColumn("nth", F.row_number().over(in_order)).filter("nth = 1").drop("nth")


def keep_bitmaps(keys: DataFrame, tables: WorkTables, min_documents: int, keep_first: bool) -> DataFrame:
    """``(id, text_hash, keep, n_dropped)`` for documents that lose lines.

    ``keep`` maps the number of a word to its 64 bits, lowest bit first; absent words keep all lines.
    """
    lines = (keys.select(*DOC, F.posexplode("keys").alias("position", "key")).filter("key is not null")
             .select("key.hash", "key.check", *DOC, "position"))
    once = first_occurrences(lines)
    place = F.struct(*DOC, "position")
    counted = once.groupBy(*LINE).agg(F.count("*").alias("n"), *([F.min(place).alias("first")] if keep_first else []))
    repeated = tables.keep(counted.filter(F.col("n") >= min_documents).drop("n"), "repeated-lines")
    dropped = join_sized(lines, repeated, LINE, "inner")
    if keep_first:
        dropped = dropped.filter(~place.eqNullSafe(F.col("first")))
    words = dropped.groupBy(*DOC, F.expr("int(position div 64)").alias("word")).agg(
        F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"), F.count_distinct("position").alias("n"))
    return words.groupBy(*DOC).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"),
                                   F.sum("n").alias("n_dropped"))
