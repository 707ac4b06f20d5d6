"""Detection of benchmark passages in documents by winnowed fingerprints.

Of every ``span`` consecutive words, the smallest hash of their ``gram``-word sequences is a
fingerprint (Schleimer et al., "Winnowing", 2003).  A document and a benchmark item that share
``span`` words therefore share a fingerprint, and documents without one are done.  In the others, the
hits are extended: all windows of ``span`` words are looked up among those of the benchmark.

Word sequences are compared by two 64-bit hashes; all work stays in built-in expressions.  A passage may
occur in any number of items, so a hit carries only the name of its set of items.  The sets are looked
up once per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import WorkTables, join_sized
from sensorflow.llm.text import ascii_lower, whole

# ASCII characters other than digits and lower-case letters separate words.
SEPARATORS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOC = ["id", "text_hash"]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", span: int = 10,
                   gram: int = 4) -> DataFrame:
    """How much of each document occurs in benchmark items.

    A window is ``span`` consecutive words of an item, or the whole item if it is shorter.  Returns
    one row per input row: the id, ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``items`` (sorted ids, as strings, of the items whose windows occur) and ``contaminated``.  Null
    and empty texts have no words; items without words match nothing.  An item with a null id makes
    hits but is not listed.  Rows that repeat both id and text get the same answer each.
    """
    tables = WorkTables(docs.sparkSession, "decontamination")
    items = tables.keep(
        _with_words(benchmark.select(F.col(item_col).cast("string").alias("id"), whole(item_text_col).alias("text")))
        .filter("n_words > 0"), "items")
    # At most span - 1 different lengths, whatever the benchmark's size.
    short = [r[0] for r in items.filter(F.col("n_words") < span).select("n_words").distinct().collect()]
    sizes = [*sorted(short), span]

    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    sketches = tables.keep(_with_fingerprints(_with_words(texts), span, gram, short)
                           .select(*DOC, "n_words", "prints"), "sketches")
    seeds = tables.keep(
        _with_fingerprints(items, span, gram, short).select(F.explode("prints").alias("print")).distinct(), "seeds")
    suspects = tables.keep(
        join_sized(sketches.select(*DOC, F.explode("prints").alias("print")), seeds, ["print"], "left_semi")
        .select(*DOC).distinct(), "suspects")

    windows = tables.keep(_windows(items, sizes).filter(F.col("size") == F.least("n_words", F.lit(span)))
                          .groupBy("size", "a", "b").agg(F.array_sort(F.collect_set("id")).alias("items"))
                          .withColumn("item_set", F.md5(F.to_json("items").cast("binary"))), "windows")
    item_sets = tables.keep(windows.select("item_set", "items").dropDuplicates(["item_set"]), "item-sets")
    suspected = join_sized(texts.withColumn("text_hash", F.xxhash64("text")), _renamed(suspects), _same_doc(),
                           "left_semi")
    hits = join_sized(_windows(_with_words(suspected.select("id", "text")), sizes), windows.drop("items"),
                      ["size", "a", "b"], "inner")
    found = tables.keep(_listed(tables.keep(_extended(hits), "extended"), item_sets), "found")
    return (join_sized(sketches.drop("prints"), _renamed(found), _same_doc(), "left")
            .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def _renamed(found: DataFrame) -> DataFrame:
    return found.withColumnsRenamed({"id": "doc", "text_hash": "doc_hash"})


def _same_doc() -> Column:
    return F.col("id").eqNullSafe(F.col("doc")) & (F.col("text_hash") == F.col("doc_hash"))


def _with_words(texts: DataFrame) -> DataFrame:
    """Add the text's hash, its words and their number."""
    bare = F.btrim(ascii_lower(F.col("text")), F.lit(SEPARATORS))
    return (texts.select("id", F.xxhash64("text").alias("text_hash"), bare.alias("bare"))
            .select(*DOC, F.when(F.col("bare") == "", F.array().cast("array<string>"))
                    .otherwise(F.split("bare", SEPARATOR_RUN)).alias("words"))
            .withColumn("n_words", F.size("words")))


def _hashed(one: Column, other: Column) -> Column:
    return F.xxhash64(one, other)


def _smaller(one: Column, other: Column) -> Column:
    return F.least(one, other)


def _merged(df: DataFrame, column: str, size: int, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each array element by the merger of it and its ``size - 1`` successors.

    Widths double from step to step.  Each step is a projection of its own, which evaluates the last
    one once.  The last ``size - 1`` elements of an array are left without meaning.
    """
    width = 1
    while width < size:
        ahead = min(width, size - width)
        df = df.withColumn(column, F.zip_with(column, F.slice(column, ahead + 1, F.size(column)), merge))
        width += ahead
    return df


def _first(column: str, size: int) -> Column:
    """The elements at which a window of ``size`` words begins."""
    return F.slice(column, 1, F.greatest(F.col("n_words") - size + 1, F.lit(0)))


def _with_fingerprints(df: DataFrame, span: int, gram: int, short: list[int]) -> DataFrame:
    """Add the winnowed fingerprints, and all sequences as long as one of the short items."""
    df = df.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
    parts = []
    for size in short:
        df = _merged(df.withColumn(f"of_{size}", F.col("one")), f"of_{size}", size, _hashed)
        parts.append(_first(f"of_{size}", size))
    df = _merged(df.withColumn("least", F.col("one")), "least", gram, _hashed)
    df = _merged(df, "least", span - gram + 1, _smaller)
    return df.withColumn("prints", F.array_distinct(F.concat(_first("least", span), *parts)))


def _windows(df: DataFrame, sizes: list[int]) -> DataFrame:
    """Every window of the given sizes: ``id, text_hash, n_words, size, start`` and its two hashes."""
    out = []
    for size in sizes:
        hashed = df.select(*DOC, "n_words", F.transform("words", lambda w: F.xxhash64(w)).alias("a"),
                           F.transform("words", lambda w: F.xxhash64(F.lit("b"), w)).alias("b"))
        hashed = _merged(_merged(hashed, "a", size, _hashed), "b", size, _hashed)
        out.append(hashed.select(*DOC, "n_words", F.lit(size).alias("size"), F.posexplode(
            F.arrays_zip(_first("a", size).alias("a"), _first("b", size).alias("b"))).alias("start", "w"))
            .select(*DOC, "n_words", "size", "start", "w.a", "w.b"))
    union = out[0]
    for more in out[1:]:
        union = union.union(more)
    return union


def _extended(hits: DataFrame) -> DataFrame:
    """Join the windows found in each document into stretches, add up their words and name their item sets."""
    end = F.col("start") + F.col("size")
    before = F.max(end).over(Window.partitionBy(*DOC).orderBy("start", "size")
                             .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    return (hits.withColumn("fresh", fresh).groupBy(*DOC)
            .agg(F.sum("fresh").alias("n_hit"), F.collect_set("item_set").alias("item_sets")))


def _listed(found: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Replace the names of each document's item sets by the items."""
    named = found.select(*DOC, "n_hit", F.explode("item_sets").alias("item_set"))
    return (join_sized(named, item_sets, ["item_set"], "inner").groupBy(*DOC)
            .agg(F.max("n_hit").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
