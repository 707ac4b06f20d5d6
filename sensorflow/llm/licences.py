"""Recognition of licences by their sentences.

Normalised sentences are looked up in a table of known licence sentences, and the sequence of
identifiers found in a document is matched against ordered rules (German et al., "A Sentence-Matching
Method for Automatic License Identification of Source Code Files", 2010).  All work is done by
built-in expressions; only documents with a known sentence go beyond the scan.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.licence_table import RULES, SENTENCES, VARIABLE_PARTS
from sensorflow.llm.text import whole

# Sentences end at closing punctuation before white space or at an empty line.
SENTENCE_END = r"[.:;!?]+(?:\s+|$)|\n\s*\n"
# White space that ends no sentence: after an abbreviation before a number, and before an address set apart.
ABBREVIATION = r"(?i)\b(v|ver|vers|no)\.\s+(?=\d)"
ADDRESS = r"(?i)\bat\s+(?=https?://)"
FOUNDATION = r"(?i)\bFoundation;\s+(?=either\s)"
# Marks that comments of source files begin, go on and end with.  A line of nothing else is an empty line.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|%+|<!--|@?rem\b|dnl\b)|(?:\*+/|-->)[ \t\r]*$"
# A copyright line ends a sentence even where it has no full stop.
COPYRIGHT_LINE = r"(?im)^(.*\bcopyright\b.*\b(?:19|20)\d\d\b.*)$"


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Documents with known licence sentences: the id, ``licences``, ``sentences`` and ``unmatched``.

    ``sentences`` holds the identifiers in order of appearance.  Rules are tried in order, and the
    sentences that one matches are taken out of the sequence; ``unmatched`` holds those left over.
    ``licences`` is sorted and may be empty.  Texts without a known sentence, null and empty ones
    included, give no row.  Rows that repeat both id and text give one row.
    """
    known = F.broadcast(docs.sparkSession.createDataFrame([*sentences.items()], "sentence string, wording string")
                        .select("sentence", _bare(F.regexp_replace("wording", r"[.:;!?]+$", "")).alias("wording")))
    lowered = F.lower(whole(text_col))
    may_match = reduce(Column.__or__, [F.contains(lowered, F.lit(word)) for word in anchor_words(sentences.values())])
    texts = docs.filter(may_match).select(
        F.col(id_col).alias("id"), F.xxhash64(whole(text_col)).alias("text_hash"), whole(text_col).alias("text"))
    sentence = F.posexplode(F.split(_joined("text"), SENTENCE_END)).alias("place", "text")
    # A notice may stand on a line of its own below unfinished text, so the lines of a sentence count if
    # the whole, as line 0, is not known.
    parts = F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("line", "part")
    found = (texts.select("id", "text_hash", sentence).select("id", "text_hash", "place", parts)
             .withColumn("wording", _general(_bare(F.col("part"))))
             .join(known, "wording")
             .groupBy("id", "text_hash", "place")
             .agg(F.array_sort(F.collect_set(F.struct("line", "sentence"))).alias("lines"))
             .withColumn("lines", F.when(F.col("lines")[0]["line"] == 0, F.filter("lines", lambda x: x.line == 0))
                         .otherwise(F.col("lines")))
             .groupBy("id", "text_hash")
             .agg(F.array_sort(F.collect_list(F.struct("place", "lines"))).alias("found"))
             .select("id", F.flatten("found.lines")["sentence"].alias("sentences")))
    return (found.select("id", "sentences", _matched(F.col("sentences"), rules).alias("matched"))
            .select(F.col("id").alias(id_col), F.array_sort(F.array_distinct("matched.licences")).alias("licences"),
                    "sentences", F.filter(F.split("matched.rest", " "), lambda s: s != "").alias("unmatched")))


def anchor_words(wordings: Iterable[str]) -> list[str]:
    """Few words of which each wording has one, so that texts without them need no closer look."""
    left = [set(re.findall(r"[a-z]{5,}", w.lower())) or set(re.findall(r"\w+", w.lower())) for w in wordings]
    anchors = []
    while left:
        counts = Counter(word for words in left for word in words)
        anchors.append(max(counts, key=lambda word: (counts[word], len(word), word)))
        left = [words for words in left if anchors[-1] not in words]
    return anchors


def _joined(text: str) -> Column:
    """The text without comment marks, and without white space that looks like the end of a sentence and is none."""
    steps = [(COMMENT_MARKS, ""), (COPYRIGHT_LINE, "$1\n\n"), (ABBREVIATION, "$1 "), (ADDRESS, "at "),
             (FOUNDATION, "Foundation, ")]
    return reduce(lambda t, step: F.regexp_replace(t, *step), steps, F.col(text))


def _general(bare: Column) -> Column:
    """The sentence with the names that licensees put in replaced by those of the table."""
    return reduce(lambda t, step: F.regexp_replace(t, *step), VARIABLE_PARTS, bare)


def _bare(text: Column) -> Column:
    """Lower-case words and numbers, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _matched(sentences: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Apply the rules one after the other to the sequence, written as ``" a  b  c "``."""
    ordered = F.array(*[F.struct(F.lit(name).alias("licence"),
                                 F.lit("".join(f" {s} " for s in sequence)).alias("sequence"))
                        for name, sequence in rules])
    start = F.struct(F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" ")).alias("rest"),
                     F.array().cast("array<string>").alias("licences"))
    return F.aggregate(ordered, start, lambda state, rule: F.when(
        F.contains(state.rest, rule.sequence),
        F.struct(F.replace(state.rest, rule.sequence).alias("rest"),
                 F.array_append(state.licences, rule.licence).alias("licences"))).otherwise(state))
