"""Parsing of comma-separated reading lines into typed fields.

Rule (the JVM ``String.split(",")`` + ``trim`` + ``toLong``/``toDouble`` idiom,
made total):

* split at every comma; trailing zero-length fields do not count, so
  ``"a,1,"`` has two fields and ``"a,1, "`` has three;
* each field is stripped of characters U+0000..U+0020 at both ends (spaces,
  tabs, CR, other control characters) but not of no-break spaces;
* field 1 is the id, kept as is; field 2 must be a signed decimal integer that
  fits in 64 bits; field 3 must be a finite decimal number, exponent allowed;
* fields after the third are ignored.

The result is the columns ``id``, ``timestamp``, ``temperature`` and
``reason`` (null when the line is accepted, else ``missing_field``,
``bad_timestamp`` or ``bad_temperature`` - the first failure in that order).

Parsing is the CPU-heavy step of every feed job.  It is a chain of projections of
built-in expressions: the optimizer does not merge a step into the next one where
that would evaluate it more than once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from field ends: U+0000 through U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def strip_control(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends of a string."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def parse_temperature(text: Column) -> Column:
    """A finite decimal number from ``text`` as fields hold it, else null."""
    return finite_number(strip_control(text))


def finite_number(stripped: Column) -> Column:
    number = F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def parsed_columns(df: DataFrame, line: Column, *keep: Column) -> DataFrame:
    """``keep`` columns plus ``id, timestamp, temperature, reason`` parsed from ``line``.

    ``id``, ``timestamp`` and ``temperature`` are null when the line is rejected.  Filter on ``reason``
    *after* an aggregate (such as the de-duplication) where possible: a filter placed directly on this
    projection is pushed below it by the optimizer and evaluates the parse a second time.
    """
    rows = df.select(*keep, line.alias("__line"))
    names = rows.columns[:-1]
    # Trailing zero-length fields do not count: with trailing commas removed,
    # there are at least three fields exactly when two commas remain.
    kept = F.rtrim("__line", F.lit(","))
    commas = F.length(kept) - F.length(F.replace(kept, F.lit(","), F.lit("")))
    split = rows.select(*names, F.split("__line", ",", -1).alias("__fields"),
                        F.coalesce(commas < 2, F.lit(True)).alias("__short"))
    stripped = split.select(*names, "__short", *[strip_control(F.get("__fields", i)).alias(name)
                                                 for i, name in enumerate(("__id", "__ts", "__temp"))])
    numbers = F.when(F.col("__ts").rlike(INTEGER_PATTERN), F.col("__ts").try_cast("bigint"))
    typed = stripped.select(*names, "__short", "__id", numbers.alias("__ts"),
                            finite_number(F.col("__temp")).alias("__temp"))
    reason = (F.when(F.col("__short"), F.lit(MISSING_FIELD)).when(F.col("__ts").isNull(), F.lit(BAD_TIMESTAMP))
              .when(F.col("__temp").isNull(), F.lit(BAD_TEMPERATURE)))
    judged = typed.select(*names, "__id", "__ts", "__temp", reason.alias("reason"))
    accepted = F.col("reason").isNull()
    return judged.select(*names, F.when(accepted, F.col("__id")).alias("id"), F.when(accepted, F.col("__ts")).alias("timestamp"),
                         F.when(accepted, F.col("__temp")).alias("temperature"), "reason")
