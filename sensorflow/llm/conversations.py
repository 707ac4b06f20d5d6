"""Repair of conversations whose turns are missing, repeated, empty, cut off or under the wrong role.

A sound conversation may open with a system turn and then alternates between user and assistant, ending
with the assistant: ``(s?(ua)+)?``.  The grammar is in Chomsky normal form.  Its nonterminals are pairs of
states, ``(p, q)`` for any stretch that leads from ``p`` to ``q``, with the rules ``(p, r) -> (p, q) (q, r)``
and one terminal rule for each edit of a turn.  Spans of turns are parsed bottom up by length; a cell holds
the cheapest edits of its span, and of equally cheap ones the first in alphabetical order.  Every
derivation passes through a state at every place, so one cut per span finds them all, and the work grows
in proportion to the turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm.tables import WorkTables, join_sized
from sensorflow.llm.text import ASCII_SPACE
from sensorflow.operators.sequence import keyed_sequence, plan_layout

ship_by_value(__name__)

START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn, by the state before it and the turn's role.
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# A turn as one letter: its role, or ``-`` for any other; in upper case (``_``) if it is cut off; ``x`` if
# it has to go.
ROLES, CUT_ROLES, UNWANTED = "sua-", "SUA_", "x"
BLOCK = 4096

# The cheapest edits that lead from one state to another: their cost and their letters.
Cells = dict[tuple[int, int], tuple[int, str]]
SHORT_SPANS: dict[str, Cells] = {}


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, the cheapest repair, and the repaired turns.

    Turns follow their number, those without one first; ties follow role and text.  A null role or text
    counts as one space, and a null conversation id is a conversation too.  A turn's first fault counts:
    it is blank, repeats an earlier turn's role and text, or does not end with ``.``, ``!`` or ``?``.

    The first table has one row per conversation: the id, ``gaps`` (numbers missing between the turns),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``, which has one letter for each edit: keep, rerole, delete or insert.
    Deleting costs 4, other changes cost 3, and so does leaving a turn cut off.  The second has the id,
    ``place``, ``role`` and ``text`` of every turn after the repair; an inserted turn has an empty text.
    Empty tables give empty results.  A conversation costs one byte per turn in one task, besides its edits.
    """
    tables = WorkTables(turns.sparkSession, "conversations")
    rows = turns.select(F.col(conv_col).alias("id"), F.coalesce(F.col(conv_col).cast("string"), F.lit("")).alias("key"),
                        F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name)
                          for c, name in ((role_col, "role"), (text_col, "text"))])
    ordered = keyed_sequence(rows, plan_layout(rows, seq="turn", key="key"), key="key", order=("turn", "role", "text"),
                             seq="turn", value=None, time=None, dedupe=False)
    ordered = tables.keep(ordered.withColumn("said", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)),
                          "turns")
    marked = _with_faults(ordered, tables)
    parsed = tables.keep(_parsed(marked), "parsed")
    faults = marked.groupBy("key").agg(
        F.first("id").alias("id"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = faults.join(parsed, "key").select(
        F.col("id").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, _repaired(parsed, ordered, conv_col)


def _with_faults(ordered: DataFrame, tables: WorkTables) -> DataFrame:
    """Narrow rows ``key, id, n, turn, initial, fault``."""
    bare = F.btrim("text", F.lit(ASCII_SPACE))
    last = F.substring(bare, -1, 1)
    narrow = ordered.select("key", "id", "n", "turn", "said", F.substring("role", 1, 1).alias("initial"),
                            F.when(bare == "", "blank").when(~last.isin(*".!?"), "truncated").alias("own_fault"))
    first = tables.keep(narrow.groupBy("key", "said").agg(F.min("n").alias("first"), F.count("*").alias("times"))
                        .filter("times > 1").drop("times"), "repeated")
    fault = F.when(F.col("own_fault") == "blank", "blank").when(F.col("n") > F.col("first"), "duplicate")
    return join_sized(narrow, first, ["key", "said"], "left").withColumn("fault", F.coalesce(fault, "own_fault"))


def _parsed(marked: DataFrame) -> DataFrame:
    """``key, illegal, cost, audit, roles, numbers`` of each conversation."""
    role = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("-")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), UNWANTED)
            .when(F.col("fault") == "truncated", F.translate(role, ROLES, CUT_ROLES)).otherwise(role))
    # Letters are gathered block by block, so that a long conversation is never a list of rows.
    blocks = marked.groupBy("key", F.floor((F.col("n") - 1) / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("n", role.alias("role"), kind.alias("kind")))).alias("turns"))
    blocks = blocks.select("key", F.struct("block", F.array_join("turns.role", "").alias("roles"),
                                           F.array_join("turns.kind", "").alias("kinds")).alias("part"))
    letters = blocks.groupBy("key").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "key", F.array_join("parts.roles", "").alias("roles"), F.array_join("parts.kinds", "").alias("kinds"))
    legal = F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return letters.select("key", (F.length("roles") - 1 - legal).cast("long").alias("illegal"),
                          _cheapest_repairs("kinds").alias("repair")).select("key", "illegal", "repair.*")


def _cheapest_repairs(kinds: str) -> Column:
    @F.pandas_udf("cost long, audit string, roles string, numbers array<int>")
    def repairs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([cheapest_repair(k) for k in batch], columns=["cost", "audit", "roles", "numbers"])

    return repairs(kinds)


def cheapest_repair(kinds: str) -> tuple[int, str, str, list[int]]:
    """Cost and letters of the edits, and for each the role it gives (``=`` kept, ``-`` none) and its turn.

    Turns are numbered from 1; inserted ones have number 0.
    """
    cells = span_cells(kinds)
    cost, audit = min(cells[START, end] for end in ENDS if (START, end) in cells)
    state, number, roles, numbers = START, 0, [], []
    for edit in audit:
        number += edit != "I"
        numbers.append(0 if edit == "I" else number)
        if edit == "D":
            roles.append("-")
            continue
        # Only one of the two roles that an edit can give is ever legal.
        role = kinds[number - 1].lower() if edit == "K" else "a" if state == USER else "u"
        roles.append("=" if edit == "K" else role)
        state = MOVES[state, role]
    return cost, audit, "".join(roles), numbers


def span_cells(kinds: str) -> Cells:
    """The cells of a span; short spans, of which a corpus has few different ones, are remembered."""
    if kinds in SHORT_SPANS:
        return SHORT_SPANS[kinds]
    if len(kinds) == 1:
        cells = _joined(_joined(INSERTED, _edited(kinds)), INSERTED)
    else:
        cut = 1 << ((len(kinds) - 1).bit_length() - 1)
        cells = _joined(span_cells(kinds[:cut]), span_cells(kinds[cut:]))
    if len(kinds) <= 16 and len(SHORT_SPANS) < 1 << 16:
        SHORT_SPANS[kinds] = cells
    return cells


def _joined(left: Cells, right: Cells) -> Cells:
    """The binary rules: two neighbouring spans that meet in a state make one."""
    found: Cells = {}
    for (p, q), (r, s) in product(left, right):
        if q == r:
            both = left[p, q][0] + right[r, s][0], left[p, q][1] + right[r, s][1]
            found[p, s] = min(found.get((p, s), both), both)
    return found


def _edited(kind: str) -> Cells:
    """The terminal rules of one turn."""
    cells = {(state, state): (DELETE, "D") for state in range(4)}
    if kind == UNWANTED:
        return cells
    cut = TRUNCATED if kind in CUT_ROLES else 0
    role = ROLES[CUT_ROLES.index(kind)] if cut else kind
    for (state, given), after in MOVES.items():
        if given == role:
            cells[state, after] = (cut, "K")
        elif given in "ua":
            cells[state, after] = (REROLE + cut, "R")
    return cells


def _insertions() -> Cells:
    """Inserted turns alone, as many as lead on to a new state."""
    once: Cells = {(state, state): (0, "") for state in range(4)}
    once |= {(state, after): (INSERT, "I") for (state, role), after in MOVES.items() if role in "ua"}
    return _joined(_joined(once, once), once)


INSERTED = _insertions()


def _repaired(parsed: DataFrame, ordered: DataFrame, conv_col: str) -> DataFrame:
    """Look up the kept turns by number, so that a long conversation spreads over all tasks."""
    edits = parsed.select("key", F.posexplode(F.arrays_zip(F.split("roles", "").alias("role"), "numbers")).alias("place", "edit"))
    edits = edits.select("key", "place", F.col("edit.role").alias("new"), F.col("edit.numbers").cast("long").alias("n"))
    kept = edits.filter("new != '-' and n > 0").join(ordered.select("key", "n", "id", "role", "text"), ["key", "n"])
    ids = ordered.filter("n = 1").select("key", "id")
    inserted = edits.filter("n = 0").join(ids, "key").withColumns({"role": F.lit(""), "text": F.lit("")})
    role: Column = F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant").otherwise(F.col("role"))
    return kept.unionByName(inserted).select(F.col("id").alias(conv_col), "place", role.alias("role"), "text")
