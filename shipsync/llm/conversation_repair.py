"""Repairing the turns of conversations at the least cost, with an audit of every edit.

A repaired conversation is an optional system turn, then user and assistant turns
in pairs. Turns may be kept, deleted, given the other role, or inserted without
text. What an edit costs from here on depends only on the role that came last, so
a turn is a small table of costs between four states, and turns in a row combine
by adding costs and taking minima.

Equal turns in a row (same first letter of the role, same fault) share one table,
whose powers of two are kept: any number of them is a few steps. Spark sorts each
conversation twice into one stream, first the bare symbols, then the whole turns.
So a worker knows the cheapest way to the end before the first text arrives and
holds no text but the current one, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsync.llm.repeated_lines import SPACE

#: Costs of the edits, and of a turn that ends mid-sentence and isn't deleted.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What came last: nothing, a system, a user or an assistant turn. The first and the last may end a conversation.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES, NEVER = range(4), float("inf")
AT_END = (0, 2 * INSERT, INSERT, 0)

TURNS = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def required_role(state: int) -> tuple[str, int]:
    """The role of the next turn after a state, and the state it leads to. A system turn may stand before all others."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def kept_state(state: int, initial: str) -> int | None:
    """Where a turn leads that keeps its role, or none if it can't stand here."""
    if state == NOTHING and initial == "s":
        return SYSTEM
    role, after = required_role(state)
    return after if initial == role[0] else None


@lru_cache(maxsize=4096)
def _costs(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least costs from each state before 2 ** `power` turns of one symbol to each state after them."""
    if power:
        half = _costs(symbol, power - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in STATES) for c in STATES) for a in STATES)
    initial, fault = symbol[0], symbol[1]
    table = [[NEVER] * 4 for _ in STATES]
    for before in STATES:
        state, inserted = before, 0
        for _ in STATES:
            table[before][state] = min(table[before][state], inserted + DELETE)
            if fault not in "bd":
                more = inserted + (CUT_OFF if fault == "t" else 0)
                kept, changed = kept_state(state, initial), required_role(state)[1]
                if kept is not None:
                    table[before][kept] = min(table[before][kept], more)
                table[before][changed] = min(table[before][changed], more + REROLE)
            state, inserted = required_role(state)[1], inserted + INSERT
    return tuple(map(tuple, table))


def costs_before(symbol: str, count: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs to the end from each state before `count` equal turns, given those after them."""
    power = 0
    while count:
        if count & 1:
            table = _costs(symbol, power)
            after = tuple(min(table[a][b] + after[b] for b in STATES) for a in STATES)
        count, power = count >> 1, power + 1
    return after


class Plan:
    """The cheapest edits of one conversation, handed out turn by turn; of equally cheap ones the first by letter."""

    def __init__(self, symbols: list[tuple[str, int]]):
        self.runs, after = [], AT_END
        for symbol, count in reversed(symbols):
            self.runs.append((symbol, count, after))
            after = costs_before(symbol, count, after)
        self.state = NOTHING

    def edits(self) -> Iterator[tuple[str, str | None]]:
        """The inserted turns before the next turn, then that turn's own edit: (letter, new role or none)."""
        symbol, count, end = self.runs.pop()
        if count > 1:
            self.runs.append((symbol, count - 1, end))
        after = costs_before(symbol, count - 1, end)
        initial, fault = symbol[0], symbol[1]
        more = CUT_OFF if fault == "t" else 0
        while True:
            least = costs_before(symbol, 1, after)
            role, changed = required_role(self.state)
            kept = kept_state(self.state, initial)
            if DELETE + after[self.state] == least[self.state]:
                yield "D", None
                return
            if INSERT + least[changed] == least[self.state]:
                self.state = changed
                yield "I", role
            elif kept is not None and more + after[kept] == least[self.state]:
                self.state = kept
                yield "K", None
                return
            else:
                self.state = changed
                yield "R", role
                return

    def closing(self) -> Iterator[str]:
        """Roles of the turns inserted at the end."""
        while AT_END[self.state]:
            role, self.state = required_role(self.state)
            yield role


def _fault(number: Column) -> Column:
    """The first fault of a turn as a letter: blank, duplicate, truncated or none."""
    bare = F.btrim("text", F.lit(SPACE))
    return F.when(bare == "", "b").when(number > 1, "d").when(F.right(bare, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")


def _streamed(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition: its symbols in order (whole = false), then its turns in order (whole = true)."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").select("*", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")).alias("same"))
    rows = rows.select("conv_id", "turn", "role", "text", _fault(F.col("same")).alias("fault"), F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).alias("position"))
    symbol = F.concat(F.rpad(F.left("role", F.lit(1)), 1, " "), "fault")
    both = rows.select("conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"), "position", symbol.alias("symbol"), "turn", "role", "text")
    both = both.withColumns({name: F.when(F.col("whole"), F.col(name)) for name in ("turn", "role", "text")})
    return both.sortWithinPartitions("conv_id", "whole", "position")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of TURNS, conversation by conversation."""
    rows = (row for batch in batches for start in range(0, batch.num_rows, 256) for row in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True))
    plan = None
    for (conversation, whole), group in groupby(rows, key=lambda row: row[:2]):
        if not whole:
            plan = Plan([(symbol, sum(1 for _ in equal)) for symbol, equal in groupby(group, key=lambda row: row[3])])
            continue
        for _, _, _, symbol, turn, role, text in group:
            for edit, new in plan.edits():
                if edit == "I":
                    yield conversation, None, edit, None, None, new, ""
                else:
                    yield conversation, turn, edit, symbol[1], role, new or role, text
        for new in plan.closing():
            yield conversation, None, "I", None, None, new, ""


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1])
        if size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (field.split() for field in ddl.split(", "))])


def _reports(turns: Iterator[tuple]) -> Iterator[tuple]:
    """One row of REPORT per conversation from its rows of TURNS. Texts go through the digest one at a time."""
    for conversation, rows in groupby(turns, key=lambda row: row[0]):
        faults, audit, cost, illegal, before = dict.fromkeys("bdt-", 0), [], 0, 0, None
        first = last = None
        numbers, digest = 0, hashlib.sha256()
        written = False
        for _, turn, edit, fault, old_role, role, text in rows:
            audit.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if fault:
                faults[fault] += 1
                cost += CUT_OFF if fault == "t" and edit != "D" else 0
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            if edit != "D":
                digest.update((("\n" if written else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                written = True
        gaps = last - first + 1 - numbers if numbers else 0
        yield conversation, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, "".join(audit), digest.hexdigest()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of (conv_id, turn, role, text) with its edit, and the inserted ones, in order within a conversation.

    Returns (conv_id, turn, edit, fault, old_role, role, text). `edit` is K for a kept turn, R for one with a
    new role, D for a deleted one and I for an inserted one, which has no number, fault and old role. `fault` is
    b for a blank turn, d for one whose role and text came earlier, t for one that doesn't end in `.`, `!` or
    `?`, else -; the first that applies counts. Blank and repeated turns are always deleted.

    Unnumbered turns come first; turns with equal numbers are ordered by role and text, repeated rows all count. A
    null role or text is empty. Texts of any length pass one at a time. Other columns are left behind.
    """
    return _streamed(turns).mapInArrow(lambda batches: _batches(_repaired(batches), _schema(TURNS)), TURNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation on what `repaired_turns` finds and does.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): missing numbers
    between the first and the last, turns with each fault, neighbours whose roles can't follow each other, the
    cost of the edits, their letters in order, and the digest of the repaired lines `role:text`.
    """
    return _streamed(turns).mapInArrow(lambda batches: _batches(_reports(_repaired(batches)), _schema(REPORT)), REPORT)
