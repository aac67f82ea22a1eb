"""Repair the structure of conversations with as few edits as possible.

A sound conversation is an optional system turn and then user and assistant turns
in strict alternation, the last one an assistant's; it may also be empty. The
cheapest edits that lead there are found by dynamic programming over the four
places at which such a conversation can stand.

A conversation can be too long for memory, so its turns stream past twice:

1. One shuffle brings its turns together. Sorted from the last to the first,
   they carry the cost of all that follows from turn to turn, across Arrow
   batches. Each turn gets one byte: the best edit at each of the four places.
2. Spark's sort, which spills to disk, turns the order around. Following the
   bytes from the first turn on gives the edits.

Between two turns a task holds a few numbers, however long a conversation is; only
its audit trail grows, by a letter for each edit.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: An unfinished turn costs this much if it stays.
UNFINISHED = 3
#: Edits in the order of preference among equally cheap ones; a place's choice takes two bits.
EDITS = DELETE + INSERT + KEEP + REROLE
#: Places: at the start, after a system, a user or an assistant turn. The conversation may end at the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an added or re-roled turn becomes at each place, and what follows each place by the initial of a kept role.
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cheapest way to end at each place: added turns only.
ENDING = (0, 6, 3, 0)

WHITE_SPACE = " \t\n\x0b\x0c\r"
END_MARKS = (".", "!", "?")
#: Sound neighbours among the initials of roles.
SOUND_PAIRS = ("su", "ua", "au")
REPORT = ("conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
EDITED = "conv_id long, position long, turn long, role string, text string, edit string, former_role string, fault string"


@functools.cache
def best_edits(following: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int, int]:
    """One step back: the costs from each place before a turn on, given those after it.

    Costs are relative to the lowest, which is returned apart, so few different
    steps exist and each is worked out once. The third value holds the edits.
    """
    gone = fault in ("blank", "duplicate")
    extra = UNFINISHED if fault == "truncated" else 0
    costs = []
    for place in range(4):
        ways = {DELETE: COSTS[DELETE] + following[place]}
        if not gone:
            ways[REROLE] = COSTS[REROLE] + extra + following[NEXT[place]]
            if initial in FOLLOWS[place]:
                ways[KEEP] = extra + following[FOLLOWS[place][initial]]
        costs.append(ways)
    total = [min(ways.values()) for ways in costs]
    for _ in range(2):  # more than two turns in a row are never added
        total = [min(total[p], COSTS[INSERT] + total[NEXT[p]]) for p in range(4)]
    packed = 0
    for place, ways in enumerate(costs):
        ways[INSERT] = COSTS[INSERT] + total[NEXT[place]]
        packed |= next(i for i, edit in enumerate(EDITS) if ways.get(edit) == total[place]) << 2 * place
    low = min(total)
    return tuple(t - low for t in total), low, packed


def _turns(turns: DataFrame) -> DataFrame:
    """``turns`` with each one's fault, every conversation in one partition; one shuffle."""
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    left = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(left == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(left, F.lit(1)).isin(*END_MARKS), "truncated"))
    return rows.withColumn("copy", copy).withColumn("fault", fault)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each turn's byte of edits; turns come from the last to the first."""
    current, following = object(), ENDING
    for batch in batches:
        chosen = []
        for conv_id, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
            if conv_id != current:
                current, following = conv_id, ENDING
            following, _, edits = best_edits(following, role[:1], fault)
            chosen.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.int16())], [*batch.schema.names, "edits"])


def _in_order(descending: bool) -> list[Column]:
    """Turns by number, nulls first; those with one number by content, so the order is the same both ways."""
    keys = [F.col(c) for c in ("turn", "role", "text", "copy")]
    return [F.col("conv_id"), *([k.desc_nulls_last() for k in keys] if descending else [k.asc_nulls_first() for k in keys])]


def _chosen(turns: DataFrame) -> DataFrame:
    faulty = _turns(turns)
    kind = ", ".join(f"{name} {kind}" for name, kind in faulty.dtypes)
    backwards = faulty.sortWithinPartitions(*_in_order(descending=True))
    # The rows stay in their partitions, so the second sort needs no shuffle either.
    return backwards.mapInArrow(_choose, f"{kind}, edits short").sortWithinPartitions(*_in_order(descending=False))


def _followed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Follow one conversation's edits: ``(edit, role, row)`` for each; added turns have no row."""
    place = START
    for row in rows:
        _, _, role, _, _, edits = row
        while (edit := EDITS[edits >> 2 * place & 3]) == INSERT:
            place = NEXT[place]
            yield edit, ROLES[place], None
        if edit == KEEP:
            place = FOLLOWS[place][role[:1]]
            yield edit, role, row
        elif edit == REROLE:
            place = NEXT[place]
            yield edit, ROLES[place], row
        else:
            yield edit, role, row
    while place in (SYSTEM, USER):
        place = NEXT[place]
        yield INSERT, ROLES[place], None


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's id and its rows, which are read from the batches only as they are asked for."""
    columns = ("conv_id", "turn", "role", "text", "fault", "edits")
    rows = chain.from_iterable(zip(*(batch[c].to_pylist() for c in columns), strict=True) for batch in batches)
    waiting = next(rows, None)

    def own(conv_id: int | None) -> Iterator[tuple]:
        nonlocal waiting
        while waiting is not None and waiting[0] == conv_id:
            yield waiting
            waiting = next(rows, None)

    while waiting is not None:
        yield waiting[0], own(waiting[0])


class _Report:
    """What is counted while a conversation's turns go by."""

    def __init__(self):
        self.turns = self.illegal = self.different = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.before = ""

    def seen(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            _, turn, role, _, fault, _ = row
            self.turns += 1
            if fault:
                self.faults[fault] += 1
            if self.turns > 1 and self.before + role[:1] not in SOUND_PAIRS:
                self.illegal += 1
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.different += 1
                self.first, self.last = turn if self.first is None else self.first, turn
            yield row

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.different if self.different else 0


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in REPORT.split(", ")]
    done = []
    for conv_id, rows in _conversations(batches):
        report, audit, digest, cost, first = _Report(), [], hashlib.sha256(), 0, True
        for edit, role, row in _followed(report.seen(rows)):
            audit.append(edit)
            cost += COSTS[edit]
            if edit != DELETE:
                cost += UNFINISHED if row and row[4] == "truncated" else 0
                digest.update(f"{'' if first else chr(10)}{role}:{row[3] if row else ''}".encode())
                first = False
        done.append((conv_id, report.turns, report.gaps, *report.faults.values(), report.illegal, cost, "".join(audit), digest.hexdigest()))
        if len(done) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in EDITED.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in EDITED.split(", ")]
    done = []
    for conv_id, rows in _conversations(batches):
        for position, (edit, role, row) in enumerate(_followed(rows)):
            _, turn, former, text, fault, _ = row or (None, None, None, "", None, None)
            done.append((conv_id, position, turn, role, text, edit, former, fault))
            if len(done) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
                done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, added turns included; the repaired conversations are those rows with an edit but ``D``.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, position,
    turn, role, text, edit, former_role, fault``. Edits are ``K`` (kept), ``R``
    (given another role), ``D`` (deleted) and ``I`` (added, with an empty text).
    Blank turns and repeated ones (role and text seen earlier in the
    conversation) are always deleted; ``truncated`` turns don't end with a full
    stop, exclamation or question mark. Null roles and texts count as one space,
    null turns come first, null ids are one conversation. Of equally cheap
    repairs the one whose edits spell the first word in ASCII order is taken. An
    empty table gives no rows.
    """
    return _chosen(turns).mapInArrow(_edited, EDITED)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cost and the edits of its repair, and a digest of the result.

    See :func:`edited_turns` for the rules. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles don't follow each other, ``audit`` spells
    the edits. The digest covers the lines ``role:text`` of the repaired turns.
    """
    return _chosen(turns).mapInArrow(_report, REPORT)
