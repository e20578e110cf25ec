"""Repair chat logs into an optional system turn followed by pairs of user and assistant turns.

Roles are identified by their first letter. Each row is kept (K, no cost), reassigned to the
expected role (R) or deleted (D), and an empty turn may be inserted anywhere (I). The repair is the
minimum-cost edit script, with ties broken lexicographically; `edit_paths` computes it.

No task holds more than one segment of a conversation. For a long conversation, each segment is
reduced to a single step, and the same search over those steps determines the start and end state
of every segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.llm.edit_paths import Move, Step, compose_steps, best_moves
from shipmeter.llm.grouping import stream_groups
from shipmeter.llm.words import WHITE_SPACE
from shipmeter.operators.joins import join_null_safe, lookup_join, deterministic_salt
from shipmeter.session import checkpoint

REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

FAULTS = ("blank", "duplicate", "truncated")
_SENTENCE_ENDS = (".", "!", "?")
_SPACES = WHITE_SPACE.decode()
_VALID_ROLE_PAIRS = ("su", "ua", "au")

# The state is the previous turn's role. Each state maps to (expected next role, next state).
_START, _SYSTEM, _USER, _ASSISTANT, _END = range(5)
_EXPECTED_TRANSITIONS = {
    _START: ("user", _USER),
    _SYSTEM: ("user", _USER),
    _USER: ("assistant", _ASSISTANT),
    _ASSISTANT: ("user", _USER),
}
_FINAL_MOVES = tuple(
    Move(state, _END, n_missing * INSERT_COST, "I" * n_missing)
    for state, n_missing in {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}.items()
)

_SEGMENT_KEY = ["conv_id", "segment"]
_ROW_ORDER = ["turn", "role", "text"]
_STEP_SCHEMA = (
    "moves array<struct<source: int, target: int, cost: long, letters: string>>"
)
_SEGMENT_SCHEMA = (
    "edits array<struct<edit: string, turn: long, role: string, text: string, fault: string>>, "
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "first_turn long, last_turn long, first_initial string, last_initial string"
)


class _Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def repair_conversations(turns: DataFrame, segment_rows: int = 4096) -> DataFrame:
    """Repair conversations given as rows of `conv_id`, integer `turn`, `role` and `text`.

    Returns one row per conversation `segment`; most conversations fit in one and are flagged
    `whole`. `edits` lists every input row and inserted turn in order, with its `edit`, new role and
    first `fault`: `blank` (whitespace only), `duplicate` (same role and text as an earlier row) or
    `truncated` (no trailing `.`, `!` or `?`). Blank and duplicate rows are always deleted, and
    truncated rows cost extra to keep. Pass the result to `repaired_turns` or `audit_report`.
    `segment_rows` affects performance only.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is a duplicate.
    A null role or text is treated as a single space, and null ids form one conversation. Texts of
    any length are read in full, other columns are ignored, and empty input returns no rows.
    """
    if segment_rows < 2:
        raise ValueError("a segment must have room for two rows")
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *(
            F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
            for c in ("role", "text")
        ),
        F.struct("conv_id").alias("_key"),
    )
    row_counts = rows.groupBy("_key").count()
    long_keys = checkpoint(
        row_counts.filter(F.col("count") > segment_rows).select("_key")
    )
    if long_keys.isEmpty():
        return _repair_whole(rows)
    short_rows, long_rows = (
        lookup_join(rows, long_keys, ["_key"], how)
        for how in ("left_anti", "left_semi")
    )
    return _repair_whole(short_rows).union(_repair_in_segments(long_rows, segment_rows))


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Return the repaired turns; `segment` and `place` give the order. Inserts have null `turn`."""
    edits = segments.select(
        *_SEGMENT_KEY, F.posexplode("edits").alias("place", "entry")
    )
    return edits.select(*_SEGMENT_KEY, "place", "entry.*").filter(F.col("edit") != "D")


def audit_report(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate segments into one row per conversation, including any `extra_aggs`.

    Counts skipped turn numbers (`gaps`), rows with each fault, and invalid role transitions between
    adjacent rows (`illegal`). `cost` is the total repair cost and `audit` is the edit script.
    """
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    boundary_gap = F.col("first_turn") - F.lag("last_turn").over(segment_window) - 1
    boundary_roles = F.concat(
        F.lag("last_initial").over(segment_window), "first_initial"
    )
    adjusted_counts = {
        "gaps": F.col("gaps") + F.greatest(boundary_gap, F.lit(0)),
        "illegal": F.col("illegal")
        + F.when(~boundary_roles.isin(*_VALID_ROLE_PAIRS), 1).otherwise(0),
    }
    audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
    totals = (F.sum(name).alias(name) for name in ("gaps", *FAULTS, "illegal", "cost"))
    conversations = segments.withColumns(adjusted_counts).groupBy("conv_id")
    return conversations.agg(
        *totals, F.array_join(audits, "").alias("audit"), *extra_aggs
    )


def _repair_whole(rows: DataFrame) -> DataFrame:
    single_segment = _as_single_segment(rows).withColumn("_seen", F.lit(False))
    return _repair(single_segment).withColumn("whole", F.lit(True))


def _repair_in_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Repair by segment. Range partitioning orders the row ids; the checkpoint pins its bounds."""
    sort_cols = ["conv_id", *_ROW_ORDER]
    partitioned = rows.withColumn("_tie", deterministic_salt(rows)).repartitionByRange(
        *sort_cols, "_tie"
    )
    row_id = F.monotonically_increasing_id().alias("_place")
    indexed = checkpoint(
        partitioned.sortWithinPartitions(*sort_cols).select(*sort_cols, row_id)
    )

    by_content = indexed.groupBy("conv_id", "role", F.sha2("text", 256))
    first_occurrences = by_content.agg(F.min("_place").alias("_place")).select(
        "_place", F.lit(False).alias("_seen")
    )
    flagged = indexed.join(first_occurrences.hint("merge"), "_place", "left").fillna(
        True, "_seen"
    )
    segmented = checkpoint(_assign_segments(flagged, segment_rows))
    steps = stream_groups(
        segmented,
        _SEGMENT_KEY,
        _ROW_ORDER,
        ["_seen"],
        _reduce_rows_to_step,
        _STEP_SCHEMA,
    )
    with_states = join_null_safe(
        segmented,
        _compute_boundary_states(steps, segment_rows).hint("merge"),
        _SEGMENT_KEY,
    )
    return _repair(with_states).withColumn("whole", F.lit(False))


def _compute_boundary_states(steps: DataFrame, segment_rows: int) -> DataFrame:
    """Compute each segment's `_entry` and `_goal` states from the step it was reduced to."""
    steps = checkpoint(steps.withColumnRenamed("segment", "_place"))
    if steps.groupBy("conv_id").count().filter(F.col("count") > segment_rows).isEmpty():
        with_states = _as_single_segment(steps)
    else:
        segmented = _assign_segments(steps, segment_rows)
        composed = stream_groups(
            segmented, _SEGMENT_KEY, ["_place"], ["moves"], _compose_steps, _STEP_SCHEMA
        )
        with_states = join_null_safe(
            segmented,
            _compute_boundary_states(composed, segment_rows).hint("merge"),
            _SEGMENT_KEY,
        )
    value_cols = ["moves", "_entry", "_goal"]
    schema = "_place long, _entry int, _goal int"
    resolved = stream_groups(
        with_states, _SEGMENT_KEY, ["_place"], value_cols, _resolve_step_states, schema
    )
    return resolved.drop("segment").withColumnRenamed("_place", "segment")


def _assign_segments(indexed: DataFrame, segment_rows: int) -> DataFrame:
    return indexed.withColumn(
        "segment", F.call_function("div", F.col("_place"), F.lit(segment_rows))
    )


def _as_single_segment(rows: DataFrame) -> DataFrame:
    boundary_states = {"_entry": F.lit(_START), "_goal": F.lit(_END)}
    return rows.withColumns({"segment": F.lit(0).cast("long"), **boundary_states})


def _repair(rows: DataFrame) -> DataFrame:
    value_cols = ["_seen", "_entry", "_goal"]
    return stream_groups(
        rows, _SEGMENT_KEY, _ROW_ORDER, value_cols, _repair_segment, _SEGMENT_SCHEMA
    )


def _reduce_rows_to_step(records: Iterable[tuple]) -> Iterator[tuple]:
    yield (
        compose_steps(
            [_step(*kind) for kind in _row_signatures(_detect_faults(records))],
            _EXPECTED_TRANSITIONS,
        ),
    )


def _compose_steps(records: Iterable[tuple]) -> Iterator[tuple]:
    yield (
        compose_steps(
            [[Move(**move) for move in moves] for _, moves in records],
            _EXPECTED_TRANSITIONS,
        ),
    )


def _resolve_step_states(records: Iterable[tuple]) -> Iterator[tuple]:
    positions, steps, (entry, *_), (goal, *_) = zip(*records)
    moves = _find_best_path(
        [[Move(**move) for move in moves] for moves in steps], entry, goal
    )
    entry_states = [move.source for move in moves[: len(positions)]]
    return zip(positions, entry_states, [*entry_states[1:], goal])


def _repair_segment(records: Iterable[tuple]) -> Iterator[tuple]:
    records = list(records)
    *_, entry, goal = records[0]
    rows = _detect_faults(records)
    cost, edit_script = _compute_edit_script(_row_signatures(rows), entry, goal)
    turn_numbers = [row.turn for row in rows if row.turn is not None]
    faults = [row.fault for row in rows]
    initials = [row.role[:1] for row in rows]
    yield (
        list(_apply_edits(edit_script, rows, entry)),
        sum(
            max(current - previous - 1, 0)
            for previous, current in pairwise(turn_numbers)
        ),
        *map(faults.count, FAULTS),
        sum(
            previous + current not in _VALID_ROLE_PAIRS
            for previous, current in pairwise(initials)
        ),
        cost,
        edit_script,
        min(turn_numbers, default=None),
        max(turn_numbers, default=None),
        initials[0],
        initials[-1],
    )


def _detect_faults(records: Iterable[tuple]) -> list[_Row]:
    rows, seen = [], set()
    for turn, role, text, is_known_duplicate, *_ in records:
        last_char, fault = text.rstrip(_SPACES)[-1:], None
        if not last_char:
            fault = "blank"
        elif is_known_duplicate or (role, text) in seen:
            fault = "duplicate"
        elif last_char not in _SENTENCE_ENDS:
            fault = "truncated"
        seen.add((role, text))
        rows.append(_Row(turn, role, text, fault))
    return rows


def _row_signatures(rows: Iterable[_Row]) -> tuple[tuple[str, str | None], ...]:
    return tuple((row.role[:1], row.fault) for row in rows)


@lru_cache(maxsize=256)
def _compute_edit_script(
    kinds: tuple[tuple[str, str | None], ...], entry: int, goal: int
) -> tuple[int, str]:
    """Return the cost and edit script. Cached because most conversations share a few patterns."""
    moves = _find_best_path([_step(*kind) for kind in kinds], entry, goal)
    return sum(move.cost for move in moves), "".join(move.letters for move in moves)


def _find_best_path(steps: Sequence[Step], entry: int, goal: int) -> list[Move]:
    return best_moves([*steps, _FINAL_MOVES] if goal == _END else steps, entry, goal)


@cache
def _step(initial: str, fault: str | None) -> Step:
    """Return a row's candidate moves, with at most one insert before it; two are never optimal."""
    penalty = TRUNCATED_COST * (fault == "truncated")
    moves = []
    for source, (_, after_insert) in _EXPECTED_TRANSITIONS.items():
        for state, cost, letters in ((source, 0, ""), (after_insert, INSERT_COST, "I")):
            moves.append(Move(source, state, cost + DELETE_COST, letters + "D"))
            if fault in ("blank", "duplicate"):
                continue
            expected_role, target = _EXPECTED_TRANSITIONS[state]
            if initial == expected_role[0]:
                moves.append(Move(source, target, cost + penalty, letters + "K"))
            else:
                moves.append(
                    Move(source, target, cost + penalty + REROLE_COST, letters + "R")
                )
            if initial == "s" and state == _START:
                moves.append(Move(source, _SYSTEM, penalty, "K"))
    return tuple(moves)


def _apply_edits(edit_script: str, rows: Iterable[_Row], state: int) -> Iterator[tuple]:
    row_iter = iter(rows)
    for edit in edit_script:
        expected_role, next_state = _EXPECTED_TRANSITIONS[state]
        turn, role, text, fault = (
            _Row(None, expected_role, "", None) if edit == "I" else next(row_iter)
        )
        yield edit, turn, expected_role if edit == "R" else role, text, fault
        if edit != "D":
            state = _SYSTEM if edit == "K" and role[0] == "s" else next_state
