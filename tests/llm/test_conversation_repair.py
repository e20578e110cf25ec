"""Tests for conversation repair. All chat turns are synthetic."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise
from random import Random

import pytest

from shipmeter.llm import edit_paths
from shipmeter.llm.conversation_repair import (
    audit_report,
    repair_conversations,
    repaired_turns,
)
from shipmeter.llm.edit_paths import Move, Prefix, compose_steps, best_moves
from shipmeter.llm.queries import conversation_audit
from tests.builders import make_df
from tests.llm import texts

SCHEMA = "conv_id long, turn long, role string, text string"


def find_best_repair(rows, defects):
    """Return the first valid repair, searching edit strings by cost, then lexicographically."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, role_codes, turns = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (pos, role_codes[-1:]) in visited
        ):
            continue
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        visited.add((pos, role_codes[-1:]))
        candidates = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", pos + 1, role_codes, turns))
            if defects[pos] not in ("blank", "duplicate"):
                (_, role, text), penalty = rows[pos], defects[pos] == "truncated"
                candidates.append((penalty, "K", 1, role, text))
                candidates += [
                    (2 + penalty, "R", 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, role, text in candidates:
            next_state = role_codes + (role[:1] or "?"), (*turns, (role, text))
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, pos + consumed, *next_state)
            )


def brute_force(table):
    """Return the expected audit report fields, followed by the repaired turns, per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in table:
        conversations[conv_id].append(
            (turn, *(" " if field is None else field for field in fields))
        )
    results = {}
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        defects, seen = [], set()
        for _, role, text in rows:
            stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
            checks = (
                not stripped,
                (role, text) in seen,
                not stripped.endswith(tuple(".!?")),
                True,
            )
            defects.append(
                ("blank", "duplicate", "truncated", None)[checks.index(True)]
            )
            seen.add((role, text))
        turn_numbers = {row[0] for row in rows} - {None}
        results[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(defects.count, ("blank", "duplicate", "truncated")),
            sum(
                a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
            ),
            *find_best_repair(rows, defects),
        )
    return results


def with_digests(results):
    return {
        conv_id: (*report, sha256("\n".join(map(":".join, turns)).encode()).hexdigest())
        for conv_id, (*report, turns) in results.items()
    }


def generate_conversation(rng, conv_id, n_turns):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    sample_texts = [None, "", " \n", "Yes.", "No!\t", "Why", " ", "Ça va ?"]
    for i in range(n_turns):
        text = rng.choice([f"Line {i}.", f"Line {i}", rng.choice(sample_texts)])
        turn = rng.choice([i] * 6 + [i - 1, 2 * i, None])
        yield conv_id, turn, rng.choice(roles), text


def run_repair(turns_df, **options):
    segments_df = repair_conversations(turns_df, **options).cache()
    messages = defaultdict(tuple)
    for row in repaired_turns(segments_df).orderBy("segment", "place").collect():
        messages[row.conv_id] += ((row.role, row.text),)
    results = {
        row[0]: (*row[1:], messages[row[0]])
        for row in audit_report(segments_df).collect()
    }
    segments_df.unpersist()
    return results


@pytest.mark.parametrize(
    "modulus", [(1 << 61) - 1, 3, 1], ids=["wide", "colliding", "constant"]
)
def test_prefix_order_is_lexicographic_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_paths, "_MODULUS", modulus)
    rng, prefixes = Random(1), [(Prefix(), "")]
    for _ in range(400):
        (prefix, text), suffix = rng.choice(prefixes[-9:]), rng.choice(
            ["D", "K", "IK", "KKK"]
        )
        prefixes.append((prefix + suffix, text + suffix))
    for _ in range(3000):
        (left, text), (right, right_text) = rng.choices(prefixes, k=2)
        assert (str(left), left < right) == (text, text < right_text)


def test_long_prefix_comparison_checks_at_most_one_character():
    class CountingStr(str):
        comparisons = 0

        def __ne__(self, other):
            CountingStr.comparisons += 1
            return str.__ne__(self, other)

    common_prefix = Prefix() + "K" * 5000
    suffix = [CountingStr("K")] * 5000
    assert common_prefix + "D" + suffix < common_prefix + "R" + suffix
    assert CountingStr.comparisons <= 1


def test_composed_steps_preserve_optimal_path():
    rng = Random(2)
    for _ in range(50):
        steps = [
            [
                Move(source, target, rng.randrange(2), edit)
                for source in range(3)
                for target, edit in enumerate(rng.sample("DKR", 3))
            ]
            for _ in range(12)
        ]
        composed = [
            compose_steps(steps[start : start + 4], range(3)) for start in (0, 4, 8)
        ]
        states = [move.target for move in best_moves(steps, 0, 2)]
        assert [move.target for move in best_moves(composed, 0, 2)] == states[3::4]


def test_repairs_match_hand_computed_results(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi there"),
        (2, 0, "assistant", "Unasked."),
        (3, 0, "system", "Alone."),
    ]
    unchanged_turns = ("system", "Be brief."), ("user", "Hello?")
    assert run_repair(make_df(spark, rows, SCHEMA)) == {
        1: (2, 0, 1, 1, 2, 6, "KKDR", (*unchanged_turns, ("assistant", "Hi there"))),
        2: (0, 0, 0, 0, 0, 2, "IK", (("user", ""), ("assistant", "Unasked."))),
        3: (0, 0, 0, 0, 0, 3, "D", ()),
    }


@pytest.mark.parametrize(
    "segment_rows", [4096, 16], ids=["whole", "in segments of segments"]
)
def test_repairs_match_brute_force(spark, segment_rows):
    rng = Random(3)
    sizes = {
        **{conv_id: rng.randrange(1, 12) for conv_id in range(300)},
        None: 40,
        -1: 900,
    }
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in generate_conversation(rng, conv_id, size)
    ]
    rows += [(-2, 5, "user", "Again.")] * 100 + [(-3, 0, "user", "word " * 200_000)]
    rng.shuffle(rows)
    turns_df = texts.with_clashing_columns(
        make_df(spark, rows, SCHEMA), "segment", "_key", "_seen"
    )
    assert run_repair(turns_df, segment_rows=segment_rows) == brute_force(rows)


def test_large_conversation_is_segmented_and_digest_covers_all_segments(spark):
    roles = "user", "assistant"
    rows = [
        (7, turn, roles[turn % 2], f"Line {turn}.")
        for turn in range(9000)
        if turn != 5001
    ]
    turns_df = make_df(spark, [*rows, (8, 0, "user", None)], SCHEMA)
    max_segment_size = (
        repair_conversations(turns_df).selectExpr("max(size(edits))").first()[0]
    )
    assert max_segment_size <= 4097
    expected_turns = [row[2:] for row in rows]
    expected_turns.insert(5001, ("assistant", ""))
    expected = {
        7: (1, 0, 0, 0, 1, 2, "K" * 5001 + "I" + "K" * 3998, expected_turns),
        8: (0, 1, 0, 0, 0, 3, "D", []),
    }
    actual = {row[0]: row[1:] for row in conversation_audit(turns_df).collect()}
    assert actual == with_digests(expected)


def test_handles_string_ids_and_empty_table(spark):
    turns_df = make_df(
        spark, [("a", 0, "user", "Hi.")], SCHEMA.replace("long", "string", 1)
    )
    assert conversation_audit(turns_df).select("conv_id", "audit").collect() == [
        ("a", "KI")
    ]
    assert conversation_audit(turns_df.limit(0)).collect() == []
