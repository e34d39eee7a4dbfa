"""Test conversation repair against a reference implementation. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from pairstats.llm.alignment import END, START, Aligner, best_alignment
from pairstats.llm.conversations import (
    conversation_repairs,
    annotate_repairs,
    build_repair_report,
    apply_repairs,
)
from pairstats.sources.tables import create_literal_df
from tests.llm.support import read_table_rows
from tests.support import assert_same_rows, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def reference_edits(role_pattern):
    """Return the cost, audit string and role initials of the minimum-cost valid repair.

    Uses uniform-cost search, breaking ties by the lexicographically smallest audit string.
    """
    queue, visited = [(0, "", "", 0)], set()
    while True:
        cost, audit, initials, pos = heapq.heappop(queue)
        if pos == len(role_pattern) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, initials
        if (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        turn = role_pattern[pos : pos + 1]
        allowed = ALLOWED_NEXT_ROLES[initials[-1:]]
        candidate_edits = [(3, "I", allowed[-1], 0)]
        if turn:
            candidate_edits.append((4, "D", "", 1))
        if turn.isalpha():
            candidate_edits.append((3 + 3 * turn.isupper(), "R", allowed[-1], 1))
            if turn.lower() in allowed:
                candidate_edits.append((3 * turn.isupper(), "K", turn.lower(), 1))
        for edit_cost, edit, initial, step in candidate_edits:
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, initials + initial, pos + step)
            )


def reference_summary(rows):
    """Compute the expected report columns from one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    fault_counts = Counter()
    seen = set()
    role_pattern = ""
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        role_code = role[0] if role[:1] in ("s", "u", "a") else "x"
        if not last_char or (role, text) in seen:
            fault_counts["duplicate" if last_char else "blank"] += 1
            role_code = "-"
        elif last_char not in ".!?":
            fault_counts["truncated"] += 1
            role_code = role_code.upper()
        role_pattern += role_code
        seen.add((role, text))
    cost, audit, initials = reference_edits(role_pattern)
    lines = []
    source_rows = iter(rows)
    role_codes = iter(initials)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source_rows)
        if edit != "D":
            role_code = next(role_codes)
            lines.append(f"{role if edit == 'K' else ROLES[role_code]}:{text}")
    turns = {turn for turn, _, _ in rows if turn is not None}
    transitions = [f"{a[1][:1]}>{b[1][:1]}" for a, b in pairwise(rows)]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(fault_counts[name] for name in ("blank", "duplicate", "truncated")),
        sum(transition not in ("s>u", "u>a", "a>u") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_report(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        (conv_id, *reference_summary(turns)) for conv_id, turns in conversations.items()
    ]


def generate_edge_case_conversation(rng, conv_id, num_turns):
    rows = []
    for turn in range(num_turns):
        role = rng.choice(
            [None, "", "system", "tool", "agent", *[ROLES["ua"[turn % 2]]] * 9]
        )
        message = f"line {rng.randrange(3 * num_turns)}" + rng.choice(
            ["", ".", "!", "? \n", ".", "."]
        )
        text = rng.choice([None, "", " \x0b", " ", *[message] * 20])
        row = (
            conv_id,
            rng.choice([None, turn - 1, turn + 2, *[turn] * 20]),
            role,
            text,
        )
        rows += [row] * rng.choice([0, 2, *[1] * 15])
    return rows


def test_best_alignment_matches_reference_for_all_short_patterns():
    for length in range(5):
        for role_pattern in map("".join, product("suaxSUA-", repeat=length)):
            cost, audit, target = best_alignment(role_pattern + END, START, END)
            assert (cost, audit[:-1], target[:-1]) == reference_edits(role_pattern)


@settings(max_examples=200, deadline=None)
@given(st.text("uuuaaasxSUAX-", min_size=12, max_size=50), st.integers(1, 20))
def test_chunked_alignment_matches_full_alignment(role_pattern, chunk_size):
    steps = Aligner(chunk_size).steps(role_pattern + END, START, END)
    audit, initials = ("".join(step[i] or "" for step in steps) for i in (0, 2))
    assert (audit, initials) == reference_edits(role_pattern)[1:]


def test_repair_matches_known_example_and_preserves_extra_columns(spark):
    turns = [
        (7, 0, "system", "Be brief."),
        (7, 1, "assistant", "Hello!"),
        (7, 2, "assistant", "Hello!"),
        (7, 4, "tool", "Is it?"),
        (7, 5, "assistant", "Yes, it"),
        (7, 6, "user", None),
    ]
    conflicting_names = "row chat rank key lot turns shape own a.b COST edit".split()
    extra_columns = {name: create_map(lit(1), lit(name)) for name in conflicting_names}
    turns_df = create_literal_df(spark, turns, TURNS_SCHEMA).withColumns(extra_columns)
    for block_turns in (2, 256):
        actual = (
            annotate_repairs(turns_df, block_turns).orderBy("block", "step").collect()
        )
        assert [(*row[:4], row.edit, row.fault, row.cost) for row in actual] == [
            (7, 0, "system", "Be brief.", "K", None, 0),
            (7, None, "user", "", "I", None, 3),
            (7, 1, "assistant", "Hello!", "K", None, 0),
            (7, 2, "assistant", "Hello!", "D", "duplicate", 4),
            (7, 4, "user", "Is it?", "R", None, 3),
            (7, 5, "assistant", "Yes, it", "K", "truncated", 3),
            (7, 6, "user", None, "D", "blank", 4),
        ]
        assert actual[4].old_role == "tool"
        assert all(
            actual[0][name] == {1: name} and not actual[1][name]
            for name in conflicting_names[:-2]
        )


@pytest.mark.parametrize("block_turns", [5, 256])
def test_edge_case_repairs_match_reference_for_any_block_size(
    spark, any_size, block_turns
):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in range(150)
        for row in generate_edge_case_conversation(rng, conv_id, rng.randint(1, 12))
    ]
    rows += (
        generate_edge_case_conversation(rng, None, 9)
        + generate_edge_case_conversation(rng, -1, 110)
        + [(-2, 3, "user", "Again.")] * 40
    )
    rows += [(-3, None, "user", "word " * 100_000)] * 2
    rng.shuffle(rows)
    report = build_repair_report(
        create_literal_df(spark, rows, TURNS_SCHEMA), block_turns
    )
    assert_same_rows(report, reference_report(rows))


def test_large_conversation_is_split_into_bounded_blocks(spark):
    rows = generate_edge_case_conversation(random.Random(2), 1, 3000)
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA)
    edits = annotate_repairs(turns_df).collect()
    assert max(Counter(row.block for row in edits if row.edit != "I").values()) == 256
    audit = "".join(
        row.edit for row in sorted(edits, key=lambda row: (row.block, row.step))
    )
    assert audit == reference_report(rows)[0][-2]


def test_repaired_turns_are_numbered_consecutively_in_reference_order(spark):
    rng = random.Random(3)
    rows = [
        row
        for conv_id in range(40)
        for row in generate_edge_case_conversation(rng, conv_id, rng.randint(1, 9))
    ]
    rows += (
        generate_edge_case_conversation(rng, None, 30)
        + generate_edge_case_conversation(rng, -1, 90)
        + [(-2, 0, "user", " ")]
    )
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "turn AS position", "1 AS chat"
    )
    conversations = defaultdict(list)
    for row in sorted(apply_repairs(turns_df, 12).collect(), key=lambda row: row.turn):
        assert (
            row.turn == len(conversations[row.conv_id]) and row.old_turn == row.position
        )
        conversations[row.conv_id].append(f"{row.role}:{row.text}")
    assert -2 not in conversations
    for conv_id, *_, digest in reference_report(rows):
        assert (
            hashlib.sha256("\n".join(conversations[conv_id]).encode()).hexdigest()
            == digest
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], TURNS_SCHEMA)
    assert (
        annotate_repairs(empty_df).collect()
        == build_repair_report(empty_df).collect()
        == []
    )
    assert apply_repairs(empty_df).collect() == []


def test_query_matches_reference_and_shuffles_once(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    report = conversation_repairs(spark, sample_dir)
    assert get_physical_plan(report).count(") Exchange") == 1
    assert_same_rows(report, reference_report(rows))
