"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

A *shape* encodes each turn as one character: ``s``, ``u`` or ``a`` for the initial of its role and
``x`` for any other role, in upper case if the turn is truncated, or ``-`` if it must be deleted.
``$`` ends the conversation. A *target* is a substring of a role sequence that matches the grammar.
The shape is aligned to the target of every feasible length (Wagner and Fischer 1974), visiting only
the band of diagonals that could still match the best cost so far (Ukkonen 1985). Ties go to the
lexicographically smallest *edit script*: the initials of the edits, in order.

Long shapes are aligned in segments. A segment depends on the others only through its *entry* and
*exit* states: the last target character at its start and at its end. Inserts belong to the turn
that follows them, so two edit scripts differ in the first segment where their exit states differ.
The result is therefore independent of where a shape is split.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from math import inf

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

START, END, UNUSABLE = "", "$", "-"

# Shapes with up to this many turns are aligned in one pass. Longer ones are split into segments,
# which are aligned for every entry and exit state and are short enough to nearly always be cached.
MAX_UNSPLIT_TURNS = 16
TURNS_PER_SEGMENT = 3

_ENTRY_STATES = (START, "s", "u", "a")
_SPEAKERS = ("u", "a")

# (entry, exit, cost) of the best paths through a run of turns, ordered by edit script.
Transitions = Sequence[tuple[str, str, int]]
# (cost, edit script, target)
Alignment = tuple[float, str, str]


def _enumerate_targets(entry: str, exit_: str, max_length: int) -> set[str]:
    """Return the targets that lead from the entry state to the exit state."""
    turns = ("au" if entry == "u" else "ua") * max_length
    sequences = (turns, f"s{turns}") if entry == START else (turns,)
    prefixes = {
        sequence[:length] for sequence in sequences for length in range(max_length + 1)
    }
    if exit_ == END:
        return {
            prefix + END for prefix in prefixes if (entry + prefix)[-1:] in (START, "a")
        }
    return {prefix for prefix in prefixes if (entry + prefix)[-1:] == exit_}


def _gap_cost(length_diff: int) -> int:
    """Return a lower bound on the alignment cost, given target length minus shape length."""
    return (
        length_diff * EDIT_COSTS[INSERT]
        if length_diff > 0
        else -length_diff * EDIT_COSTS[DELETE]
    )


def _iter_candidate_edits(turn: str, target_role: str) -> Iterator[tuple[str, int]]:
    """Yield ``(edit, cost)`` for each valid next edit, in alphabetical order."""
    truncation_cost = TRUNCATION_COST * turn.isupper()
    if turn != END:
        yield DELETE, EDIT_COSTS[DELETE]
    if target_role in _SPEAKERS:
        yield INSERT, EDIT_COSTS[INSERT]
    if turn.lower() == target_role:
        yield KEEP, truncation_cost
    elif target_role in _SPEAKERS and turn not in (UNUSABLE, END):
        yield REROLE, EDIT_COSTS[REROLE] + truncation_cost


def _align(shape: str, target: str, max_cost: float) -> Alignment:
    """Return the best alignment to one target, provided it costs at most ``max_cost``.

    The DP table holds the cost from each cell to the end, so the traceback runs forward and can
    break ties by taking the alphabetically first edit.
    """
    length_diff = len(target) - len(shape)
    diagonals = range(len(target), -len(shape) - 1, -1)
    band = [
        diag
        for diag in diagonals
        if _gap_cost(diag) + _gap_cost(length_diff - diag) <= max_cost
    ]
    costs, steps = {(len(shape), len(target)): 0}, {}
    for row in reversed(range(len(shape))):
        for column in (row + diag for diag in band if 0 <= row + diag <= len(target)):
            for edit, cost in _iter_candidate_edits(
                shape[row], target[column : column + 1]
            ):
                next_cell = (row + (edit != INSERT), column + (edit != DELETE))
                if cost + costs.get(next_cell, inf) < costs.get((row, column), inf):
                    costs[row, column], steps[row, column] = cost + costs[next_cell], (
                        edit,
                        next_cell,
                    )
    edit_script, cell = "", (0, 0)
    while cell in steps:
        edit, cell = steps[cell]
        edit_script += edit
    return costs.get((0, 0), inf), edit_script, target


def best_alignment(shape: str, entry: str, exit_: str) -> Alignment:
    """Return the best alignment over all targets, with infinite cost if none exists."""
    best = (inf, "", "")
    # Two consecutive inserts are never optimal, unless they are all that follows a system turn.
    targets = _enumerate_targets(entry, exit_, 2 * len(shape) + 2)
    for lower_bound, target in sorted(
        (_gap_cost(len(t) - len(shape)), t) for t in targets
    ):
        if lower_bound > best[0]:
            break
        best = min(best, _align(shape, target, best[0]))
    return best


def _find_best_paths(
    segments: Sequence[Transitions], entry: str
) -> list[tuple[int, tuple[str, ...]]]:
    """Return the cost and boundary states of the best path to each exit, ordered by edit script."""
    paths = [(0, (entry,))]
    for transitions in segments:
        candidates = [
            (cost + step_cost, (*states, exit_))
            for cost, states in paths
            for start, exit_, step_cost in transitions
            if start == states[-1]
        ]
        best_by_exit = {}
        for cost, states in sorted(candidates, key=lambda path: path[0]):
            best_by_exit.setdefault(states[-1], states)
        paths = [
            (cost, states)
            for cost, states in candidates
            if best_by_exit[states[-1]] is states
        ]
    return paths


def compose_transitions(segments: Sequence[Transitions]) -> Transitions:
    """Compose the transitions of consecutive segments into those of a single segment."""
    return [
        (entry, path[-1], cost)
        for entry in _ENTRY_STATES
        for cost, path in _find_best_paths(segments, entry)
    ]


def find_best_route(
    segments: Sequence[Transitions], entry: str, exit_: str
) -> list[tuple[str, str]]:
    """Return each segment's entry and exit state on the best path from ``entry`` to ``exit_``."""
    return next(
        list(pairwise(path))
        for _, path in _find_best_paths(segments, entry)
        if path[-1] == exit_
    )


class Aligner:
    """Aligns shapes of any length, memoizing segments because a corpus has few distinct ones."""

    def __init__(self, turns_per_segment: int = TURNS_PER_SEGMENT):
        self._piece_turns = turns_per_segment
        self._best, self._ways = cache(best_alignment), cache(self._piece_ways)

    def ways(self, shape: str) -> Transitions:
        """Return the minimum-cost transitions through part of a conversation."""
        return compose_transitions(list(map(self._ways, self._pieces(shape))))

    def steps(
        self, shape: str, entry: str, exit_: str
    ) -> list[tuple[str, int | None, str | None]]:
        """Return ``(edit, turn index, resulting role initial)`` for each edit.

        The turn index is None for inserts, and the role is None for deletes.
        """
        segments, endpoints = [shape], [(entry, exit_)]
        if len(shape) > MAX_UNSPLIT_TURNS:
            segments = self._pieces(shape)
            endpoints = find_best_route(list(map(self._ways, segments)), entry, exit_)
        _, scripts, targets = zip(
            *(
                self._best(segment, *states)
                for segment, states in zip(segments, endpoints)
            )
        )
        turns = iter(range(len(shape)))
        roles = iter("".join(targets))
        steps = [
            (
                edit,
                None if edit == INSERT else next(turns),
                None if edit == DELETE else next(roles),
            )
            for edit in "".join(scripts)
        ]
        return steps[:-1] if exit_ == END else steps

    def _pieces(self, shape: str) -> list[str]:
        starts = range(0, len(shape), self._piece_turns)
        return [shape[start : start + self._piece_turns] for start in starts]

    def _piece_ways(self, segment: str) -> Transitions:
        exits = (END,) if segment.endswith(END) else _ENTRY_STATES
        alignments = {
            (a, b): self._best(segment, a, b) for a in _ENTRY_STATES for b in exits
        }
        by_script = sorted(alignments, key=lambda states: alignments[states][1])
        return [
            (*states, alignments[states][0])
            for states in by_script
            if alignments[states][0] < inf
        ]
