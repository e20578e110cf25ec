"""Minimum-cost paths through a small state machine, with ties broken by the smallest edit script.

The input is a sequence of steps, each a set of candidate moves between states. Storing a string per
state would require copying and comparing it at every step. Instead, paths share prefixes as linked
nodes, so extending a path or comparing two takes time logarithmic in their length.

Within a step, the `letters` of moves from the same state must be prefix-free. The lexicographic
order of two paths is then decided where they diverge, so only the best path to each state matters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Parameters of the polynomial prefix hash.
_BASE = 1_000_003
_MODULUS = (1 << 61) - 1


class Move(NamedTuple):
    """A candidate state transition within a step, with its cost and edit letters."""

    source: int
    target: int
    cost: int
    letters: str


Step = Sequence[Move]


class Prefix:
    """An immutable string stored as its last letter plus jump pointers 1, 2, 4... letters back."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, parent: Prefix | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = parent.length + 1 if parent else 0
        self.hash = (parent.hash * _BASE + ord(letter)) % _MODULUS if parent else 0
        self.ancestors = [parent] if parent else []
        for level in range(self.length.bit_length() - 1):
            self.ancestors.append(self.ancestors[level].ancestors[level])

    def __add__(self, letters: str) -> Prefix:
        node = self
        for letter in letters:
            node = Prefix(node, letter)
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))

    def __lt__(self, other: Prefix) -> bool:
        """Compare lexicographically, using binary lifting to find the longest common prefix.

        Unequal hashes guarantee a mismatch, so jumps never skip past the first one. Equal hashes
        may be collisions, so the preceding letters are verified back to a shared node.
        """
        left = self._cut(other.length)
        right = other._cut(self.length)
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                left_ancestor = left.ancestors[level]
                right_ancestor = right.ancestors[level]
                if left_ancestor.hash != right_ancestor.hash:
                    left, right = left_ancestor, right_ancestor
        is_less = self.length < other.length
        while left is not right and left.length:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def _cut(self, length: int) -> Prefix:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


def best_moves(steps: Sequence[Step], entry: int, goal: int) -> list[Move]:
    """Return the move taken at each step of the best path from state `entry` to state `goal`."""
    edit_script = str(_best_paths(steps, entry)[goal][1])
    moves, state, offset = [], entry, 0
    for step in steps:
        move = next(
            m
            for m in step
            if m.source == state and edit_script.startswith(m.letters, offset)
        )
        moves.append(move)
        state, offset = move.target, offset + len(move.letters)
    return moves


def compose_steps(steps: Sequence[Step], entry_states: Iterable[int]) -> list[Move]:
    """Compose `steps` into one constant-size step that can replace them in any longer sequence.

    Each move is a best path, labelled with its lexicographic rank among those from the same state.
    """
    moves = []
    for entry in entry_states:
        paths = _best_paths(steps, entry)
        for rank, target in enumerate(sorted(paths, key=lambda state: paths[state][1])):
            moves.append(Move(entry, target, paths[target][0], chr(ord("a") + rank)))
    return moves


def _best_paths(steps: Iterable[Step], entry: int) -> dict[int, tuple[int, Prefix]]:
    """Return the cost and edit script of the best path from `entry` to each reachable state."""
    best = {entry: (0, Prefix())}
    for step in steps:
        previous, best = best, {}
        for source, target, move_cost, letters in step:
            if source not in previous:
                continue
            cost, prefix = previous[source]
            if target not in best or cost + move_cost < best[target][0]:
                best[target] = cost + move_cost, prefix + letters
            elif cost + move_cost == best[target][0]:
                best[target] = cost + move_cost, min(best[target][1], prefix + letters)
    return best
