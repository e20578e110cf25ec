"""A word-level suffix automaton that recognizes every substring of the indexed passages."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

_NO_STATE = -1


class SuffixAutomaton:
    """A suffix automaton built online, one passage at a time.

    Positions are offsets into all words added so far, including one separator per passage.

    Most states have a single transition, so the first is stored in two flat lists and a dictionary
    is allocated only for additional transitions.
    """

    def __init__(self) -> None:
        self._longest = [0]
        self._link = [_NO_STATE]
        self._first_end = [0]
        self._word: list[Hashable] = [None]
        self._target = [_NO_STATE]
        self._others: list[dict | None] = [None]
        self._last = 0

    def __len__(self) -> int:
        return self._longest[self._last]

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Add a passage and return the length of the longest earlier match ending at each word."""
        match_lengths = [self._extend(word) for word in words]
        self._extend(len(self))
        return match_lengths

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the length and earliest start position of the longest match ending at each word."""
        max_lengths = self._longest
        suffix_links = self._link
        step = self._step
        state = length = 0
        for word in words:
            while (target := step(state, word)) == _NO_STATE and state:
                state = suffix_links[state]
                length = max_lengths[state]
            if target != _NO_STATE:
                state, length = target, length + 1
            yield length, self._first_end[state] - length

    def _extend(self, word: Hashable) -> int:
        max_lengths = self._longest
        suffix_links = self._link
        step = self._step
        state = self._last
        end = max_lengths[self._last] + 1
        self._last = new_state = self._new_state(end, 0, end, None, _NO_STATE, None)
        while (target := step(state, word)) == _NO_STATE:
            self._connect(state, word, new_state)
            if (state := suffix_links[state]) == _NO_STATE:
                return 0

        match_length = max_lengths[state] + 1
        if max_lengths[target] == match_length:
            suffix_links[new_state] = target
            return match_length
        extra_transitions = self._others[target]
        suffix_links[new_state] = suffix_links[target] = clone = self._new_state(
            match_length,
            suffix_links[target],
            self._first_end[target],
            self._word[target],
            self._target[target],
            extra_transitions and extra_transitions.copy(),
        )
        while state != _NO_STATE and step(state, word) == target:
            self._connect(state, word, clone)
            state = suffix_links[state]
        return match_length

    def _step(self, state: int, word: Hashable) -> int:
        if self._word[state] == word:
            return self._target[state]
        extra_transitions = self._others[state]
        return (
            extra_transitions.get(word, _NO_STATE) if extra_transitions else _NO_STATE
        )

    def _connect(self, state: int, word: Hashable, target: int) -> None:
        if self._word[state] in (None, word):
            self._word[state], self._target[state] = word, target
        elif self._others[state]:
            self._others[state][word] = target
        else:
            self._others[state] = {word: target}

    def _new_state(
        self,
        max_length: int,
        suffix_link: int,
        end: int,
        word: Hashable,
        target: int,
        extra_transitions: dict | None,
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._first_end.append(end)
        self._word.append(word)
        self._target.append(target)
        self._others.append(extra_transitions)
        return len(self._link) - 1
