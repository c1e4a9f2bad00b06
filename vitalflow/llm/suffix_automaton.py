"""A suffix automaton over word sequences: every run of words in them, and how often it occurs."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Built from ``(words, times)`` pairs, each a sequence and how many times it occurs.

    A state stands for all runs of words that end at the same places. Its size grows with the
    sequences' total length, at most two states a word.
    """

    def __init__(self, sequences: Iterable[tuple[Sequence[Hashable], int]]):
        self.after: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.uses = [0]
        for words, times in sequences:
            state = 0
            for word in words:
                state = self._extended(state, word)
                self.uses[state] += times
        # A run occurs wherever a longer run that ends with it occurs.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.uses[self.link[state]] += self.uses[state]

    def _state(self, length: int, link: int, after: dict) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.uses.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word: Hashable) -> int:
        """The state behind ``word`` that holds exactly the runs of ``state`` with ``word`` added."""
        target = self.after[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, self.link[target], dict(self.after[target]))
        self.link[target] = short
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = short
            state = self.link[state]
        return short

    def _extended(self, state: int, word: Hashable) -> int:
        if word in self.after[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: Iterable[Hashable], least_uses: int) -> list[int]:
        """For each word, the length of the longest run ending there that occurs ``least_uses`` times or more."""
        found, state, length = [], 0, 0
        for word in words:
            while state and word not in self.after[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.after[state]:
                state = self.after[state][word]
                length += 1
            common, size = state, length
            while common and self.uses[common] < least_uses:
                common = self.link[common]
                size = self.length[common]
            found.append(size)
        return found
