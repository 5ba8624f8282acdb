"""A suffix automaton over words that knows the first owner of every passage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Accepts every passage of the word sequences added to it.

    Sequences are added in ascending order of their owners, so the owner that a state was made for is the
    smallest one of its passages.
    """

    def __init__(self):
        self.follow: list[dict[str, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]

    def _state(self, follow: dict[str, int], link: int, length: int, owner) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.follow) - 1

    def _split(self, state: int, word: str, target: int) -> int:
        """A state of its own for the passages of ``state`` with ``word`` behind, taken out of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.follow[target]), self.link[target], self.length[state] + 1, self.owner[target])
        self.link[target] = copy
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Sequence[str], owner) -> None:
        last = 0
        for word in words:
            if word in self.follow[last]:
                last = self._split(last, word, self.follow[last][word])
                continue
            new, state = self._state({}, 0, self.length[last] + 1, owner), last
            while state >= 0 and word not in self.follow[state]:
                self.follow[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.follow[state][word])
            last = new

    def first_owners(self, words: Sequence[str], length: int) -> Iterator:
        """For each passage of ``length`` words of a sequence, in order, the smallest owner that has it, or None.

        These are the matching statistics of the sequence, cut at ``length``.
        """
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.follow[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.follow[state]:
                state, matched = self.follow[state][word], matched + 1
                while self.length[self.link[state]] >= length:
                    state = self.link[state]
                    matched = self.length[state]
            if at >= length:
                yield self.owner[state] if matched >= length else None
