"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Sentinel appended to every passage. Words are never empty, so matches cannot cross passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state: transitions, suffix link, longest substring length and first document id."""

    transitions: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
        """Build an automaton from (document id, whitespace-separated words) pairs."""
        transitions, links, lengths, first_docs = automaton = cls([{}], [-1], [0], [0])
        last = 0
        for doc_id, passage in sorted(passages):
            for word in (*passage.split(), _SEPARATOR):
                state, last = last, len(links)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state >= 0:
                    is_solid_edge = lengths[target] == lengths[state] + 1
                    links[last] = (
                        target
                        if is_solid_edge
                        else automaton._split(state, word, target)
                    )
        return automaton

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Clone `target`, redirect its incoming transitions from `state` and its suffixes, and return the clone."""
        transitions, links, lengths, first_docs = self
        clone = len(links)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_docs.append(first_docs[target])
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with an id below `doc_id`."""
        transitions, links, lengths, first_docs = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_docs[target] < doc_id:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def maximal_spans(
        self, words: Sequence[bytes], doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the [start, end) span of each maximal match of at least `min_words` words with an earlier document."""
        prev_length = 0
        for end, length in enumerate([*self.matching_statistics(words, doc_id), 0]):
            if prev_length >= min_words and length <= prev_length:
                yield end - prev_length, end
            prev_length = length
