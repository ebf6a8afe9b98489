"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import PUNCTUATION_TABLE, Words


class SuffixAutomaton:
    """Accepts every substring of the added sequences. Each state represents substrings with the same end positions."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, tokens: Sequence[int]) -> None:
        last = 0
        for token in tokens:
            if token in self.moves[last]:
                last = self._direct_successor(last, token)
                continue
            state = last
            last = self._new_state({}, 0, self.lengths[last] + 1)
            while state >= 0 and token not in self.moves[state]:
                self.moves[state][token] = last
                state = self.links[state]
            if state >= 0:
                self.links[last] = self._direct_successor(state, token)

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _direct_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def longest_matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length


class NgramMatcher:
    """Finds item n-grams (*windows*) in texts: ``ngram_size`` consecutive words, or the whole item if it is shorter."""

    def __init__(
        self, item_ids: Sequence[str], texts: Sequence[str], ngram_size: int
    ) -> None:
        words = Words.split(pa.array(texts, pa.large_string()), PUNCTUATION_TABLE)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        self._word_pairs = pc.unique(self._pairs(word_ids))
        # The extra last element is for out-of-vocabulary words, which have id -1.
        self._shortest_window = np.full(len(self._vocabulary) + 1, ngram_size + 1)
        np.minimum.at(
            self._shortest_window,
            word_ids,
            np.repeat(np.minimum(words.counts, ngram_size), words.counts),
        )

        self._automaton = automaton = SuffixAutomaton()
        item_tokens = [
            word_ids[start:stop].tolist() for start, stop in pairwise(words.bounds)
        ]
        for tokens in item_tokens:
            automaton.add(tokens)
        # Each state holds at most one n-gram, because a whole item is the longest substring of its state.
        self._windows: dict[int, tuple[int, set[str]]] = {}
        for item_id, tokens in zip(item_ids, item_tokens):
            window_size = min(ngram_size, len(tokens))
            state = 0
            for prefix_length, token in enumerate(tokens, 1):
                state = automaton.moves[state][token]
                while automaton.lengths[automaton.links[state]] >= window_size:
                    state = automaton.links[state]
                if prefix_length >= window_size:
                    self._windows.setdefault(state, (window_size, set()))[1].add(
                        item_id
                    )
        self._shorter_window = [0] * len(automaton.links)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            link = automaton.links[state]
            self._shorter_window[state] = (
                link if link in self._windows else self._shorter_window[link]
            )

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * (len(self._vocabulary) + 1) + word_ids[1:]

    def _promising_runs(
        self, word_ids: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate word ranges. No match spans a bigram absent from all items, so most text can be skipped."""
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(self._pairs(word_ids), self._word_pairs).to_numpy(
            zero_copy_only=False
        )
        is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_long_enough = np.diff(boundaries) >= np.minimum.reduceat(
            self._shortest_window[word_ids], boundaries[:-1]
        )
        return boundaries[:-1][is_long_enough], boundaries[1:][is_long_enough]

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]], np.ndarray]:
        """Find item n-grams in a batch of texts.

        Returns a mask of the words covered by an n-gram and, per text, the matched item ids and the length of the
        longest match ending in an n-gram.
        """
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        is_matched = np.zeros(len(word_ids), bool)
        max_match_lengths = [0] * len(words.counts)
        matched_states: list[set[int]] = [set() for _ in max_match_lengths]
        starts, stops = self._promising_runs(word_ids, words.bounds)
        for text_index, start, stop in zip(
            words.text_of(starts).tolist(), starts.tolist(), stops.tolist()
        ):
            matches = self._automaton.longest_matches(word_ids[start:stop].tolist())
            for end, (state, match_length) in enumerate(matches, start + 1):
                if state not in self._windows or self._windows[state][0] > match_length:
                    state = self._shorter_window[state]
                if state:
                    is_matched[end - self._windows[state][0] : end] = True
                    max_match_lengths[text_index] = max(
                        max_match_lengths[text_index], match_length
                    )
                while state and state not in matched_states[text_index]:
                    matched_states[text_index].add(state)
                    state = self._shorter_window[state]
        matched_item_ids = [
            set().union(*(self._windows[state][1] for state in states))
            for states in matched_states
        ]
        return is_matched, matched_item_ids, np.array(max_match_lengths, np.int64)
