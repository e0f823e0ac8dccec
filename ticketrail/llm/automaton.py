"""A generalized suffix automaton over word IDs (Blumer et al., 1985) that accepts any substring of any item."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ticketrail.llm.words import lengths_to_offsets


class Automaton(NamedTuple):
    """A suffix automaton stored as flat arrays.

    State 0 is the initial state. Each state's edges are sorted by word ID and start at its ``first_edge`` offset.

    A *window* is an n-gram of ``width`` words from an item, or the whole item if it is shorter. ``window_length``
    is nonzero for states that represent a window, ``items`` maps those states to the items containing it, and
    ``next_window`` points to the nearest such state along the suffix links.
    """

    first_edge: np.ndarray
    edge_word: np.ndarray
    edge_target: np.ndarray
    suffix_link: np.ndarray
    longest: np.ndarray
    window_length: np.ndarray
    next_window: np.ndarray
    items: dict[int, list[int]]

    def windows_in(self, word_ids: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, state)`` for every occurrence of a window in ``word_ids``, in a single pass.

        The scan tracks the length of the longest item substring that ends at the current word. A word ID that
        appears in no item, such as -1, resets the match length to zero.
        """
        first_edge, edge_word, edge_target = map(
            memoryview, (self.first_edge, self.edge_word, self.edge_target)
        )
        suffix_link = memoryview(self.suffix_link)
        longest = memoryview(self.longest)
        window_length = memoryview(self.window_length)
        next_window = memoryview(self.next_window)
        state = match_length = 0
        for end, word in enumerate(word_ids, 1):
            while True:
                edges_end = first_edge[state + 1]
                edge = bisect_left(edge_word, word, first_edge[state], edges_end)
                if edge < edges_end and edge_word[edge] == word:
                    state = edge_target[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                match_length = longest[state]
            window_state = next_window[state]
            while window_state:
                if window_length[window_state] <= match_length:
                    yield end - window_length[window_state], end, window_state
                window_state = next_window[suffix_link[window_state]]


def build_automaton(items: Sequence[Sequence[int]], width: int) -> Automaton:
    """Build the suffix automaton for ``items`` in time and space linear in the total word count."""
    builder = _AutomatonBuilder()
    prefix_states = [list(builder.add(item)) for item in items]
    link = builder.suffix_link
    longest = builder.longest
    states_by_length = sorted(range(1, len(link)), key=longest.__getitem__)

    suffix_state = list(range(len(link)))
    for state in states_by_length:
        if longest[link[state]] >= width:
            suffix_state[state] = suffix_state[link[state]]
    window_length = [0] * len(link)
    items_by_state = defaultdict(list)
    for item_index, states in enumerate(prefix_states):
        length = min(len(states), width)
        for window_state in {suffix_state[state] for state in states[length - 1 :]}:
            window_length[window_state] = length
            items_by_state[window_state].append(item_index)
    next_window = [0] * len(link)
    for state in states_by_length:
        next_window[state] = state if window_length[state] else next_window[link[state]]

    edges = np.array(
        [edge for outgoing in builder.edges for edge in sorted(outgoing.items())],
        np.int32,
    ).reshape(-1, 2)
    arrays = (
        lengths_to_offsets([len(outgoing) for outgoing in builder.edges]),
        *edges.T,
        link,
        longest,
        window_length,
        next_window,
    )
    return Automaton(
        *(np.array(values, np.int32) for values in arrays), dict(items_by_state)
    )


class _AutomatonBuilder:
    """Mutable state for building a suffix automaton incrementally."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.suffix_link = [-1]
        self.longest = [0]

    def add(self, item: Sequence[int]) -> Iterator[int]:
        """Insert ``item`` and yield the state for each of its prefixes."""
        state = 0
        for word in item:
            state = (
                self._solid_step(state, word)
                if word in self.edges[state]
                else self._new_step(state, word)
            )
            yield state

    def _new_state(self, edges: dict[int, int], suffix_link: int, longest: int) -> int:
        self.edges.append(edges)
        self.suffix_link.append(suffix_link)
        self.longest.append(longest)
        return len(self.edges) - 1

    def _new_step(self, state: int, word: int) -> int:
        new_state = self._new_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.suffix_link[state]
        if state >= 0:
            self.suffix_link[new_state] = self._solid_step(state, word)
        return new_state

    def _solid_step(self, state: int, word: int) -> int:
        """Return the target state for ``word``, cloning it if it also represents longer substrings."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.suffix_link[target], self.longest[state] + 1
        )
        self.suffix_link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.suffix_link[state]
        return clone
