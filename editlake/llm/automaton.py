"""A generalised suffix automaton: a compact index of every substring of multiple token sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """A suffix automaton built online, with at most two states per token (Blumer et al., 1987).

    Each state represents substrings with the same set of end positions. ``longest`` holds their maximum length,
    and ``link`` is the suffix link to the state of their longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [_NONE], [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

    def follow(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add(self.longest[last_state] + 1, _ROOT, {})
        state = last_state
        while state != _NONE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is that of ``state`` plus ``token``, cloning if needed."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add(
            self.longest[state] + 1, self.link[successor], dict(self.moves[successor])
        )
        self.link[successor] = clone
        while state != _NONE and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1


class WindowFinder:
    """Matches ``window_size``-token sliding windows of the indexed sequences. Shorter sequences must match in full."""

    def __init__(self, sequences: Sequence[Sequence[int]], window_size: int):
        self._automaton = automaton = SuffixAutomaton(sequences)
        # Maps state -> window length -> indices of the sequences that contain the window.
        self._windows: dict[int, dict[int, set[int]]] = {}
        topological_order = sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        )

        truncated_states = list(range(len(automaton.link)))
        for state in topological_order:
            if automaton.longest[automaton.link[state]] >= window_size:
                truncated_states[state] = truncated_states[automaton.link[state]]
        for sequence_index, sequence in enumerate(sequences):
            length = min(window_size, len(sequence))
            for state, match_length in automaton.follow(sequence):
                if match_length >= length:
                    self._windows.setdefault(truncated_states[state], defaultdict(set))[
                        length
                    ].add(sequence_index)

        # For each state, the nearest state on its suffix link path (including itself) that contains a window.
        self._nearest = [_ROOT] * len(automaton.link)
        for state in topological_order:
            self._nearest[state] = (
                state
                if state in self._windows
                else self._nearest[automaton.link[state]]
            )

    def find(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, set[int]]]:
        """Yield the start, end and source sequence indices of each window that occurs in ``tokens``."""
        nearest = self._nearest
        suffix_links = self._automaton.link
        for end, (state, match_length) in enumerate(self._automaton.follow(tokens), 1):
            window_state = nearest[state]
            while window_state != _ROOT:
                for length, sequence_indices in self._windows[window_state].items():
                    if length <= match_length:
                        yield end - length, end, sequence_indices
                window_state = nearest[suffix_links[window_state]]
