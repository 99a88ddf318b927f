"""Word-level suffix automata (Blumer et al., 1985), pruned to match only repeated sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

# Per state: its transitions, its suffix link, and the length of the longest sequence that reaches it.
# Stored as plain lists so that any Python process can deserialize a broadcast automaton.
Automaton = tuple[list[dict], list[int], list[int]]


def build_repeats_automaton(
    passages: Iterable[tuple[Sequence[Hashable], int]],
) -> Automaton:
    """Build an automaton of the word sequences that occur at least twice, from `(words, copy_count)` pairs."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    occurrences = [0]

    def add_state(transitions: dict, suffix_link: int, length: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        occurrences.append(0)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: Hashable) -> int:
        """Follow the transition on `word`, cloning the target state unless its length is `lengths[state] + 1`."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        suffix_links[target] = clone = add_state(
            edges[target].copy(), suffix_links[target], lengths[state] + 1
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = suffix_links[state]
        return clone

    for words, copy_count in passages:
        last = 0
        for word in words:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
            else:
                state, last = last, add_state({}, 0, lengths[last] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = suffix_links[state]
                if state >= 0:
                    suffix_links[last] = get_or_clone_target(state, word)
            occurrences[last] += copy_count

    for state in sorted(range(1, len(edges)), key=lengths.__getitem__, reverse=True):
        occurrences[suffix_links[state]] += occurrences[state]
    pruned_edges = [
        {
            word: next_state
            for word, next_state in transitions.items()
            if occurrences[next_state] > 1
        }
        for transitions in edges
    ]
    return pruned_edges, suffix_links, lengths


def matching_statistics(
    automaton: Automaton, words: Iterable[Hashable]
) -> Iterator[int]:
    """Yield the length of the longest automaton match ending at each word."""
    edges, suffix_links, lengths = automaton
    state = match_length = 0
    for word in words:
        while state and word not in edges[state]:
            state = suffix_links[state]
            match_length = lengths[state]
        state = edges[state].get(word, 0)
        match_length = match_length + 1 if state else 0
        yield match_length


def maximal_matches(
    automaton: Automaton, words: Iterable[Hashable], min_length: int
) -> list[tuple[int, int]]:
    """Return the [start, end) span of each match of at least `min_length` words that cannot be extended either way."""
    match_lengths = enumerate(matching_statistics(automaton, words), start=1)
    return list(
        {
            end - length: end for end, length in match_lengths if length >= min_length
        }.items()
    )
