"""A word-level suffix automaton that tracks the first occurrence of each word sequence in a set of passages."""

from collections.abc import Iterable, Iterator, Sequence

_NO_POSITION = 1 << 127


def place(doc_id: int, offset: int) -> int:
    """Encode a word's global corpus position as an integer that sorts by document id, then by word offset."""
    return (doc_id << 32) + offset


class SuffixAutomaton:
    """Matches any contiguous word sequence in the passages, given as (global start position, words) pairs."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self._moves: list[dict[bytes | None, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_ends = [_NO_POSITION]
        last = 0
        for start, words in passages:
            last = self._append(last, start, [*words, None])
        links, first_ends = self._links, self._first_ends
        for state in sorted(
            range(1, len(links)), key=self._lengths.__getitem__, reverse=True
        ):
            if first_ends[state] < first_ends[links[state]]:
                first_ends[links[state]] = first_ends[state]

    def _append(self, last: int, start: int, words: list[bytes | None]) -> int:
        """Append words using the standard online construction. A ``None`` sentinel prevents matches across passages."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_ends = self._first_ends
        for end, word in enumerate(words, start):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_ends.append(end)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(_NO_POSITION)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return last

    def repeated_spans(
        self, start: int, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the maximal spans covered by windows of ``min_words`` words that occur in a passage earlier in the corpus.

        ``start`` is the global position of the first word. The scan computes matching statistics: the longest match
        ending at each word. Match length is capped at ``min_words``, as a shorter match may occur before a longer one.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_ends = self._first_ends
        state = match_length = span_start = span_stop = 0
        for stop, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < min_words:
                continue
            match_length = min_words
            if lengths[links[state]] == min_words:
                state = links[state]
            if first_ends[state] < start + stop - 1:
                if stop - min_words > span_stop:
                    if span_stop:
                        yield span_start, span_stop
                    span_start = stop - min_words
                span_stop = stop
        if span_stop:
            yield span_start, span_stop
