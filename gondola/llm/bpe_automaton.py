"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

It starts as one state with an arc for every base symbol. Each merge of ``u`` and ``v`` then adds a gadget: wherever
``u`` can be followed by ``v``, a new arc ``uv`` leads to the target of ``v``, and ``u`` is redirected to a copy of its
old target without the arc ``v`` (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).

All arcs with the same label lead to the same state, so the transition table needs only one row of missing arcs per
token. A state without ``v`` also never gains the tokens that later merges build by extending ``v``. These tokens are
assigned adjacent columns, and each row is stored as the sorted boundaries of its gaps (ranges of missing arcs).
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence


class TokenAutomaton:
    """The DFA for a BPE vocabulary and its merges. The last token of each word ends in ``end_of_word``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word: str = "",
    ) -> None:
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        merge_ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        merge_inputs = (
            (part, rank) for rank, rule in enumerate(rules) for part in rule[:2]
        )
        if len(merge_ranks) < len(rules) or any(
            merge_ranks.get(part, -1) >= rank for part, rank in merge_inputs
        ):
            raise ValueError(
                "Every token must be made by a single merge, and before any merge uses it."
            )

        n_tokens = max(vocabulary.values()) + 1
        self._columns = [0] * n_tokens
        self._gaps_after = [array("I")] * n_tokens
        reachable = self._add_gadgets(
            [token for token in vocabulary.values() if token not in merge_ranks], rules
        )
        arcs = {
            label: token for label, token in vocabulary.items() if token in reachable
        }
        self._final = {
            label.removesuffix(end_of_word): token
            for label, token in arcs.items()
            if label.endswith(end_of_word)
        }
        self._inner = {
            label: token
            for label, token in arcs.items()
            if not (end_of_word and label.endswith(end_of_word))
        }
        self._longest = max(map(len, arcs))

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether every pair of consecutive tokens is a valid transition."""
        return all(map(self._has_arc, tokens, tokens[1:]))

    def encode(self, word: str) -> list[int]:
        """Return the unique accepted tokenization of ``word``, using longest-match search with backtracking.

        Each prefix also has a unique accepted path, so no position is entered twice.
        """
        get_inner_token = self._inner.get
        columns = self._columns
        length = len(word)
        path, backtrack_stack, gaps = [], [], ()
        start, stop = 0, self._longest
        while start < length:
            if stop >= length:
                token = self._final.get(word[start:])
                if token is not None and not bisect_right(gaps, columns[token]) & 1:
                    return [*path, token]
                stop = length - 1
            for stop in range(stop, start, -1):
                token = get_inner_token(word[start:stop])
                if token is not None and not bisect_right(gaps, columns[token]) & 1:
                    path.append(token)
                    backtrack_stack.append((start, gaps))
                    start = stop
                    stop = stop + self._longest
                    gaps = self._gaps_after[token]
                    break
            else:
                if not path:
                    raise ValueError(f"The vocabulary cannot spell {word!r}.")
                path.pop()
                stop, (start, gaps) = start - 1, backtrack_stack.pop()
        return path

    def _has_arc(self, previous: int, token: int) -> bool:
        return bisect_right(self._gaps_after[previous], self._columns[token]) % 2 == 0

    def _add_gadgets(
        self, base_symbols: list[int], rules: list[tuple[int, int, int]]
    ) -> set[int]:
        """Populate the transition table and return the reachable tokens.

        A token's column is followed by those of its subtree: all tokens built by extending it to the right. Columns
        are allocated from the end of that range.
        """
        columns = self._columns
        gaps_after = self._gaps_after
        subtree_sizes = [1] * len(columns)
        unallocated_end = [0] * len(columns)
        for left, _, merged in reversed(rules):
            subtree_sizes[left] += subtree_sizes[merged]
        next_column = 0
        for symbol in base_symbols:
            columns[symbol] = next_column
            unallocated_end[symbol] = next_column = next_column + subtree_sizes[symbol]

        reachable = set(base_symbols)
        for left, right, merged in rules:
            gap = columns[right], unallocated_end[right]
            unallocated_end[merged] = unallocated_end[left]
            unallocated_end[left] = columns[merged] = (
                unallocated_end[left] - subtree_sizes[merged]
            )
            if left in reachable and right in reachable and self._has_arc(left, right):
                reachable.add(merged)
                gaps_after[merged] = gaps_after[right]
                gaps_after[left] = _with_gap(gaps_after[left], *gap)
        return reachable


def _with_gap(boundaries: array, start: int, stop: int) -> array:
    low = bisect_left(boundaries, start)
    high = bisect_right(boundaries, stop)
    new_boundaries = [
        boundary for boundary, index in ((start, low), (stop, high)) if index % 2 == 0
    ]
    return (
        boundaries[:low]
        + array(boundaries.typecode, new_boundaries)
        + boundaries[high:]
    )
