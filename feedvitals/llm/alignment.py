"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

IndexPair = tuple[int, int]


def patience_alignment(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[IndexPair]:
    """Return the index pairs of matching words, strictly increasing on both sides.

    Words that occur exactly once on each side are anchors, and the longest subsequence of anchors in the
    same order on both sides is kept. Each gap between anchors has its common prefix and suffix matched and
    trimmed, and is then aligned the same way, since more words are unique within it.
    """
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        while (
            left_range and right_range and left[left_range[0]] == right[right_range[0]]
        ):
            pairs.append((left_range[0], right_range[0]))
            left_range = left_range[1:]
            right_range = right_range[1:]
        while (
            left_range
            and right_range
            and left[left_range[-1]] == right[right_range[-1]]
        ):
            pairs.append((left_range[-1], right_range[-1]))
            left_range = left_range[:-1]
            right_range = right_range[:-1]
        if not (left_range and right_range):
            continue

        left_unique, right_unique = _index_unique_words(
            left, left_range
        ), _index_unique_words(right, right_range)
        anchors = longest_increasing_subsequence(
            [
                (i, right_unique[word])
                for word, i in left_unique.items()
                if word in right_unique
            ]
        )
        if anchors:
            pairs.extend(anchors)
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps.extend(
                (range(i1 + 1, i2), range(j1 + 1, j2))
                for (i1, j1), (i2, j2) in pairwise(boundaries)
            )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile_index - 1] if pile_index else None
        pile_tops[pile_index : pile_index + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _index_unique_words(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[i]: i for i in positions if counts[words[i]] == 1}
