"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str], anchor: Pair) -> list[Pair]:
    """Return sorted ``(text index, template index)`` pairs of matching words, including ``anchor``.

    In each gap, the adjacent matches are first extended over equal words. Words that occur exactly once in the gap
    in both sequences then become anchors, where their order agrees, and the gaps between them are aligned in turn.
    """

    def words_match(text_idx: int, template_idx: int) -> bool:
        return text[text_idx] == template[template_idx]

    pairs = [anchor]
    sentinels = (-1, -1), (len(text), len(template))
    gaps = [(sentinels[0], anchor), (anchor, sentinels[1])]
    while gaps:
        (text_lo, template_lo), (text_hi, template_hi) = gap_start, gap_end = gaps.pop()
        while (
            gap_start not in sentinels
            and min(text_hi - text_lo, template_hi - template_lo) > 1
            and words_match(text_lo + 1, template_lo + 1)
        ):
            text_lo = text_lo + 1
            template_lo = template_lo + 1
            pairs.append((text_lo, template_lo))
        while (
            gap_end not in sentinels
            and min(text_hi - text_lo, template_hi - template_lo) > 1
            and words_match(text_hi - 1, template_hi - 1)
        ):
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            pairs.append((text_hi, template_hi))

        template_positions = _unique_word_positions(
            template, template_lo + 1, template_hi
        )
        text_positions = (
            _unique_word_positions(text, text_lo + 1, text_hi)
            if template_positions
            else {}
        )
        anchors = longest_increasing_subsequence(
            [
                (idx, template_positions[word])
                for word, idx in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            gaps += zip(
                [(text_lo, template_lo), *anchors], [*anchors, (text_hi, template_hi)]
            )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[idx]: idx for idx in range(start, end) if counts[words[idx]] == 1}
