"""Byte-pair encoding in a single left-to-right pass, without applying merges to the text.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that encoding
the pair's text yields the same two tokens. Each prefix of a text therefore has a unique last token: the only one that
ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton lists the tokens
ending at each position, and the token ids are recovered by backtracking through the completed table.
"""

import math
from functools import cache, lru_cache

import ahocorasick

from shelfcast.llm.piece_model import BYTE, NORMAL, PieceModel

NO_TOKEN = -1
NO_MERGE_SCORE = -math.inf
PAIR_CACHE_SIZE = 1 << 17


class PrefixTable:
    """BPE encoder for a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._byte_ids = {}
        self._automaton = ahocorasick.Automaton()
        for token, piece in enumerate(model.pieces):
            if piece.kind == NORMAL:
                self._automaton.add_word(piece.text, (token, len(piece.text)))
            elif piece.kind == BYTE:
                self._byte_ids[model.surface(piece)[0]] = token
        self._automaton.make_automaton()
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._may_follow)

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes."""
        is_compatible = self._compatible
        # The extra trailing entry, accessed as index -1, is a sentinel for the empty prefix.
        last_token = [NO_TOKEN] * (len(text) + 1)
        resolved_pos = -1
        for pos, (token, length) in self._automaton.iter(text):
            if pos != resolved_pos and is_compatible(last_token[pos - length], token):
                last_token[pos], resolved_pos = token, pos

        ids, pos = [], len(text) - 1
        while pos >= 0:
            token = last_token[pos]
            if token == NO_TOKEN:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[pos].encode())
                )
                pos -= 1
            else:
                ids.append(token)
                pos -= len(self._texts[token])
        ids.reverse()
        return ids

    def _may_follow(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in priority order and check that no merge across their boundary comes first."""
        if not self._history(right) or left == NO_TOKEN:
            return bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_edge), (right_score, right_edge, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_score, _, left_edge = next(left_steps)
            else:
                right_score, right_edge, _ = next(right_steps)

    def _merge_history(self, token: int) -> list[tuple[float, str, str]]:
        """Return ``(next merge score, first symbol, last symbol)`` for each step from characters to the token.

        Ties go to the leftmost merge. The list is empty if merging never produces the token.
        """
        symbols, steps = list(self._texts[token]), []
        while True:
            scores = [
                self._scores.get(left + right, NO_MERGE_SCORE)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=NO_MERGE_SCORE)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == NO_MERGE_SCORE:
                return steps if len(symbols) == 1 else []
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
