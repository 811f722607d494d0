"""Shared-prefix Viterbi segmentation of sorted words.

Iterating over sorted words is a depth-first traversal of their trie. The search keeps the forward scores
along the current branch, truncates them to the prefix shared with the next word, and extends from there.

A unigram model scores a path as the sum of its piece scores. A BPE model only has a merge order, but
a path is its output if and only if running BPE on each adjacent pair of pieces yields that same pair.
Scoring those transitions 0 and all others negative infinity lets the same search reproduce BPE.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import pairwise

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1_000_000


class _MemoCache(dict):
    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class Segmenter:
    """Segments words into subword pieces. Out-of-vocabulary characters fall back to byte token ids."""

    def __init__(
        self,
        scores: Mapping[str, float],
        ids: Mapping[str, int],
        byte_ids: Sequence[int],
        merges: bool,
    ):
        self._scores = scores
        self._ids = ids
        self._byte_ids = byte_ids
        self._merges = merges
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._steps = self._moves = None

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _step_score(self, piece: str, prev_piece: str) -> float:
        if self._merges:
            return 0.0 if self._survives_merging(prev_piece, piece) else -math.inf
        return self._scores.get(piece, self._unknown_score)

    def _move(
        self, state: str, character: str
    ) -> tuple[_MemoCache, list[tuple[int, str, _MemoCache]]]:
        """Consume one character and return the next state's transitions and the pieces that end here.

        A state is the longest suffix of the input that is a prefix of some piece.
        """
        text = state + character
        suffixes = [text[start:] for start in range(len(text))]
        next_state = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        pieces = [
            suffix
            for suffix in suffixes
            if suffix in self._scores or suffix == character
        ]
        return self._moves[next_state], [
            (len(piece), piece, self._steps[piece]) for piece in pieces
        ]

    def _limit_memory(self) -> None:
        if (
            not self._moves
            or sum(map(len, [*self._steps.values(), *self._moves.values()]))
            > _MAX_CACHE_SIZE
        ):
            self._steps = _MemoCache(
                lambda piece: _MemoCache(partial(self._step_score, piece))
            )
            self._moves = _MemoCache(
                lambda state: _MemoCache(partial(self._move, state))
            )

    def segment(self, words: Iterable[str]) -> tuple[array, array]:
        """Return the concatenated token ids and per-word offsets. Any order works, but sorted input is faster."""
        self._limit_memory()
        ids = array("i")
        offsets = array("q", [0])
        prev_word = ""
        # One entry per prefix of the current word: (best score, last piece of that path, outgoing transitions).
        lattice = [(0.0, "", self._moves[""])]
        for word in words:
            prefix_len = 0
            for prev_char, current_char in zip(prev_word, word):
                if prev_char != current_char:
                    break
                prefix_len += 1
            del lattice[prefix_len + 1 :]
            transitions = lattice[-1][2]
            for character in word[prefix_len:]:
                transitions, candidates = transitions[character]
                best_score, best_piece = -math.inf, character
                for length, piece, step_scores in candidates:
                    score, prev_piece, _ = lattice[-length]
                    score += step_scores[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if self._merges:
                            break
                lattice.append((best_score, best_piece, transitions))
            ids.extend(self._backtrack(lattice))
            offsets.append(len(ids))
            prev_word = word
        return ids, offsets

    def _backtrack(self, lattice: list[tuple]) -> list[int]:
        reversed_ids, end = [], len(lattice) - 1
        while end:
            piece = lattice[end][1]
            end -= len(piece)
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
        return reversed_ids[::-1]
