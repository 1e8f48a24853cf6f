"""Streaming Viterbi segmentation over a vocabulary of subword pieces.

Only paths that a partially matched piece could extend are kept, so the window never exceeds the
longest piece. Once all active paths share a boundary, the pieces before it are final.

A unigram model scores each transition by the piece's log probability. A BPE model has merge ranks
instead, and summing them would produce token sequences that no model was trained on. BPE
transitions are therefore either valid or invalid: a sequence is the BPE encoding of its text if
and only if every adjacent pair is the BPE encoding of its own text. The only path made of valid
transitions is thus the BPE encoding.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

MAX_CACHED_PAIRS = 200_000


class _Boundary:
    """Lattice node with the score, last piece and backpointer of the best path to a position."""

    __slots__ = ("position", "score", "piece", "previous")

    def __init__(
        self, position: int, score: float, piece: str, previous: "_Boundary | None"
    ):
        self.position = position
        self.score = score
        self.piece = piece
        self.previous = previous


class Segmenter:
    """Splits text into subword pieces. Out-of-vocabulary characters are emitted individually."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._step = self._merge_step if by_merges else self._unigram_step
        self._pairs: dict[tuple[str, str], float] = {}

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path as soon as later input can no longer change it."""
        committed = current = _Boundary(0, 0.0, "", None)
        window = [(current, "")]
        for position, character in enumerate(characters, 1):
            current = _Boundary(position, -math.inf, "", None)
            active = []
            for start, prefix in window:
                piece = prefix + character
                # Transition scores are at most 0, so skip starts that cannot beat the current best.
                if start.score > current.score and (
                    not prefix or piece in self._scores
                ):
                    score = start.score + self._step(start.piece, piece)
                    if score > current.score:
                        current.score, current.piece, current.previous = (
                            score,
                            piece,
                            start,
                        )
                if piece in self._prefixes:
                    active.append((start, piece))
            window = [*active, (current, "")]
            if window[0][0] is not committed:
                committed = _last_common_boundary([start for start, _ in window])
                yield from _commit(committed)
        yield from _commit(current)

    def _unigram_step(self, previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown)

    def _merge_step(self, previous: str, piece: str) -> float:
        score = self._pairs.get((previous, piece))
        if score is None:
            if len(self._pairs) >= MAX_CACHED_PAIRS:
                self._pairs.clear()
            is_valid_pair = self._merged(previous + piece)[-1] == piece
            score = self._pairs[previous, piece] = 0.0 if is_valid_pair else -math.inf
        return score

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to ``text``, highest score first and leftmost first on ties."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols


def _last_common_boundary(ends: list[_Boundary]) -> _Boundary:
    """Return the last boundary shared by all paths to ``ends`` (their lowest common ancestor)."""
    ancestor = ends[0]
    for other in ends[1:]:
        while other is not ancestor:
            if other.position > ancestor.position:
                other = other.previous
            else:
                ancestor = ancestor.previous
    return ancestor


def _commit(end: _Boundary) -> list[str]:
    """Return the pieces from the last commit up to ``end``, and clear its backpointer."""
    pieces, boundary = [], end
    while boundary.previous is not None:
        pieces.append(boundary.piece)
        boundary = boundary.previous
    end.previous = None
    return pieces[::-1]
