"""Greedy string tiling of two token sequences using Running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

# Rolling hash modulus (a Mersenne prime) and base. Every hash match is verified token by token.
MODULUS = (1 << 61) - 1
BASE = 1_000_003

Tile = tuple[int, int, int]


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches as (pattern start, text start, length), longest first.

    Ties are broken by pattern position, then by text position. None never matches.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(len(pattern), min_match)
    while True:
        matches = _maximal_matches(pattern, text, search_length)
        if matches:
            max_length = max(length for _, _, length in matches)
            for tile in sorted(match for match in matches if match[2] == max_length):
                pattern_span, text_span = (
                    slice(start, start + max_length) for start in tile[:2]
                )
                if None not in pattern[pattern_span] and None not in text[text_span]:
                    pattern[pattern_span] = text[text_span] = [None] * max_length
                    tiles.append(tile)
        elif search_length > min_match:
            search_length = max(search_length // 2, min_match)
        else:
            return tiles


def _maximal_matches(pattern: list, text: list, search_length: int) -> list[Tile]:
    """Find matches of at least ``search_length`` unmarked tokens that cannot be extended."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(start)

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] is not None
            and pattern[pattern_pos] == text[text_pos]
        )

    matches = []
    for text_start, window_hash in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if not tokens_match(pattern_start - 1, text_start - 1):
                length = 0
                while tokens_match(pattern_start + length, text_start + length):
                    length += 1
                if length >= search_length:
                    matches.append((pattern_start, text_start, length))
    return matches


def _rolling_hashes(tokens: list, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of each window of ``window_size`` unmarked tokens."""
    base_power = pow(BASE, window_size, MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[index - window_size] * base_power if run_length > window_size else 0
        )
        window_hash = (window_hash * BASE + token - outgoing_term) % MODULUS
        if run_length >= window_size:
            yield index - window_size + 1, window_hash
