"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens until no match of at least `min_match` tokens remains.

    Ties are broken by earliest position in the pattern, then in the text. Long matches are searched for
    first, so that most tokens are marked before the many short matches are enumerated.
    """
    left = _TokenSequence(pattern)
    right = _TokenSequence(text)
    tiles: list[Tile] = []
    for exponent in reversed(
        range((min(len(pattern), len(text)) // min_match).bit_length())
    ):
        search_length = min_match << exponent
        queue = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(left, right, search_length)
        )
        while queue:
            _, match = heapq.heappop(queue)
            submatches = list(_find_unmarked_submatches(match, left, right))
            if submatches == [match]:
                left.mark(match.pattern_start, match.length)
                right.mark(match.text_start, match.length)
                tiles.append(match)
                continue
            for submatch in submatches:
                if submatch.length >= search_length:
                    heapq.heappush(queue, (-submatch.length, submatch))
    return tiles


class _TokenSequence:
    """A token sequence with its rolling prefix hashes and a mask of the tokens not yet covered by a tile."""

    def __init__(self, values: Sequence[int]):
        self.values = values
        self.prefixes = list(
            accumulate(
                values,
                lambda prefix, value: (prefix * HASH_BASE + value) % HASH_MODULUS,
                initial=0,
            )
        )
        # The trailing sentinel guards both ends: one past the last token, and index -1 before the first.
        self.free = [True] * len(values) + [False]

    def mark(self, start: int, length: int) -> None:
        self.free[start : start + length] = [False] * length

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and hash of each window of `length` unmarked tokens."""
        base_power = pow(HASH_BASE, length, HASH_MODULUS)
        run_length = 0
        for end, is_unmarked in enumerate(self.free, 1):
            run_length = run_length + 1 if is_unmarked else 0
            if run_length >= length:
                yield end - length, (
                    self.prefixes[end] - self.prefixes[end - length] * base_power
                ) % HASH_MODULUS


def _find_maximal_matches(
    left: _TokenSequence, right: _TokenSequence, search_length: int
) -> Iterator[Tile]:
    def is_unmarked_match(left_idx: int, right_idx: int) -> bool:
        return (
            left.free[left_idx]
            and right.free[right_idx]
            and left.values[left_idx] == right.values[right_idx]
        )

    starts_by_hash = defaultdict(list)
    for start, window_hash in left.windows(search_length):
        starts_by_hash[window_hash].append(start)
    for right_start, window_hash in (
        right.windows(search_length) if starts_by_hash else ()
    ):
        for left_start in starts_by_hash.get(window_hash, ()):
            if is_unmarked_match(left_start - 1, right_start - 1):
                continue
            length = 0
            while is_unmarked_match(left_start + length, right_start + length):
                length += 1
            if length >= search_length:
                yield Tile(left_start, right_start, length)


def _find_unmarked_submatches(
    match: Tile, left: _TokenSequence, right: _TokenSequence
) -> Iterator[Tile]:
    left_start, right_start, length = match
    for is_unmarked, offsets in groupby(
        range(length),
        lambda i: left.free[left_start + i] and right.free[right_start + i],
    ):
        if is_unmarked:
            first, *rest = offsets
            yield Tile(left_start + first, right_start + first, 1 + len(rest))
