"""Running Karp-Rabin Greedy String Tiling (Wise, 1993).

Both sequences are dictionaries mapping position to token, ordered by position. Missing positions
are gaps, and marking a tile deletes its positions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

_BASE, _MODULUS = 0x1F3D5B79A3C5E7, 2**61 - 1

Tokens = dict[int, int]


def greedy_tiles(
    pattern: Tokens, text: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping tiles as (pattern start, text start, length), longest first.

    Ties are broken by earliest pattern position, then earliest text position. The search starts
    with long matches, whose larger windows are more selective.
    """
    pattern, text, tiles = dict(pattern), dict(text), []
    search_length = max(len(pattern) // 2, min_match)
    while True:
        queue = sorted(_find_maximal_matches(pattern, text, search_length))
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            offsets = range(-neg_length)
            runs = groupby(
                offsets, lambda offset: p + offset in pattern and t + offset in text
            )
            unmarked_runs = [list(run) for is_unmarked, run in runs if is_unmarked]
            if unmarked_runs and len(unmarked_runs[0]) == len(offsets):
                tiles.append((p, t, len(offsets)))
                for offset in offsets:
                    del pattern[p + offset], text[t + offset]
                continue
            for run in unmarked_runs:
                if len(run) >= search_length:
                    heapq.heappush(queue, (-len(run), p + run[0], t + run[0]))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for maximal matches of at least `width` tokens."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, width):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in _rolling_hashes(text, width):
        for p in starts_by_hash.get(window_hash, ()):
            if p - 1 in pattern and pattern[p - 1] == text.get(t - 1):
                continue
            length = 0
            while p + length in pattern and pattern[p + length] == text.get(t + length):
                length += 1
            if length >= width:
                yield -length, p, t


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield (start, hash) for each gap-free window, in constant time per token."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in tokens.items():
        if position - 1 not in tokens:
            window_hash = run_length = 0
        run_length += 1
        outgoing_token = tokens[position - width] if run_length > width else 0
        window_hash = (
            window_hash * _BASE + token - outgoing_token * base_power
        ) % _MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash
