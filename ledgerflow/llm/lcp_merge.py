"""Merging sorted, front-coded runs of byte strings without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the longest common prefix, given that ``known`` bytes agree."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings of under 256 bytes as (shared prefix lengths, rest lengths, rests)."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:]))][:len(strings)]
    rests = [s[n:] for s, n in zip(strings, shared)]
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def front_decode(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """(prefix shared with the string before, string) of a front-coded run."""
    at, last = 0, b""
    for known, size in zip(shared, sizes):
        last = last[:known] + rests[at:at + size]
        at += size
        yield known, last


def merge_runs(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, bytes, int]]:
    """(prefix shared with the string given before, string, run) of all strings in order.

    A loser tree holds each run's next string and how many bytes it shares with
    the string given out last.  Of two strings the one that shares more comes
    first; only where both share the same do their bytes decide, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    sources = [front_decode(*run) for run in runs]
    heads: list[tuple[int, bytes] | None] = [next(s, None) for s in sources] + [None] * (leaves - len(runs))
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser; the loser learns what it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        shared = common_prefix(x[1], y[1], x[0])
        if x[1][shared:shared + 1] <= y[1][shared:shared + 1]:
            heads[b] = (shared, y[1])
            return a, b
        heads[a] = (shared, x[1])
        return b, a

    winners = [*[0] * leaves, *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while heads[best] is not None:
        yield *heads[best], best
        heads[best] = next(sources[best], None)
        node = (best + leaves) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def order_of(strings: list[bytes]) -> list[int]:
    return sorted(range(len(strings)), key=strings.__getitem__)


def pack(values: list[int]) -> bytes:
    return np.array(values, np.int64).tobytes()
