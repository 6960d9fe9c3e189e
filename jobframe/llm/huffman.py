"""Canonical Huffman codes of limited length, and blocks of ids written with them.

A block is decoded by table look-ups, many stretches of it at once: the bit
offset of every 64th id is stored, so each stretch can start on its own.
"""

from __future__ import annotations

import numpy as np

STRETCH = 64
LONGEST_CODE = 20


def code_lengths(counts: np.ndarray, limit: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code, at most ``limit``, that make the coded whole as short as possible.

    Package-merge (Larmore and Hirschberg, 1990).  A symbol that never occurs
    gets length 0, the only one that occurs gets length 1.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, packages = [], np.zeros(0, dtype=np.int64)
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(leaves))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    wanted = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:wanted].sum())
        lengths[used[:n]] += 1
        wanted = 2 * (wanted - n)
    return lengths


class Codebook:
    """The canonical code for given lengths: shorter codes first, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        self.longest = int(lengths.max(initial=1))
        spans = 1 << (self.longest - self.lengths[symbols])
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), dtype=np.int64)
        self.codes[symbols] = firsts >> (self.longest - self.lengths[symbols])
        # What the next ``longest`` bits of a block mean: a symbol and the length of its code.
        self.symbol_at = np.zeros(1 << self.longest, dtype=np.uint32)
        self.symbol_at[: spans.sum()] = np.repeat(symbols, spans)
        self.length_at = np.ones(1 << self.longest, dtype=np.uint8)
        self.length_at[: spans.sum()] = np.repeat(self.lengths[symbols], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids and the bits that each stretch of 64 ids takes."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Each code lies in one 32-bit word or across two.
        shifted = self.codes[ids] << (64 - (starts & 31) - lengths)
        word = starts >> 5
        high = ((shifted.view(np.uint64)) >> np.uint64(32)).astype(np.float64)
        low = (shifted & 0xFFFFFFFF).astype(np.float64)
        size = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
        # Codes do not overlap, so that sums are unions of bits; below 2**53 they are exact.
        words = np.bincount(word, high, size) + np.bincount(word + 1, low, size) if size else np.zeros(0)
        bits = np.add.reduceat(lengths, np.arange(0, len(ids), STRETCH)) if len(ids) else lengths
        return words.astype(">u4").tobytes(), bits.astype("<u2")

    def decode(self, blob: bytes, bits: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block, from its bytes and the bits of its stretches."""
        if not count:
            return np.zeros(0, dtype=np.uint32)
        data = np.frombuffer(blob + b"\0" * 8, dtype=np.uint8).astype(np.int64)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = np.cumsum(bits, dtype=np.int64) - bits
        out = np.zeros((len(bits), STRETCH), dtype=np.uint32)
        last = count - STRETCH * (len(bits) - 1)
        for k in range(STRETCH):
            if k == last:
                at = at[:-1]
            nxt = ((ahead[at >> 3] << (at & 7)) & 0xFFFFFFFF) >> (32 - self.longest)
            out[: len(at), k] = self.symbol_at[nxt]
            at = at + self.length_at[nxt]
        return out.reshape(-1)[:count]
