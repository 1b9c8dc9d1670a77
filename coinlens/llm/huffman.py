"""Canonical Huffman codes of limited length over arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Longest code; the decoder can take up to 25 bits.
MAX_BITS = 16


def code_lengths(counts: np.ndarray, max_bits: int | None = None) -> np.ndarray:
    """Best code length per symbol, none above ``max_bits`` (package-merge): by default
    MAX_BITS or, with more symbols than these can tell apart, two bits more than needed.

    Symbols with a count of 0 get length 0 and no code; a single symbol gets 1.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if max_bits is None:
        max_bits = MAX_BITS if len(used) <= 1 << MAX_BITS else len(used).bit_length() + 2
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    merged, leaves_before = leaves, [np.arange(len(leaves) + 1)]
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        leaves_before.append(np.concatenate([[0], np.cumsum(order < len(leaves))]))
    take = 2 * len(leaves) - 2
    depth = np.zeros(len(leaves) + 1, np.int64)
    for before in reversed(leaves_before):
        depth[before[take]] += 1  # the cheapest symbols get one bit more
        take = 2 * (take - before[take])
    lengths[used] = np.cumsum(depth[::-1])[::-1][1:]
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: lengths alone restore them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=1))
    widths = np.left_shift(1, top - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = (np.cumsum(widths) - widths) >> (top - lengths[order].astype(np.int64))
    return codes


class Coder:
    """Encodes and decodes ids with the code that ``lengths`` defines."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.codes = canonical_codes(lengths).astype(np.uint64)
        self.top = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.left_shift(1, self.top - lengths[order].astype(np.int64))
        #: The symbol, and its length, of whatever the next ``top`` bits are.
        self.symbol = np.zeros(1 << self.top, np.uint32)
        self.symbol[: spans.sum()] = np.repeat(order, spans)
        self.length = lengths[self.symbol].astype(np.int64)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of all texts, each text starting at a whole byte: the bytes, where
        each text ends in them, and the bit at which each id starts in its text."""
        size = self.lengths[ids].astype(np.int64)
        after = np.cumsum(size)
        text_bits = np.diff(np.concatenate([[0], after])[ends], prepend=0)
        byte_ends = np.cumsum((text_bits + 7) // 8)
        n_ids = np.diff(ends, prepend=0)
        starts = after - size
        in_text = starts - np.repeat(np.concatenate([[0], after])[ends] - text_bits, n_ids)
        at = in_text + np.repeat((byte_ends - (text_bits + 7) // 8) * 8, n_ids)
        word, shift = at >> 5, 64 - (at & 31) - size
        placed = self.codes[ids] << shift.astype(np.uint64)
        n_words = (int(byte_ends[-1]) + 3) // 4 + 1 if len(byte_ends) else 0
        # codes never share a bit, so that adding them up sets the bits
        high = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n_words)
        low = np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words + 1)
        return (high + low[:n_words]).astype(">u4").tobytes(), byte_ends, in_text

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of blocks that start at the bits ``starts`` and hold ``counts`` ids;
        all blocks are read side by side, one id of each at a time."""
        raw = np.frombuffer(data + b"\0" * 4, np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        order = np.argsort(-counts, kind="stable")
        at, left = starts[order].astype(np.int64), counts[order]
        place = (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), np.uint32)
        active = len(order)
        for step in range(int(left[0]) if active else 0):
            while left[active - 1] <= step:
                active -= 1
            at, place = at[:active], place[:active]
            key = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.top)
            out[place + step] = self.symbol[key]
            at += self.length[key]
        return out
