"""Monotone integer sequences in Elias-Fano form, searched for many values at once.

The upper bits of the values are kept in unary, as one bit vector; the lower bits in whole bytes.  An
index takes about two bits and the lower bytes, and is found without unpacking the sequence.
"""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(array: np.ndarray) -> np.ndarray:
    """The same array in a memory-mapped file without a name, which goes when the array does."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        file.write(array.tobytes())
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class EliasFano:
    def __init__(self, values: np.ndarray):
        """``values`` are unsigned 64-bit integers that never fall."""
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.width = -(-max(spread, 1).bit_length() // 8)
        self.shift = np.uint64(8 * self.width)
        if self.width > 7:
            self.width, self.shift = 7, np.uint64(56)
        self.lows = mapped(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]))
        highs = (values >> self.shift).astype(np.int64)
        ones = highs + np.arange(self.size)
        bits = np.zeros((int(ones[-1]) // 64 + 2 if self.size else 1) * 64, bool)
        bits[ones] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.words = mapped(words)
        counts = np.bitwise_count(words).astype(np.int64)
        self.ones_before = np.cumsum(counts) - counts
        self.zeros_before = np.arange(len(words)) * 64 - self.ones_before

    def select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Positions of the set (or else the unset) bits with these ranks."""
        before = self.ones_before if ones else self.zeros_before
        at = np.searchsorted(before, ranks, side="right") - 1
        word = self.words[at] if ones else ~self.words[at]
        left, place = ranks - before[at], np.zeros(len(ranks), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(word & np.uint64((1 << half) - 1))
            up = left >= below
            left = left - np.where(up, below, 0)
            word = np.where(up, word >> np.uint64(half), word)
            place += up * half
        return at * 64 + place

    def low(self, at: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(at), 8), np.uint8)
        whole[:, : self.width] = self.lows[at]
        return whole.view(np.uint64).ravel()

    def get(self, at: np.ndarray) -> np.ndarray:
        highs = (self.select(at, ones=True) - at).astype(np.uint64)
        return highs << self.shift | self.low(at)

    def search(self, values: np.ndarray) -> np.ndarray:
        """For each value the place of the first element that is not smaller; the size if there is none."""
        if not self.size:
            return np.zeros(len(values), np.int64)
        highs = (values >> self.shift).astype(np.int64)
        last = int(self.zeros_before[-1]) + 63 - int(np.bitwise_count(self.words[-1]))
        highs = np.minimum(highs, last)
        ends = self.select(highs, ones=False) - highs
        starts = np.where(highs > 0, self.select(np.maximum(highs - 1, 0), ones=False) - highs + 1, 0)
        wanted = values & np.uint64((1 << int(self.shift)) - 1)
        open_ones = np.flatnonzero(starts < ends)
        while len(open_ones):
            low, high = starts[open_ones], ends[open_ones]
            middle = (low + high) >> 1
            smaller = self.low(middle) < wanted[open_ones]
            starts[open_ones] = low = np.where(smaller, middle + 1, low)
            ends[open_ones] = high = np.where(smaller, high, middle)
            open_ones = open_ones[low < high]
        return starts
