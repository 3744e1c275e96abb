"""Words of many texts at once, as numpy arrays over the Arrow buffers of a batch.

A word is a run of bytes other than the ASCII blanks (space and 0x09-0x0D).  Words
and word windows are compared by 64-bit polynomial hashes, computed with prefix sums
so that the cost is a few vector operations per byte, not a Python step per word.
Batches are cut into slices of a few megabytes (never inside a text), which bounds
the memory of a task whatever the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_STEP = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n or more."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, HASH_STEP)
        have = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
            for b in (base, pow(base, -1, 1 << 64))
        )
        if size == HASH_STEP:  # longer ones serve one giant word or text and are not kept
            _powers[base] = have
    return have


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_STEP, "right")))
        at = int(starts[i])
        part = buf[at : int(ends[j - 1])]
        up, down = powers(_BYTE_BASE, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


@dataclass
class Texts:
    """The texts of a slice, back to back in ``buf``; text i is buf[offsets[i]:offsets[i + 1]]."""

    buf: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> list[str]:
        data, cut = self.buf.tobytes(), self.offsets.tolist()
        return [data[a:b].decode() for a, b in zip(cut[:-1], cut[1:], strict=True)]

    @cached_property
    def blank(self) -> np.ndarray:
        return BLANK[self.buf]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last one."""
        word = ~self.blank
        first, last = word.copy(), word.copy()
        first[1:] &= self.blank[:-1]
        last[:-1] &= self.blank[1:]
        full = np.flatnonzero(np.diff(self.offsets))
        at = self.offsets[full]
        first[at] = word[at]
        at = self.offsets[full + 1] - 1
        last[at] = word[at]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text i have the numbers word_offsets[i] to word_offsets[i + 1]."""
        return np.searchsorted(self.spans[0], self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.buf, *self.spans)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words inside one text."""
        ends = np.repeat(self.word_offsets[1:], self.n_words)
        first = np.flatnonzero(np.arange(len(ends)) + n <= ends)
        return first, window_hashes(self.hashes, n)[first]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of words i to i + n for each i; the last n - 1 entries stand for nothing."""
    out = np.zeros(len(words), np.uint64)
    step = max(HASH_STEP - n, n)
    for at in range(0, len(words) - n + 1, step):
        part = words[at : at + step + n - 1]
        up, down = powers(_WORD_BASE, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        m = len(part) - n + 1
        out[at : at + m] = (total[n:] - total[:m]) * down[:m]
    return mix(out)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, end row, texts) of consecutive slices of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, end, Texts(buf[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end
