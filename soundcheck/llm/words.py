"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes outside a set of separators.  Each word has a 64-bit hash, so
runs of words can be compared without building strings.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)

#: Separators of plain words: space and the control characters 0x09 to 0x0D.
WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: Separators of bare words: every ASCII character but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=4)
def _solid(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=U64)


class Words:
    """Words of a column of texts.

    ``starts``/``ends``: byte range of each word in ``data``; ``first``: index of each text's
    first word, with one more entry at the end; ``hashes``: one 64-bit number per word.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE, lower: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        data, bounds = data[bounds[0]: bounds[-1]], bounds - bounds[0]
        if lower:
            data = _lower()[data]
        self.data = data
        solid = _solid(separators)[data]
        filled = bounds[:-1][bounds[1:] > bounds[:-1]]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[filled] = solid[filled]
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        finishes = solid.copy()
        finishes[:-1] &= ~solid[1:]
        finishes[last] = solid[last]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Read each word eight bytes at a time; only words with bytes left take another step."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        hashes = left.astype(U64) * STEP
        words = slice(None)
        while len(at):
            part = eight[at] & _KEEP[np.minimum(left, 8)]
            hashes[words] = mixed(hashes[words] + part) * STEP
            more = np.flatnonzero(left > 8)
            words = more if isinstance(words, slice) else words[more]
            at, left = at[more] + 8, left[more] - 8
        return hashes

    def __len__(self) -> int:
        return len(self.first) - 1

    def runs(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each word on; the last ``n - 1`` places are left out.

        Runs may reach into the next text: see ``whole``.
        """
        if len(self.hashes) < n:
            return np.empty(0, U64)
        factor = mixed(np.array([seed + 1], dtype=U64) * STEP)[0] | U64(1)
        power, width, total, done, scale = self.hashes, 1, None, 0, U64(1)
        with np.errstate(over="ignore"):
            while True:  # power[i] covers `width` words; join the widths that n's bits name
                if n & width:
                    part = power[done: done + len(self.hashes) - n + 1]
                    total = part.copy() if total is None else total + part * scale
                    done += width
                    scale = scale * factor
                if 2 * width > n:
                    return mixed(total)
                power = power[:-width] + power[width:] * factor
                factor = factor * factor
                width *= 2

    def whole(self, n: int) -> np.ndarray:
        """For each place of ``runs``: whether all ``n`` words belong to one text."""
        count = max(0, len(self.hashes) - n + 1)
        inside = np.zeros(count + 1, dtype=np.int32)
        begin, end = self.first[:-1], self.first[1:] - n + 1
        kept = end > begin
        np.add.at(inside, begin[kept], 1)
        np.add.at(inside, end[kept], -1)
        return np.cumsum(inside)[:count] > 0
