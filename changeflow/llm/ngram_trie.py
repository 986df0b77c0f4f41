"""A compact n-gram trie: Elias-Fano pointers and successors, quantised probabilities, one memory-mapped buffer.

Level 1 holds words, level 2 the successors of each word, level 3 the successors of
each stored pair.  A node's successors lie side by side and in order.  Because the
word numbers start anew for each node, the node's number times the vocabulary is
added to them, which makes the whole level one rising sequence; a query searches
only the part that belongs to its context.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

#: Steps of log10 probability that 8 bits can hold.
STEP = 0.03125
_BYTE_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
#: Place of the k-th one (from 0) in each byte value.
_BYTE_SELECT = np.zeros((256, 8), dtype=np.uint8)
for _b in range(256):
    for _k, _p in enumerate(p for p in range(8) if _b >> p & 1):
        _BYTE_SELECT[_b, _k] = _p


class EliasFano:
    """A non-decreasing sequence of integers in about 2 + log2(universe / length) bits each, read in place."""

    def __init__(self, length: int, low_bits: int, lows: np.ndarray, highs: np.ndarray, ranks: np.ndarray):
        self.length, self.low_bits, self.lows, self.highs, self.ranks = length, low_bits, lows, highs, ranks

    @staticmethod
    def parts(values: np.ndarray) -> tuple[int, int, list[np.ndarray]]:
        """Length, bits of a low part, and the three arrays of the structure."""
        n = len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        highs = np.zeros((int(values[-1]) >> low_bits) + n + 8 if n else 8, dtype=np.uint8)
        highs[(values >> low_bits) + np.arange(n)] = 1
        packed = np.packbits(highs, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(_BYTE_ONES[packed])]).astype(np.uint32)
        return n, low_bits, [np.append(np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)), packed, ranks]

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        byte = np.searchsorted(self.ranks, i, side="right") - 1
        high = byte * 8 + _BYTE_SELECT[self.highs[byte], i - self.ranks[byte]] - i
        first = i * self.low_bits
        window = np.zeros(len(i), dtype=np.uint64)
        for k in range(8 if self.low_bits else 0):
            window |= self.lows[(first >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
        low = (window >> (first & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)
        return (high.astype(np.int64) << self.low_bits) | low.astype(np.int64)

    def find(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of each value between ``low`` and ``high`` (exclusive), or -1: a search for its successor there."""
        low, end = low.copy(), high
        high = high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = self.get(middle) < value[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        inside = np.flatnonzero(low < end)
        found = np.full(len(value), -1, dtype=np.int64)
        same = inside[self.get(low[inside]) == value[inside]]
        found[same] = low[same]
        return found


class NgramTrie:
    """Conditional probabilities of words after up to two words, normalised over all words.

    A stored successor has its own probability.  Any other word has the probability it
    has after the shorter context, times the context's back-off weight.
    """

    def __init__(self, buffer, layout: list[tuple[str, int, int]], shape: dict[str, tuple[int, int]], vocabulary: int):
        arrays = {name: np.frombuffer(buffer, dtype=kind, count=n, offset=at) for name, (kind, at, n) in layout}
        self.vocabulary, self.arrays = vocabulary, arrays
        self.sequences = {k: EliasFano(n, bits, *[arrays[f"{k}/{j}"] for j in range(3)]) for k, (n, bits) in shape.items()}

    @staticmethod
    def build(word_counts: np.ndarray, word_logs: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], discount: float = 0.75):
        """Serialised trie: ``(bytes, layout, shape, vocabulary)``, the arguments of ``mapped``.

        ``word_logs`` are the log10 probabilities without context.  ``levels`` has for each
        longer order the keys (context's place times the vocabulary plus the word) in order,
        and their counts.
        """
        size, blobs, shape = len(word_counts), {"word_logs": word_logs.astype(np.float64)}, {}

        def elias(name: str, values: np.ndarray) -> None:
            n, bits, parts = EliasFano.parts(values.astype(np.int64))
            shape[name] = (n, bits)
            blobs.update({f"{name}/{j}": a for j, a in enumerate(parts)})

        above, shorter = word_counts, None
        for order, (keys, counts) in enumerate(levels, 2):
            context, word = keys // size, keys % size
            elias(f"first{order}", np.searchsorted(context, np.arange(len(above) + 1)))
            elias(f"next{order}", keys)
            # Rounded down, so that the stored probabilities never sum to more than one.
            code = np.minimum(255, np.ceil(-np.log10(np.maximum(counts - discount, 1e-9) / above[context]) / STEP)).astype(np.uint8)
            blobs[f"code{order}"] = code
            chance = 10 ** (-STEP * code.astype(np.float64))
            lower = 10 ** (word_logs[word] if shorter is None else shorter(context, word))
            given = np.bincount(context, weights=chance, minlength=len(above))
            taken = np.bincount(context, weights=lower, minlength=len(above))
            back = np.log10(np.maximum(1 - given, 1e-12)) - np.log10(np.maximum(1 - taken, 1e-12))
            blobs[f"back{order}"] = back

            def shorter(context, word, keys=keys, code=code, back=back):
                """log10 probability of a word after the last word of a stored pair."""
                last = keys[context] % size
                at = np.minimum(np.searchsorted(keys, last * size + word), len(keys) - 1)
                return np.where(keys[at] == last * size + word, -STEP * code[at], back[last] + word_logs[word])

            above = counts
        layout, parts, at = [], [], 0
        for name, a in blobs.items():
            layout.append((name, (a.dtype.str, at, len(a))))
            parts.append(a.tobytes() + bytes(-a.nbytes % 8))
            at += len(parts[-1])
        return b"".join(parts), layout, shape, size

    @classmethod
    def mapped(cls, data: bytes, layout, shape, vocabulary: int) -> NgramTrie:
        """Open a serialised trie through a memory-mapped file that vanishes with the process."""
        with tempfile.TemporaryFile() as f:
            f.write(data)
            f.flush()
            return cls(mmap.mmap(f.fileno(), len(data), access=mmap.ACCESS_READ), layout, shape, vocabulary)

    def child(self, order: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place of each word among the successors of its context, or -1; negative contexts or words have none."""
        found = np.full(len(context), -1, dtype=np.int64)
        real = np.flatnonzero((context >= 0) & (word >= 0))
        if len(real) and self.sequences[f"next{order}"].length:
            c, first = context[real], self.sequences[f"first{order}"]
            key = c * self.vocabulary + word[real]
            found[real] = self.sequences[f"next{order}"].find(key, first.get(c), first.get(c + 1))
        return found

    def log10(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of ``word`` after ``before``, ``last``; -1 stands for a word outside the vocabulary or for none.

        For a ``word`` of -1, this is the back-off weight alone, to be added to its
        probability without context.
        """
        pair = self.child(2, before, last)
        triple, double = self.child(3, pair, word), self.child(2, last, word)
        single = np.where(word >= 0, self.arrays["word_logs"][np.maximum(word, 0)], 0.0)
        out = np.where(last >= 0, self.arrays["back2"][np.maximum(last, 0)], 0.0) + single
        seen = double >= 0
        out[seen] = -STEP * self.arrays["code2"][double[seen]]
        stored = pair >= 0
        out[stored] += self.arrays["back3"][pair[stored]]
        seen = triple >= 0
        out[seen] = -STEP * self.arrays["code3"][triple[seen]]
        return out
