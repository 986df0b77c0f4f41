"""Shared text helpers: columns computed per document in Arrow batches, and hashed words.

``with_text_columns`` is the one place where document texts reach Python.  It
keeps every input column, hands the texts to a function in slices of bounded
size, and adds the columns that function returns.  ``HashedWords`` splits a
slice into words and hashes each word to 64 bits with numpy, without a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

#: Texts handed to a function at once hold about this many bytes (one longer text is handed over alone).
SLICE_BYTES = 1 << 20
#: Words are hashed in runs that cover about this many bytes.
RUN_BYTES = 1 << 18

_WHITE = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def slices(texts: Sequence[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of texts of bounded size, each with the position of its first text; NULL becomes b''."""
    first, group, size = 0, [], 0
    for i, t in enumerate(texts):
        t = t or b""
        if group and size + len(t) > SLICE_BYTES:
            yield first, group
            first, group, size = i, [], 0
        group.append(t)
        size += len(t)
    if group:
        yield first, group


def with_text_columns(
    df: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[list[bytes]], dict[str, Sequence]]],
    fields: StructType | str,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with the columns ``fields`` added, computed from the UTF-8 bytes of ``text_col``.

    ``make`` runs once per task and returns the function applied to each slice of
    texts; that function returns one sequence per field.  Input columns named
    like a new column are replaced.  Each text crosses to Python once, and comes back
    only with ``keep_text``.
    """
    fields = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new and (keep_text or c != text_col)]
    types = [(f.name, to_arrow_type(f.dataType)) for f in fields]
    row = F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(True).alias("__row")).alias("row")
    place = kept.index(text_col) if text_col in kept and isinstance(df.schema[text_col].dataType, StringType) else None
    packed = df.select(row) if place is not None else df.select(row, F.col(f"`{text_col}`").cast("binary").alias("text"))
    schema = StructType().add("row", packed.schema["row"].dataType)
    for f in fields:
        schema = schema.add(f.name, f.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            rows = batch.column(0)
            texts = batch.column(1) if place is None else rows.field(place).cast(pa.large_binary())
            for first, group in slices(texts.to_pylist()):
                out = apply(group)
                cols = [v if isinstance(v := out[n], pa.Array) else pa.array(v, type=t) for n, t in types]
                yield pa.RecordBatch.from_arrays([rows.slice(first, len(group)), *cols], ["row", *[n for n, _ in types]])

    done = packed.mapInArrow(run, schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in kept], *[F.col(f"`{n}`") for n, _ in types])


def _mix(h: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of two arrays of hashes."""
    return _mix(a * np.uint64(_MULTIPLIER) + b + np.uint64(1))


class HashedWords:
    """Splits texts into words and hashes each word, ignoring the case of A-Z.

    ``separators`` are the ASCII bytes that are no part of a word; bytes from
    0x80 on always are, so UTF-8 characters stay whole.  A word's hash is a
    polynomial of its bytes modulo 2**64, taken from running sums.
    """

    def __init__(self, separators: bytes = _WHITE, fold: bool = True):
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        self.inside[0x0A] = False
        values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold:
            values[65:91] = values[97:123]
        self.values = values
        self._powers(RUN_BYTES * 2)

    def _powers(self, n: int) -> None:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        self.power, self.inverse = (
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, m, dtype=np.uint64))])
            for m in (_MULTIPLIER, inverse)
        )

    def spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        edge = np.diff(np.concatenate([[False], self.inside[data], [False]]).view(np.int8))
        return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; spans are in order and do not overlap."""
        out = np.empty(len(starts), dtype=np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + RUN_BYTES, side="right")))
            low, high = int(starts[i]), int(ends[j - 1])
            if high - low >= len(self.power):
                self._powers(high - low)
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(self.values[data[low:high]] * self.power[: high - low], out=sums[1:])
            s, e = starts[i:j] - low, ends[i:j] - low
            out[i:j] = (sums[e] - sums[s]) * self.inverse[s]
            i = j
        return _mix(out ^ (ends - starts).astype(np.uint64))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (with the total at the end)."""
        data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        starts, ends = self.spans(data)
        begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
        return self.hashes(data, starts, ends), np.searchsorted(starts, begins)
