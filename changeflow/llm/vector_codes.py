"""Compresses vectors to short codes with codebooks trained in exact integers.

Each vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in a codebook of its position.  The codebooks come from several rounds
over all vectors: assign every part to its nearest entry, then move each entry to the
mean of its parts.

To keep the rounds cheap, the parts of some thousand vectors at a time are sorted along
a Hilbert curve and cut into flat blocks of neighbours.  A block stores the box around
its parts and their sum.  In each round the distances from the box to the entries leave
a shortlist: the entries that can be nearest to any point of the box.  If one is left,
the block's sum is all that the round needs; otherwise the parts are compared with the
shortlist alone.  All of this is integer arithmetic, so the result doesn't depend on how
the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.snapshots import new_run_dir, staged
from .vectors import integer_matrix, usable, width

#: Vectors that are sorted together.
GROUP_ROWS = 4096
#: Parts in a block.
BLOCK_ROWS = 32
NEW = ("code", "error")


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points (one a row) along a Hilbert curve through the box around them.

    Up to 63 coordinates count, with as many leading bits each as fit into 63.
    """
    axes = (points - points.min(axis=0)).T[:63].astype(np.uint64)
    bits = 63 // len(axes)
    scale = max(0, int(axes.max()).bit_length() - bits)
    axes = axes >> np.uint64(scale)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in axes:
            turned = (axis & bit) != 0
            swap = np.where(turned, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros(axes.shape[1], dtype=np.uint64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros(axes.shape[1], dtype=np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << np.uint64(1) | ((axis ^ flip) >> np.uint64(level) & np.uint64(1))
    return np.argsort(key, kind="stable")


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each box, as booleans of boxes by entries.

    An entry stays out if all of the box is nearer to another one, the entry with the
    smallest distance to the box's far corner.
    """
    far = (np.maximum(np.abs(book - low[:, None]), np.abs(book - high[:, None])) ** 2).sum(axis=2)
    best = book[far.argmin(axis=1)][:, None]
    # The difference of two squared distances is linear, so its least value lies in a corner.
    apart = 2 * (best - book)
    least = np.minimum(apart * low[:, None], apart * high[:, None]).sum(axis=2)
    return least + (book**2).sum(axis=1) - (best**2).sum(axis=2) <= 0


def nearest(points: np.ndarray, block: np.ndarray, short: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, and its squared distance; ``block`` is the place of the point's shortlist.

    Ties go to the lower index.
    """
    code, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for i, entry in enumerate(book):
        rows = np.flatnonzero(short[block, i])
        distance = ((points[rows] - entry) ** 2).sum(axis=1)
        nearer = distance < least[rows]
        code[rows[nearer]], least[rows[nearer]] = i, distance[nearer]
    return code, least


def sorted_blocks(df: DataFrame, vector_col: str, parts: int, columns: int, scale: int) -> DataFrame:
    """Groups of vectors, one a row: the other columns of their rows (``rows``) and the blocks of each part.

    ``place`` holds the row of each sorted part, ``points`` the parts, and ``low``,
    ``high`` and ``total`` the box and sum of each block.
    """
    kept = F.struct(F.lit(True).alias("__row"), *[F.col(f"`{c}`") for c in df.columns if c != vector_col]).alias("row")
    packed = df.select(kept, F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    row = packed.schema["row"].dataType.simpleString()
    binaries = ["place", "points", "low", "high", "total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP_ROWS):
                some = batch.slice(first, GROUP_ROWS)
                vectors, n = integer_matrix(some.column(1), scale, columns), some.num_rows
                starts = np.arange(0, n, BLOCK_ROWS)
                found = {k: [] for k in binaries}
                for part in np.split(vectors, parts, axis=1):
                    place = hilbert_order(part)
                    part = part[place]
                    found["place"].append(place.astype("<i4"))
                    found["points"].append(part.astype("<i4"))
                    found["low"].append(np.minimum.reduceat(part, starts).astype("<i4"))
                    found["high"].append(np.maximum.reduceat(part, starts).astype("<i4"))
                    found["total"].append(np.add.reduceat(part, starts).astype("<i8"))
                rows = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([some.column(0)]))
                cells = [pa.array([b"".join(a.tobytes() for a in found[k])], pa.binary()) for k in binaries]
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), rows, *cells], ["n", "rows", *binaries])

    return packed.mapInArrow(run, f"n int, rows array<{row}>, " + ", ".join(f"{k} binary" for k in binaries))


class _Group:
    """The numbers of one row of :func:`sorted_blocks`, by part."""

    def __init__(self, row: dict, parts: int, size: int):
        self.n, self.block = row["n"], np.arange(row["n"]) // BLOCK_ROWS
        self.count = np.bincount(self.block)
        read = lambda k, kind, *shape: np.frombuffer(row[k], dtype=kind).reshape(parts, *shape).astype(np.int64)
        self.points, self.low, self.high = (read(k, "<i4", -1, size) for k in ("points", "low", "high"))
        self.total = read("total", "<i8", -1, size)
        self.place = read("place", "<i4", -1) if "place" in row else None


def _sums(group: _Group, books: np.ndarray, sums: np.ndarray) -> None:
    """Add the parts nearest to each entry, and in the last column their number, to ``sums``."""
    for p, book in enumerate(books):
        short = shortlists(group.low[p], group.high[p], book)
        sole = short.sum(axis=1) == 1
        code, blocks = short[sole].argmax(axis=1), np.column_stack([group.total[p], group.count])
        np.add.at(sums[p], code, blocks[sole])
        rows = np.flatnonzero(~sole[group.block])
        points = group.points[p][rows]
        code, _ = nearest(points, group.block[rows], short, book)
        np.add.at(sums[p], code, np.column_stack([points, np.ones(len(rows), np.int64)]))


def train_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """The codebooks (parts by entries by components) after some rounds; an entry without parts stays."""
    parts, _, size = books.shape
    numbers = blocks.select("n", "points", "low", "high", "total")
    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], size + 1), dtype=np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    _sums(_Group(row, parts, size), books, sums)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "total"])

        found = numbers.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros((*books.shape[:2], size + 1), dtype=np.int64)
        for at, total in found:
            sums.flat[at] = total
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
    return books


def compress_vectors(
    df: DataFrame, id_col: str, vector_col: str, *, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``df`` without their vectors, with ``code`` and ``error``; and the codebooks.

    Components are taken as ``floor(scale * x)``.  ``code`` holds two hex digits for each
    part, ``error`` is the squared distance between the vector and its entries.  Codebooks
    start from the vectors with the smallest ids; equal ids are ordered by their vectors.

    Rows without a vector, or with NULL or non-finite components, are left out.  Shorter
    vectors are filled up with zeros, all of them to a length that the parts divide.
    Input columns named ``code`` or ``error`` are replaced.  An empty table gives no rows
    and codebooks without entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits hold 1 to 256 entries")
    spark = df.sparkSession
    good = df.where(usable(vector_col)).select(*[f"`{c}`" for c in df.columns if c.lower() not in NEW])
    size = max(1, -(-width(good, vector_col) // parts))
    vector = F.col(f"`{vector_col}`").cast("array<double>").alias("vector")
    first = good.select(F.col(f"`{id_col}`").alias("id"), vector).orderBy("id", "vector").limit(entries).select("vector")
    starts = pa.array([r[0] for r in first.collect()], pa.list_(pa.float64()))
    books = np.stack(np.split(integer_matrix(starts, scale, size * parts), parts, axis=1))
    blocks = staged(spark, new_run_dir(spark, "vector-codes"))(sorted_blocks(good, vector_col, parts, size * parts, scale))
    if len(starts):
        books = train_codebooks(blocks, books, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                group = _Group({k: one.column(k)[0].as_py() for k in one.schema.names if k != "rows"}, parts, size)
                codes, error = np.zeros((group.n, parts), np.uint8), np.zeros(group.n, np.int64)
                for p, book in enumerate(books):
                    short = shortlists(group.low[p], group.high[p], book)
                    code, distance = nearest(group.points[p], group.block, short, book)
                    codes[group.place[p], p] = code
                    error[group.place[p]] += distance
                text = codes.tobytes().hex()
                code = pa.array([text[j : j + 2 * parts] for j in range(0, len(text), 2 * parts)], pa.string())
                yield pa.RecordBatch.from_arrays([one.column("rows").flatten(), code, pa.array(error)], ["row", *NEW])

    schema = StructType().add("row", blocks.schema["rows"].dataType.elementType).add("code", "string").add("error", "long")
    out = blocks.mapInArrow(encode, schema)
    return out.select(*[F.col("row").getField(c).alias(c) for c in good.columns if c != vector_col], *NEW), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with 8 codebooks of 16 entries.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of all vectors with
    that label, those without one together) and ``codebooks_sha256``.
    """
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    found, books = compress_vectors(rows, "vec_id", "embedding")
    found = staged(spark, new_run_dir(spark, "embedding-codes"))(found)
    totals = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return found.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
