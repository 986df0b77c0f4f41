"""Finds the vectors with the largest inner products for many queries, exactly.

The components of a vector are its terms, and a column of a block of vectors is a term's
posting list.  For each query, the largest and smallest value in a column bound what the
term can add to a score.  The terms with the lowest bounds, which together add only a
part of the score that a vector needs to be among the best, are non-essential.  The
essential columns are traversed; a vector is then probed for the other terms, the most
promising first, only while it can still get among the best.

Each task searches its own vectors for a block of queries, and their best matches are
merged.  Queries are sent out in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.snapshots import new_run_dir, staged
from .vectors import integer_matrix, usable, width

#: A block of queries has about this many components.
BLOCK_CELLS = 1 << 21
#: Scores are computed for this many pairs at once.
PAIRS = 1 << 22
#: Share of the score to beat that all non-essential terms together may reach.
PROBED_SHARE = 0.25
#: Vectors searched first, to get scores to beat; each later window is twice as long.
FIRST_WINDOW = 64


class BestMatches:
    """The best vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries.astype(np.float64), k
        self.scores = np.full((len(ids), k), -np.inf)
        self.names = np.zeros((len(ids), k), dtype=np.int64)

    def add(self, names: np.ndarray, vectors: np.ndarray) -> None:
        """Search some vectors, after those that were added before."""
        if not len(names) or not len(self.ids):
            return
        q, to_beat = self.queries, self.scores[:, -1]
        bounds = np.maximum(q * vectors.max(axis=0), q * vectors.min(axis=0))
        order = np.argsort(bounds, axis=1)
        rest = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
        probed = np.where(to_beat > 0, (rest <= PROBED_SHARE * to_beat[:, None]).sum(axis=1), 0)
        essential = np.zeros(q.shape, dtype=bool)
        np.put_along_axis(essential, order, np.arange(q.shape[1]) >= probed[:, None], axis=1)
        rest = np.column_stack([np.zeros(len(q)), rest])
        step = max(1, PAIRS // len(names))
        for first in range(0, len(q), step):
            some = slice(first, first + step)
            used = essential[some].any(axis=0)
            scores = np.where(essential[some], q[some], 0)[:, used] @ vectors[:, used].T
            left = np.take_along_axis(rest[some], probed[some, None], axis=1)
            a, b = np.nonzero(scores + left >= to_beat[some, None])
            self._probe(a + first, b, scores[a, b], order, rest, probed, names, vectors)

    def _probe(self, a, b, scores, order, rest, probed, names, vectors) -> None:
        """Complete the scores of queries ``a`` with vectors ``b`` while they can get among the best."""
        other = names[b] != self.ids[a]
        a, b, scores = a[other], b[other], scores[other]
        for place in range(int(probed[a].max(initial=0)) - 1, -1, -1):
            on = np.flatnonzero(probed[a] > place)
            term = order[a[on], place]
            scores[on] += self.queries[a[on], term] * vectors[b[on], term]
            open_ = np.ones(len(a), dtype=bool)
            open_[on] = scores[on] + rest[a[on], place] >= self.scores[a[on], -1]
            a, b, scores = a[open_], b[open_], scores[open_]
        self._keep(a, names[b], scores)

    def _keep(self, a, names, scores) -> None:
        old = np.unique(a)
        a = np.concatenate([np.repeat(old, self.k), a])
        names = np.concatenate([self.names[old].ravel(), names])
        scores = np.concatenate([self.scores[old].ravel(), scores])
        order = np.lexsort((names, -scores, a))
        a = a[order]
        best = order[np.arange(len(a)) - np.searchsorted(a, a) < self.k].reshape(-1, self.k)
        self.names[old], self.scores[old] = names[best], scores[best]


def best_matches(
    df: DataFrame, id_col: str, vector_col: str, queries: Column, *, k: int = 20, scale: int = 64
) -> DataFrame:
    """Rows ``query_id``, ``rank`` (from 1), ``id`` and ``score``: the best ``k`` vectors for each query.

    Queries are the rows of ``df`` for which ``queries`` holds; all other rows are
    candidates, rows with the query's id are not.  A score is the inner product of
    vectors whose components are ``floor(scale * x)``; equal scores are ordered by id.
    With fewer than ``k`` candidates, all are returned.

    Ids are integers.  Rows without an id or a vector, or with NULL or non-finite
    components, take no part.  Missing components of shorter vectors add nothing.  Each
    of several query rows with one id gets its own list.
    """
    spark = df.sparkSession
    fields = [F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector")]
    good = df.where(usable(vector_col) & F.col(f"`{id_col}`").isNotNull())
    rows, asked = good.select(*fields), good.where(queries).select(*fields)
    columns = max(1, width(rows, "vector"))
    largest = int((2**53 / columns) ** 0.5)  # so that doubles hold every score exactly
    run = new_run_dir(spark, "best-matches")
    n = asked.count()
    blocks = -(-n * columns // BLOCK_CELLS)
    dealt = staged(spark, run)(asked.repartition(max(1, blocks)).withColumn("block", F.spark_partition_id()))
    schema = "query int, query_id long, id long, score long"
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    for i in range(max(1, blocks)):
        block = dealt.where(F.col("block") == i).select("id", "vector").toArrow().combine_chunks()
        ids = block["id"].to_numpy()
        vectors = integer_matrix(pa.concat_arrays(block["vector"].chunks), scale, columns, largest) if len(ids) else np.zeros((0, columns))
        sent = spark.sparkContext.broadcast((ids, vectors))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, vectors = sent.value
            found, window = BestMatches(ids, vectors, k), FIRST_WINDOW
            for batch in batches:
                names, some = batch.column(0).to_numpy(), integer_matrix(batch.column(1), scale, columns, largest).astype(np.float64)
                first = 0
                while first < len(names):
                    found.add(names[first : first + window], some[first : first + window])
                    first, window = first + window, min(2 * window, PAIRS >> 8)
            a, place = np.nonzero(found.scores > -np.inf)
            out = [a.astype(np.int32), ids[a], found.names[a, place], found.scores[a, place].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["query", "query_id", "id", "score"])

        merged = rows.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        merged.select("query_id", "rank", "id", "score").write.parquet(f"{run}/matches/block={i}")
        sent.destroy()
    return spark.read.parquet(f"{run}/matches").drop("block")


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all embeddings.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return best_matches(rows, "vec_id", "embedding", F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
