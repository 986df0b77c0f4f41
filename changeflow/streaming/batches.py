"""Keeping a table current from a stream of change files, one snapshot per micro-batch.

Structured Streaming reads the change files as they land and hands each
micro-batch to :func:`apply_micro_batch` through ``foreachBatch``.  The stream's
checkpoint records which files were read; this module makes the table side
safe to repeat:

* every micro-batch is written to its own folder ``batches/<id>/<attempt>/``
  holding the new table (``data``), the per-call results (``results``), the
  rejected calls (``quarantine``) and ``meta`` with the sequence value reached.
  A batch is complete once ``commits`` holds an empty file for it, whose name
  tells the attempt and the range of the batch's calls: one listing finds them all;
* a batch id that is already complete is skipped, so a micro-batch that Spark
  runs again after a failure changes nothing;
* the calls of a micro-batch are first written down: Spark hands them over as whole
  rows that each use would read again in full, while files give only what is asked for;
* calls that an earlier batch already applied (a file delivered twice, a call
  repeated across files) are looked up by their identifying columns alone in the
  results of those earlier batches whose range of calls overlaps the new one's;
  only if some are found is the micro-batch written anew without them;
* a failed attempt leaves a folder that no commit names; it is never read and
  never deleted, and the retry writes a new attempt folder.

Each micro-batch rewrites the whole table, as a snapshot must.  The previous
snapshot is read from storage, so lineage never grows from batch to batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.snapshots import _fs, path_exists, staged


@dataclass
class BatchOutput:
    """What applying one micro-batch produced (all lazy).

    ``rejects`` turns the per-call results, once written and read back, into
    the quarantined calls with their reason.
    """

    table: DataFrame
    results: DataFrame
    rejects: Callable[[DataFrame], DataFrame]
    last_key: int | None = None


# Applies the new calls to the current table: (current, calls, last_key) -> output.
ApplyFn = Callable[[DataFrame, DataFrame, "int | None"], BatchOutput]


@dataclass(frozen=True)
class StreamTable:
    """Where a streamed table keeps its state, and how a batch is applied."""

    root: str
    initial: str
    table_schema: StructType
    apply: ApplyFn
    call_cols: tuple = ("_seq",)
    order_col: str = "_seq"
    initial_last_key: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    @property
    def batches(self) -> str:
        return f"{self.root.rstrip('/')}/batches"

    @property
    def commits(self) -> str:
        return f"{self.root.rstrip('/')}/commits"


@dataclass(frozen=True)
class Committed:
    """A complete micro-batch: its id, the attempt folder that holds it and the range of its calls (None if it had none)."""
    batch_id: int
    path: str
    low: int | None
    high: int | None
    spark: SparkSession

    @property
    def meta(self) -> dict:
        return _read_meta(self.spark, f"{self.path}/meta")

    @property
    def data(self) -> str:
        return f"{self.path}/data"

    @property
    def results(self) -> str:
        return f"{self.path}/results"


def _read_meta(spark: SparkSession, meta_dir: str) -> dict:
    """The JSON line of a committed ``meta`` folder, read through the file system (no Spark job)."""
    fs, p = _fs(spark, meta_dir)
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("part-"):
            stream = fs.open(st.getPath())
            try:
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.strip():
                return json.loads(text.strip().splitlines()[0])
    raise ValueError(f"{meta_dir}: no metadata line")


def committed_batches(spark: SparkSession, st: StreamTable) -> list[Committed]:
    """Complete batches in id order, from one listing; of several commits of a batch the first name counts."""
    if not path_exists(spark, st.commits):
        return []
    fs, p = _fs(spark, st.commits)
    found = {}
    for name in sorted(s.getPath().getName() for s in fs.listStatus(p)):
        batch, attempt, low, high = name.split("_")
        span = (int(low), int(high)) if low else (None, None)
        found.setdefault(int(batch), Committed(int(batch), f"{st.batches}/{batch}/{attempt}", *span, spark))
    return list(found.values())


def _commit(spark: SparkSession, st: StreamTable, batch_id: int, attempt: str, span: tuple) -> Committed:
    """Mark an attempt of a batch, whose files are all written, as complete."""
    low, high = ("" if v is None else v for v in span)
    fs, p = _fs(spark, f"{st.commits}/{batch_id:012d}_{attempt}_{low}_{high}")
    fs.create(p, False).close()
    return Committed(batch_id, f"{st.batches}/{batch_id:012d}/{attempt}", *span, spark)


def current_table(
    spark: SparkSession, st: StreamTable, batches: Sequence[Committed], before: int | None = None
) -> tuple[DataFrame, int | None, list[Committed]]:
    """The table as of the last complete batch (before ``before``), its last key, and the batches up to it."""
    done = [c for c in batches if before is None or c.batch_id < before]
    if done:
        last = done[-1]
        return spark.read.schema(st.table_schema).parquet(last.data), last.meta.get("last_key"), done
    return spark.read.schema(st.table_schema).parquet(st.initial), st.initial_last_key, done


def unseen_calls(
    spark: SparkSession, calls: DataFrame, span: tuple, done: Sequence[Committed], st: StreamTable
) -> DataFrame:
    """Drop the calls that an earlier complete batch already took (applied or rejected).

    ``span`` is the range of the calls; only results of batches that overlap it are read.
    """
    low, high = span
    near = [c.results for c in done if low is not None and c.low is not None and c.low <= high and c.high >= low]
    if not near:
        return calls
    prior = spark.read.parquet(*near).select(*st.call_cols).filter(F.col(st.order_col).between(low, high))
    ids = list(st.call_cols)
    again = calls.select(*ids).join(prior, ids, "left_semi").distinct()
    return calls if again.isEmpty() else calls.join(again, ids, "left_anti")


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta STRING").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def apply_micro_batch(spark: SparkSession, st: StreamTable, calls: DataFrame, batch_id: int) -> Committed | None:
    """Apply one micro-batch and commit its snapshot; skip a batch that is already complete."""
    every = committed_batches(spark, st)
    if any(c.batch_id == batch_id for c in every):
        return None
    current, last_key, done = current_table(spark, st, every, before=batch_id)
    stage = staged(spark, f"{st.root.rstrip('/')}/staged")
    calls = stage(calls)
    span = tuple(calls.agg(F.min(st.order_col), F.max(st.order_col)).first())
    fresh = unseen_calls(spark, calls, span, done, st)
    if fresh is not calls:
        fresh = stage(fresh)
    out = st.apply(current, fresh, last_key)
    attempt = uuid.uuid4().hex
    folder = f"{st.batches}/{batch_id:012d}/{attempt}"
    out.results.write.mode("errorifexists").parquet(f"{folder}/results")
    written = spark.read.parquet(f"{folder}/results")
    out.rejects(written).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    out.table.write.mode("errorifexists").parquet(f"{folder}/data")
    _write_meta(spark, f"{folder}/meta", {"batch_id": batch_id, "last_key": out.last_key})
    return _commit(spark, st, batch_id, attempt, span)


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    st: StreamTable,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream into ``st`` and, for an available-now run, wait for it to finish.

    ``stream`` is a streaming DataFrame of calls.  With ``available_now`` the
    query takes every file present at start, in as many micro-batches as the
    source options allow, and stops; otherwise it keeps running on
    ``processing_time`` triggers and the started query is returned.
    """

    def on_batch(df: DataFrame, batch_id: int) -> None:
        apply_micro_batch(df.sparkSession, st, df, batch_id)

    w = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", st.checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.trigger(processingTime=processing_time or "1 minute").start()


def latest_table(spark: SparkSession, st: StreamTable) -> DataFrame:
    """The table as the last complete micro-batch left it (the initial table before any)."""
    return current_table(spark, st, committed_batches(spark, st))[0]
