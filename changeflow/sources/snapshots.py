"""Writing tables as immutable snapshots, plus outbox and quarantine folders.

Parquet files cannot be updated in place, and overwriting the folder a frame is
being read from deletes its input.  A changed table is therefore always written
to a new folder.  Each snapshot folder holds

* ``data/``  the rows, committed by Spark's file committer (``_SUCCESS`` last);
* ``meta/``  one JSON row with the sequence value reached and the source path,
  written only after the data commit, so a snapshot with ``meta`` is complete.

A table's *current* snapshot is named by an append-only pointer folder,
``_current/v=<n>``, one per publish; readers take the highest complete version,
so they see either the old snapshot or the new one in full, never a mix.

All locations come from arguments or from the session's ``spark.checkpoint.dir``
(a folder every executor can reach); nothing is written to machine-local paths.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/changeflow/{job}/{uuid.uuid4().hex}"


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def refuse_same_path(dest: str, *sources: str | None) -> None:
    """Raise before any file is touched if ``dest`` is or contains a source."""
    d = _norm(dest)
    for s in sources:
        if s is None:
            continue
        src = _norm(s)
        if d == src or src.startswith(d + "/") or d.startswith(src + "/"):
            raise ValueError(f"refusing to write {dest}: it overlaps the source {s}")


def write_table(df: DataFrame, dest: str, *, source: str | None = None, partition_by=None, mode="errorifexists") -> str:
    """Persist ``df`` under a new folder ``dest`` (never over its source)."""
    refuse_same_path(dest, source)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(dest)
    return dest


@dataclass(frozen=True)
class Snapshot:
    """A written snapshot: its folder, the data folder inside it, and the sequence value stored with it."""
    path: str
    data: str
    last_key: int | None


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta STRING").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def read_meta(spark: SparkSession, snapshot_path: str) -> dict | None:
    """The metadata stored with a snapshot, or None if it is not complete."""
    meta = f"{snapshot_path.rstrip('/')}/meta"
    if not path_exists(spark, meta):
        return None
    row = spark.read.text(meta).first()
    return json.loads(row[0]) if row else None


def write_snapshot(
    spark: SparkSession,
    df: DataFrame,
    snapshot_path: str,
    *,
    source: str | None = None,
    last_key: int | None = None,
    extra: dict | None = None,
) -> Snapshot:
    """Write the rows, then the metadata that marks the snapshot complete."""
    refuse_same_path(snapshot_path, source)
    data = f"{snapshot_path.rstrip('/')}/data"
    df.write.mode("errorifexists").parquet(data)
    meta = {"last_key": last_key, "source": source}
    meta.update(extra or {})
    _write_meta(spark, f"{snapshot_path.rstrip('/')}/meta", meta)
    return Snapshot(snapshot_path, data, last_key)


def publish_snapshot(
    spark: SparkSession,
    df: DataFrame,
    table_root: str,
    *,
    source: str | None = None,
    last_key: int | None = None,
    extra: dict | None = None,
) -> Snapshot:
    """Write ``df`` as a new snapshot under ``table_root`` and make it current."""
    refuse_same_path(table_root, source)
    snap = write_snapshot(
        spark, df, f"{table_root.rstrip('/')}/snap-{uuid.uuid4().hex}", source=source, last_key=last_key, extra=extra
    )
    version = _current_version(spark, table_root) + 1
    _write_meta(
        spark,
        f"{table_root.rstrip('/')}/_current/v={version:012d}",
        {"snapshot": snap.path, "last_key": last_key},
    )
    return snap


def _current_version(spark: SparkSession, table_root: str) -> int:
    pointer = f"{table_root.rstrip('/')}/_current"
    if not path_exists(spark, pointer):
        return 0
    fs, p = _fs(spark, pointer)
    best = 0
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            best = max(best, int(name[2:]))
    return best


def current_snapshot(spark: SparkSession, table_root: str) -> Snapshot | None:
    """The snapshot the highest complete pointer version names, if any."""
    v = _current_version(spark, table_root)
    if v == 0:
        return None
    row = spark.read.text(f"{table_root.rstrip('/')}/_current/v={v:012d}").first()
    meta = json.loads(row[0])
    return Snapshot(meta["snapshot"], f"{meta['snapshot']}/data", meta.get("last_key"))


def fixed_dir(spark: SparkSession, kind: str, name: str) -> str:
    """The folder under the shared work root where every run keeps the same table or feed."""
    return f"{work_root(spark)}/changeflow/{kind}/{name}"


def content_id(df: DataFrame) -> str:
    """A name for a batch of rows: the same rows in any order give the same name."""
    total = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)"))
    n, s = df.agg(F.count("*"), total).first()
    return f"rows-{n}-{int(s or 0) & (1 << 64) - 1:016x}"


def append_batch(df: DataFrame, folder: str, batch: str | None = None) -> str:
    """Append one batch to a feed folder (outbox, purge list), once; returns the batch's folder.

    A batch id that is already there has been sent, so nothing is added then.
    Without an id, the rows written name the batch by their content, so it is sent
    once whatever led to it.  The rows are written under a name that readers of the
    feed skip and moved in whole, so a run that dies leaves no part of a batch behind.
    """
    spark, root = df.sparkSession, folder.rstrip("/")
    if batch is not None and path_exists(spark, f"{root}/batch={batch}"):
        return f"{root}/batch={batch}"
    fresh = f"{root}/_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(fresh)
    dest = f"{root}/batch={batch or content_id(spark.read.schema(df.schema).parquet(fresh))}"
    fs, written = _fs(spark, fresh)
    if path_exists(spark, dest):
        fs.delete(written, True)  # this run's own copy of a batch that was sent before
    elif not fs.rename(written, _fs(spark, dest)[1]):
        raise OSError(f"could not move {fresh} to {dest}")
    return dest


def staged(spark: SparkSession, folder: str):
    """A function that writes a frame under ``folder`` and returns it read back.

    Jobs that derive several outputs from one intermediate frame stage it once:
    the later plans start from the written files instead of recomputing it,
    and a lost executor costs a re-read rather than a recomputation.
    """

    def stage(df: DataFrame) -> DataFrame:
        path = f"{folder.rstrip('/')}/stage-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return stage
