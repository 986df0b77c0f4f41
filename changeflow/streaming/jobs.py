"""The streamed forms of the replay jobs: goods, inbound feed, documents, stock, exchange.

Each function reads change files from a landing folder as a file stream with
the log's declared schema, applies every micro-batch with the same rules as
the batch job, and returns the table that the last complete micro-batch left.
``root`` is the job's state folder (checkpoint and snapshots); reusing it
resumes the stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.ordering import cut_in_order
from ..operators.plain import apply_plain_log
from ..operators.replay import apply_changes
from ..plans.docs import malformed_key, parse_doc_keys, unparse
from ..plans.goods import GOODS_COLS, MERGED_CALL, MERGED_ORDER, desk_op3
from ..sources.snapshots import staged
from ..sources.tables import declared_schema
from ..spec import AuditContext, TableSpec
from .batches import BatchOutput, StreamTable, latest_table, run_stream


def file_stream(
    spark: SparkSession, landing: str, log: str | StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Change files as they land in ``landing``, read with the declared schema of ``log`` or the given one."""
    r = spark.readStream.schema(log if isinstance(log, StructType) else declared_schema(log))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(landing)


def _audited_output(rp) -> BatchOutput:
    def rejects(results: DataFrame) -> DataFrame:
        r = results.filter(F.col("outcome").isin("invalid_op", "invalid_key", "null_key", "duplicate_key"))
        return r.withColumnRenamed("outcome", "reason").drop("_out_key")

    return BatchOutput(rp.table, rp.results, rejects, rp.last_key)


def _stage(spark: SparkSession, root: str):
    """Stage what a batch derives from its calls under the stream's state folder, so the new
    table and the results start from it instead of numbering the keys twice."""
    return staged(spark, f"{root.rstrip('/')}/staged")


def _keep_current(spark: SparkSession, stream: DataFrame, st: StreamTable, available_now: bool) -> DataFrame:
    q = run_stream(spark, stream, st, available_now=available_now)
    return latest_table(spark, st) if available_now else q


def stream_goods_changes(
    spark: SparkSession,
    landing: str,
    goods_path: str,
    spec: TableSpec,
    ctx: AuditContext,
    root: str,
    *,
    last_key: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep goods current from goods_changes files, with the batch replay's rules."""

    def apply(current: DataFrame, calls: DataFrame, lk: int | None) -> BatchOutput:
        rp = apply_changes(current, calls, spec, ctx, last_key=lk, reject=desk_op3(), stage=_stage(spark, root), stored=True)
        return _audited_output(rp)

    st = StreamTable(root, goods_path, declared_schema("goods"), apply, initial_last_key=last_key)
    return _keep_current(spark, file_stream(spark, landing, "goods_changes", max_files_per_trigger), st, available_now)


def stream_described_table(
    spark: SparkSession,
    landing: str,
    log_schema: StructType,
    stored_path: str,
    stored_schema: StructType,
    spec: TableSpec,
    ctx: AuditContext,
    root: str,
    *,
    last_key: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep any described audited table current from its change files, each call with its own operation code."""

    def apply(current: DataFrame, calls: DataFrame, lk: int | None) -> BatchOutput:
        return _audited_output(apply_changes(current, calls, spec, ctx, last_key=lk, stage=_stage(spark, root), stored=True))

    st = StreamTable(root, stored_path, stored_schema, apply, initial_last_key=last_key)
    return _keep_current(spark, file_stream(spark, landing, log_schema, max_files_per_trigger), st, available_now)


def stream_inbound_feed(
    spark: SparkSession,
    landing: str,
    goods_path: str,
    spec: TableSpec,
    ctx: AuditContext,
    root: str,
    *,
    last_key: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Receive inbound_feed files into goods, each row with its own operation code."""
    return stream_described_table(
        spark, landing, declared_schema("inbound_feed"), goods_path, declared_schema("goods"), spec, ctx, root,
        last_key=last_key, max_files_per_trigger=max_files_per_trigger, available_now=available_now,
    )


def stream_doc_changes(
    spark: SparkSession,
    landing: str,
    register_path: str,
    spec: TableSpec,
    ctx: AuditContext,
    namespace: str,
    root: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep doc_register current from doc_changes files; generated keys depend only on the call."""

    def apply(current: DataFrame, calls: DataFrame, lk: int | None) -> BatchOutput:
        rp = apply_changes(
            current, parse_doc_keys(calls), spec, ctx, namespace=namespace, reject=malformed_key(), stage=_stage(spark, root)
        )
        out = _audited_output(rp)
        return BatchOutput(out.table, out.results, lambda r: unparse(out.rejects(r)), None)

    st = StreamTable(root, register_path, declared_schema("doc_register"), apply)
    return _keep_current(spark, file_stream(spark, landing, "doc_changes", max_files_per_trigger), st, available_now)


def _plain_rejects(results: DataFrame) -> DataFrame:
    r = results.filter(F.col("outcome").isin("invalid_action", "null_key", "duplicate_key"))
    return r.withColumnRenamed("outcome", "reason")


def stream_stock_ops(
    spark: SparkSession,
    landing: str,
    stock_path: str,
    spec: TableSpec,
    root: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep stock current from stock_ops files with the plain replay's rules."""

    def apply(current: DataFrame, calls: DataFrame, lk: int | None) -> BatchOutput:
        rp = apply_plain_log(current, calls, spec, stage=_stage(spark, root))
        return BatchOutput(rp.table, rp.results, _plain_rejects, None)

    st = StreamTable(root, stock_path, declared_schema("stock"), apply)
    return _keep_current(spark, file_stream(spark, landing, "stock_ops", max_files_per_trigger), st, available_now)


def merged_stream(spark: SparkSession, changes_landing: str, feed_landing: str) -> DataFrame:
    """Local calls and inbound images as one stream, in the merged column layout."""
    feed = file_stream(spark, feed_landing, "inbound_feed").select(
        F.lit(0).alias("_src"), "_seq", "_op", *GOODS_COLS, "shop_id",
        F.lit(None).cast("string").alias("channel"), F.col("sent_at").alias("_ts"),
    )
    calls = file_stream(spark, changes_landing, "goods_changes").select(
        F.lit(1).alias("_src"), "_seq", "_op", *GOODS_COLS, "shop_id", "channel", F.col("arrived").alias("_ts"),
    )
    return feed.unionByName(calls)


def stream_exchange(
    spark: SparkSession,
    changes_landing: str,
    feed_landing: str,
    goods_path: str,
    spec: TableSpec,
    ctx: AuditContext,
    root: str,
    *,
    last_key: int | None = None,
    available_now: bool = True,
):
    """Apply local calls and inbound images to goods as two interleaved live streams.

    Each micro-batch holds whatever arrived on either stream; it is replayed in
    time order (inbound first on ties, then ``_seq``) with one shared key
    numbering, exactly like one exchange cycle over those rows.
    """

    def apply(current: DataFrame, calls: DataFrame, lk: int | None) -> BatchOutput:
        stage = _stage(spark, root)
        rp = apply_changes(
            current,
            cut_in_order(calls, MERGED_ORDER, stage),
            spec,
            ctx,
            last_key=lk,
            order=MERGED_ORDER,
            call_cols=MERGED_CALL,
            reject=F.when(F.col("_src") == 1, desk_op3()),
            chunk=F.col("_chunk"),
            stage=stage,
            stored=True,
        )
        return _audited_output(rp)

    st = StreamTable(
        root, goods_path, declared_schema("goods"), apply, call_cols=MERGED_CALL, initial_last_key=last_key
    )
    return _keep_current(spark, merged_stream(spark, changes_landing, feed_landing), st, available_now)
