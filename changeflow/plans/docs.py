"""Jobs on ``doc_register``, the audited document table keyed by 16-byte UUIDs.

Calls name their key as text.  The text is parsed to bytes first; text that
cannot be parsed rejects the call as ``invalid_key`` (after an unknown code,
which takes precedence).  Inserts without a key get a UUID hashed from the
central site's key namespace and the call's ``_seq``, so the same call always
gets the same key whatever the batch, partitioning or retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.uuids import uuid_binary_to_text, uuid_from_name, uuid_text_is_valid, uuid_text_to_binary
from ..operators.replay import Replay, apply_changes, outbox_feed
from ..sources.snapshots import new_run_dir, staged, write_snapshot, write_table
from ..sources.tables import table_path
from . import params
from .common import central_namespace, distinct_calls, spec, table

DOC_COLS = ["doc_key", "doc_no", "title", "shop_id", "state", "moddt"]
RAW_KEY = "_key_text"


def parse_doc_keys(calls: DataFrame, key: str = "doc_key") -> DataFrame:
    """Calls with the key text parsed to bytes; the raw text is kept in ``_key_text``."""
    return calls.withColumn(RAW_KEY, F.col(key)).withColumn(key, uuid_text_to_binary(F.col(key)))


def malformed_key(raw: str = RAW_KEY):
    """Rejection reason for key text that is present but cannot be parsed."""
    return F.when(F.col(raw).isNotNull() & ~uuid_text_is_valid(F.col(raw)), F.lit("invalid_key"))


def unparse(df: DataFrame, key: str = "doc_key") -> DataFrame:
    """Put the raw key text back in place of the parsed key."""
    return df.withColumn(key, F.col(RAW_KEY)).drop(RAW_KEY)


def doc_replay(
    spark: SparkSession,
    base: str,
    *,
    now=None,
    namespace: str | None = None,
    changes: DataFrame | None = None,
    target: DataFrame | None = None,
    check: bool = False,
    stage=None,
) -> Replay:
    """doc_changes replayed onto doc_register in ``_seq`` order, as lazy outputs."""
    t = target if target is not None else table(spark, base, "doc_register")
    c = changes if changes is not None else table(spark, base, "doc_changes", check=check)
    ns = namespace or central_namespace(spark, base)
    return apply_changes(
        t,
        parse_doc_keys(c),
        spec(spark, base, "doc_register"),
        params.context(now=now),
        namespace=ns,
        reject=malformed_key(),
        stage=stage,
    )


def doc_change_replay(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Replay doc_changes; write the rejected calls and the new register snapshot."""
    run = new_run_dir(spark, "doc_change_replay")
    rp = doc_replay(spark, base, check=True, stage=staged(spark, run), **kw)
    write_table(unparse(rp.quarantine()), f"{run}/quarantine")
    snap = write_snapshot(spark, rp.table, f"{run}/doc_register", source=table_path(base, "doc_register"))
    return spark.read.parquet(snap.data).select(*DOC_COLS)


def doc_change_outcomes(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Per distinct call: the parsed or generated key and what the replay did."""
    stage = staged(spark, new_run_dir(spark, "doc_change_outcomes"))
    rp = doc_replay(spark, base, stage=stage, **kw)
    return rp.results.select("_seq", "_op", F.col("_out_key").alias("out_key"), "outcome")


def doc_change_quarantine(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Rejected calls, malformed key text included, with the reason, in their own folder."""
    run = new_run_dir(spark, "doc_change_quarantine")
    rp = doc_replay(spark, base, stage=staged(spark, run), **kw)
    cols = list(table(spark, base, "doc_changes").columns) + ["reason"]
    write_table(unparse(rp.quarantine()).select(*cols), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine").select(*cols)


def doc_outbox(spark: SparkSession, base: str, **kw) -> DataFrame:
    """One outbound message per accepted local call of op 0 to 2."""
    stage = staged(spark, new_run_dir(spark, "doc_outbox"))
    rp = doc_replay(spark, base, stage=stage, **kw)
    return outbox_feed(rp.results, "doc_register", "out_key")


def doc_version_history(spark: SparkSession, base: str, **kw) -> DataFrame:
    """The doc_register row right after each accepted call, as an audit trail."""
    stage = staged(spark, new_run_dir(spark, "doc_version_history"))
    rp = doc_replay(spark, base, stage=stage, **kw)
    return rp.versions().select("_seq", *DOC_COLS)


def doc_key_assignment(spark: SparkSession, base: str, *, namespace: str | None = None) -> DataFrame:
    """A repeatable UUID for each distinct keyless insert call."""
    ns = namespace or central_namespace(spark, base)
    keyless = distinct_calls(table(spark, base, "doc_changes").filter((F.col("_op") == 0) & F.col("doc_key").isNull()))
    return keyless.select("_seq", uuid_from_name(ns, F.col("_seq")).alias("doc_key"))


def doc_key_to_binary(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct call's key text beside the 16 bytes it spells (NULL if malformed)."""
    c = distinct_calls(table(spark, base, "doc_changes"))
    return c.select("_seq", "doc_key", uuid_text_to_binary(F.col("doc_key")).alias("key_bin"))


def doc_key_to_text(spark: SparkSession, base: str) -> DataFrame:
    """doc_register with each binary key also as canonical upper-case UUID text."""
    d = table(spark, base, "doc_register")
    return d.select(
        "doc_key", uuid_binary_to_text(F.col("doc_key")).alias("key_text"), "doc_no", "title", "shop_id", "state", "moddt"
    )
