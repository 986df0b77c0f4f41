"""Every job with reference SQL returns the SQL's rows, on the small set and the odd set.

The odd set holds NULLs, repeated rows, repeated keys and a column description
in which ``log_user`` has no login domain.
"""

import pytest

from changeflow.plans import (
    audits, audits_sql, copies, copies_sql, deliveries, deliveries_sql, docs, docs_sql, goods, goods_sql, history, history_sql,
    partners, partners_sql, reports, reports_sql, stock, stock_sql,
)

from .oracle import diff

JOBS = {
    "goods_audited_insert": (goods.goods_audited_insert, goods_sql.GOODS_AUDITED_INSERT),
    "goods_patch": (goods.goods_patch, goods_sql.GOODS_PATCH),
    "goods_soft_delete": (goods.goods_soft_delete, goods_sql.GOODS_SOFT_DELETE),
    "goods_exchange_upsert": (goods.goods_exchange_upsert, goods_sql.GOODS_EXCHANGE_UPSERT),
    "goods_key_assignment": (goods.goods_key_assignment, goods_sql.GOODS_KEY_ASSIGNMENT),
    "patch_fallback_values": (goods.patch_fallback_values, goods_sql.PATCH_FALLBACK_VALUES),
    "change_time_stamp": (goods.change_time_stamp, goods_sql.CHANGE_TIME_STAMP),
    "change_login_stamp": (goods.change_login_stamp, goods_sql.CHANGE_LOGIN_STAMP),
    "change_author_stamp": (goods.change_author_stamp, goods_sql.CHANGE_AUTHOR_STAMP),
    "state_bit_update": (goods.state_bit_update, goods_sql.STATE_BIT_UPDATE),
    "goods_outbox": (goods.goods_outbox, goods_sql.GOODS_OUTBOX),
    "exchange_cycle": (goods.exchange_cycle, goods_sql.EXCHANGE_CYCLE),
    "goods_snapshot_publish": (goods.goods_snapshot_publish, goods_sql.GOODS_CHANGE_REPLAY),
    "purge_soft_deleted": (goods.purge_soft_deleted, goods_sql.PURGE_SOFT_DELETED),
    "goods_delta_images": (goods.goods_delta_images, goods_sql.GOODS_DELTA_IMAGES),
    "inbound_quarantine": (goods.inbound_quarantine, goods_sql.INBOUND_QUARANTINE),
    "goods_change_replay": (goods.goods_change_replay, goods_sql.GOODS_CHANGE_REPLAY),
    "goods_change_outcomes": (goods.goods_change_outcomes, goods_sql.GOODS_CHANGE_OUTCOMES),
    "goods_change_quarantine": (goods.goods_change_quarantine, goods_sql.GOODS_CHANGE_QUARANTINE),
    "goods_last_key": (goods.goods_last_key, goods_sql.GOODS_LAST_KEY),
    "daily_batch_replay": (goods.daily_batch_replay, goods_sql.GOODS_CHANGE_REPLAY),
    "inbound_feed_receive": (goods.inbound_feed_receive, goods_sql.INBOUND_FEED_RECEIVE),
    "shop_image_replication": (goods.shop_image_replication, goods_sql.SHOP_IMAGE_REPLICATION),
    "desk_edit_apply": (goods.desk_edit_apply, goods_sql.DESK_EDIT_APPLY),
    "goods_view": (goods.goods_view, goods_sql.GOODS_VIEW),
    "goods_masked_write": (goods.goods_masked_write, goods_sql.GOODS_MASKED_WRITE),
    "live_goods": (goods.live_goods, goods_sql.LIVE_GOODS),
    "soft_deleted_goods": (goods.soft_deleted_goods, goods_sql.SOFT_DELETED_GOODS),
    "snapshot_diff": (goods.snapshot_diff, goods_sql.SNAPSHOT_DIFF),
    "goods_version_history": (goods.goods_version_history, goods_sql.GOODS_VERSION_HISTORY),
    "inbound_acknowledgements": (goods.inbound_acknowledgements, goods_sql.INBOUND_ACKNOWLEDGEMENTS),
    "stock_select": (stock.stock_select, stock_sql.STOCK_SELECT),
    "stock_key_match": (stock.stock_key_match, stock_sql.STOCK_KEY_MATCH),
    "stock_insert": (stock.stock_insert, stock_sql.STOCK_INSERT),
    "stock_update": (stock.stock_update, stock_sql.STOCK_UPDATE),
    "stock_delete": (stock.stock_delete, stock_sql.STOCK_DELETE),
    "stock_key_violations": (stock.stock_key_violations, stock_sql.STOCK_KEY_VIOLATIONS),
    "stock_ops_apply": (stock.stock_ops_apply, stock_sql.STOCK_OPS_APPLY),
    "stock_ops_rejects": (stock.stock_ops_rejects, stock_sql.STOCK_OPS_REJECTS),
    "stock_ops_outcomes": (stock.stock_ops_outcomes, stock_sql.STOCK_OPS_OUTCOMES),
    "goods_key_violations": (goods.goods_key_violations, goods_sql.GOODS_KEY_VIOLATIONS),
    "invalid_op_calls": (reports.invalid_op_calls, reports_sql.INVALID_OP_CALLS),
    "spec_usability": (reports.spec_usability, reports_sql.SPEC_USABILITY),
    "stale_image_report": (reports.stale_image_report, reports_sql.STALE_IMAGE_REPORT),
    "shop_exchange_summary": (reports.shop_exchange_summary, reports_sql.SHOP_EXCHANGE_SUMMARY),
    "hot_key_report": (reports.hot_key_report, reports_sql.HOT_KEY_REPORT),
    "redelivered_calls": (reports.redelivered_calls, reports_sql.REDELIVERED_CALLS),
    "change_log_intake": (reports.change_log_intake, reports_sql.CHANGE_LOG_INTAKE),
    "orphan_stock": (reports.orphan_stock, reports_sql.ORPHAN_STOCK),
    "doc_change_replay": (docs.doc_change_replay, docs_sql.DOC_CHANGE_REPLAY),
    "doc_change_outcomes": (docs.doc_change_outcomes, docs_sql.DOC_CHANGE_OUTCOMES),
    "doc_change_quarantine": (docs.doc_change_quarantine, docs_sql.DOC_CHANGE_QUARANTINE),
    "doc_outbox": (docs.doc_outbox, docs_sql.DOC_OUTBOX),
    "doc_key_assignment": (docs.doc_key_assignment, docs_sql.DOC_KEY_ASSIGNMENT),
    "doc_key_to_binary": (docs.doc_key_to_binary, docs_sql.DOC_KEY_TO_BINARY),
    "doc_key_to_text": (docs.doc_key_to_text, docs_sql.DOC_KEY_TO_TEXT),
    "goods_copy_reconcile": (audits.goods_copy_reconcile, audits_sql.GOODS_COPY_RECONCILE),
    "lost_local_edits": (audits.lost_local_edits, audits_sql.LOST_LOCAL_EDITS),
    "stock_ops_priced": (audits.stock_ops_priced, audits_sql.STOCK_OPS_PRICED),
    "partner_receive": (partners.partner_receive, partners_sql.PARTNER_RECEIVE),
    "goods_three_way_merge": (copies.goods_three_way_merge, copies_sql.GOODS_THREE_WAY_MERGE),
    "goods_range_differences": (copies.goods_range_differences, copies_sql.GOODS_RANGE_DIFFERENCES),
    "goods_rollback_calls": (history.goods_rollback_calls, history_sql.GOODS_ROLLBACK_CALLS),
    "goods_value_origins": (history.goods_value_origins, history_sql.GOODS_VALUE_ORIGINS),
    "reverted_price_changes": (history.reverted_price_changes, history_sql.REVERTED_PRICE_CHANGES),
    "shop_deliveries": (deliveries.shop_deliveries, deliveries_sql.SHOP_DELIVERIES),
}

# Jobs whose rules depend on the column description or on odd rows; also run on the odd set.
ODD = (
    "goods_change_replay",
    "goods_change_outcomes",
    "goods_change_quarantine",
    "change_login_stamp",
    "desk_edit_apply",
    "goods_masked_write",
    "goods_version_history",
    "exchange_cycle",
    "inbound_feed_receive",
    "stock_ops_apply",
    "stock_ops_rejects",
    "stock_ops_outcomes",
    "stock_insert",
    "stock_key_violations",
    "doc_change_replay",
    "doc_change_outcomes",
    "spec_usability",
    "orphan_stock",
    "goods_copy_reconcile",
    "lost_local_edits",
    "stock_ops_priced",
    "partner_receive",
    "goods_outbox",
    "goods_audited_insert",
    "goods_three_way_merge",
    "goods_range_differences",
    "goods_rollback_calls",
    "goods_value_origins",
    "reverted_price_changes",
    "shop_deliveries",
)

CASES = [(name, "sf0.001") for name in JOBS] + [(name, "odd") for name in ODD]


@pytest.mark.parametrize("name,dataset", CASES, ids=[f"{n}-{d}" for n, d in CASES])
def test_job_matches_reference_sql(spark, data_dir, name, dataset):
    base = f"{data_dir}/{dataset}"
    job, sql = JOBS[name]
    problem = diff(job(spark, base), base, sql)
    assert problem is None, problem


def test_doc_versions_end_in_the_replayed_register(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    versions = docs.doc_version_history(spark, base)
    last = {}
    for r in versions.collect():
        k = bytes(r["doc_key"])
        if k not in last or r["_seq"] > last[k][0]:
            last[k] = (r["_seq"], tuple(r)[2:])
    final = {bytes(r["doc_key"]): tuple(r)[1:] for r in docs.doc_change_replay(spark, base).collect()}
    assert all(final[k] == v for k, (_, v) in last.items())
    outcomes = docs.doc_change_outcomes(spark, base)
    effective = outcomes.filter("outcome IN ('inserted', 'patched', 'soft_deleted', 'replaced')")
    assert versions.count() == effective.count()


def test_daily_snapshots_equal_replays_up_to_their_day(spark, data_dir, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    base = f"{data_dir}/sf0.001"
    run = f"{scratch}/daily"
    goods.daily_replay_into(spark, base, run)
    index = {r["day"]: r["last_key"] for r in spark.read.parquet(f"{run}/days_index").collect()}
    day = sorted(index)[len(index) // 2]
    log = spark.read.parquet(f"{base}/goods_changes.parquet").filter(F.to_date("arrived") <= F.lit(day))
    rp = goods.goods_replay(spark, base, changes=log)
    want = sorted(map(tuple, rp.table.collect()), key=repr)
    got = sorted(map(tuple, goods.daily_snapshot(spark, run, base, day).collect()), key=repr)
    assert got == want
    assert index[day] == rp.last_key
    assert isinstance(day, dt.date)
