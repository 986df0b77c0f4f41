"""Plan shape: no Python in the hot path, no cross products, filters and columns pushed to the scan."""

import pytest

from changeflow.plans import docs, goods, reports, stock
from changeflow.sources.snapshots import staged

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [goods.goods_change_outcomes, goods.goods_version_history, docs.doc_change_outcomes,
     stock.stock_ops_rejects, goods.goods_patch, reports.hot_key_report, reports.orphan_stock],
    ids=lambda f: f.__name__,
)
def test_no_python_or_cross_products(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_single_code_jobs_fold_only_their_code(spark, data_dir):
    aggregates = {"_l3": goods.goods_exchange_upsert, "_f0": goods.goods_audited_insert, "_m2": goods.goods_soft_delete}
    for own, job in aggregates.items():
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        # An aggregate reads "max(...) AS name"; those left out are "null AS name".
        folds = [line for line in plan.split("\n") if "Aggregate [" in line]
        assert any(f") AS {own}#" in line for line in folds)
        assert not any(f") AS {other}#" in line for other in [*aggregates, "_m1"] if other != own for line in folds)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = reports.stale_image_report(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "EqualTo(_op,3)" in plan
    scan = [line for line in plan.split("\n") if "inbound_feed.parquet" in line]
    assert scan and all("name" not in line.split("ReadSchema:")[1] for line in scan)


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specifications whose first argument is an ordering, i.e. with no partition columns."""
    out = []
    for spec in plan.split("windowspecdefinition(")[1:]:
        first = spec.split(",", 1)[0]
        if " ASC" in first or " DESC" in first:
            out.append(spec.split(")", 1)[0])
    return out


@pytest.mark.parametrize(
    "job",
    [goods.goods_change_outcomes, goods.goods_version_history, docs.doc_change_outcomes,
     lambda spark, base: stock.stock_replay(spark, base).rejects()],
    ids=lambda f: f.__name__,
)
def test_only_bounded_windows_lack_partitions(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "windowspecdefinition(" in plan
    for spec in _unpartitioned_windows(plan):
        # The key-numbering prefix sum runs over at most max_buckets range counts.
        assert spec.startswith("_nb"), spec


def test_exchange_writes_down_its_calls_once(spark, data_dir, scratch):
    base, written, stage = f"{data_dir}/sf0.001", [], staged(spark, scratch)

    def counted(df):
        out = stage(df)
        written.append(out.count())
        return out

    goods.exchange_replay(spark, base, stage=counted)
    log = goods.merged_log(spark, base)
    keyless = log.where("_op = 0 and id is null").count()
    # The ordered log, then only the calls that get a key: before and after numbering.
    assert 0 < keyless < log.count() and written == [log.count(), keyless, keyless]
