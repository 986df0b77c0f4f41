"""Audits replay only the columns that decide their answers."""

import pytest

from changeflow.operators import ordering
from changeflow.plans import audits, goods
from changeflow.sources.tables import declared_schema


class Replayed(Exception):
    """Carries the columns of the log that a job wanted to replay."""


def replayed_columns(spark, folder, monkeypatch, job, replay: str) -> set[str]:
    for name in ("goods", "goods_changes", "inbound_feed"):
        spark.createDataFrame([], declared_schema(name)).write.parquet(f"{folder}/{name}.parquet")

    def stop(*args, log=None, changes=None, **kw):
        given = log if log is not None else changes
        raise Replayed({"everything"} if given is None else set(given.columns))

    monkeypatch.setattr(audits, replay, stop)
    with pytest.raises(Replayed) as found:
        job(spark, folder)
    return found.value.args[0]


def test_lost_edits_leave_out_what_calls_write(spark, scratch, monkeypatch):
    columns = replayed_columns(spark, scratch, monkeypatch, audits.lost_local_edits, "exchange_replay")
    assert columns == {"_src", "_seq", "_op", "id", "moddt", "shop_id", "channel", "_ts"}


def test_prices_leave_out_other_values(spark, scratch, monkeypatch):
    columns = replayed_columns(spark, scratch, monkeypatch, audits.stock_ops_priced, "goods_replay")
    assert columns == {"_seq", "_op", "id", "price", "state", "channel", "arrived"}


def test_lost_edits_are_found_across_pieces_cut_once(spark, data_dir, monkeypatch):
    base, cuts = f"{data_dir}/sf0.001", []
    whole = sorted(map(str, audits.lost_local_edits(spark, base).collect()))

    def small_pieces(rows, order, stage):
        cuts.append(order)
        return ordering.cut_in_order(rows, order, stage, size=300)

    for module in (audits, goods):
        monkeypatch.setattr(module, "cut_in_order", small_pieces)
    assert whole and sorted(map(str, audits.lost_local_edits(spark, base).collect())) == whole
    assert cuts == [goods.MERGED_ORDER]
