"""Golden cases on small hand-made tables: plain operators, UUID keys, column masks, unusable descriptions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions.uuids import uuid_binary_to_text, uuid_text_to_binary
from changeflow.operators.audited import edit, receive, replicate
from changeflow.operators.plain import delete_rows, insert_rows, masked_write, match_keys, select_columns, update_rows
from changeflow.operators.replay import apply_changes
from changeflow.sources.snapshots import write_snapshot
from changeflow.spec import AuditContext, spec_from_flags

LOCAL = AuditContext(dt.datetime(2024, 2, 1), "clerk", 7)
SEED_T = dt.datetime(2024, 1, 1)

STOCK = spec_from_flags("stock", [("SHOP", "KSI"), ("ITEM", "KSI"), ("QTY", "SIU"), ("NOTE", "", None, "none")])
STOCK_ROWS = [(1, 1, 10, "a"), (1, 2, 20, "b"), (2, 1, 30, "c")]
STOCK_SCHEMA = "SHOP int, ITEM int, QTY int, NOTE string"


@pytest.fixture
def stock(spark):
    return spark.createDataFrame(STOCK_ROWS, STOCK_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_plain_select_and_match(spark, stock):
    assert select_columns(stock, STOCK).columns == ["SHOP", "ITEM", "QTY"]
    keys = spark.createDataFrame([(1, 2), (1, 2), (1, None)], "SHOP int, ITEM int")
    assert _rows(match_keys(stock, keys, STOCK)) == [(1, 2, 20, "b")]


def test_plain_insert(spark, stock):
    calls = spark.createDataFrame([(1, 2, 2, 40), (2, 1, 1, 5)], "_seq long, SHOP int, ITEM int, QTY int")
    res = insert_rows(stock, calls, STOCK)
    assert _rows(res.table) == sorted(STOCK_ROWS + [(2, 2, 40, "none")], key=repr)
    assert [(r["_seq"], r["reason"]) for r in res.rejects.collect()] == [(2, "duplicate_key")]


def test_plain_update_null_overwrites(spark, stock):
    calls = spark.createDataFrame(
        [(1, 1, 1, 11), (2, 1, 1, None), (3, 9, 9, 1)], "_seq long, SHOP int, ITEM int, QTY int"
    )
    assert _rows(update_rows(stock, calls, STOCK)) == sorted([(1, 1, None, "a"), (1, 2, 20, "b"), (2, 1, 30, "c")], key=repr)


def test_plain_delete(spark, stock):
    keys = spark.createDataFrame([(1, 2), (2, None)], "SHOP int, ITEM int")
    assert _rows(delete_rows(stock, keys, STOCK)) == sorted([(1, 1, 10, "a"), (2, 1, 30, "c")], key=repr)


def test_write_refuses_its_source(spark, stock, scratch):
    src = f"{scratch}/stock"
    stock.write.parquet(src)
    with pytest.raises(ValueError):
        write_snapshot(spark, spark.read.parquet(src), src, source=src)
    assert _rows(spark.read.parquet(src)) == sorted(STOCK_ROWS, key=repr)


DOC = spec_from_flags(
    "doc",
    [("DOC_KEY", "KSI", "DGUID_NN"), ("TITLE", "SIUNP"), ("STATE", "SIUNP"), ("MODDT", "SIUNP")],
    state_col="STATE",
    moddt_col="MODDT",
)


def test_uuid_keyed_table(spark):
    given = "A0EEBC99-9C0B-4EF8-BB6D-6BB9BD380A11"
    target = spark.createDataFrame([], "DOC_KEY binary, TITLE string, STATE smallint, MODDT timestamp_ntz")
    calls = spark.createDataFrame(
        [(1, 0, given, "one"), (2, 0, None, "two"), (3, 0, None, "three")], "_seq long, _op int, k string, TITLE string"
    ).select("_seq", "_op", uuid_text_to_binary(F.col("k")).alias("DOC_KEY"), "TITLE")
    runs = [apply_changes(target, calls, DOC, LOCAL, namespace=ns) for ns in ("site-a", "site-a", "site-b")]
    tables = [{r["TITLE"]: bytes(r["DOC_KEY"]) for r in rp.table.collect()} for rp in runs]
    assert tables[0] == tables[1]
    assert tables[0]["one"] == tables[2]["one"] and tables[0]["two"] != tables[2]["two"]
    keys = tables[0]
    assert len(set(keys.values())) == 3 and all(len(k) == 16 for k in keys.values())
    text = runs[0].table.filter(F.col("TITLE") == "one").select(uuid_binary_to_text(F.col("DOC_KEY"))).first()[0]
    assert text == given
    results = {r["_seq"]: bytes(r["_out_key"]) for r in runs[0].results.collect()}
    assert results == {1: keys["one"], 2: keys["two"], 3: keys["three"]}
    assert runs[0].table.schema["STATE"].dataType.simpleString() == "smallint"


ACCOUNT = spec_from_flags(
    "account",
    [
        ("ID", "KN"),
        ("MODDT", "NP"),
        ("NAME", "NP"),
        ("OPENING", "N", None, "0"),
        ("AUSER", "NP", "DUSERNAME"),
        ("LOG_USER", "NP"),
        ("STATE", "NP"),
    ],
    state_col="STATE",
    moddt_col="MODDT",
    author_col="MODUSER",
)
ACC_SCHEMA = "ID long, MODDT timestamp_ntz, NAME string, OPENING decimal(12,2), AUSER string, LOG_USER string, STATE int"
STORED = (1, SEED_T, "acc", Decimal("2.00"), "old", "old", 0)


def _account_call(spark, op, key):
    # Every made-up call supplies OPENING 5.00, AUSER 'x' and LOG_USER 'y'.
    return spark.createDataFrame(
        [(1, op, key, SEED_T, None, Decimal("5.00"), "x", "y", None)], "_seq long, _op int, " + ACC_SCHEMA
    )


def _cols(rp_table, key):
    r = rp_table.filter(F.col("ID") == key).first()
    return (r["OPENING"], r["AUSER"], r["LOG_USER"])


@pytest.mark.parametrize(
    "call,op,key,want",
    [
        ("edit", 0, 2, (None, "clerk", None)),
        ("edit", 1, 1, (Decimal("2.00"), "clerk", "old")),
        ("edit", 3, 1, (Decimal("2.00"), "old", "old")),
        ("receive", 1, 1, (Decimal("5.00"), "clerk", "y")),
        ("replicate", 3, 1, (Decimal("5.00"), "x", "y")),
        ("masked", 0, 2, (Decimal("5.00"), "x", "y")),
        ("masked", 1, 1, (Decimal("2.00"), "x", "y")),
    ],
)
def test_account_masks(spark, call, op, key, want):
    target = spark.createDataFrame([STORED], ACC_SCHEMA)
    calls = _account_call(spark, op, key)
    if call == "edit":
        rp = edit(target, calls, ACCOUNT, LOCAL)
        table = rp.table
        if op == 3:
            assert [r["outcome"] for r in rp.results.collect()] == ["invalid_op"]
    elif call == "receive":
        table = receive(target, calls, ACCOUNT, LOCAL).table
    elif call == "replicate":
        table = replicate(target, calls, ACCOUNT).table
    else:
        table = masked_write(target, calls, ACCOUNT)
    assert _cols(table, key) == want


@pytest.mark.parametrize(
    "cols,fails,works",
    [
        ([("A", "SI"), ("B", "SIU")], ["update", "delete", "audited"], ["select", "insert"]),
        ([("A", "KSI"), ("B", "KSI"), ("STATE", "SIU"), ("MODDT", "SIU")], ["audited"], ["select", "update", "delete"]),
        ([("A", "KI"), ("B", "IU")], ["select"], ["insert", "update"]),
        ([("A", "KS"), ("B", "SU")], ["insert"], ["select", "update"]),
        ([("A", "KSI"), ("B", "SI")], ["update"], ["select", "insert", "delete"]),
        ([("A", "KSI"), ("MODDT", "SIU")], ["audited"], ["select", "insert", "update"]),
        ([("A", "KSI"), ("STATE", "SIU")], ["audited"], ["select", "insert", "update"]),
    ],
)
def test_unusable_descriptions(cols, fails, works):
    sp = spec_from_flags("t", cols, state_col="STATE", moddt_col="MODDT")
    checks = {
        "select": sp.require_select,
        "insert": sp.require_insert,
        "update": sp.require_update,
        "delete": sp.require_key,
        "audited": sp.require_audited,
    }
    for name in fails:
        with pytest.raises(ValueError):
            checks[name]()
    for name in works:
        checks[name]()
