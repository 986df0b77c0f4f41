"""Golden rows for the audited replay on a small hand-made item table."""

import datetime as dt

import pytest

from changeflow.operators.replay import apply_changes
from changeflow.spec import AuditContext, spec_from_flags

SEED = (dt.datetime(2024, 1, 1), "seed", 1)
LOCAL = AuditContext(dt.datetime(2024, 2, 1), "clerk", 7)
REMOTE = (dt.datetime(2023, 12, 1), "shop", 9)
NOA = (None, None, None)

ITEM = spec_from_flags(
    "item",
    [
        ("ID", "KSI"),
        ("NAME", "SIUNP"),
        ("QTY", "SIUNP"),
        ("STATE", "SIUNP"),
        ("MODDT", "SIUNP"),
        ("LOG_USER", "SIUNP", "DUSERNAME"),
        ("MODUSER", "SIUNP"),
    ],
    state_col="STATE",
    moddt_col="MODDT",
    author_col="MODUSER",
)
TSCHEMA = "ID long, NAME string, QTY int, STATE int, MODDT timestamp_ntz, LOG_USER string, MODUSER long"
CSCHEMA = "_seq long, _op int, " + TSCHEMA

STORED = [
    (1, "bolt", 10, 4),
    (2, "nut", 20, 6),
    (3, "washer", None, 5),
    (4, "screw", 40, None),
    (5, "rivet", 50, 4),
    (6, "nail", 60, 0),
]
CHANGES = [
    (1, 0, None, "pin", 5, None, NOA, 101, "inserted"),
    (2, 0, 50, "clip", 6, 7, REMOTE, 50, "inserted"),
    (3, 1, 1, None, 11, None, NOA, 1, "patched"),
    (4, 2, 2, "ignored", 99, 0, NOA, 2, "soft_deleted"),
    (5, 1, 3, None, None, 4, NOA, 3, "patched"),
    (6, 2, 4, None, None, None, NOA, 4, "soft_deleted"),
    (7, 1, 999, "ghost", 1, None, NOA, 999, "no_match"),
    (8, 3, 6, None, 61, 4, REMOTE, 6, "replaced"),
    (9, 3, 60, "cap", 1, 4, REMOTE, 60, "inserted"),
    (10, 1, 60, None, 2, None, NOA, 60, "patched"),
    (11, 2, 60, None, None, None, NOA, 60, "soft_deleted"),
    (12, 0, None, "peg", 8, 4, NOA, 102, "inserted"),
    (13, 0, 2, "again", 1, None, NOA, 2, "duplicate_key"),
    (14, 9, 5, None, None, None, NOA, 5, "invalid_op"),
    (15, None, 5, None, None, None, NOA, 5, "invalid_op"),
    (16, 3, None, "nokey", 1, 0, REMOTE, None, "null_key"),
]
FEB, DEC, JAN = dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1)
EXPECTED = {
    1: ("bolt", 11, 0, FEB, "clerk", 7),
    2: ("nut", 20, 3, FEB, "seed", 7),
    3: ("washer", None, 0, FEB, "clerk", 7),
    4: ("screw", 40, None, FEB, "seed", 7),
    5: ("rivet", 50, 4, JAN, "seed", 1),
    6: (None, 61, 4, DEC, "shop", 9),
    50: ("clip", 6, 3, FEB, "clerk", 7),
    60: ("cap", 2, 1, FEB, "clerk", 7),
    101: ("pin", 5, 0, FEB, "clerk", 7),
    102: ("peg", 8, 0, FEB, "clerk", 7),
}


@pytest.fixture(scope="module")
def item_replay(spark):
    target = spark.createDataFrame([r + SEED for r in STORED], TSCHEMA)
    rows = [c[:6] + c[6] for c in CHANGES]
    changes = spark.createDataFrame(rows, CSCHEMA)
    return apply_changes(target, changes, ITEM, LOCAL, last_key=100, chunk_width=4)


def test_table(item_replay):
    got = {r["ID"]: tuple(r)[1:] for r in item_replay.table.collect()}
    assert got == EXPECTED
    assert item_replay.last_key == 102


def test_outcomes(item_replay):
    got = {r["_seq"]: (r["_out_key"], r["outcome"]) for r in item_replay.results.collect()}
    assert got == {c[0]: (c[7], c[8]) for c in CHANGES}


def test_versions_end_in_table(item_replay):
    v = item_replay.versions()
    last = {}
    for r in v.orderBy("_seq").collect():
        last[r["ID"]] = tuple(r)[2:]
    # key 5 is addressed only by invalid calls, so it has no version
    assert last == {k: v for k, v in EXPECTED.items() if k != 5}
    assert v.count() == 11


def test_quarantine(item_replay):
    q = {r["_seq"]: r["reason"] for r in item_replay.quarantine().collect()}
    assert q == {13: "duplicate_key", 14: "invalid_op", 15: "invalid_op", 16: "null_key"}


def test_repeated_delivery_counts_once(spark):
    target = spark.createDataFrame([r + SEED for r in STORED], TSCHEMA)
    rows = [c[:6] + c[6] for c in CHANGES]
    changes = spark.createDataFrame(rows + rows[:5], CSCHEMA)
    rp = apply_changes(target, changes, ITEM, LOCAL, last_key=100)
    got = {r["ID"]: tuple(r)[1:] for r in rp.table.collect()}
    assert got == EXPECTED
    assert rp.results.count() == len(CHANGES)
    assert rp.last_key == 102


def test_raise_mode_fails_before_anything_is_written(spark):
    target = spark.createDataFrame([r + SEED for r in STORED], TSCHEMA)
    rows = [c[:6] + c[6] for c in CHANGES]
    changes = spark.createDataFrame(rows, CSCHEMA)
    with pytest.raises(ValueError, match="rejected calls"):
        apply_changes(target, changes, ITEM, LOCAL, last_key=100, on_error="raise")
    clean = changes.filter("_seq NOT IN (13, 14, 15, 16)")
    rp = apply_changes(target, clean, ITEM, LOCAL, last_key=100, on_error="raise")
    assert rp.table.count() == len(EXPECTED)
