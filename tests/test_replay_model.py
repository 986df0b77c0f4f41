"""The set-based replays equal a call-by-call model on generated histories.

Histories are small but dense: few keys, so keys get many calls of every kind,
plus NULL and unknown codes, NULL keys, repeated deliveries and a hot key.
The replay must not depend on how the history is cut into chunks.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.operators.plain import apply_plain_log
from changeflow.operators.replay import apply_changes
from changeflow.spec import AuditContext, spec_from_flags

from .model import audited_model, plain_model

CTX = AuditContext(dt.datetime(2024, 6, 1), "clerk", 7)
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
COLS = ["ID", "NAME", "QTY", "STATE", "MODDT", "LOG_USER", "MODUSER"]

STOCK = spec_from_flags("stock", [("S", "KSI"), ("G", "KSI"), ("Q", "SIU"), ("NOTE", "", None, "none")])

small = st.one_of(st.none(), st.integers(0, 9))
state = st.one_of(st.none(), st.integers(0, 15))
when = st.one_of(st.none(), st.sampled_from([dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)]))
who = st.one_of(st.none(), st.sampled_from(["shop", "seed"]))
key = st.one_of(st.none(), st.integers(1, 6), st.just(1))
op = st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 0, 1, 2, 3, 7]))


@st.composite
def histories(draw):
    stored_keys = draw(st.sets(st.integers(1, 6), max_size=4))
    stored = [
        dict(ID=k, NAME=draw(st.sampled_from([None, "a", "b"])), QTY=draw(small), STATE=draw(state),
             MODDT=draw(when), LOG_USER=draw(who), MODUSER=draw(small))
        for k in sorted(stored_keys)
    ]
    n = draw(st.integers(1, 14))
    calls = []
    for i in range(n):
        c = dict(_seq=10 * (i + 1), _op=draw(op), ID=draw(key), NAME=draw(st.sampled_from([None, "x", "y"])),
                 QTY=draw(small), STATE=draw(state), MODDT=draw(when), LOG_USER=draw(who), MODUSER=draw(small))
        calls.append(c)
        if draw(st.integers(0, 5)) == 0:
            calls.append(dict(c))
    return stored, calls


def _frames(spark, stored, calls):
    t = spark.createDataFrame([tuple(r[c] for c in COLS) for r in stored], TSCHEMA)
    c = spark.createDataFrame([tuple(r[k] for k in ["_seq", "_op", *COLS]) for r in calls], CSCHEMA)
    return t, c


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_audited_replay_equals_call_by_call_model(spark, history):
    stored, calls = history
    want_table, want_out, want_last = audited_model(stored, calls, CTX, 100)
    t, c = _frames(spark, stored, calls)
    for width in (20, 1 << 16):
        rp = apply_changes(t, c, ITEM, CTX, last_key=100, chunk_width=width)
        got = {r["ID"]: r.asDict() for r in rp.table.collect()}
        assert got == want_table
        got_out = {r["_seq"]: (r["_out_key"], r["outcome"]) for r in rp.results.collect()}
        assert got_out == want_out
        assert rp.last_key == want_last


@st.composite
def plain_histories(draw):
    part = st.one_of(st.none(), st.integers(1, 3))
    stored = [
        dict(S=draw(part), G=draw(part), Q=draw(small), NOTE=draw(st.sampled_from([None, "", "n"])))
        for _ in range(draw(st.integers(0, 6)))
    ]
    acts = st.one_of(st.none(), st.sampled_from(["insert", " Update", "DELETE ", "insert", "update", "upsert"]))
    calls = []
    for i in range(draw(st.integers(1, 14))):
        c = dict(_seq=i + 1, action=draw(acts), S=draw(part), G=draw(part), Q=draw(small), NOTE="ignored")
        calls.append(c)
        if draw(st.integers(0, 5)) == 0:
            calls.append(dict(c))
    return stored, calls


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(plain_histories())
def test_plain_replay_equals_call_by_call_model(spark, history):
    stored, calls = history
    want_rows, want_out = plain_model(stored, calls)
    t = spark.createDataFrame([(r["S"], r["G"], r["Q"], r["NOTE"]) for r in stored], "S long, G long, Q int, NOTE string")
    c = spark.createDataFrame(
        [(r["_seq"], r["action"], r["S"], r["G"], r["Q"], r["NOTE"]) for r in calls],
        "_seq long, action string, S long, G long, Q int, NOTE string",
    )
    for width in (3, 1 << 16):
        rp = apply_plain_log(t, c, STOCK, chunk_width=width)
        got = sorted((tuple(r) for r in rp.table.collect()), key=repr)
        want = sorted(((r["S"], r["G"], r["Q"], r["NOTE"]) for r in want_rows), key=repr)
        assert got == want
        assert {r["_seq"]: r["outcome"] for r in rp.results.collect()} == want_out
