"""Key numbering and UUID keys: consecutive, repeatable and independent of partitioning."""

from pyspark.sql import functions as F

from changeflow.functions.uuids import uuid_binary_to_text, uuid_from_name, uuid_text_is_valid, uuid_text_to_binary
from changeflow.operators.keys import assign_sequence_keys


def test_sequence_keys_do_not_depend_on_partitioning(spark):
    seqs = [5, 9, 9, 12, 40, 41, 300, 301, 302, 10_000]
    df = spark.createDataFrame([(s,) for s in seqs], "_seq long")
    runs = []
    for parts, buckets in ((1, 1 << 16), (7, 3), (3, 1)):
        out = assign_sequence_keys(df.repartition(parts), "id", 100, ["_seq"], max_buckets=buckets)
        runs.append(sorted({(r["_seq"], r["id"]) for r in out.rows.collect()}))
        assert out.last_key == 100 + len(set(seqs))
    want = [(s, 101 + i) for i, s in enumerate(sorted(set(seqs)))]
    assert all(r == want for r in runs)


def test_many_ranges_are_summed_in_groups(spark):
    seqs = [*range(0, 60, 3), 61, 62, 62, 1000, 1001, 5000]
    df = spark.createDataFrame([(s,) for s in seqs], "_seq long")
    ranges = F.floor(F.col("_seq") / 5)
    want = [(s, 8 + i) for i, s in enumerate(sorted(set(seqs)))]
    for limit in (1, 3, 8, 100):
        out = assign_sequence_keys(df, "id", 7, ["_seq"], max_buckets=limit, bucket=ranges)
        assert out.rows.columns == ["_seq", "id"]
        assert sorted({(r["_seq"], r["id"]) for r in out.rows.collect()}) == want


def test_uuid_keys_repeat_for_the_same_call_and_differ_across_namespaces(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "_seq")
    a = {r[0]: r[1] for r in df.select("_seq", uuid_from_name("ns-a", F.col("_seq"))).collect()}
    b = {r[0]: r[1] for r in df.repartition(5).select("_seq", uuid_from_name("ns-a", F.col("_seq"))).collect()}
    c = {r[0]: r[1] for r in df.select("_seq", uuid_from_name("ns-b", F.col("_seq"))).collect()}
    assert a == b
    assert len(set(a.values())) == 2000
    assert all(len(v) == 16 for v in a.values())
    assert not set(a.values()) & set(c.values())


def test_uuid_text_forms(spark):
    raw = "0123456789abcdef0123456789abcdef"
    # Made-up key spellings, including malformed ones, for the parser.
    texts = [
        "01234567-89ab-cdef-0123-456789abcdef",
        "01234567-89AB-CDEF-0123-456789ABCDEF",
        "{01234567-89ab-cdef-0123-456789abcdef}",
        "  0123456789ABCDEF0123456789abcdef ",
        "01234567-89ab-cdef-0123-456789abcde",
        "01234567-89ab-cdef-0123-456789abcdeg",
        "{0123456789abcdef0123456789abcdef",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(uuid_text_to_binary(F.col("t")).alias("b"), uuid_text_is_valid(F.col("t")).alias("ok")).collect()
    want = bytes.fromhex(raw)
    assert [r["b"] for r in rows] == [want] * 4 + [None] * 5
    assert [r["ok"] for r in rows] == [True] * 4 + [False] * 4 + [None]
    back = df.limit(1).select(uuid_text_to_binary(uuid_binary_to_text(uuid_text_to_binary(F.col("t"))))).first()[0]
    assert back == want
    text = df.limit(1).select(uuid_binary_to_text(uuid_text_to_binary(F.col("t")))).first()[0]
    assert text == "01234567-89AB-CDEF-0123-456789ABCDEF"


def test_convert_uuid_columns_round_trip(spark):
    from changeflow.functions.uuids import convert_uuid_columns

    # Made-up keys: one valid in upper case, one malformed, one NULL.
    df = spark.createDataFrame([("AABBCCDD-0011-2233-4455-66778899AABB", 1), ("not-a-key", 2), (None, 3)], "k string, n int")
    b = convert_uuid_columns(df, ["k"], "binary")
    assert b.columns == ["k", "k_text", "n"]
    rows = b.orderBy("n").collect()
    assert rows[0]["k"] == bytes.fromhex("aabbccdd00112233445566778899aabb") and rows[1]["k"] is None
    t = convert_uuid_columns(b.select("k", "n"), ["k"], "text")
    assert t.orderBy("n").first()["k_text"] == "AABBCCDD-0011-2233-4455-66778899AABB"


def test_update_state_bits(spark):
    from changeflow.functions.stamps import update_state_bits
    from changeflow.spec import spec_from_flags

    sp = spec_from_flags("t", [("id", "K"), ("state", "SIUNP"), ("moddt", "")])
    rows = [(0, None, None), (0, 6, None), (1, None, 13), (1, 5, 13), (2, 9, 6), (2, 9, None), (3, 4, 1), (3, None, 1)]
    df = spark.createDataFrame(rows, "_op int, state smallint, s smallint")
    got = [r["state"] for r in update_state_bits(df, sp, stored="s").collect()]
    assert got == [0, 2, 9, 1, 3, None, 4, None]
    assert update_state_bits(df, sp, stored="s").schema["state"].dataType.simpleString() == "smallint"
