"""UUID text parsing against a plain Python parser on generated spellings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.functions.uuids import uuid_binary_to_text, uuid_text_to_binary

HEX = "0123456789abcdef"


def python_parse(text):
    """Bytes spelled by ``text`` under the accepted forms, else None."""
    if text is None:
        return None
    t = text.strip().lower()
    if t.startswith("{") and t.endswith("}"):
        t = t[1:-1]
    if re.fullmatch(r"[0-9a-f]{32}", t) or re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", t):
        return bytes.fromhex(t.replace("-", ""))
    return None


@st.composite
def spellings(draw):
    raw = draw(st.binary(min_size=16, max_size=16)).hex()
    hyphens = draw(st.booleans())
    text = "-".join([raw[:8], raw[8:12], raw[12:16], raw[16:20], raw[20:]]) if hyphens else raw
    text = "".join(c.upper() if draw(st.booleans()) else c for c in text)
    if draw(st.booleans()):
        text = "{" + text + "}"
    text = " " * draw(st.integers(0, 2)) + text + " " * draw(st.integers(0, 2))
    damage = draw(st.sampled_from(["none", "none", "cut", "char", "brace", "dash"]))
    if damage == "cut":
        text = text.strip()[:-1]
    elif damage == "char":
        i = draw(st.integers(0, len(text) - 1))
        text = text[:i] + "g" + text[i + 1:]
    elif damage == "brace":
        text = "{" + text.strip()
    elif damage == "dash":
        text = text.strip().replace("-", "") + "-"
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(spellings(), min_size=20, max_size=60))
def test_parser_agrees_with_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", uuid_text_to_binary(F.col("t")).alias("b")).collect()
    for r in rows:
        want = python_parse(r["t"])
        assert (None if r["b"] is None else bytes(r["b"])) == want, r["t"]
    back = df.select(uuid_text_to_binary(uuid_binary_to_text(uuid_text_to_binary(F.col("t")))).alias("b"), "t")
    for r in back.collect():
        assert (None if r["b"] is None else bytes(r["b"])) == python_parse(r["t"])
