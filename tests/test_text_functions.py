"""Text parsing expressions against plain Python on many generated strings, odd ones included."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoopscope.functions.actions import ACTION_PHRASES, action_code
from hoopscope.functions.text import minutes_base60, minutes_mmss, parse_int

INTEGER = re.compile(r"[+-]?[0-9]+")


def py_int(text):
    return int(text) if text is not None and INTEGER.fullmatch(text) else None


def py_base60(text):
    if text is None:
        return None
    parts = text.split(":")
    if not all(INTEGER.fullmatch(p) for p in parts):
        return None
    total = 0.0
    for p in parts:
        total = total * 60 + float(int(p))
    return total / 60


def py_mmss(text):
    if text is None or not re.fullmatch(r"[0-9]+:[0-9]{2}", text):
        return None
    m, s = text.split(":")
    return float(m) + float(s) / 60


def py_code(text):
    for phrase, code in ACTION_PHRASES:
        if phrase in (text or ""):
            return code
    return "UNKNOWN"


pieces = st.sampled_from(["0", "7", "12", "59", "336", "09", "-3", "+4", "", " ", "a", "1.5", ":"])
minute_texts = st.one_of(st.none(), st.lists(pieces, min_size=1, max_size=4).map(":".join),
                         st.text(alphabet="0123456789:-+ x", max_size=8))
action_texts = st.one_of(
    st.none(),
    st.lists(st.sampled_from([p for p, _ in ACTION_PHRASES] + ["Jump Ball", "in", "OUT", " ", "x"]),
             max_size=3).map(" ".join),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(minute_texts, min_size=1, max_size=40))
def test_minutes_and_integers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(minutes_base60(F.col("t")).alias("b"), minutes_mmss(F.col("t")).alias("m"),
                    parse_int(F.col("t")).alias("i")).collect()
    for text, row in zip(texts, got):
        assert row["b"] == py_base60(text) or abs(row["b"] - py_base60(text)) < 1e-9, text
        assert row["m"] == py_mmss(text), text
        assert row["i"] == py_int(text), text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(action_texts, min_size=1, max_size=40))
def test_action_codes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(action_code(F.col("t"))).collect()]
    assert got == [py_code(t) for t in texts]
