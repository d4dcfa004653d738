"""Property tests: column helpers against plain-Python definitions on
generated text, and numbering independent of partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import parse_int, split_on_space, tokenize_whitespace
from quarry.operators.ordering import number_globally

# Characters that matter to the tokenizers, plus ordinary and non-ASCII text.
ALPHABET = st.sampled_from([" ", " ", "\t", "\n", "\r", "\f", "\x0b", " ", "a", "b", "Z", "-", "+", "0", "7", "9", "é", "张"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_like_java(s: str) -> list[str]:
    """Cut at every space, drop trailing empty fields; an input made only of
    separators gives no fields, the empty input gives one empty field."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_like_tokenizer(s: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", s)


def int_like_strict(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
        v = int(s)
        return v if -(2**31) <= v < 2**31 else None
    return None


@SETTINGS
@given(TEXTS)
def test_tokenizers_and_int_parsing_match_definitions(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", split_on_space("s"), tokenize_whitespace("s"), parse_int("s")).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row[1] == split_like_java(text), repr(text)
        assert row[2] == tokens_like_tokenizer(text), repr(text)
        assert row[3] == int_like_strict(text), repr(text)


@SETTINGS
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=200), st.integers(min_value=1, max_value=7))
def test_numbering_is_dense_and_ordered_for_any_partitioning(spark, tmp_path_factory, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value int, k long").repartition(parts)
    staging = str(tmp_path_factory.mktemp("numbering")) + "/sorted"
    rows = number_globally(df, [F.asc("value"), F.asc("k")], staging).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(values) + 1))
    assert [r.value for r in rows] == sorted(values)
