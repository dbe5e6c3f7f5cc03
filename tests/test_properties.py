"""Property checks of the text rules against small Python models of them."""

import string

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from dossier.functions.addresses import address_tokens, parsed_address
from dossier.functions.balances import parse_balance

# Made-up text built from separators, digits, signs, letters and spaces.
TEXT = st.text(alphabet=", +-0123456789AbZ\t", max_size=24)


def java_split(text: str) -> list[str]:
    """String.split(", ") of the JVM: inner empty tokens kept, trailing ones dropped."""
    parts = text.split(", ")
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_address(text):
    if text is None:
        return None
    t = java_split(text)
    head = t[0] if t else ""
    digits = head[1:] if head[:1] in ("+", "-") else head
    ok = bool(digits) and all(c in string.digits for c in digits) and -(2 ** 31) <= int(head) < 2 ** 31
    if not ok or len(t) < 4:
        return None
    return (int(head), t[1], t[2], t[3])


def model_balance(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    body = s[1:] if s[:1] in ("+", "-") else s
    if not body or not all(c in string.digits for c in body):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=80))
def test_address_rules_match_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, a string")
    p = parsed_address(F.col("a"))
    rows = df.select("i", address_tokens(F.col("a")).alias("t"), p["number"].alias("n"), p["road"].alias("r"),
                     p["city"].alias("c"), p["country"].alias("k")).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row.t == (None if text is None else java_split(text)), text
        got = None if row.n is None else (row.n, row.r, row.c, row.k)
        assert got == model_address(text), text


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.e\t", max_size=22)), min_size=50, max_size=80))
def test_balance_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, b string")
    rows = df.select("i", parse_balance("b").alias("v")).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row.v == model_balance(text), text
