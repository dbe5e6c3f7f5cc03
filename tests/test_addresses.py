import pytest

from dossier.operators.addresses import InvalidRows, parse_addresses, shifted_fields, tokens, widen_addresses
from dossier.schemas import SchemaMismatch

# Made-up addresses for the test: (address, expected (number, road, city, country)
# or None when invalid).
CASES = [
    ("12, Elm St, Leeds, UK", (12, "Elm St", "Leeds", "UK")),
    ("+7, Elm St, Leeds, UK", (7, "Elm St", "Leeds", "UK")),
    ("007, Elm St, Leeds, UK", (7, "Elm St", "Leeds", "UK")),
    ("-3, Elm St, Leeds, UK", (-3, "Elm St", "Leeds", "UK")),
    ("12, , Leeds, UK", (12, "", "Leeds", "UK")),
    ("12, Flat 2, Elm St, Leeds, UK", (12, "Flat 2", "Elm St", "Leeds")),
    ("12, Elm St, Leeds,  UK", (12, "Elm St", "Leeds", " UK")),
    ("12, Elm St, Leeds, ", None),
    ("12, Elm St, Leeds", None),
    ("12,Elm St,Leeds,UK", None),
    (" 12, Elm St, Leeds, UK", None),
    ("12B, Elm St, Leeds, UK", None),
    ("2147483648, Elm St, Leeds, UK", None),
    ("12 Elm St, Leeds, UK", None),
    ("", None),
    (None, None),
]


def frame(spark, addresses):
    return spark.createDataFrame(
        [(f"D{i}", f"C{i}", a) for i, a in enumerate(addresses)], "addressId string, customerId string, address string"
    )


def test_parse_null_mode_matches_every_case(spark):
    df = frame(spark, [a for a, _ in CASES])
    got = {r.addressId: r for r in parse_addresses(df, on_invalid="null").collect()}
    for i, (_, want) in enumerate(CASES):
        r = got[f"D{i}"]
        parsed = (r.number, r.road, r.city, r.country)
        assert parsed == (want or (None, None, None, None)), CASES[i]


@pytest.mark.parametrize("address", [a for a, want in CASES if want is None])
def test_fail_mode_raises_on_each_invalid_row(spark, address):
    df = frame(spark, ["1, A, B, C", address])
    with pytest.raises(InvalidRows):
        parse_addresses(df, on_invalid="fail")


def test_fail_mode_keeps_valid_rows_and_columns(spark):
    good = [a for a, want in CASES if want is not None]
    out = parse_addresses(frame(spark, good), on_invalid="fail")
    assert out.columns == ["addressId", "customerId", "address", "number", "road", "city", "country"]
    assert out.count() == len(good)


def test_tokens_follow_jvm_split(spark):
    df = frame(spark, ["", ", ", "a", "a, b, , ", ", , b", "a,  b", None])
    got = [r.tokens for r in tokens(df).orderBy("addressId").collect()]
    assert got == [[""], [], ["a"], ["a", "b"], ["", "", "b"], ["a", " b"], None]


def test_shifted_fields(spark):
    df = frame(spark, ["12, Flat 2, Elm St, Leeds, UK", "12, Elm St, Leeds, UK", "1, A, B, C, D, E"])
    got = sorted((r.tokenCount, r.parsedCountry, r.lastToken) for r in shifted_fields(df).collect())
    assert got == [(5, "Leeds", "UK"), (6, "C", "E")]


def test_widen_binds_by_name_and_requires_columns(spark):
    df = spark.createDataFrame([("x", "D1", "C1", "zz")], "address string, addressId string, customerId string, extra string")
    out = widen_addresses(df)
    assert out.columns == ["addressId", "customerId", "address", "number", "road", "city", "country"]
    assert out.first().asDict() == dict(addressId="D1", customerId="C1", address="x", number=None, road=None,
                                        city=None, country=None)
    with pytest.raises(SchemaMismatch):
        widen_addresses(df.drop("addressId"))


def test_parsing_is_one_narrow_projection(spark):
    plan = parse_addresses(frame(spark, ["1, A, B, C"]), on_invalid="null")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("customer", ["C1", "C9", None])
def test_documents_fail_on_any_malformed_address(spark, customer):
    from dossier.plans.documents import customer_accounts, customer_documents

    c = spark.createDataFrame([("C1", "Ada", "Ng")], "customerId string, forename string, surname string")
    a = spark.createDataFrame([("C1", "A1", 5)], "customerId string, accountId string, balance bigint")
    d = spark.createDataFrame([("D1", "C1", "1, A, B, C"), ("D2", customer, "12B, Elm St, Leeds, UK")],
                              "addressId string, customerId string, address string")
    docs = customer_documents(customer_accounts(c, a), parse_addresses(d, on_invalid="raise"))
    from dossier.operators.screening import count_flagged, flag_any

    with pytest.raises(Exception, match="malformed address"):
        docs.collect()
    with pytest.raises(Exception, match="malformed address"):
        count_flagged(flag_any(docs)).collect()
