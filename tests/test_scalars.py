import pytest
from pyspark.sql import functions as F

from dossier.functions.balances import parse_balance
from dossier.functions.countries import country_key, country_matches
from dossier.functions.names import full_name_struct, split_full_name
from dossier.plans.documents import customer_accounts


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), ("+5", 5), ("-5", -5), ("007", 7), (" 12", 12), ("12 ", 12), ("\t3\n", 3),
     ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808),
     ("12.7", None), ("1e3", None), ("", None), (None, None), ("9223372036854775808", None),
     ("1,000", None), ("n/a", None), ("١٢", None), ("12.50", None), ("+", None), ("- 5", None)],
)
def test_balance_text(spark, text, value):
    got = spark.createDataFrame([(text,)], "b string").select(parse_balance("b").alias("v")).first().v
    assert got == value


def accounts(spark, rows):
    return spark.createDataFrame(rows, "customerId string, accountId string, balance bigint")


def test_total_overflow_is_an_error(spark):
    c = spark.createDataFrame([("C1", "A", "B")], "customerId string, forename string, surname string")
    a = accounts(spark, [("C1", "X1", 9223372036854775807), ("C1", "X2", 1)])
    with pytest.raises(Exception, match="(?i)overflow"):
        customer_accounts(c, a).collect()


def test_average_divides_the_exact_total(spark):
    c = spark.createDataFrame([("C1", "A", "B")], "customerId string, forename string, surname string")
    a = accounts(spark, [("C1", "X1", 9007199254740992), ("C1", "X2", 1), ("C1", "X3", 1)])
    r = customer_accounts(c, a).first()
    assert r.totalBalance == 9007199254740994
    assert r.averageBalance == 3002399751580331.5


@pytest.mark.parametrize(
    "country,hit",
    [("British Virgin Islands", True), ("BRITISH VIRGIN ISLANDS", True), ("british virgin islands", True),
     ("Brıtish Virgin Islands", True), ("British Virgin İslands", True), ("Britiſh Virgin Islands", True),
     ("British Virgin Islands ", False), ("BVI", False), ("Virgin Islands", False), (None, False)],
)
def test_country_match(spark, country, hit):
    df = spark.createDataFrame([(country,)], "c string")
    assert df.select(country_matches(F.col("c"), "British Virgin Islands").alias("m")).first().m is hit


def test_country_key_folds_without_trimming(spark):
    df = spark.createDataFrame([("İsle Of Man ",)], "c string")
    assert df.select(country_key("c").alias("k")).first().k == "isle of man "


def test_full_name_struct_and_split_are_inverse(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [("Ada", "Ng"), ("Bo", "van der Berg"), ("Jean-Luc", "O'Neil"), ("", "Solo"), (None, None)],
        "forename string, surname string",
    )
    s = df.select(full_name_struct().alias("fn"), F.concat_ws(" ", "forename", "surname").alias("full"))
    rows = s.select("fn", split_full_name("full").alias("sp")).collect()
    assert rows[0].fn.asDict() == {"firstName": "Ada", "surname": "Ng"}
    assert [(r.sp.forename, r.sp.surname) for r in rows] == [
        ("Ada", "Ng"), ("Bo", "van der Berg"), ("Jean-Luc", "O'Neil"), ("", "Solo"), (None, None)
    ]
    assert rows[4].fn is not None and rows[4].fn.firstName is None
