import pytest

from dossier.plans.addresses import free_text_addresses

# Made-up addresses for the test: (text, (number, road, city, country)).
CASES = [
    ("109 Borough High Street, London, England", (109, "Borough High Street", "London", "England")),
    ("12, Elm St, Leeds, UK", (12, "Elm St", "Leeds", "UK")),
    ("4, Flat 25, Garne Hill, Osberro, United Kingdom", (4, "Garne Hill", "Osberro", "United Kingdom")),
    ("1, Zaos Close, Rahu, India, QY9 2LL", (1, "Zaos Close", "Rahu", "India")),
    ("12,Elm St,Leeds,UK", (12, "Elm St", "Leeds", "UK")),
    (" 12, Elm St, Leeds, UK", (12, "Elm St", "Leeds", "UK")),
    ("12B Elm St, Leeds, UK", (12, "Elm St", "Leeds", "UK")),
    ("12B, Elm St , Leeds,  UK ", (12, "Elm St", "Leeds", "UK")),
    ("Elm St, Leeds, UK", (None, "Elm St", "Leeds", "UK")),
    ("Apt 3, 7 Rue Cler, Paris, France", (7, "Rue Cler", "Paris", "France")),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
]


@pytest.mark.parametrize("text,want", CASES)
def test_free_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "address string")
    r = free_text_addresses(df).first()
    assert (r.number, r.road, r.city, r.country) == want
