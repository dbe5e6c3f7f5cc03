"""Texts that are alike: equal but for case and spaces, or one slip of the keyboard apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dossier.functions.countries import country_key


def comparable(text: Column, ignore: str = "") -> Column:
    """``text`` in one case, with single spaces and none at its ends; NULL when nothing is left.

    Characters of ``ignore`` count as spaces. Accents and hyphens stay.
    """
    plain = F.translate(text, ignore, " " * len(ignore)) if ignore else text
    return F.nullif(F.trim(F.regexp_replace(country_key(plain), " +", " ")), F.lit(""))


def full_name(forename: str = "forename", surname: str = "surname") -> Column:
    """Both names joined by a space; a NULL part is left out."""
    return F.concat_ws(" ", forename, surname)


def _shortened(texts: DataFrame, column: str) -> DataFrame:
    """Each text whole (``place`` 0) and without the character at each ``place``, as ``rest``."""
    ways = F.expr(
        f"transform(sequence(0, char_length(`{column}`)), i -> struct(i AS place, CASE WHEN i = 0 THEN `{column}` "
        f"ELSE concat(substring(`{column}`, 1, i - 1), substring(`{column}`, i + 1)) END AS rest))"
    )
    return texts.select(column, F.inline(ways))


def alike(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(left, right, distance)``: all pairs of texts that are equal (0) or one edit apart (1).

    Both tables have one text column; an edit inserts, deletes or replaces one
    character. NULLs match nothing, and repeated texts count once. Texts meet in
    an equi-join on what is left when one character is taken out. Two of one length differ in
    one place if they are equal without it, and a longer one has one character more if it
    equals the other without it. So no two texts are compared that aren't nearly equal.
    """
    a, b = (
        _shortened(t.toDF(name).where(F.col(name).isNotNull()).distinct(), name).withColumnRenamed("place", f"{name}Place")
        for t, name in ((left, "left"), (right, "right"))
    )
    met = a.join(b, "rest").where("leftPlace = rightPlace OR leftPlace = 0 OR rightPlace = 0")
    return met.select("left", "right").distinct().withColumn("distance", (F.col("left") != F.col("right")).cast("int"))
