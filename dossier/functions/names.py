"""Name columns: the ``fullname`` struct and its inverse."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def full_name_struct(forename="forename", surname="surname") -> Column:
    """``struct(firstName, surname)``; never NULL, its fields NULL when the inputs are."""
    f = F.col(forename) if isinstance(forename, str) else forename
    s = F.col(surname) if isinstance(surname, str) else surname
    return F.struct(f.alias("firstName"), s.alias("surname"))


def split_full_name(full) -> Column:
    """Split one full-name text into ``struct(forename, surname)``.

    Surrounding white space is dropped and a run of inner white space counts
    as one break. The forename is the first word and the surname everything
    after it, so multi-word surnames (``"van der Berg"``), hyphens and
    apostrophes survive. A single word is taken as the surname with an empty
    forename. NULL or blank text gives NULL for both parts.
    """
    t = F.col(full) if isinstance(full, str) else full
    clean = F.regexp_replace(F.trim(t), r"\s+", " ")
    blank = F.coalesce(clean == F.lit(""), F.lit(True))
    two = F.instr(clean, " ") > 0
    forename = (
        F.when(blank, F.lit(None).cast("string"))
        .when(two, F.regexp_extract(clean, r"^([^ ]+) ", 1))
        .otherwise(F.lit(""))
    )
    surname = (
        F.when(blank, F.lit(None).cast("string"))
        .when(two, F.regexp_extract(clean, r"^[^ ]+ (.*)\z", 1))
        .otherwise(clean)
    )
    return F.struct(forename.alias("forename"), surname.alias("surname"))
