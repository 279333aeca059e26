"""Bronze cleansing: drop nameless rows, clean name parts, standardize phones and full names.

All steps are narrow, native projections and one filter, so a cleansing plan is a single
whole-stage-codegen span with no shuffle and no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.functions import names, phones


def drop_nameless(df: DataFrame, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """Drop a row only when first and last name are both NULL; '' counts as a name."""
    return df.where(names.has_name(first, last))


def strip_special_chars(df: DataFrame, columns: Sequence[str] = names.NAME_PARTS,
                        allowed: str = names.ALLOWED_NAME_CHARS) -> DataFrame:
    """Keep only the allowed characters in the given columns; idempotent."""
    return df.withColumns({c: names.strip_disallowed(c, allowed) for c in columns})


def standardize_full_name(df: DataFrame, parts: Sequence[str] = names.NAME_PARTS,
                          out: str = "std_full_name") -> DataFrame:
    """Add the lower-cased, space-joined full name of the non-NULL parts."""
    return df.withColumn(out, names.full_name(*parts))


def standardize_phone(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: ``column`` in E.164 under the North American plan, NULL when invalid."""
    return df.withColumn(out, phones.standardize_nanp(column))


def usable_plans(plans: DataFrame) -> DataFrame:
    """Dialing plans keyed by calling code as text, one row per code.

    Calling codes have one to three digits, so after this step the table holds at most 999 rows
    whatever the input: that bound is what makes broadcasting it safe.
    """
    return (
        plans.where(F.col("country_code").between(1, 999))
        .select(F.col("country_code").cast("string").alias("cc"),
                F.col("national_pattern").alias("pattern"))
        .dropDuplicates(["cc"])
    )


def standardize_phone_with_plans(df: DataFrame, column: str, out: str,
                                 plans: DataFrame) -> DataFrame:
    """Add ``out``: ``column`` in E.164 under every plan of ``plans``; NULL when invalid.

    An international number's country code is the shortest 1-3 digit prefix that is a plan's
    code. The three prefix lookups are broadcast hash joins against the bounded plan table, so
    the big side is never shuffled.
    """
    plan = F.broadcast(usable_plans(plans))
    digits = phones.phone_digits(column)
    intl = phones.is_international(column, digits)
    idigits = phones.international_digits(column, digits)
    staged = df.withColumns({
        "__intl": intl,
        "__digits": F.when(intl, idigits).otherwise(phones.domestic_national(digits)),
    })
    staged = staged.withColumns({
        "__c1": F.when(F.col("__intl"), F.substring("__digits", 1, 1)).otherwise(F.lit("1")),
        "__c2": F.when(F.col("__intl"), F.substring("__digits", 1, 2)),
        "__c3": F.when(F.col("__intl"), F.substring("__digits", 1, 3)),
    })
    for i in (1, 2, 3):
        p = plan.select(F.col("cc").alias(f"__k{i}"), F.col("pattern").alias(f"__p{i}"))
        staged = staged.join(p, staged[f"__c{i}"] == p[f"__k{i}"], "left")
    code = (
        F.when(F.col("__p1").isNotNull(), F.col("__c1"))
        .when(F.col("__p2").isNotNull(), F.col("__c2"))
        .when(F.col("__p3").isNotNull(), F.col("__c3"))
    )
    pattern = F.coalesce(F.col("__p1"), F.col("__p2"), F.col("__p3"))
    national = F.when(
        F.col("__intl"), F.expr("substring(__digits, length(__code) + 1)")
    ).otherwise(F.col("__digits"))
    staged = staged.withColumn("__code", code).withColumn("__national", national)
    result = F.when(
        F.col("__code").isNotNull()
        & (F.length("__national") > 0)
        & phones.full_match(F.col("__national"), pattern),
        F.concat(F.lit("+"), F.col("__code"), F.col("__national")),
    )
    keep = [F.col(f"`{c}`") for c in df.columns]
    return staged.select(*keep, result.alias(out))


def clean_names(df: DataFrame, parts: Sequence[str] = names.NAME_PARTS,
                out: str = "std_full_name") -> DataFrame:
    """Drop nameless rows, strip name parts, then build the full name from the cleaned parts."""
    return df.transform(drop_nameless).transform(strip_special_chars, parts).transform(
        standardize_full_name, parts, out)


def clean_contacts(df: DataFrame) -> DataFrame:
    """Contact bronze step. Phones pass through unchanged: contacts get no phone step."""
    return clean_names(df)


def clean_listings(df: DataFrame) -> DataFrame:
    """Listing bronze step: names cleaned, ``std_realtor_phone`` then ``std_full_name`` added."""
    return (
        df.transform(drop_nameless)
        .transform(strip_special_chars)
        .transform(standardize_phone, "realtor_phone", "std_realtor_phone")
        .transform(standardize_full_name)
    )


def clean_landed_contacts(df: DataFrame, phone: str = "phone", out: str = "std_phone") -> DataFrame:
    """Cleanse contacts read from a delimited extract: names as in bronze, phone standardized."""
    cleaned = clean_names(df).transform(standardize_phone, phone, out)
    return cleaned.select("id", *names.NAME_PARTS, "std_full_name", out)
