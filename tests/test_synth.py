"""Properties of the test-data generator and the corruption operators.

These jobs draw values at random, so no SQL states their rows; the tests check the promises
instead: rows kept, rates within 0.01, changes reversible, independence from partitioning.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import bag
from lakesift.plans import jobs

NAME_PARTS = ("first_name", "middle_name", "last_name")
SPECIAL = "@#$!&*"


def _pandas(df):
    return df.toPandas()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_inject_nulls_rates_and_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    src = jobs.load(spark, root, "contact_batches")
    out = jobs.inject_nulls(spark, root)
    assert out.columns == src.columns
    kept = [c for c in src.columns if c not in (*NAME_PARTS, "phone_office")]
    assert bag(out.select(*kept).collect()) == bag(src.select(*kept).collect())
    before, after = _pandas(src), _pandas(out)
    for column, rate in (("first_name", 0.2), ("middle_name", 0.2), ("last_name", 0.2),
                         ("phone_office", 0.7)):
        eligible = before[column].notna().sum()
        newly_null = after[column].isna().sum() - before[column].isna().sum()
        assert abs(newly_null / eligible - rate) <= 0.01, column
    # A value is either kept or blanked, never changed.
    for column in (*NAME_PARTS, "phone_office"):
        assert not Counter(after[column].dropna()) - Counter(before[column].dropna()), column


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_randomize_case_odds_and_letters(spark, request, folder):
    root = request.getfixturevalue(folder)
    src = jobs.load(spark, root, "contact_batches")
    out = jobs.randomize_case(spark, root)
    lowered = [F.lower(c).alias(c) if c in NAME_PARTS else F.col(c) for c in src.columns]
    assert bag(out.select(*lowered).collect()) == bag(src.select(*lowered).collect())
    frame = _pandas(out)
    for column in NAME_PARTS:
        values = frame[column].dropna()
        capital = values.str[:1].str.upper() + values.str[1:].str.lower()
        # Only values whose three case forms all differ show which case was drawn.
        told = (values.str.lower() != values.str.upper()) & (capital != values.str.lower()) \
            & (capital != values.str.upper())
        values = values[told]
        lower = (values == values.str.lower()).mean()
        upper = (values == values.str.upper()).mean()
        assert abs(lower - 1 / 3) <= 0.02 and abs(upper - 1 / 3) <= 0.02, column


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_inject_special_chars_rate_and_reversal(spark, request, folder):
    root = request.getfixturevalue(folder)
    src = jobs.load(spark, root, "contact_batches")
    out = jobs.inject_special_chars(spark, root)
    assert out.columns == src.columns
    others = [c for c in src.columns if c not in ("first_name", "last_name")]
    assert bag(out.select(*others).collect()) == bag(src.select(*others).collect())
    before, after = _pandas(src), _pandas(out)
    for column in ("first_name", "last_name"):
        assert before[column].isna().sum() == after[column].isna().sum()
        assert (before[column] == "").sum() == (after[column] == "").sum()
        eligible = before[column].dropna()
        eligible = eligible[eligible != ""]
        grew = after[column].dropna().str.len().sum() - eligible.str.len().sum()
        # One or two characters per dirtied value: the growth lies between 1x and 2x the count.
        share_low, share_high = grew / 2 / len(eligible), grew / len(eligible)
        assert share_low - 0.01 <= 0.3 <= share_high + 0.01, column
        strip = str.maketrans("", "", SPECIAL)
        assert sorted(v.translate(strip) for v in after[column].dropna()) == \
            sorted(v.translate(strip) for v in before[column].dropna())


def test_generate_profiles_promises(spark, small):
    n = 20_000
    df = jobs.generate_profiles(spark, small, n=n)
    frame = df.toPandas()
    assert len(frame) == n and len(df.columns) == 29
    assert frame["profile_id"].is_unique
    for value in frame["profile_id"].head(50):
        uuid.UUID(value)
    ids = sorted(int(v[3:]) for v in frame["property_id"])
    assert ids == list(range(1000, 1000 + n))
    assert frame["age"].between(18, 65).all()
    assert frame["bedrooms"].between(0, 5).all()
    assert frame["bathrooms"].between(1, 4).all()
    assert ((frame["bathrooms"] * 10).round() == frame["bathrooms"] * 10).all()
    assert frame["area_sqft"].between(800, 5000).all()
    assert frame["property_pricing"].between(500_000, 5_000_000).all()
    assert (frame["property_pricing"] == frame["property_pricing"].round()).all()
    listed = frame["listed_date"].astype(str)
    assert listed.max() <= "2025-12-31" and listed.min() >= "2022-12-31"
    assert frame["agency_name"].nunique() <= 5
    for part in NAME_PARTS:
        assert abs(frame[part].isna().mean() - 0.2) <= 0.01, part
    assert abs(frame["phone_office"].isna().mean() - 0.7) <= 0.01
    for part in ("first_name", "last_name"):
        names = frame[part].dropna()
        dirty = names.str.contains(f"[{re.escape(SPECIAL)}]")
        assert abs(dirty.mean() - 0.3) <= 0.01, part
    assert frame["linkedin_url"].str.startswith("https://www.linkedin.com/in/").all()
    expected_email = (frame["first_name"].fillna("") + "." + frame["last_name"].fillna("")).str.lower()
    assert (frame["email"].str.rsplit("@", n=1).str[0] == expected_email).all()
    assert (frame["realtor_email"].str.rsplit("@", n=1).str[0] == expected_email).all()
