"""Phone standardization against a plain-Python statement of the dialing rules."""

from __future__ import annotations

import re

import pytest

from helpers import bag
from lakesift.operators import cleanse
from lakesift.plans import jobs

KEYPAD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "22233344455566677778889999")


def python_e164(phone, plans):
    """E.164 text of ``phone`` under ``plans`` ({country code text: national pattern})."""
    if phone is None:
        return None
    text = phone.strip()
    body = re.sub(r"(?i)(?:ext\.?|x|#)\s*[0-9]+$", "", text)
    if len(re.sub("[^A-Za-z]", "", body)) >= 3:
        body = body.upper().translate(KEYPAD)
    digits = re.sub("[^0-9]", "", body)
    if text.startswith("+") or digits.startswith("011"):
        rest = digits if text.startswith("+") else digits[3:]
        code = next((rest[:n] for n in (1, 2, 3) if len(rest) >= n and rest[:n] in plans), None)
        if code is None:
            return None
        national = rest[len(code):]
    else:
        code = "1"
        national = digits[1:] if len(digits) == 11 and digits.startswith("1") else digits
        if code not in plans:
            return None
    if national and re.fullmatch(plans[code], national):
        return f"+{code}{national}"
    return None


def _plans(spark, root):
    plans = {}
    for r in jobs.load(spark, root, "dialing_plans").orderBy("country_code").collect():
        if 1 <= r["country_code"] <= 999:
            plans.setdefault(str(r["country_code"]), r["national_pattern"])
    return plans


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_plans_match_python_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    plans = _plans(spark, root)
    got = jobs.standardize_phone_with_plans(spark, root)
    assert got.columns == ["profile_id", "batch_id", "phone_personal", "std_phone"]
    rows = got.collect()
    expected = [(r["profile_id"], r["batch_id"], r["phone_personal"],
                 python_e164(r["phone_personal"], plans)) for r in rows]
    assert bag(rows) == bag(expected)
    assert len(rows) == jobs.load(spark, root, "contact_batches").count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_default_plan_matches_python_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    nanp = {"1": "[2-9][0-9]{2}[2-9][0-9]{6}"}
    rows = jobs.standardize_phone(spark, root).collect()
    assert bag((r["std_realtor_phone"],) for r in rows) == \
        bag((python_e164(r["realtor_phone"], nanp),) for r in rows)


def test_edge_cases(spark):
    # Made-up phone numbers covering the formats the rules name.
    phones = ["(415) 555-2671", "1-415-555-2671 ext. 12", "+44 20 7946 0958", "011 44 20 7946 0958",
              "1-800-FLOWERS", "415.555.2671 x99", "  +1 415 555 2671  ", "", None, "555-2671",
              "+999 123", "(015) 555-2671", "415-555-2671#7"]
    plans_rows = [(1, "[2-9][0-9]{2}[2-9][0-9]{6}", 10, "NANP"),
                  (44, "[1-9][0-9]{9}", 10, "UK")]
    plans = spark.createDataFrame(
        plans_rows, "country_code int, national_pattern string, max_digits int, region_name string")
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    got = cleanse.standardize_phone_with_plans(df, "phone", "std", plans).collect()
    table = {"1": plans_rows[0][1], "44": plans_rows[1][1]}
    assert bag((r["phone"], r["std"]) for r in got) == bag((p, python_e164(p, table)) for p in phones)
    as_map = {r["phone"]: r["std"] for r in got}
    assert as_map["(415) 555-2671"] == "+14155552671"
    assert as_map["+44 20 7946 0958"] == "+442079460958"
    assert as_map["011 44 20 7946 0958"] == "+442079460958"
    assert as_map["1-800-FLOWERS"] == "+18003569377"
    assert as_map["(015) 555-2671"] is None and as_map[""] is None and as_map[None] is None
