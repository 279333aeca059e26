"""Phone standardization to E.164 with native expressions.

A free-form phone is normalized in three steps, all JVM-side:

1. trim, drop a trailing extension (``x``, ``ext``, ``ext.`` or ``#``, optional spaces, digits),
2. when at least three ASCII letters remain, map letters to keypad digits (vanity numbers),
3. keep only digits.

A leading ``+`` in the trimmed text, or digits starting with ``011`` (which are dropped), mark an
international number whose digits begin with a country calling code. Anything else is a North
American number: country code 1, and an 11-digit number loses its leading ``1``. The national
number is valid when it matches the calling plan's national pattern in full.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Telephone keypad letter groups: ABC=2, DEF=3, GHI=4, JKL=5, MNO=6, PQRS=7, TUV=8, WXYZ=9.
KEYPAD_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYPAD_DIGITS = "22233344455566677778889999"

# National-number pattern of the North American plan (country code 1): NXX NXX XXXX.
NANP_PATTERN = "[2-9][0-9]{2}[2-9][0-9]{6}"

_EXTENSION = r"(?i)(?:ext\.?|x|#)\s*[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def phone_text(col: Column | str) -> Column:
    """The phone trimmed of surrounding whitespace."""
    return F.regexp_replace(_as_col(col), _EDGE_SPACE, "")


def phone_digits(col: Column | str) -> Column:
    """Digits of a phone after extension removal and vanity-letter mapping."""
    body = F.regexp_replace(phone_text(col), _EXTENSION, "")
    letters = F.length(F.regexp_replace(body, "[^A-Za-z]", ""))
    mapped = F.when(
        letters >= 3,
        F.translate(F.upper(body), KEYPAD_LETTERS, KEYPAD_DIGITS),
    ).otherwise(body)
    return F.regexp_replace(mapped, "[^0-9]", "")


def is_international(col: Column | str, digits: Column) -> Column:
    """True for a leading '+' or a leading '011' international dialing prefix."""
    return phone_text(col).startswith("+") | digits.startswith("011")


def international_digits(col: Column | str, digits: Column) -> Column:
    """Country code plus national number of an international phone ('011' dropped)."""
    return F.when(phone_text(col).startswith("+"), digits).otherwise(F.substring(digits, 4, 1 << 20))


def domestic_national(digits: Column) -> Column:
    """National number of a number without a country code: an 11-digit '1...' loses the '1'."""
    return F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)


def full_match(value: Column, pattern: Column | str) -> Column:
    """True when ``value`` matches ``pattern`` in full (pattern may be a column)."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.regexp_like(value, F.concat(F.lit("^(?:"), pat, F.lit(")$")))


def standardize_nanp(col: Column | str) -> Column:
    """E.164 text under the North American plan only; invalid, NULL or '' give NULL."""
    digits = phone_digits(col)
    intl = is_international(col, digits)
    idigits = international_digits(col, digits)
    national = F.when(
        intl, F.when(idigits.startswith("1"), F.substring(idigits, 2, 1 << 20))
    ).otherwise(domestic_national(digits))
    return F.when(
        national.isNotNull() & full_match(national, NANP_PATTERN), F.concat(F.lit("+1"), national)
    )
