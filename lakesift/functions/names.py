"""Name-part cleaning and full-name standardization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three person-name parts, in the order a full name is built from them.
NAME_PARTS = ("first_name", "middle_name", "last_name")

# Characters a cleaned name part keeps, as a regex character-class body:
# ASCII letters, ASCII digits, underscore and hyphen.
ALLOWED_NAME_CHARS = "A-Za-z0-9_-"


def strip_disallowed(col: Column | str, allowed: str = ALLOWED_NAME_CHARS) -> Column:
    """Delete every character outside ``allowed``; NULL stays NULL, case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"[^{allowed}]", "")


def full_name(*parts: Column | str) -> Column:
    """Lower-cased join, with one space, of the non-NULL parts; '' parts still add a space."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.lower(F.concat_ws(" ", *cols))


def has_name(first: str = "first_name", last: str = "last_name") -> Column:
    """True unless both the first and the last name are NULL (an empty string is a name)."""
    return F.col(first).isNotNull() | F.col(last).isNotNull()
