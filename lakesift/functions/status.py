"""Validation status normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_status(col: Column | str, trim: bool = False) -> Column:
    """'PASS' when the first character is S or P in either case, else 'FAIL' (NULL, '' included).

    Statuses are stored in many spellings ('Pass', 'Skipped', 'Success: all match', 'Failed: ...'),
    so only the first character decides. ``trim`` ignores leading and trailing blanks first.
    """
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    first = F.upper(F.substring(c, 1, 1))
    return F.when(first.isin("S", "P"), F.lit("PASS")).otherwise(F.lit("FAIL"))


def is_passing(col: Column | str, trim: bool = False) -> Column:
    """Boolean form of :func:`normalized_status`; never NULL."""
    return normalized_status(col, trim) == F.lit("PASS")
