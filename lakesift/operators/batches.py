"""Batch-level projections and filters over zone tables.

Every zone table carries an integer ``batch_id`` (the landing folder the rows came from) and is
partitioned by it, so the batch filters here become partition filters at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"

# Audit columns added on landing or by the report writer; never part of a data comparison.
AUDIT_COLUMNS = (
    "_rescued_data",
    "record_created_filename",
    "record_created_timestamp",
    "record_job_log_key",
)


def stamp_batch(df: DataFrame, batch_id: int, column: str = BATCH_COLUMN) -> DataFrame:
    """Add, or replace in place, a constant int batch id column."""
    return df.withColumn(column, F.lit(int(batch_id)).cast("int"))


def filter_batch(df: DataFrame, batch_id: int | None = None, column: str = BATCH_COLUMN) -> DataFrame:
    """Rows of one batch, or the whole table when no batch is given."""
    if batch_id is None:
        return df
    return df.where(F.col(column) == F.lit(int(batch_id)))


def latest_batch_id(df: DataFrame, column: str = BATCH_COLUMN):
    """The table's largest batch id as a scalar-subquery column (NULL for an empty table)."""
    return df.select(F.max(column)).scalar()


def filter_latest_batch(df: DataFrame, column: str = BATCH_COLUMN) -> DataFrame:
    """Rows whose batch id equals the table's maximum.

    The maximum is an uncorrelated scalar subquery: on a table partitioned by batch id it is
    answered from a tiny aggregate and the outer scan is pruned to one partition.
    """
    return df.where(F.col(column) == latest_batch_id(df, column))


def as_of_batch(df: DataFrame, batch_id: int, column: str = BATCH_COLUMN) -> DataFrame:
    """The append-only table as it stood after ``batch_id``: every row of that or an older batch."""
    return df.where(F.col(column) <= F.lit(int(batch_id)))


def parse_column_list(text: str | None) -> list[str]:
    """Split a configured comma list; items are trimmed and empty items ignored."""
    if text is None:
        return []
    return [item.strip() for item in str(text).split(",") if item.strip()]


def drop_excluded_columns(df: DataFrame, extra: Iterable[str] | str | None = (),
                          keep_all: bool = False) -> DataFrame:
    """Remove the audit columns and the configured ones; unknown names are ignored."""
    if keep_all:
        return df
    names = parse_column_list(extra) if isinstance(extra, str) or extra is None else list(extra)
    drop = set(AUDIT_COLUMNS) | {n.strip() for n in names if n and n.strip()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def fill_blanks(df: DataFrame, token: str = "null") -> DataFrame:
    """In every string column, NULL and exactly '' become ``token``; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = F.when(c.isNull() | (c == F.lit("")), F.lit(token)).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL); map-side partial aggregation before the shuffle."""
    return df.distinct()


# Column sets of the two datasets cut from one flat profile, in their landing order.
CONTACT_COLUMNS = (
    "profile_id", "first_name", "middle_name", "last_name", "personal_address",
    "phone_personal", "phone_office", "email", "age", "birth_country",
    "preferred_contact_method", "linkedin_url",
)
REAL_ESTATE_COLUMNS = (
    "profile_id", "first_name", "middle_name", "last_name", "property_id", "property_type",
    "property_address", "property_city", "property_state", "property_country",
    "property_postal_code", "bedrooms", "bathrooms", "area_sqft", "property_pricing",
    "listed_date", "realtor_name", "realtor_email", "realtor_phone", "agency_name",
    "contact_source",
)


def split_domains(profiles: DataFrame, contact_columns: Sequence[str] = CONTACT_COLUMNS,
                  real_estate_columns: Sequence[str] = REAL_ESTATE_COLUMNS
                  ) -> tuple[DataFrame, DataFrame]:
    """Two projections of the flat profiles: (contact set, real-estate set)."""
    return profiles.select(*contact_columns), profiles.select(*real_estate_columns)


def latest_batch_id_value(df: DataFrame, column: str = BATCH_COLUMN) -> int | None:
    """The table's largest batch id as a Python value (one tiny aggregate; pruned by partition
    metadata on a partitioned table)."""
    return df.agg(F.max(column)).first()[0]
