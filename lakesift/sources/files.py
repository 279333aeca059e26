"""One-off extracts: Parquet, headerless delimited text, untyped CSV, XML and config records.

Every reader is a plain distributed ``spark.read`` over the path; nothing is staged through the
driver. Readers that can meet malformed input keep it in a ``_corrupt_record`` column so callers
can count or store malformed lines as a side output instead of losing them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"

# Schema of the headerless pipe-separated contact extracts.
CONTACT_EXTRACT_SCHEMA = (
    "id string, first_name string, middle_name string, last_name string, phone string, "
    "age bigint, birth_country string"
)

# Schema of the landed company XML records (row tag COMPANY).
COMPANY_SCHEMA = "COMPANY_ID bigint, NAME string, PHONE string, COUNTRY string"


def as_struct(schema: StructType | str) -> StructType:
    """Accept a StructType, its JSON form or DDL text."""
    if isinstance(schema, StructType):
        return schema
    text = schema.strip()
    if text.startswith("{"):
        return StructType.fromJson(json.loads(text))
    return StructType.fromDDL(text)


def with_corrupt_column(schema: StructType | str) -> StructType:
    struct = as_struct(schema)
    if CORRUPT_COLUMN in struct.fieldNames():
        return struct
    return StructType(list(struct.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet extract as written: column names, types and rows unchanged."""
    return spark.read.parquet(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str = CONTACT_EXTRACT_SCHEMA,
                   sep: str = "|", header: bool = False, keep_malformed: bool = True,
                   quoted: bool = False) -> DataFrame:
    """Headerless delimited text under a fixed schema, with quoting disabled unless ``quoted``.

    Quoted values may hold separators and line ends; such files are not split between tasks.

    Missing trailing fields read NULL, extra fields are dropped, an unparsable value and an empty
    field read NULL, blank lines give no row, a trailing carriage return is not part of the last
    value and values are not trimmed. With ``keep_malformed`` the raw text of every line that
    did not fit the schema exactly is kept in ``_corrupt_record`` (NULL for clean lines).
    """
    struct = with_corrupt_column(schema) if keep_malformed else as_struct(schema)
    reader = (
        spark.read.schema(struct)
        .option("sep", sep)
        .option("header", str(bool(header)).lower())
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if quoted:
        reader = reader.option("multiLine", "true")
    else:
        reader = reader.option("quote", "\u0000").option("escape", "\u0000")
    if keep_malformed:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    return reader.csv(path)


def split_malformed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, malformed lines) of a reader result carrying ``_corrupt_record``.

    The clean side keeps every row (malformed lines still give their parsable fields) without
    the corrupt column; the side output holds the raw text of the malformed lines.
    """
    rows = df.drop(CORRUPT_COLUMN)
    # Spark refuses text scans that need nothing but the corrupt column, so the filter looks at the
    # data columns too; a length is never negative.
    data = F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in rows.columns])
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull() & (F.length(data) >= 0)).select(CORRUPT_COLUMN)
    return rows, bad


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated text with no schema: string columns _c0, _c1, ...; '"' quotes fields.

    No header handling, so a header line is an ordinary row.
    """
    return spark.read.option("header", "false").option("inferSchema", "false").csv(path)


def read_xml(spark: SparkSession, path: str, schema: StructType | str = COMPANY_SCHEMA,
             row_tag: str = "COMPANY") -> DataFrame:
    """XML files, one row per ``row_tag`` element, with the built-in XML source.

    Records that do not parse land in ``_corrupt_record``. Suited to well-formed files; for
    files holding one element per line that may be cut off, :func:`read_xml_lines` isolates each
    damaged element to its own line.
    """
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("mode", "PERMISSIVE")
        .option("ignoreSurroundingSpaces", "false")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(with_corrupt_column(schema))
        .load(path)
    )


def parse_xml_column(line: Column | str, schema: StructType | str = COMPANY_SCHEMA) -> Column:
    """Struct of one XML element held in a string column; damage goes to ``_corrupt_record``."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_xml(
        c, with_corrupt_column(schema),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )


def read_xml_lines(spark: SparkSession, path: str, schema: StructType | str = COMPANY_SCHEMA,
                   row_tag: str = "COMPANY") -> DataFrame:
    """XML files holding one ``row_tag`` element per line, parsed line by line.

    Lines that do not open a ``row_tag`` element (a wrapping root, blank lines) are skipped. A
    cut-off element cannot swallow the next one: it only spoils its own line, which is kept in
    ``_corrupt_record`` with every data field NULL.
    """
    struct = as_struct(schema)
    lines = spark.read.text(path)
    opening = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    elements = lines.select(opening.alias("line")).where(
        F.col("line").startswith(f"<{row_tag}>") | F.col("line").startswith(f"<{row_tag} ")
    )
    parsed = elements.select(parse_xml_column("line", struct).alias("r")).select("r.*")
    broken = F.col(CORRUPT_COLUMN).isNotNull()
    return parsed.select(
        *[F.when(broken, F.lit(None).cast(f.dataType)).otherwise(F.col(f"`{f.name}`")).alias(f.name)
          for f in struct.fields],
        F.col(CORRUPT_COLUMN),
    )


RECORD_FORMATS = ("csv", "json")


def read_records(spark: SparkSession, path: str, fmt: str, schema: StructType | str,
                 **options: str) -> DataFrame:
    """Config records from CSV with a header line, or JSON lines, under a declared schema.

    Values are read byte for byte (no trimming). Any other format name raises ``ValueError``.
    Extra reader options (such as the NULL token the file was written with) pass through.
    """
    kind = str(fmt).strip().lower()
    if kind not in RECORD_FORMATS:
        raise ValueError(f"unsupported config format {fmt!r}; expected one of {RECORD_FORMATS}")
    reader = spark.read.schema(as_struct(schema))
    if kind == "csv":
        reader = (reader.option("header", "true")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false")
                  .option("multiLine", "true"))
        return reader.options(**options).csv(path)
    return reader.options(**options).json(path)
