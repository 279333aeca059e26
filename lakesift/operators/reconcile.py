"""Source-to-target reconciliation: fingerprints, row diffs, counts and schema comparison.

Scale notes. The compatible semantics pair every source row with every target row of the same
key, so a key held m times on one side and n times on the other yields m*n pairs. Counts never
materialize those pairs: both sides are tagged, unioned and aggregated by (key, row hash) with
map-side partial aggregation, which also collapses a hot key to one row per distinct hash before
the shuffle. Pair counts then follow from per-hash multiplicities:

    pairs(key) = S*T,  equal pairs(key) = sum_h s_h*t_h,  one-sided rows = S or T.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.functions import fingerprint as fp

# Largest number of copies of one pair listed from one row.
COPY_CHUNK = 1 << 16
SOURCE, TARGET = "source", "target"


def composite_key(df: DataFrame, keys: Sequence[str], out: str = "key_text") -> DataFrame:
    """Add the loose key text: key values cast to string, NULL as '', joined with '-'."""
    return df.withColumn(out, fp.loose_text(keys))


def row_fingerprint(df: DataFrame, keys: Sequence[str], strict: bool = False) -> DataFrame:
    """(key_text, row_text, row_hash) per row.

    Loose mode encodes columns in the frame's own order; strict mode takes them in name order
    and uses the collision-free encoding of :mod:`lakesift.functions.fingerprint`.
    """
    if strict:
        columns = sorted(df.columns)
        key_text, row_text = fp.strict_text(list(keys)), fp.strict_text(columns)
    else:
        key_text, row_text = fp.loose_text(keys), fp.loose_text(df.columns)
    return df.select(
        key_text.alias("key_text"), row_text.alias("row_text"), fp.md5_hex(row_text).alias("row_hash")
    )


def aligned(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with exactly ``columns``, in that order; a column it lacks reads NULL."""
    return df.select(*[
        F.col(f"`{c}`") if c in df.columns else F.lit(None).alias(c) for c in columns
    ])


def _tagged_hashes(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   strict: bool) -> DataFrame:
    """Both sides' (side, key_text, row_hash), unioned; only the hash columns are shuffled.

    In strict mode both sides are first aligned by name to the union of their columns.
    """
    if strict:
        columns = sorted(set(source.columns) | set(target.columns))
        source, target = aligned(source, columns), aligned(target, columns)
    s = row_fingerprint(source, keys, strict).select(F.lit(SOURCE).alias("side"), "key_text", "row_hash")
    t = row_fingerprint(target, keys, strict).select(F.lit(TARGET).alias("side"), "key_text", "row_hash")
    return s.unionByName(t)


def _hash_counts(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 strict: bool) -> DataFrame:
    """Per (key_text, row_hash): copies on the source side and on the target side."""
    return _tagged_hashes(source, target, keys, strict).groupBy("key_text", "row_hash").agg(
        F.count_if(F.col("side") == SOURCE).alias("s"),
        F.count_if(F.col("side") == TARGET).alias("t"),
    )


def _status_columns(src: F.Column, tgt: F.Column, failures: F.Column, successes: F.Column):
    status = (
        F.when((successes > 0) & (failures == 0), F.lit("Success: all match"))
        .when((src == 0) & (tgt == 0), F.lit("Success: no records"))
        .when((successes > 0) & (failures > 0), F.lit("Failure: some match"))
        .otherwise(F.lit("Failure: none match"))
    )
    passed = (failures == 0) & (successes > 0)
    return status, passed


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str],
              strict: bool = False) -> DataFrame:
    """One row: source_row_count, target_row_count, failure_count, success_count,
    validation_status, passed.

    Loose mode keeps the compatible arithmetic: failures are differing pairs plus one-sided rows
    and ``success = max(max(source, target) - failures, 0)``. Strict mode compares values column
    by column (by name) and, per key, pairs off equal copies: successes are the copies that pair
    off and failures the larger leftover, so duplicates and NULL-vs-'' are told apart.
    """
    counts = _hash_counts(source, target, keys, strict)
    if strict:
        per_key = counts.groupBy("key_text").agg(
            F.sum("s").alias("S"), F.sum("t").alias("T"),
            F.sum(F.least("s", "t")).alias("M"),
        ).select(
            "S", "T", "M", F.greatest(F.col("S") - F.col("M"), F.col("T") - F.col("M")).alias("F")
        )
        totals = per_key.agg(
            F.coalesce(F.sum("S"), F.lit(0)).cast("bigint").alias("source_row_count"),
            F.coalesce(F.sum("T"), F.lit(0)).cast("bigint").alias("target_row_count"),
            F.coalesce(F.sum("F"), F.lit(0)).cast("bigint").alias("failure_count"),
            F.coalesce(F.sum("M"), F.lit(0)).cast("bigint").alias("success_count"),
        )
    else:
        per_key = counts.groupBy("key_text").agg(
            F.sum("s").alias("S"), F.sum("t").alias("T"),
            F.sum(F.col("s") * F.col("t")).alias("E"),
        ).select(
            "S", "T",
            F.when((F.col("S") > 0) & (F.col("T") > 0), F.col("S") * F.col("T") - F.col("E"))
            .otherwise(F.col("S") + F.col("T")).alias("F"),
        )
        totals = per_key.agg(
            F.coalesce(F.sum("S"), F.lit(0)).cast("bigint").alias("source_row_count"),
            F.coalesce(F.sum("T"), F.lit(0)).cast("bigint").alias("target_row_count"),
            F.coalesce(F.sum("F"), F.lit(0)).cast("bigint").alias("failure_count"),
        ).withColumn(
            "success_count",
            F.greatest(
                F.greatest("source_row_count", "target_row_count") - F.col("failure_count"),
                F.lit(0),
            ).cast("bigint"),
        )
    status, passed = _status_columns(
        F.col("source_row_count"), F.col("target_row_count"),
        F.col("failure_count"), F.col("success_count"),
    )
    return totals.select(
        "source_row_count", "target_row_count", "failure_count", "success_count",
        status.alias("validation_status"), passed.alias("passed"),
    )


def reconcile_by(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 by: Sequence[str]) -> DataFrame:
    """Strict reconciliation per group of ``by`` (a subset of ``keys``), one row per group.

    Output: the ``by`` columns, then the columns of :func:`reconcile` in strict mode. Because
    every key lies in exactly one group, the group rows add up to the whole-table result. The
    work is the same three aggregations (per key and hash, per key, per group), each with
    map-side partial aggregation, so a hot key or a hot group shuffles one row per map task.
    """
    if not set(by) <= set(keys):
        raise ValueError(f"group columns {list(by)} must be key columns {list(keys)}")
    columns = sorted(set(source.columns) | set(target.columns))

    def side(df: DataFrame, tag: str) -> DataFrame:
        return aligned(df, columns).select(
            F.lit(tag).alias("side"), *[F.col(f"`{k}`") for k in keys],
            fp.md5_hex(fp.strict_text(columns)).alias("row_hash"),
        )

    key_cols = [F.col(f"`{k}`") for k in keys]
    counts = side(source, SOURCE).unionByName(side(target, TARGET)).groupBy(
        *key_cols, "row_hash").agg(
        F.count_if(F.col("side") == SOURCE).alias("s"),
        F.count_if(F.col("side") == TARGET).alias("t"),
    )
    per_key = counts.groupBy(*key_cols).agg(
        F.sum("s").alias("S"), F.sum("t").alias("T"), F.sum(F.least("s", "t")).alias("M"),
    ).withColumn("F", F.greatest(F.col("S") - F.col("M"), F.col("T") - F.col("M")))
    totals = per_key.groupBy(*[F.col(f"`{c}`") for c in by]).agg(
        F.sum("S").cast("bigint").alias("source_row_count"),
        F.sum("T").cast("bigint").alias("target_row_count"),
        F.sum("F").cast("bigint").alias("failure_count"),
        F.sum("M").cast("bigint").alias("success_count"),
    )
    status, passed = _status_columns(
        F.col("source_row_count"), F.col("target_row_count"),
        F.col("failure_count"), F.col("success_count"),
    )
    return totals.select(
        *by, "source_row_count", "target_row_count", "failure_count", "success_count",
        status.alias("validation_status"), passed.alias("passed"),
    )


def diff_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed pairs that differ or are one-sided: source_key, target_key, source_hash, target_hash.

    Each side is first reduced to distinct (key, hash) with a copy count, so only distinct hashes
    take part in the key join; repeated pairs are restored afterwards by their multiplicity.
    Pairs with both sides come from an inner join (which adaptive execution can split when one
    key is skewed); one-sided rows come from anti joins against the other side's keys.
    """
    tagged = row_fingerprint(source, keys).select("key_text", "row_hash", F.lit(SOURCE).alias("side")).unionByName(
        row_fingerprint(target, keys).select("key_text", "row_hash", F.lit(TARGET).alias("side")))
    counts = tagged.groupBy("key_text", "row_hash").agg(
        F.count_if(F.col("side") == SOURCE).alias("sn"), F.count_if(F.col("side") == TARGET).alias("tn"))
    s = counts.where("sn > 0").select(F.col("key_text").alias("source_key"),
                                      F.col("row_hash").alias("source_hash"), "sn")
    t = counts.where("tn > 0").select(F.col("key_text").alias("target_key"),
                                      F.col("row_hash").alias("target_hash"), "tn")
    both = s.join(t, (s["source_key"] == t["target_key"])
                  & (s["source_hash"] != t["target_hash"]), "inner").select(
        "source_key", "target_key", "source_hash", "target_hash",
        (F.col("sn") * F.col("tn")).alias("copies"))
    source_only = s.join(t, s["source_key"] == t["target_key"], "left_anti").select(
        "source_key", F.lit(None).cast("string").alias("target_key"), "source_hash",
        F.lit(None).cast("string").alias("target_hash"), F.col("sn").alias("copies"))
    target_only = t.join(s, t["target_key"] == s["source_key"], "left_anti").select(
        F.lit(None).cast("string").alias("source_key"), "target_key",
        F.lit(None).cast("string").alias("source_hash"), "target_hash",
        F.col("tn").alias("copies"))
    differing = both.unionByName(source_only).unionByName(target_only)
    # Copies are restored in chunks that are spread over tasks, so neither a row nor a task holds
    # all copies of a pair.
    columns = ["source_key", "target_key", "source_hash", "target_hash"]
    chunks = differing.select(*columns, "copies", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / COPY_CHUNK))).alias("chunk"))
    chunks = chunks.repartition("source_hash", "target_hash", "chunk")
    size = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("copies") - F.col("chunk") * COPY_CHUNK)
    return chunks.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), size))).select(*columns)


def diff_rows_strict(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and distinct row (by value, columns by name), the copy counts where they differ.

    Output: the key columns, row_hash, source_count, target_count. One aggregation over the
    tagged union: no join, and NULL keys group together.
    """
    columns = sorted(set(source.columns) | set(target.columns))

    def side(df: DataFrame, tag: str) -> DataFrame:
        return aligned(df, columns).select(
            F.lit(tag).alias("side"),
            *[F.col(f"`{k}`") for k in keys],
            fp.md5_hex(fp.strict_text(columns)).alias("row_hash"),
        )

    tagged = side(source, SOURCE).unionByName(side(target, TARGET))
    counts = tagged.groupBy(*keys, "row_hash").agg(
        F.count_if(F.col("side") == SOURCE).alias("source_count"),
        F.count_if(F.col("side") == TARGET).alias("target_count"),
    )
    return counts.where(F.col("source_count") != F.col("target_count"))


def diff_columns(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key whose copies do not pair off, the columns whose values differ, with counts.

    Output: the key columns, column_name, source_only and target_only: the number of the key's
    values in that column left over on each side after equal values pair off (columns matched by
    name, values compared as text, NULL equal only to NULL). Only columns with a leftover appear.

    No row pairs are formed: the key's values are compared per column as multisets. Keys that
    fully pair off are removed first with a semi join, so only the rows of differing keys are
    unpivoted to (key, column, value); each step aggregates map-side before its shuffle.
    """
    columns = sorted(set(source.columns) | set(target.columns))
    values = [c for c in columns if c not in set(keys)]
    key_cols = [F.col(f"`{k}`") for k in keys]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return aligned(df, columns).select(
            F.lit(tag).alias("side"), *key_cols,
            fp.md5_hex(fp.strict_text(columns)).alias("row_hash"),
            *[F.col(f"`{c}`").cast("string").alias(c) for c in values],
        )

    tagged = side(source, SOURCE).unionByName(side(target, TARGET))
    differing = tagged.groupBy(*key_cols, "row_hash").agg(
        F.count_if(F.col("side") == SOURCE).alias("s"),
        F.count_if(F.col("side") == TARGET).alias("t"),
    ).where(F.col("s") != F.col("t")).select(*keys).distinct()
    on = [tagged[k].eqNullSafe(differing[k]) for k in keys]
    rows = tagged.join(differing, on, "left_semi")
    cells = rows.select(
        "side", *key_cols,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
            for c in values
        ])).alias("cell"),
    )
    per_value = cells.groupBy(*key_cols, "cell.column_name", "cell.value").agg(
        F.count_if(F.col("side") == SOURCE).alias("s"),
        F.count_if(F.col("side") == TARGET).alias("t"),
    )
    per_column = per_value.groupBy(*key_cols, "column_name").agg(
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).cast("bigint").alias("source_only"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).cast("bigint").alias("target_only"),
    )
    return per_column.where((F.col("source_only") > 0) | (F.col("target_only") > 0))


def check_row_counts(source: DataFrame, target: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts of both sides, overall (one row) or per group, and ``passed`` when equal.

    A tagged union with one aggregation; each side contributes only its group columns.
    """
    s = source.select(*by, F.lit(SOURCE).alias("side"))
    t = target.select(*by, F.lit(TARGET).alias("side"))
    tagged = s.unionByName(t)
    aggs = [
        F.count_if(F.col("side") == SOURCE).cast("bigint").alias("source_row_count"),
        F.count_if(F.col("side") == TARGET).cast("bigint").alias("target_row_count"),
    ]
    counted = tagged.groupBy(*by).agg(*aggs) if by else tagged.agg(*aggs)
    return counted.withColumn("passed", F.col("source_row_count") == F.col("target_row_count"))


def schema_frame(spark, df: DataFrame, type_column: str) -> DataFrame:
    """The frame's schema as rows (column_name, <type_column>) with Spark type names."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, f"column_name string, {type_column} string")


def check_schema(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per column name on either side: source_type, target_type and a result of
    'match', 'type' (both present, types differ), 'missing' (source only) or 'extra' (target only).

    Only schemas are compared (metadata, a few rows per table), never data.
    """
    spark = source.sparkSession
    s = schema_frame(spark, source, "source_type")
    t = schema_frame(spark, target, "target_type")
    joined = s.join(t, "column_name", "full_outer")
    result = (
        F.when(F.col("target_type").isNull(), F.lit("missing"))
        .when(F.col("source_type").isNull(), F.lit("extra"))
        .when(F.col("source_type") == F.col("target_type"), F.lit("match"))
        .otherwise(F.lit("type"))
    )
    return joined.select("column_name", "source_type", "target_type", result.alias("result"))
