"""Reports for the business side: who owns what, what the market looks like, and how it got there.

Current rows are the newest landed row of each property and of each contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.operators.cleanse import standardize_full_name, strip_special_chars
from lakesift.operators.current import exact_medians, newest_rows
from lakesift.operators.frequent import frequent_groups
from lakesift.operators.nearest import nearest
from lakesift.operators.ordered import as_of_join
from lakesift.session import new_scratch_path, stored

# Sizes of the stored sketches: distinct counts within 1 percent, quantiles within half a percent.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000

# What market segments are made of, and the smallest share of all listings that is reported.
SEGMENT_ATTRIBUTES = ("property_state", "property_type", "bedrooms", "agency_name", "contact_source", "listing_status")
SEGMENT_PERCENT = 1


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def current_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of every contact with its name cleaned and put together (``std_full_name``)."""
    contacts = newest_rows(_load(spark, root, "contact_batches"), "profile_id")
    return contacts.transform(strip_special_chars).transform(standardize_full_name)


def build_owner_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """One row per owner of a listed property: how to reach them and what they have listed.

    Owners without a contact row stay, with ``has_contact`` false and no contact details.
    """
    owned = newest_rows(_load(spark, root, "listing_batches"), "property_id")
    owners = owned.groupBy("profile_id").agg(
        F.count("*").alias("properties"), F.sum("property_pricing").alias("total_pricing"),
        F.max("listed_date").alias("newest_listed_date"))
    contacts = current_contacts(spark, root).select(
        "profile_id", F.lit(True).alias("found"), "std_full_name", "email", "phone_personal",
        "preferred_contact_method")
    return owners.join(contacts, "profile_id", "left").select(
        "profile_id", F.coalesce("found", F.lit(False)).alias("has_contact"), "std_full_name", "email",
        "phone_personal", "preferred_contact_method", "properties", "total_pricing", "newest_listed_date")


def report_listing_market(spark: SparkSession, root: str) -> DataFrame:
    """Listings, median price and median price per square foot by state and property type.

    Subtotals per state have no property type, the total has neither; their medians are taken
    over the listings themselves.
    """
    area = F.when(F.col("area_sqft") > 0, F.col("area_sqft"))
    current = newest_rows(_load(spark, root, "listing_batches"), "property_id").select(
        "property_state", "property_type", "listing_status", "property_pricing",
        (F.col("property_pricing") / area).alias("price_per_sqft"))
    # Level 0 is the state and type, 1 the state, 2 everything.
    levels = stored(current.withColumn("level", F.explode(F.array(*map(F.lit, range(3))))).withColumns({
        "property_state": F.when(F.col("level") < 2, F.col("property_state")),
        "property_type": F.when(F.col("level") < 1, F.col("property_type"))}), "market-levels")
    keys = ["level", "property_state", "property_type"]
    report = levels.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.count_if(F.col("listing_status") == "Active").alias("active_listings"))
    for value, name in (("property_pricing", "median_price"), ("price_per_sqft", "median_price_per_sqft")):
        medians = exact_medians(levels, keys, value, name).withColumnsRenamed({k: f"_{k}" for k in keys})
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        report = report.join(medians, same, "left").drop(*[f"_{k}" for k in keys])
    return report.drop("level")


def price_listings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every contact row with the listing that its owner had landed last at that time.

    Among listings landed together the greatest property id and then the highest price count. No
    row sees a listing that landed later.
    """
    contacts = _load(spark, root, "contact_batches").select("profile_id", "batch_id", "record_created_timestamp")
    return as_of_join(contacts, _load(spark, root, "listing_batches"), "profile_id", "record_created_timestamp",
                      ["property_id", "property_pricing"], "listing_timestamp")


def find_overlapping_listings(spark: SparkSession, root: str) -> DataFrame:
    """For every current listing, how many others its realtor had open on at least one same day.

    A sold or withdrawn listing is open until the day it was landed as such, any other one without
    end. Pairs are never formed: the others are those opened before this one's end, less those closed
    by its beginning, and both counts come from one calendar per realtor.
    """
    closed = F.when(F.col("listing_status").isin("Sold", "Withdrawn"), F.to_date("record_created_timestamp"))
    rows = stored(newest_rows(_load(spark, root, "listing_batches"), "property_id").select(
        "property_id", "realtor_name", F.col("listed_date").alias("open_from"), closed.alias("open_until"))
        .withColumn("first", F.unix_date("open_from"))
        .withColumn("end", F.coalesce(F.unix_date("open_until"), F.lit((1 << 31) - 1))), "open-periods")
    was_open = F.col("first") < F.col("end")
    days = rows.where(was_open).select("realtor_name", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("end").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("d"))
    days = days.groupBy("realtor_name", "d.day").agg(F.sum("d.opened").alias("opened"), F.sum("d.closed").alias("closed"))
    until = Window.partitionBy("realtor_name").orderBy("day")
    calendar = stored(days.select("realtor_name", "day", (F.sum("opened").over(until) - F.col("opened")).alias("opened_before"),
                                  F.sum("closed").over(until).alias("closed_by")), "realtor-days")
    return (rows.join(calendar.select("realtor_name", F.col("day").alias("end"), "opened_before"), ["realtor_name", "end"], "left")
            .join(calendar.select("realtor_name", F.col("day").alias("first"), "closed_by"), ["realtor_name", "first"], "left")
            .select("property_id", "realtor_name", "open_from", "open_until", F.coalesce(
                F.when(was_open, F.col("opened_before") - F.col("closed_by") - 1), F.lit(0)).cast("bigint").alias("overlapping")))


def find_comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    """The five current listings of the same state that are nearest to each one in price and area.

    Differences count relative to the listing's own price and area. Listings without a positive price
    and area have no comparables and are nobody's.
    """
    current = newest_rows(_load(spark, root, "listing_batches"), "property_id")
    return nearest(current, "property_id", "property_state", "property_pricing", "area_sqft", 5).withColumnRenamed(
        "neighbour", "comparable_property_id")


def find_frequent_listing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every market segment that holds at least one percent of the current listings.

    A segment is any choice of listing attributes with one value for each, NULL included.
    """
    current = newest_rows(_load(spark, root, "listing_batches"), "property_id")
    return frequent_groups(current, SEGMENT_ATTRIBUTES, SEGMENT_PERCENT, "listings")


def store_batch_summaries(listings: DataFrame, table: str) -> None:
    """Write one summary per batch to ``table``: its row count and sketches of ids, owners and prices.

    Only the batches in ``listings`` are written, so a new or corrected batch never touches others.
    """
    summaries = listings.groupBy("batch_id").agg(
        F.count("*").alias("row_count"), F.hll_sketch_agg("property_id", DISTINCT_BITS).alias("properties"),
        F.hll_sketch_agg("profile_id", DISTINCT_BITS).alias("owners"),
        F.kll_sketch_agg_double("property_pricing", QUANTILE_SIZE).alias("prices"))
    summaries.write.partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table)


def summarize_ranges(summaries: DataFrame) -> DataFrame:
    """Rows, distinct properties and owners, median and 90th percentile price of every range of batches.

    Answered from stored summaries: each range is the one a batch shorter, merged with one summary.
    """
    ids = F.array(*[F.lit(r.batch_id) for r in summaries.select("batch_id").distinct().collect()]).cast("array<int>")
    ranges = summaries.withColumn("from_batch_id", F.explode(F.filter(ids, lambda i: i <= F.col("batch_id"))))
    so_far = Window.partitionBy("from_batch_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.select(
        "from_batch_id", F.col("batch_id").alias("to_batch_id"), F.sum("row_count").over(so_far).alias("row_count"),
        F.hll_union_agg("properties").over(so_far).alias("properties"), F.hll_union_agg("owners").over(so_far).alias("owners"),
        F.kll_merge_agg_double("prices").over(so_far).alias("prices"))
    price = lambda share: F.kll_sketch_get_quantile_double("prices", F.lit(share))
    return merged.select("from_batch_id", "to_batch_id", "row_count", F.hll_sketch_estimate("properties").alias("properties"),
                         F.hll_sketch_estimate("owners").alias("owners"), price(0.5).alias("median_price"), price(0.9).alias("p90_price"))


def summarize_batch_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Size and prices of every range of listing batches, from one stored summary per batch."""
    table = new_scratch_path(spark, "batch-summaries")
    store_batch_summaries(_load(spark, root, "listing_batches"), table)
    return summarize_ranges(spark.read.parquet(table))
