"""Ready-to-run jobs over a folder of landed and configuration tables.

Each job takes a session and the folder holding the tables (``<root>/<name>.parquet``) and
returns a lazy DataFrame; jobs that must write (zone tables, the report) write under the
session's shared folder first and return what they wrote, read back. Parameters that pick a
batch, a scope or a check are keyword arguments with the values the jobs are normally run with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators import batches, checks, cleanse, reconcile, report, synth
from lakesift.operators.report import Run
from lakesift.plans import regression, smoke, zones
from lakesift.session import new_scratch_path
from lakesift.sources import landing
from lakesift.sources.tables import read_table, replace_batches

# Run identity used when a caller gives none, so reruns of a job produce identical rows.
STANDARD_RUN = Run("20260101000000", dt.datetime(2026, 1, 1, 0, 0, 0),
                   "00000000-0000-4000-8000-000000000000")

LISTING_KEY = ("property_id", "batch_id")
# Batches covered by the signed-off expected listings.
EXPECTED_SINCE = 20252201


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landed_listings_since(spark: SparkSession, root: str, since: int = EXPECTED_SINCE) -> DataFrame:
    """Landed listings of the expected batches, without the landing audit columns."""
    rows = load(spark, root, "listing_batches").where(F.col("batch_id") >= F.lit(since))
    return rows.drop("_rescued_data", "record_created_filename", "record_created_timestamp")


# Projections, filters and predicates

def stamp_batch(spark: SparkSession, root: str, batch_id: int = 20252501) -> DataFrame:
    return batches.stamp_batch(load(spark, root, "listing_batches"), batch_id)


def drop_nameless(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.drop_nameless(load(spark, root, "contact_batches"))


def filter_batch(spark: SparkSession, root: str, batch_id: int | None = 20251301) -> DataFrame:
    return batches.filter_batch(load(spark, root, "contact_batches"), batch_id)


def filter_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return batches.filter_latest_batch(load(spark, root, "listing_batches"))


def drop_excluded_columns(spark: SparkSession, root: str,
                          excluded: str = " listing_status, ,bathrooms",
                          keep_all: bool = False) -> DataFrame:
    return batches.drop_excluded_columns(load(spark, root, "listing_batches"), excluded, keep_all)


def fill_blanks(spark: SparkSession, root: str, token: str = "null") -> DataFrame:
    return batches.fill_blanks(load(spark, root, "contact_batches"), token)


def as_of_batch(spark: SparkSession, root: str, batch_id: int = 20251301) -> DataFrame:
    return batches.as_of_batch(load(spark, root, "listing_batches"), batch_id)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return batches.distinct_rows(load(spark, root, "contact_batches"))


# Cleansing

def strip_special_chars(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.strip_special_chars(load(spark, root, "contact_batches"))


def standardize_full_name(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.standardize_full_name(load(spark, root, "contact_batches"))


def standardize_phone(spark: SparkSession, root: str) -> DataFrame:
    rows = load(spark, root, "listing_batches")
    return cleanse.standardize_phone(rows, "realtor_phone", "std_realtor_phone").select(
        "property_id", "batch_id", "realtor_phone", "std_realtor_phone")


def standardize_phone_with_plans(spark: SparkSession, root: str) -> DataFrame:
    rows = load(spark, root, "contact_batches").select("profile_id", "batch_id", "phone_personal")
    return cleanse.standardize_phone_with_plans(rows, "phone_personal", "std_phone",
                                                load(spark, root, "dialing_plans"))


def latest_listing_names_phones(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned names and standardized realtor phones of the newest listing batch."""
    newest = batches.filter_latest_batch(load(spark, root, "listing_batches"))
    return cleanse.clean_listings(newest).select(
        "property_id", "profile_id", "first_name", "middle_name", "last_name", "std_full_name",
        "std_realtor_phone")


def clean_listings_bronze(spark: SparkSession, root: str, warehouse: str | None = None
                          ) -> DataFrame:
    """Newest raw listing batch cleansed into the bronze listings table."""
    return _clean_newest(spark, root, "listing_batches", "listing", warehouse)


def clean_contacts_bronze(spark: SparkSession, root: str, warehouse: str | None = None
                          ) -> DataFrame:
    """Newest raw contact batch cleansed into the bronze contacts table."""
    return _clean_newest(spark, root, "contact_batches", "contact", warehouse)


def _clean_newest(spark, root, raw_name, dataset, warehouse):
    tables = zones.ZoneTables.under(warehouse or new_scratch_path(spark, dataset), dataset)
    raw_location = f"{root.rstrip('/')}/{raw_name}.parquet"
    newest = batches.latest_batch_id_value(load(spark, root, raw_name))
    return zones.clean_bronze(spark, raw_location, tables.bronze, dataset, newest)


def promote_listings_silver(spark: SparkSession, root: str, batch_id: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    return _promote(spark, root, "listing_batches", "listing", batch_id, warehouse)


def promote_contacts_silver(spark: SparkSession, root: str, batch_id: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    return _promote(spark, root, "contact_batches", "contact", batch_id, warehouse)


def _promote(spark, root, raw_name, dataset, batch_id, warehouse):
    """Bronze from every raw batch (one write), then one batch promoted to silver."""
    tables = zones.ZoneTables.under(warehouse or new_scratch_path(spark, dataset), dataset)
    raw = load(spark, root, raw_name)
    replace_batches(zones.CLEANSERS[dataset](raw), tables.bronze)
    chosen = batches.latest_batch_id_value(raw) if batch_id is None else int(batch_id)
    return zones.promote_silver(spark, tables.bronze, tables.silver, chosen)


# Reconciliation

def composite_key(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.composite_key(load(spark, root, "listing_expected"), LISTING_KEY)


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.row_fingerprint(load(spark, root, "listing_expected"), LISTING_KEY)


def row_fingerprint_strict(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.row_fingerprint(load(spark, root, "listing_expected"), LISTING_KEY,
                                     strict=True)


def diff_rows(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.diff_rows(load(spark, root, "listing_expected"),
                               landed_listings_since(spark, root), LISTING_KEY)


def diff_rows_strict(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.diff_rows_strict(load(spark, root, "listing_expected"),
                                      landed_listings_since(spark, root), LISTING_KEY)


def reconcile_listings(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile(load(spark, root, "listing_expected"),
                               landed_listings_since(spark, root), LISTING_KEY)


def reconcile_listings_strict(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile(load(spark, root, "listing_expected"),
                               landed_listings_since(spark, root), LISTING_KEY, strict=True)


def reconcile_listings_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Strict reconciliation of expected against landed listings, one row per batch, so a
    failing batch is found without rerunning the comparison batch by batch."""
    return reconcile.reconcile_by(load(spark, root, "listing_expected"),
                                  landed_listings_since(spark, root), LISTING_KEY, ("batch_id",))


def diff_columns(spark: SparkSession, root: str) -> DataFrame:
    """For each expected listing key whose rows do not match the landed ones, the columns that
    differ and how many values are left over on each side."""
    return reconcile.diff_columns(load(spark, root, "listing_expected"),
                                  landed_listings_since(spark, root), LISTING_KEY)


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_row_counts(load(spark, root, "listing_expected"),
                                      landed_listings_since(spark, root))


def check_row_counts_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_row_counts(load(spark, root, "listing_expected"),
                                      load(spark, root, "listing_batches"), by=("batch_id",))


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    source = batches.drop_excluded_columns(load(spark, root, "listing_expected"))
    target = batches.drop_excluded_columns(load(spark, root, "listing_batches"))
    return reconcile.check_schema(source, target)


# Checks, suites and reports

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(load(spark, root, "contact_batches"), "individual_key")


def check_single_mapping(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_single_mapping(load(spark, root, "contact_batches"), "person_id",
                                       "individual_key")


SCOPE_LISTINGS = {"environment": "dev", "space": "synthetic", "object_type": "re", "zone": "raw"}
SCOPE_CONTACTS = {"environment": "dev", "space": "synthetic", "object_type": "ci", "zone": "raw"}
CHECKED_TABLES = ("listing_batches", "contact_batches")


def register_root(spark: SparkSession, root: str, names=CHECKED_TABLES) -> tuple[str, str]:
    """Expose the root's tables as ``spark_catalog.<space>.<name>``; returns (catalog, space)."""
    import hashlib

    space = "lakesift_" + hashlib.md5(root.rstrip("/").encode()).hexdigest()[:10]
    smoke.register_tables(spark, {n: f"{root.rstrip('/')}/{n}.parquet" for n in names}, space)
    return "spark_catalog", space


def select_checks(spark: SparkSession, root: str, scope: dict | None = None) -> DataFrame:
    return smoke.select_checks(load(spark, root, "smoke_config"), **(scope or SCOPE_LISTINGS))


def run_sql_check(spark: SparkSession, root: str, object_type: str = "re", zone: str = "raw",
                  check_type: str = "data_quality", rank: int = 2) -> DataFrame:
    catalog, space = register_root(spark, root)
    _, sql = smoke.find_check_sql(load(spark, root, "check_queries"), object_type, zone,
                                  check_type, rank)
    return smoke.run_sql_check(spark, sql, catalog, space)


def score_check(spark: SparkSession, root: str) -> DataFrame:
    catalog, space = register_root(spark, root)
    return smoke.score_all_checks(spark, load(spark, root, "check_queries"), catalog, space)


def _smoke(spark, root, scope, run, report_table):
    catalog, space = register_root(spark, root)
    rows = smoke.run_smoke_suite(spark, load(spark, root, "smoke_config"),
                                 load(spark, root, "check_queries"), scope, run or STANDARD_RUN,
                                 catalog, space)
    location = report_table or new_scratch_path(spark, "report")
    report.append_report(rows, location)
    return spark.read.parquet(location).where(
        F.col("record_job_log_key") == F.lit((run or STANDARD_RUN).log_key))


def smoke_suite_listings(spark: SparkSession, root: str, run: Run | None = None,
                         report_table: str | None = None) -> DataFrame:
    return _smoke(spark, root, SCOPE_LISTINGS, run, report_table)


def smoke_suite_contacts(spark: SparkSession, root: str, run: Run | None = None,
                         report_table: str | None = None) -> DataFrame:
    return _smoke(spark, root, SCOPE_CONTACTS, run, report_table)


# As-of instant and age limit of the freshness check.
FRESHNESS_AS_OF = dt.datetime(2025, 7, 5, tzinfo=dt.timezone.utc)
FRESHNESS_MAX_AGE_HOURS = 72.0


def check_batch_freshness(spark: SparkSession, root: str, as_of: dt.datetime = FRESHNESS_AS_OF,
                          max_age_hours: float = FRESHNESS_MAX_AGE_HOURS) -> DataFrame:
    """Per dataset, whether its newest batch carries a record no older than the limit: a
    pipeline that stopped landing batches is caught before stale data is validated."""
    frames = [
        checks.check_freshness(load(spark, root, table), as_of, max_age_hours)
        .select(F.lit(dataset).alias("dataset"), "*")
        for dataset, table in (("contact", "contact_batches"), ("real_estate", "listing_batches"))
    ]
    return frames[0].unionByName(frames[1])


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return smoke.quality_gate(load(spark, root, "validation_log"))


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    from lakesift.functions.status import normalized_status

    log = load(spark, root, "validation_log")
    return log.select("batch_id", "validation_status",
                      normalized_status("validation_status").alias("status"))


def run_summary(spark: SparkSession, root: str, pipeline: str = "rep") -> DataFrame:
    return report.run_summary(load(spark, root, "validation_log"), pipeline)


def count_summary(spark: SparkSession, root: str) -> DataFrame:
    return report.count_summary(report.count_results(load(spark, root, "validation_log")))


def report_rows(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """The newest logged run's results re-shaped as fresh report rows of ``run``."""
    log = batches.filter_latest_batch(load(spark, root, "validation_log"))
    results = log.select(
        "batch_id", "pipeline_type", "object_type", "validation_type", "zone", "success_count",
        "failure_count", "validation_status", F.lit("ignored").alias("reviewer_note"))
    return report.report_rows(results, run or STANDARD_RUN)


def report_error(spark: SparkSession, root: str, run: Run | None = None,
                 environment: str = "qa", space: str = "release", object_type: str = "ci"
                 ) -> DataFrame:
    """A failed row for the configured comparison that cannot be loaded."""
    run = run or STANDARD_RUN
    config = load(spark, root, "regression_config").where(
        (F.col("environment") == environment) & (F.col("space") == space)
        & (F.col("object_type") == object_type)).orderBy("rank").first()
    spec = regression.PairSpec.from_config(config.asDict())
    try:
        source, target = regression.load_comparison_pair(
            spark, spec, regression.folder_resolver(spark, root))
        reconcile.reconcile(source, target, spec.keys).first()
        error: BaseException | str = "generic"
    except Exception as caught:  # the point of this job is to report the failure
        error = caught
    return report.report_error(
        spark, run, error, pipeline_type=config["job_type"], object_type=config["object_type"],
        zone=config["zone"], test_type="regression", source_tablename=config["source_tablename"],
        target_tablename=config["target_tablename"], target_column=config["key_column"])


def load_comparison_pair(spark: SparkSession, root: str, batch_id: int = 20252401, rank: int = 1
                         ) -> DataFrame:
    config = load(spark, root, "regression_config").where(
        (F.col("environment") == "dev") & (F.col("space") == "feature")
        & (F.col("object_type") == "re") & (F.col("zone") == "raw")
        & (F.col("rank") == rank)).first()
    spec = regression.PairSpec.from_config(config.asDict())
    source, target = regression.load_comparison_pair(
        spark, spec, regression.folder_resolver(spark, root), batch_id)
    return regression.tagged_pair(source, target)


def regression_suite(spark: SparkSession, root: str, run: Run | None = None,
                     scope: dict | None = None, strict: bool = False) -> DataFrame:
    scope = scope or {"environment": "dev", "space": "feature", "object_type": "re", "zone": "raw"}
    return regression.run_regression_suite(
        spark, load(spark, root, "regression_config"), scope, run or STANDARD_RUN,
        regression.folder_resolver(spark, root), strict=strict)


def regression_suite_strict(spark: SparkSession, root: str, run: Run | None = None,
                            scope: dict | None = None) -> DataFrame:
    """The regression suite with strict value comparisons: duplicate copies and NULL against ''
    count as failures instead of passing unnoticed."""
    return regression_suite(spark, root, run, scope, strict=True)


# Synthetic data

def _vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The categorical values that occur in the landed tables, written down once."""
    tables = [load(spark, root, name) for name in ("contact_batches", "listing_batches")]
    path = new_scratch_path(spark, "vocabulary")
    synth.numbered_values(tables, synth.PROFILE_VOCABULARY).write.parquet(path)
    return spark.read.parquet(path)


def generate_profiles(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 42,
                      as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return synth.generate_profiles(spark, n, seed, as_of, _vocabulary(spark, root))


def generate_landing_batch(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 42,
                           as_of: dt.date = dt.date(2025, 12, 31), contact_root: str | None = None,
                           listing_root: str | None = None) -> DataFrame:
    """Generate profiles and land the contact and real-estate sets as their next batches."""
    profiles = generate_profiles(spark, root, n, seed, as_of)
    contact, real_estate = batches.split_domains(profiles)
    base = new_scratch_path(spark, "landing") if contact_root is None or listing_root is None else None
    out = []
    for name, rows, target in (("contact", contact, contact_root or f"{base}/contacts"),
                               ("real_estate", real_estate, listing_root or f"{base}/listings")):
        batch_id = landing.write_batch(rows, target)
        written = spark.read.parquet(f"{target.rstrip('/')}/{batch_id}").count()
        out.append((name, batch_id, written))
    return spark.createDataFrame(out, "dataset string, batch_id int, rows bigint")


def inject_nulls(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return synth.inject_nulls(load(spark, root, "contact_batches"), seed=seed)


def randomize_case(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return synth.randomize_case(load(spark, root, "contact_batches"), seed=seed)


def inject_special_chars(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return synth.inject_special_chars(load(spark, root, "contact_batches"), seed=seed)


def derive_contact_handles(spark: SparkSession, root: str) -> DataFrame:
    return synth.derive_contact_handles(load(spark, root, "contact_batches")).select(
        "profile_id", "batch_id", "handle", "url_path")
