"""SQL (DuckDB dialect) stating what the jobs return, over views named like the input tables.

The tests run each statement on DuckDB over the same Parquet tables and compare its rows with
the Spark job's rows, so every rule here is written a second time, independently of Spark. The
helpers below (name stripping, E.164 phones, loose keys, cleansing templates) are the same rules
in SQL form and are shared by every statement that needs them.
"""

# Column order of the landed listing rows.
LISTING_COLUMNS = (
    "profile_id", "first_name", "middle_name", "last_name", "property_id", "property_type",
    "property_address", "property_city", "property_state", "property_country",
    "property_postal_code", "bedrooms", "bathrooms", "area_sqft", "property_pricing",
    "listed_date", "realtor_name", "realtor_email", "realtor_phone", "agency_name",
    "contact_source", "listing_status", "_rescued_data", "batch_id", "record_created_filename",
    "record_created_timestamp",
)
# Column order of the expected (signed-off) listing rows.
EXPECTED_COLUMNS = tuple(c for c in LISTING_COLUMNS if c not in (
    "_rescued_data", "record_created_filename", "record_created_timestamp"))
CONTACT_STRING_COLUMNS = (
    "profile_id", "first_name", "middle_name", "last_name", "personal_address", "phone_personal",
    "phone_office", "email", "birth_country", "preferred_contact_method", "linkedin_url",
    "individual_key", "record_created_filename",
)
CONTACT_COLUMNS = (
    "profile_id", "first_name", "middle_name", "last_name", "personal_address", "phone_personal",
    "phone_office", "email", "age", "birth_country", "preferred_contact_method", "linkedin_url",
    "person_id", "individual_key", "batch_id", "record_created_filename",
    "record_created_timestamp",
)


def loose_key_sql(columns) -> str:
    return "concat_ws('-', " + ", ".join(
        f"coalesce(CAST({c} AS VARCHAR), '')" for c in columns) + ")"


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '[^A-Za-z0-9_-]', '', 'g')"


def e164_sql(c: str) -> str:
    """E.164 text of phone column ``c`` under the North American plan, else NULL."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    body = f"regexp_replace({t}, '(?i)(?:ext\\.?|x|#)\\s*[0-9]+$', '')"
    mapped = (f"(CASE WHEN length(regexp_replace({body}, '[^A-Za-z]', '', 'g')) >= 3 "
              f"THEN translate(upper({body}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
              f"'22233344455566677778889999') ELSE {body} END)")
    d = f"regexp_replace({mapped}, '[^0-9]', '', 'g')"
    national = (
        f"(CASE WHEN {t} LIKE '+%' THEN (CASE WHEN {d} LIKE '1%' THEN substr({d}, 2) END) "
        f"WHEN {d} LIKE '011%' THEN (CASE WHEN substr({d}, 4) LIKE '1%' THEN substr({d}, 5) END) "
        f"WHEN length({d}) = 11 AND {d} LIKE '1%' THEN substr({d}, 2) ELSE {d} END)"
    )
    return (f"(CASE WHEN regexp_full_match({national}, '[2-9][0-9]{{2}}[2-9][0-9]{{6}}') "
            f"THEN '+1' || {national} END)")


def full_name_sql(prefix: str = "") -> str:
    p = prefix
    return f"lower(concat_ws(' ', {p}first_name, {p}middle_name, {p}last_name))"


NEWEST_LISTINGS = "SELECT * FROM listing_batches WHERE batch_id = (SELECT max(batch_id) FROM listing_batches)"
NEWEST_CONTACTS = "SELECT * FROM contact_batches WHERE batch_id = (SELECT max(batch_id) FROM contact_batches)"
NAMED_FILTER = "first_name IS NOT NULL OR last_name IS NOT NULL"

STAMP_BATCH_SQL = "SELECT * REPLACE (CAST(20252501 AS INTEGER) AS batch_id) FROM listing_batches"
DROP_NAMELESS_SQL = f"SELECT * FROM contact_batches WHERE {NAMED_FILTER}"
FILTER_BATCH_SQL = "SELECT * FROM contact_batches WHERE batch_id = 20251301"
FILTER_LATEST_BATCH_SQL = NEWEST_LISTINGS
AS_OF_BATCH_SQL = "SELECT * FROM listing_batches WHERE batch_id <= 20251301"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM contact_batches"
DROP_EXCLUDED_COLUMNS_SQL = (
    "SELECT * EXCLUDE (listing_status, bathrooms, _rescued_data, record_created_filename, "
    "record_created_timestamp) FROM listing_batches")
FILL_BLANKS_SQL = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'null' ELSE {c} END AS {c}"
    for c in CONTACT_STRING_COLUMNS) + ") FROM contact_batches"
STRIP_SPECIAL_CHARS_SQL = (
    f"SELECT * REPLACE ({strip_sql('first_name')} AS first_name, {strip_sql('middle_name')} AS "
    f"middle_name, {strip_sql('last_name')} AS last_name) FROM contact_batches")
STANDARDIZE_FULL_NAME_SQL = f"SELECT *, {full_name_sql()} AS std_full_name FROM contact_batches"
DERIVE_CONTACT_HANDLES_SQL = (
    "SELECT profile_id, batch_id, lower(coalesce(first_name, '')) || '.' || "
    "lower(coalesce(last_name, '')) AS handle, lower(coalesce(first_name, '')) || '-' || "
    "lower(coalesce(last_name, '')) AS url_path FROM contact_batches")
STANDARDIZE_PHONE_SQL = (
    f"SELECT property_id, batch_id, realtor_phone, {e164_sql('realtor_phone')} AS std_realtor_phone "
    "FROM listing_batches")

CLEAN_LISTINGS_TEMPLATE = (
    "SELECT * REPLACE (" + f"{strip_sql('first_name')} AS first_name, {strip_sql('middle_name')} AS "
    f"middle_name, {strip_sql('last_name')} AS last_name), {e164_sql('realtor_phone')} AS "
    "std_realtor_phone FROM (<src>) WHERE " + NAMED_FILTER)
CLEAN_CONTACTS_TEMPLATE = (
    "SELECT * REPLACE (" + f"{strip_sql('first_name')} AS first_name, {strip_sql('middle_name')} AS "
    f"middle_name, {strip_sql('last_name')} AS last_name) FROM (<src>) WHERE " + NAMED_FILTER)


def over_source(template: str, src: str) -> str:
    """Put the row source ``src`` into a cleansing template."""
    return template.replace("<src>", src)


def with_full_name_sql(cleaned: str) -> str:
    return f"SELECT *, {full_name_sql()} AS std_full_name FROM ({cleaned})"


CLEAN_LISTINGS_BRONZE_SQL = with_full_name_sql(over_source(CLEAN_LISTINGS_TEMPLATE, NEWEST_LISTINGS))
CLEAN_CONTACTS_BRONZE_SQL = with_full_name_sql(over_source(CLEAN_CONTACTS_TEMPLATE, NEWEST_CONTACTS))
LATEST_LISTING_NAMES_PHONES_SQL = (
    "SELECT property_id, profile_id, first_name, middle_name, last_name, std_full_name, "
    f"std_realtor_phone FROM ({CLEAN_LISTINGS_BRONZE_SQL})")
PROMOTE_LISTINGS_SILVER_SQL = CLEAN_LISTINGS_BRONZE_SQL
PROMOTE_CONTACTS_SILVER_SQL = CLEAN_CONTACTS_BRONZE_SQL
CHECK_NOT_NULL_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS stats, CASE WHEN count(*) = 0 THEN 'Pass' ELSE 'Fail' "
    f"END AS status FROM ({NEWEST_CONTACTS}) WHERE individual_key IS NULL")
CHECK_SINGLE_MAPPING_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS stats, CASE WHEN count(*) = 0 THEN 'Pass' ELSE 'Fail' "
    "END AS status FROM (SELECT person_id FROM contact_batches GROUP BY person_id "
    "HAVING count(DISTINCT individual_key) > 1)")
LANDED_SINCE = "SELECT * FROM listing_batches WHERE batch_id >= 20252201"
CHECK_ROW_COUNTS_SQL = (
    "SELECT s.n AS source_row_count, t.n AS target_row_count, s.n = t.n AS passed FROM "
    "(SELECT CAST(count(*) AS BIGINT) n FROM listing_expected) s, "
    f"(SELECT CAST(count(*) AS BIGINT) n FROM ({LANDED_SINCE})) t")
CHECK_ROW_COUNTS_BY_BATCH_SQL = (
    "SELECT coalesce(s.batch_id, t.batch_id) AS batch_id, CAST(coalesce(s.n, 0) AS BIGINT) AS "
    "source_row_count, CAST(coalesce(t.n, 0) AS BIGINT) AS target_row_count, "
    "coalesce(s.n, 0) = coalesce(t.n, 0) AS passed FROM "
    "(SELECT batch_id, count(*) n FROM listing_expected GROUP BY batch_id) s FULL OUTER JOIN "
    "(SELECT batch_id, count(*) n FROM listing_batches GROUP BY batch_id) t "
    "ON s.batch_id = t.batch_id")
NORMALIZE_STATUS_SQL = (
    "SELECT batch_id, validation_status, CASE WHEN upper(substr(validation_status, 1, 1)) IN "
    "('S', 'P') THEN 'PASS' ELSE 'FAIL' END AS status FROM validation_log")
QUALITY_GATE_SQL = (
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS checks, "
    "CAST(count(*) FILTER (WHERE failed AND assert_type = 'hard_stop') AS BIGINT) AS hard_failures, "
    "CAST(count(*) FILTER (WHERE failed AND assert_type IS DISTINCT FROM 'hard_stop') AS BIGINT) "
    "AS soft_failures, count(*) FILTER (WHERE failed AND assert_type = 'hard_stop') > 0 AS blocked "
    "FROM (SELECT *, coalesce(upper(substr(trim(validation_status), 1, 1)) NOT IN ('S', 'P'), true) "
    "AS failed FROM validation_log) GROUP BY batch_id")
RUN_SUMMARY_SQL = (
    "SELECT batch_id, pipeline_type, object_type, validation_type, zone, test_type, check_type, "
    "target_tablename, success_count, failure_count, CASE WHEN upper(substr(validation_status, "
    "1, 1)) IN ('S', 'P') THEN 'PASS' ELSE 'FAIL' END AS validation_status FROM validation_log "
    "WHERE pipeline_type = 'rep' AND batch_id = (SELECT max(batch_id) FROM validation_log WHERE "
    "pipeline_type = 'rep') ORDER BY coalesce(target_tablename, '')")
SELECT_CHECKS_SQL = (
    "SELECT * FROM smoke_config WHERE environment = 'dev' AND space = 'synthetic' AND "
    "object_type = 're' AND zone = 'raw'")

COMPOSITE_KEY_SQL = (
    f"SELECT *, {loose_key_sql(('property_id', 'batch_id'))} AS key_text FROM listing_expected")
ROW_FINGERPRINT_SQL = (
    f"SELECT {loose_key_sql(('property_id', 'batch_id'))} AS key_text, {loose_key_sql(EXPECTED_COLUMNS)} AS "
    f"row_text, md5({loose_key_sql(EXPECTED_COLUMNS)}) AS row_hash FROM listing_expected")
PAIRS = (
    f"WITH s AS (SELECT {loose_key_sql(('property_id', 'batch_id'))} AS k, md5({loose_key_sql(EXPECTED_COLUMNS)})"
    " AS h FROM listing_expected), "
    f"t AS (SELECT {loose_key_sql(('property_id', 'batch_id'))} AS k, md5({loose_key_sql(EXPECTED_COLUMNS)}) "
    f"AS h FROM ({LANDED_SINCE})), "
    "p AS (SELECT s.k AS source_key, t.k AS target_key, s.h AS source_hash, t.h AS target_hash "
    "FROM s FULL OUTER JOIN t ON s.k = t.k) ")
DIFF_ROWS_SQL = PAIRS + (
    "SELECT * FROM p WHERE source_key IS NULL OR target_key IS NULL OR source_hash <> target_hash")
RECONCILE_LISTINGS_SQL = PAIRS + (
    ", c AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM listing_expected) AS src, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({LANDED_SINCE})) AS tgt, "
    "(SELECT CAST(count(*) AS BIGINT) FROM p WHERE source_key IS NULL OR target_key IS NULL OR "
    "source_hash <> target_hash) AS f) "
    "SELECT src AS source_row_count, tgt AS target_row_count, f AS failure_count, "
    "CAST(greatest(greatest(src, tgt) - f, 0) AS BIGINT) AS success_count, "
    "CASE WHEN greatest(greatest(src, tgt) - f, 0) > 0 AND f = 0 THEN 'Success: all match' "
    "WHEN src = 0 AND tgt = 0 THEN 'Success: no records' "
    "WHEN greatest(greatest(src, tgt) - f, 0) > 0 AND f > 0 THEN 'Failure: some match' "
    "ELSE 'Failure: none match' END AS validation_status, "
    "f = 0 AND greatest(greatest(src, tgt) - f, 0) > 0 AS passed FROM c")

# Strict reconciliation per batch: rows compare by value with columns matched by name (UNION ALL
# BY NAME), NULL equal only to NULL; per key the copies of each distinct row pair off.
RECONCILE_LISTINGS_BY_BATCH_SQL = (
    "WITH u AS (SELECT *, 1 AS is_source FROM listing_expected UNION ALL BY NAME "
    f"SELECT * EXCLUDE (_rescued_data, record_created_filename, record_created_timestamp), "
    f"0 AS is_source FROM ({LANDED_SINCE})), "
    "h AS (SELECT * EXCLUDE (is_source), sum(is_source) AS s, sum(1 - is_source) AS t "
    "FROM u GROUP BY ALL), "
    "k AS (SELECT property_id, batch_id, sum(s) AS S, sum(t) AS T, sum(least(s, t)) AS M "
    "FROM h GROUP BY property_id, batch_id), "
    "b AS (SELECT batch_id, CAST(sum(S) AS BIGINT) AS src, CAST(sum(T) AS BIGINT) AS tgt, "
    "CAST(sum(greatest(S - M, T - M)) AS BIGINT) AS f, CAST(sum(M) AS BIGINT) AS m "
    "FROM k GROUP BY batch_id) "
    "SELECT batch_id, src AS source_row_count, tgt AS target_row_count, f AS failure_count, "
    "m AS success_count, "
    "CASE WHEN m > 0 AND f = 0 THEN 'Success: all match' "
    "WHEN src = 0 AND tgt = 0 THEN 'Success: no records' "
    "WHEN m > 0 AND f > 0 THEN 'Failure: some match' "
    "ELSE 'Failure: none match' END AS validation_status, f = 0 AND m > 0 AS passed FROM b")

# Column-level differences: for every key whose copies do not pair off (as in the strict
# reconciliation), each value column's values on both sides as text, paired off per value.
DIFF_VALUE_COLUMNS = tuple(c for c in EXPECTED_COLUMNS if c not in ("property_id", "batch_id"))
DIFF_COLUMNS_SQL = (
    "WITH u AS (SELECT *, 1 AS is_source FROM listing_expected UNION ALL BY NAME "
    "SELECT * EXCLUDE (_rescued_data, record_created_filename, record_created_timestamp), "
    f"0 AS is_source FROM ({LANDED_SINCE})), "
    "h AS (SELECT * EXCLUDE (is_source), sum(is_source) AS s, sum(1 - is_source) AS t "
    "FROM u GROUP BY ALL), "
    "dk AS (SELECT DISTINCT property_id, batch_id FROM h WHERE s <> t), "
    "d AS (SELECT u.* FROM u SEMI JOIN dk ON u.property_id IS NOT DISTINCT FROM dk.property_id "
    "AND u.batch_id IS NOT DISTINCT FROM dk.batch_id), "
    "v AS (SELECT property_id, batch_id, is_source, unnest(["
    + ", ".join(f"'{c}'" for c in DIFF_VALUE_COLUMNS) + "]) AS column_name, unnest(["
    + ", ".join(f"CAST({c} AS VARCHAR)" for c in DIFF_VALUE_COLUMNS) + "]) AS value FROM d), "
    "pv AS (SELECT property_id, batch_id, column_name, value, sum(is_source) AS s, "
    "sum(1 - is_source) AS t FROM v GROUP BY ALL) "
    "SELECT property_id, batch_id, column_name, CAST(sum(greatest(s - t, 0)) AS BIGINT) AS "
    "source_only, CAST(sum(greatest(t - s, 0)) AS BIGINT) AS target_only FROM pv "
    "GROUP BY property_id, batch_id, column_name "
    "HAVING sum(greatest(s - t, 0)) > 0 OR sum(greatest(t - s, 0)) > 0")

# Freshness of the newest batch per dataset at 2025-07-05 00:00 UTC, limit 72 hours.
CHECK_BATCH_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, b AS batch_id, t AS newest_record_timestamp, "
    "(epoch_us(TIMESTAMPTZ '2025-07-05 00:00:00+00') - epoch_us(t)) / 3.6e9 AS age_hours, "
    "CASE WHEN t IS NOT NULL AND (epoch_us(TIMESTAMPTZ '2025-07-05 00:00:00+00') - epoch_us(t)) "
    "/ 3.6e9 <= 72.0 THEN 'Pass' ELSE 'Fail' END AS status FROM (SELECT b, (SELECT "
    f"max(record_created_timestamp) FROM {table} WHERE batch_id = b) AS t FROM "
    f"(SELECT max(batch_id) AS b FROM {table}))"
    for dataset, table in (("contact", "contact_batches"), ("real_estate", "listing_batches")))
