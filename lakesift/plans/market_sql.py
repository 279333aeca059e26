"""SQL (DuckDB dialect) stating what the market reports return."""

from lakesift.plans.expected_sql import CONTACT_COLUMNS, LISTING_COLUMNS, full_name_sql, strip_sql


def newest_sql(table: str, key: str, columns: tuple[str, ...]) -> str:
    """The newest row of each key: by batch, landing time, then all columns in table order."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("batch_id", "record_created_timestamp", *columns))
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


CURRENT_LISTINGS_SQL = newest_sql("listing_batches", "property_id", LISTING_COLUMNS)
_CLEANED_CONTACTS = (
    f"SELECT profile_id, email, phone_personal, preferred_contact_method, {strip_sql('first_name')} AS first_name, "
    f"{strip_sql('middle_name')} AS middle_name, {strip_sql('last_name')} AS last_name "
    f"FROM ({newest_sql('contact_batches', 'profile_id', CONTACT_COLUMNS)})")
BUILD_OWNER_PORTFOLIOS_SQL = (
    "SELECT o.profile_id, c.profile_id IS NOT NULL AS has_contact, c.std_full_name, c.email, c.phone_personal, "
    "c.preferred_contact_method, o.properties, o.total_pricing, o.newest_listed_date FROM ("
    "SELECT profile_id, count(*) AS properties, sum(property_pricing) AS total_pricing, "
    f"max(listed_date) AS newest_listed_date FROM ({CURRENT_LISTINGS_SQL}) GROUP BY profile_id) o "
    f"LEFT JOIN (SELECT *, {full_name_sql()} AS std_full_name FROM ({_CLEANED_CONTACTS})) c USING (profile_id)")
REPORT_LISTING_MARKET_SQL = (
    "SELECT property_state, property_type, count(*) AS listings, "
    "count(*) FILTER (listing_status = 'Active') AS active_listings, median(property_pricing) AS median_price, "
    "median(property_pricing / area_sqft) FILTER (area_sqft > 0) AS median_price_per_sqft "
    f"FROM ({CURRENT_LISTINGS_SQL}) GROUP BY ROLLUP (property_state, property_type)")
PRICE_LISTINGS_AS_OF_SQL = (
    "SELECT c.profile_id, c.batch_id, c.record_created_timestamp, l.property_id, l.property_pricing, "
    "l.record_created_timestamp AS listing_timestamp FROM contact_batches c ASOF LEFT JOIN ("
    "SELECT * FROM listing_batches QUALIFY row_number() OVER (PARTITION BY profile_id, record_created_timestamp "
    "ORDER BY property_id DESC NULLS LAST, property_pricing DESC NULLS LAST) = 1) l "
    "ON c.profile_id = l.profile_id AND c.record_created_timestamp >= l.record_created_timestamp")
_PERIODS = (
    "SELECT *, open_from < coalesce(open_until, 'infinity'::DATE) AS was_open FROM ("
    "SELECT property_id, realtor_name, listed_date AS open_from, CASE WHEN listing_status IN ('Sold', 'Withdrawn') "
    f"THEN record_created_timestamp::DATE END AS open_until FROM ({CURRENT_LISTINGS_SQL}))")
FIND_OVERLAPPING_LISTINGS_SQL = (
    f"WITH p AS ({_PERIODS}) SELECT a.property_id, a.realtor_name, a.open_from, a.open_until, "
    "count(b.property_id) AS overlapping FROM p a LEFT JOIN p b ON a.realtor_name = b.realtor_name "
    "AND a.property_id <> b.property_id AND a.was_open AND b.was_open "
    "AND a.open_from < coalesce(b.open_until, 'infinity'::DATE) AND b.open_from < coalesce(a.open_until, 'infinity'::DATE) "
    "GROUP BY ALL")
FIND_COMPARABLE_LISTINGS_SQL = (
    f"WITH c AS (SELECT property_id AS id, property_state AS s, property_pricing AS p, area_sqft AS a FROM ({CURRENT_LISTINGS_SQL}) "
    "WHERE property_pricing > 0 AND area_sqft > 0), pairs AS (SELECT x.id AS property_id, y.id AS comparable_property_id, "
    "abs(x.p - y.p) / x.p + abs(x.a - y.a) / x.a AS distance FROM c x JOIN c y ON x.s = y.s AND x.id <> y.id) "
    "SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY distance, comparable_property_id)::INTEGER AS rank, "
    "comparable_property_id, distance FROM pairs QUALIFY rank <= 5")
_SEGMENT_ATTRIBUTES = ("property_state", "property_type", "bedrooms", "agency_name", "contact_source", "listing_status")
_CHOSEN = ", ".join(f"{{'name': '{a}', 'value': {a}::VARCHAR, 'left_out': grouping({a})}}" for a in _SEGMENT_ATTRIBUTES)
FIND_FREQUENT_LISTING_GROUPS_SQL = (
    f"WITH c AS ({CURRENT_LISTINGS_SQL}), g AS (SELECT list_filter([{_CHOSEN}], lambda x: x.left_out = 0) AS chosen, count(*) AS listings "
    f"FROM c GROUP BY CUBE ({', '.join(_SEGMENT_ATTRIBUTES)})) "
    "SELECT list_transform(chosen, lambda x: x.name) AS attributes, list_transform(chosen, lambda x: x.value) AS group_values, listings "
    "FROM g WHERE len(chosen) > 0 AND 100 * listings >= (SELECT count(*) FROM c)")
