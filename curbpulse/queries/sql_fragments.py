"""DuckDB SQL fragments shared across queries."""

from curbpulse.schema import TRIP_FIELD_TYPES

PICKUP_HOUR = "date_trunc('hour', tpep_pickup_datetime)::TIMESTAMP"
AFTER_CUTOFF = "tpep_pickup_datetime > TIMESTAMP '2024-12-31 23:00:00'"
FILE_MONTH = r"try_cast(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])') || '-01' AS TIMESTAMP)"
PARSED_TIME = r"""
    CASE WHEN regexp_full_match(tpep_pickup_datetime, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
          AND NOT starts_with(trim(tpep_pickup_datetime), '0000')
         THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END"""
PASSENGERS_NAN_AS_NULL = "if(isnan(passenger_count), NULL, passenger_count)"
WEEKDAY = "(isodow(tpep_pickup_datetime) - 1)::INT"
TRIP_CALENDAR = f"""
    hour(tpep_pickup_datetime)::INT AS hour, day(tpep_pickup_datetime)::INT AS day, {WEEKDAY} AS weekday,
    week(tpep_pickup_datetime)::INT AS week_of_year, month(tpep_pickup_datetime)::INT AS month,
    {WEEKDAY} AS dayofweek"""
WEEK_END = "(tpep_pickup_datetime::DATE + (7 - isodow(tpep_pickup_datetime))::INT)"
DEMAND_SUMS = """
    sum(CASE WHEN isfinite(passenger_count) THEN trunc(passenger_count) ELSE 0 END)::BIGINT AS passenger_demand,
    count(*) AS taxi_demand"""
REPORTED_SUMS = """
    trunc(sum(if(isfinite(passenger_count), passenger_count, 0)::TEXT::DECIMAL(38, 18)))::BIGINT AS passenger_demand,
    count(vendorid) AS taxi_demand"""

TRIP_FIELD_LIST = ", ".join(TRIP_FIELD_TYPES)
NULL_TRIP_FIELDS = " + ".join(f"({name} IS NULL)::INT" for name in TRIP_FIELD_TYPES)
_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name, dtype in TRIP_FIELD_TYPES.items()
    if dtype == "double"
)
NORMALIZED_TRIPS = f"(SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM trips)"
UNPIVOTED_SERIES = "(UNPIVOT hourly_series ON passenger_demand, taxi_demand INTO NAME measure VALUE demand)"
TIMESTAMPED_SERIES = "(FROM hourly_series WHERE tpep_pickup_datetime IS NOT NULL)"


def hourly(trips_sql: str, group_key: str, agg_exprs: str = DEMAND_SUMS) -> str:
    """Build a subquery of zero-filled demand per group ``grp`` and hour ``ts``.

    ``place`` is the 1-based row number within the group and ``hours`` is the group's row count.
    """
    return f"""(
        WITH totals AS (SELECT {group_key} AS grp, {PICKUP_HOUR} AS ts, {agg_exprs} FROM {trips_sql} GROUP BY ALL),
        grid AS (SELECT grp, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM totals GROUP BY grp)
        SELECT grid.*, coalesce(passenger_demand, 0) AS passenger_demand, coalesce(taxi_demand, 0) AS taxi_demand,
               row_number() OVER (PARTITION BY grid.grp ORDER BY grid.ts) AS place,
               count(*) OVER (PARTITION BY grid.grp) AS hours
        FROM grid LEFT JOIN totals ON grid.grp IS NOT DISTINCT FROM totals.grp AND grid.ts = totals.ts)"""


def trim_edge_hours(hourly_sql: str) -> str:
    """Build a subquery that drops the first and last hour of each :func:`hourly` series with more than two rows."""
    return f"(FROM {hourly_sql} WHERE hours <= 2 OR place BETWEEN 2 AND hours - 1)"


def with_fences(source_sql: str, group_key: str, column: str) -> str:
    """Build a subquery that adds the per-group quartiles and IQR fences of ``column`` to each row."""
    return f"""(
        SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
        FROM (SELECT *, quantile_cont({column}::DOUBLE, 0.25) OVER (PARTITION BY {group_key}) AS q1,
                        quantile_cont({column}::DOUBLE, 0.5) OVER (PARTITION BY {group_key}) AS median,
                        quantile_cont({column}::DOUBLE, 0.75) OVER (PARTITION BY {group_key}) AS q3 FROM {source_sql}))"""


def filter_within_fences(
    source_sql: str,
    group_key: str,
    columns=("passenger_demand", "taxi_demand"),
    tolerance: float = 0,
) -> str:
    """Build a subquery that keeps rows within their group's IQR fences, filtering on each column in turn."""
    for column in columns:
        source_sql = f"""(
            SELECT * EXCLUDE (q1, median, q3, iqr, lower, upper) FROM {with_fences(source_sql, group_key, column)}
            WHERE {column} BETWEEN lower - {tolerance} AND upper + {tolerance})"""
    return source_sql
