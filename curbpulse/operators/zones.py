"""Demand aggregations by pickup zone and borough.

Trips are aggregated per zone before joining the zone lookup table, so a busy zone never skews a join, and
every ranking window holds at most one row per known zone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.clock import (
    HOURS_PER_DAY,
    MONTH,
    add_hours,
    calendar_fields,
    month_end,
)
from curbpulse.functions.values import alias_columns
from curbpulse.operators.demand import demand_aggregates
from curbpulse.operators.grid import fill_gaps, time_ranges
from curbpulse.operators.groups import GroupKeys, null_safe_join
from curbpulse.operators.ordering import top_n_per_group
from curbpulse.schema import (
    MEASURES,
    PASSENGER_DEMAND,
    PICKUP,
    PICKUP_ZONE,
    TAXI_DEMAND,
    ZONE,
)

BOROUGH = "borough"
ZONE_RANK = "zone_rank"
PERIOD_END = "period_end"


def sum_measures(totals: DataFrame, by: GroupKeys) -> DataFrame:
    """Roll up finer-grained totals by summing both measures per group."""
    return totals.groupBy(*by).agg(*(F.sum(name).alias(name) for name in MEASURES))


def join_zones(counts: DataFrame, zones: DataFrame, *zone_cols: str) -> DataFrame:
    """Inner join counts to the zone lookup, renaming the pickup zone to ``locationid`` and adding ``zone_cols``."""
    return counts.withColumnRenamed(PICKUP_ZONE, ZONE).join(
        zones.select(ZONE, *zone_cols), ZONE
    )


def with_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the borough of the pickup zone, or null if the zone is unknown or has no borough."""
    return df.join(
        zones.select(F.col(ZONE).alias(PICKUP_ZONE), BOROUGH), PICKUP_ZONE, "left"
    )


def zone_grid(
    totals: DataFrame, zones: DataFrame, time_range: DataFrame | None = None
) -> DataFrame:
    """Return a row for every known zone and every hour in ``time_range``, which defaults to the range of ``totals``."""
    zone_ranges = null_safe_join(
        zones.select(ZONE),
        time_ranges(totals) if time_range is None else time_range,
        [],
    )
    return fill_gaps(totals, [ZONE], spans=zone_ranges)


def top_zones(counts: DataFrame, by: GroupKeys, n: int) -> DataFrame:
    """Return the top ``n`` zones per group by trip count, breaking ties by lowest zone ID."""
    return top_n_per_group(counts, by, [F.desc(TAXI_DEMAND), F.asc(ZONE)], n, ZONE_RANK)


def hotspots(trips: DataFrame, zones: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest pickup zones for each weekday and hour, with their share of that slot's trips."""
    slot_cols = calendar_fields(PICKUP, "dayofweek", "hour")
    counts = (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy(*alias_columns(slot_cols), PICKUP_ZONE)
        .agg(*demand_aggregates())
    )
    share = F.col(TAXI_DEMAND) / F.sum(TAXI_DEMAND).over(Window.partitionBy(*slot_cols))
    zone_shares = join_zones(counts, zones, "zone_name", BOROUGH).withColumn(
        "share", share
    )
    return top_zones(zone_shares, list(slot_cols), n).select(
        *slot_cols,
        ZONE_RANK,
        ZONE,
        "zone_name",
        BOROUGH,
        TAXI_DEMAND,
        PASSENGER_DEMAND,
        "share"
    )


def hotspot_trends(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's monthly trip count, share and rank, with the previous calendar month's count and rank."""
    by_zone_month = trips.filter(F.isnotnull(PICKUP)).groupBy(
        PICKUP_ZONE, month_end(PICKUP).alias("month_end")
    )
    counts = join_zones(by_zone_month.agg(F.count("*").alias(TAXI_DEMAND)), zones)
    month_window = Window.partitionBy("month_end")
    ranked = counts.withColumns(
        {
            "share": F.col(TAXI_DEMAND) / F.sum(TAXI_DEMAND).over(month_window),
            ZONE_RANK: F.rank().over(month_window.orderBy(F.desc(TAXI_DEMAND))),
        }
    )
    zone_window = Window.partitionBy(ZONE).orderBy("month_end")
    is_consecutive_month = (
        MONTH.steps_between(F.lag("month_end").over(zone_window), "month_end") == 1
    )
    return ranked.withColumns(
        {
            "previous_demand": F.when(
                is_consecutive_month, F.lag(TAXI_DEMAND).over(zone_window)
            ).otherwise(0),
            "previous_rank": F.when(
                is_consecutive_month, F.lag(ZONE_RANK).over(zone_window)
            ),
        }
    )


def explode_period_ends(
    totals: DataFrame, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Explode each hourly total to every ``period_end`` whose trailing ``window_hours`` include it."""
    period_ends = F.sequence(
        add_hours(PICKUP, 1), add_hours(PICKUP, window_hours), F.expr("INTERVAL 1 HOUR")
    )
    return totals.withColumn(PERIOD_END, F.explode(period_ends))
