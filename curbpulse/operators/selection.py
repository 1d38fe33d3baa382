"""Moments, extremes and exact quantiles of many columns, without sorting or shuffling most of their values.

A sample brackets each quantile (Floyd and Rivest, 1975). One scan then tallies the values inside the brackets one
by one, and only counts those between brackets. The sample decides the cost and never the result: if a quantile
turns out to lie between brackets, they are widened and the scan is repeated.
"""

import itertools
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from curbpulse.functions.values import any_of, alias_columns
from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    with_group_aggregates,
)
from curbpulse.operators.quantiles import value_at_quantile
from curbpulse.operators.running import running_sum, with_running_aggregates
from curbpulse.workspace import materialize

# A group of n rows gives a sample of n to this power, so both it and its brackets are a shrinking share.
SAMPLE_EXPONENT = 0.8
# A bracket reaches this many standard errors of the sample's quantile to either side.
BRACKET_ERRORS = 4.5
# For groups with fewer rows on average, brackets would hold most values anyway.
BRACKETS_FROM_ROWS = 5000

_REACHES = tuple(2 ** (-step / 2) for step in range(25))
_SKETCH_ACCURACY = 20_000

UnpivotFn = Callable[[DataFrame], DataFrame]


def summarize(
    rows: DataFrame, by: GroupKeys, stack: UnpivotFn, probabilities: Mapping[str, float]
) -> DataFrame:
    """Per group and ``position``: ``n``, ``mean``, ``std``, ``min_value``, ``max_value`` and the named quantiles.

    ``stack`` turns rows into their keys with a ``position`` and a finite ``number`` for each cell.
    """
    groups = GroupStats.of(rows, by)
    keys = [*groups, "position"]
    usual_size = groups.total_rows / max(groups.count, 1)
    for attempt in itertools.count():
        errors = BRACKET_ERRORS * 8**attempt
        cells = stack(rows).withColumn("_cell", F.col("number"))
        if (
            usual_size >= BRACKETS_FROM_ROWS
            and errors < usual_size ** (SAMPLE_EXPONENT / 2) / 2
        ):
            sample = stack(
                rows.sample(usual_size ** (SAMPLE_EXPONENT - 1), seed=attempt)
            )
            brackets = materialize(
                _estimate_quantile_bounds(sample, keys, probabilities, errors)
            )
            # A lone integer key that is never null makes the lookup an array access.
            cells = (
                null_safe_join(cells, brackets, keys)
                if groups.keys
                else cells.join(brackets, keys, "left")
            )
            cells = cells.withColumn("_cell", _cell(probabilities))
        misses = Observation()
        summary = _read_off(_tally(cells, keys), keys, probabilities, groups.limit)
        stored = materialize(
            summary.observe(misses, F.count_if("missed").alias("n")).drop("missed")
        )
        if not misses.get["n"]:
            return stored


def _estimate_quantile_bounds(
    sample: DataFrame,
    keys: list[str],
    probabilities: Mapping[str, float],
    errors: float,
) -> DataFrame:
    """The ends of each group's brackets, as narrow as its own sample allows. A null end is no limit."""
    ends = [
        (f"{name}_{end}", p, sign)
        for name, p in probabilities.items()
        for end, sign in (("from", -1), ("to", 1))
    ]
    shares = [p + sign * reach for _, p, sign in ends for reach in _REACHES]
    listed = F.expr(
        f"array({', '.join(f'{min(max(share, 0), 1)}D' for share in shares)})"
    )
    needed = errors * 0.5 / F.sqrt(F.count("*")) + 1 / _SKETCH_ACCURACY
    step = F.least(
        F.greatest(F.floor(-2 * F.log2(needed)), F.lit(0)), F.lit(len(_REACHES) - 1)
    ).cast("int")
    ladders = sample.groupBy(*keys).agg(
        F.percentile_approx("number", listed, _SKETCH_ACCURACY).alias("_ladder"),
        step.alias("_step"),
    )
    places = {
        name: F.col("_step") + number * len(_REACHES)
        for number, (name, _, _) in enumerate(ends)
    }
    limits = {
        name: F.when(~F.get(listed, at).isin(0, 1), F.get("_ladder", at))
        for name, at in places.items()
    }
    return ladders.select(*keys, *alias_columns(limits))


def _cell(probabilities: Mapping[str, float]) -> Column:
    """The number itself inside a bracket. All numbers between two brackets share the midpoint of that gap."""
    number = F.col("number")
    infinity = F.lit(float("inf"))
    names = sorted(probabilities, key=probabilities.get)
    cell = infinity
    for below, name in reversed(list(zip([None, *names], names))):
        gap = (
            -infinity
            if below is None
            else F.col(f"{below}_to") / 2 + F.col(f"{name}_from") / 2
        )
        cell = (
            F.when(number < F.col(f"{name}_from"), gap)
            .when(number > F.col(f"{name}_to"), cell)
            .otherwise(number)
        )
    return cell


def _tally(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Each cell's number of ``copies``, least ``value``, ``top`` value, ``centre`` and ``variance``."""
    is_single = F.min("number") == F.max("number")
    aggregates = {
        "copies": F.count("*"),
        "value": F.min("number"),
        "top": F.max("number"),
        "centre": F.when(is_single, F.min("number")).otherwise(F.avg("number")),
        "variance": F.when(is_single, 0.0).otherwise(F.var_pop("number")),
    }
    return materialize(
        cells.groupBy(*keys, "_cell").agg(*alias_columns(aggregates)).drop("_cell")
    )


def _read_off(
    tally: DataFrame, keys: list[str], probabilities: Mapping[str, float], limit: int
) -> DataFrame:
    """The statistics, and whether a wanted rank ``missed`` the cells that hold a single value."""
    copies = F.col("copies")
    below = F.col("below")
    centre = F.col("centre")
    sizes = replace(GroupStats.of(tally, keys), limit=limit)
    totalled = with_group_aggregates(
        tally, sizes, n=F.sum(copies), total=F.sum(centre * copies)
    )
    ranked = with_running_aggregates(
        totalled, sizes, ["value"], below=running_sum(copies)
    ).fillna({"below": 0})
    mean = F.when(copies == F.col("n"), centre).otherwise(F.col("total") / F.col("n"))
    squares = F.sum(copies * (F.col("variance") + (centre - mean) * (centre - mean)))
    ranks = [(F.col("n") - 1) * probability for probability in probabilities.values()]
    is_wanted = any_of(
        (below <= F.ceil(rank)) & (F.floor(rank) < below + copies) for rank in ranks
    )
    statistics = {
        "n": F.max("n"),
        "mean": F.max(mean),
        "std": F.sqrt(F.try_divide(squares, F.max("n") - 1)),
        "min_value": F.min("value"),
        **{
            name: value_at_quantile(probability)
            for name, probability in probabilities.items()
        },
        "max_value": F.max("top"),
        "missed": F.bool_or(is_wanted & (F.col("value") < F.col("top"))),
    }
    return ranked.groupBy(*keys).agg(*alias_columns(statistics))
