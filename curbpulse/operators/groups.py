"""Group size statistics and skew handling: decide whether a group fits in one task or must be split."""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbpulse.functions.values import alias_columns
from curbpulse.settings import group_limit
from curbpulse.workspace import materialize


@dataclass(frozen=True)
class GroupStats:
    """A DataFrame's grouping keys, group count and group sizes in rows.

    The sizes are upper bounds for anything filtered or aggregated from that DataFrame, so one instance
    can be passed as ``by`` to a whole chain of operators.
    """

    keys: tuple[str, ...]
    count: int
    total_rows: int
    smallest: int
    largest: int
    limit: int

    @classmethod
    def of(cls, df: DataFrame, by: GroupKeys) -> GroupStats:
        """Compute group statistics in one pass over the key columns, or return ``by`` if it is a ``GroupStats``."""
        if isinstance(by, GroupStats):
            return by
        return cls.from_counts(df.groupBy(*by).count(), by)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, by: GroupKeys) -> GroupStats:
        """Build group statistics from precomputed row counts in the ``count`` column."""
        [stats] = counts_df.agg(
            F.count("*"), F.sum("count"), F.min("count"), F.max("count")
        ).collect()
        count, total_rows, smallest, largest = (stat or 0 for stat in stats)
        return cls(
            tuple(by),
            count,
            total_rows,
            smallest,
            largest,
            group_limit(counts_df.sparkSession, total_rows),
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.keys)

    @property
    def all_small(self) -> bool:
        """Whether every group fits in a single task."""
        return self.largest <= self.limit

    @property
    def many_and_mixed(self) -> bool:
        """Whether there are both small and large groups, and the number of groups also exceeds the row limit."""
        return self.smallest <= self.limit < min(self.largest, self.count)

    def require_small(self) -> None:
        """Raise ``ValueError`` if any group is too large for a single task."""
        if not self.all_small:
            raise ValueError(
                f"A group of {self.largest} rows is too large for one task."
            )

    def window(self) -> WindowSpec:
        """Return a window partitioned by the grouping keys. All groups must be small."""
        self.require_small()
        return Window.partitionBy(*self.keys)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by group if all groups are small, so later operations on finer keys avoid a shuffle."""
        return df.repartition(*self.keys) if self.keys and self.all_small else df

    def subdivided(self, *keys: str) -> GroupStats:
        """Return a copy with additional grouping keys, without recomputing the statistics."""
        return replace(self, keys=(*self.keys, *keys))


GroupKeys = Sequence[str] | GroupStats
GroupTransform = Callable[[DataFrame, GroupStats], DataFrame]


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, by: GroupKeys, how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of the join keys.

    Spark broadcasts ``right_df`` if it is small enough; otherwise adaptive query execution splits skewed
    partitions. With no join keys, ``right_df`` must have at most one row, whose values are added to every row.
    """
    keys = list(by)
    if not keys:
        return left_df.withColumns(
            {name: right_df.select(name).scalar() for name in right_df.columns}
        )
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    # Spark skips skew join optimization if the next join reuses the partitioning. A per-join salted key prevents reuse.
    salt = zlib.crc32(repr([left_df.columns, right_df.columns]).encode())
    conditions.append(
        F.isnull(keys[0]).cast("bigint") + salt
        == F.isnull(key_aliases[keys[0]]).cast("bigint") + salt
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, groups: GroupStats, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, using a window if all groups are small and a join otherwise."""
    if groups.all_small:
        return df.withColumns(
            {
                name: aggregate.over(groups.window())
                for name, aggregate in aggregates.items()
            }
        )
    return null_safe_join(
        df, materialize(df.groupBy(*groups).agg(*alias_columns(aggregates))), groups
    )


def refresh_group_stats(
    aggregated_df: DataFrame, groups: GroupStats
) -> tuple[DataFrame, GroupStats]:
    """Materialize an aggregate and recompute its statistics if the source had large groups, which may have shrunk."""
    if groups.all_small:
        return aggregated_df, groups
    materialized_df = materialize(aggregated_df)
    return materialized_df, replace(
        GroupStats.of(materialized_df, groups.keys), limit=groups.limit
    )


def dispatch_by_group_size(
    df: DataFrame, groups: GroupStats, small: GroupTransform, large: GroupTransform
) -> DataFrame:
    """Apply ``small`` to groups within the row limit and ``large`` to the rest, then union the results."""
    if groups.all_small:
        return small(df, groups)
    large_counts_df = materialize(
        df.groupBy(*groups).count().filter(F.col("count") > groups.limit)
    )
    large_groups = replace(
        GroupStats.from_counts(large_counts_df, groups), limit=groups.limit
    )
    sized_df = null_safe_join(
        df, large_counts_df.withColumnRenamed("count", "_size"), groups
    )
    small_result_df = small(
        sized_df.filter(F.isnull("_size")).drop("_size"),
        replace(groups, largest=groups.limit),
    )
    if large_groups.count == 0:
        return small_result_df
    return small_result_df.unionByName(
        large(sized_df.filter(F.isnotnull("_size")).drop("_size"), large_groups)
    )


def large_groups_apart(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``(rows, by, ...)`` operator to run separately on large and small groups when there are many groups.

    This stops one skewed series from forcing millions of short ones onto the more expensive code path, and keeps
    the aggregates joined back to it small enough to broadcast. The operator always receives ``by`` as ``GroupStats``.
    """

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, by: GroupKeys = (), *args, **kwargs) -> DataFrame:
        def apply_operator(
            subset_df: DataFrame, subset_groups: GroupStats
        ) -> DataFrame:
            return operator(subset_df, subset_groups, *args, **kwargs)

        groups = GroupStats.of(rows, by)
        return (
            dispatch_by_group_size(rows, groups, apply_operator, apply_operator)
            if groups.many_and_mixed
            else apply_operator(rows, groups)
        )

    return wrapper
