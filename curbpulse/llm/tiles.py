"""Generate similarity join candidates from ordered token sets and partition them into tiles of bounded size.

Two sets are candidates if their families' prefixes share a token. A large family usually consists of near-duplicates
of one text. Sets that are close enough to the family's common core are guaranteed to match each other. They form a
clique that needs no pairwise comparison, so only pairs outside a clique are tiled.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.rows import ROW, skew_aware_join
from curbpulse.workspace import materialize

# Approximate token limit for each side of a tile. A fixed overhead per set also bounds the number of sets.
TILE_TOKENS = 1 << 20
TOKENS_PER_SET = 256
# A family is split into up to this many proportionally smaller tiles before its tiles grow to full size.
EARLY_CUTS = 16

SALT_RANGE = 1 << 30


def _weight() -> Column:
    return F.sum(F.col("size") + TOKENS_PER_SET).alias("weight")


def _row_salt() -> Column:
    return F.pmod(F.xxhash64(ROW), F.lit(SALT_RANGE))


def find_candidate_family_pairs(sets: DataFrame) -> DataFrame:
    """Return the ``(family, other)`` pairs whose prefixes share a token, including self-pairs."""
    postings_df = sets.select(F.explode("prefix").alias("token"), "family").distinct()
    pairs = postings_df.join(
        postings_df.withColumnRenamed("family", "other"), "token"
    ).filter("family != other")
    return materialize(
        pairs.select("family", "other")
        .union(sets.select("family", "family"))
        .distinct()
    )


def find_clique_members(
    sets: DataFrame, pairs: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame | None:
    """Return ``row``, ``copies`` and ``clique`` for sets close to a large family's core, or None if no family is large.

    The core is the tokens found in a majority of sampled sets. Two sets share every core token that neither is
    missing, so they match if each is missing no more than its half of what the threshold allows. This holds for any
    core, so correctness does not depend on the sample.
    """
    large_families_df = materialize(
        sets.groupBy("family").agg(_weight()).filter(F.col("weight") > tile_tokens)
    )
    if large_families_df.isEmpty():
        return None

    def compute_core(sample: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            np.frombuffer(b"".join(sample["tokens"].to_pylist()), np.int64),
            return_counts=True,
        )
        core = tokens[2 * counts > len(sample)].tobytes()
        return pa.table(
            {
                "weight": sample["weight"][:1],
                "other": sample["family"][:1],
                "core": [core],
            }
        )

    @F.arrow_udf("bigint")
    def score_core_overlap(tokens: pa.Array, cores: pa.Array) -> pa.Array:
        arrays = (
            [np.frombuffer(packed.as_buffer(), np.int64) for packed in pair]
            for pair in zip(cores, tokens)
        )
        return pa.array(
            [
                2 * np.isin(core, row_tokens).sum() - len(core)
                for core, row_tokens in arrays
            ],
            pa.int64(),
        )

    sample_df = sets.join(large_families_df, "family").filter(
        _row_salt() / SALT_RANGE < tile_tokens / F.col("weight")
    )
    cores_df = sample_df.groupBy("family").applyInArrow(
        compute_core, "weight bigint, other bigint, core binary"
    )
    selected_cores_df = (
        pairs.join(cores_df, "other")
        .groupBy("family")
        .agg(F.max(F.struct(cores_df.columns)).alias("largest"))
    )
    with_core_df = skew_aware_join(
        sets,
        selected_cores_df.select(
            "family", F.col("largest.other").alias("clique"), "largest.core"
        ),
        "family",
    )
    numerator, denominator = threshold.as_integer_ratio()
    is_near_core = score_core_overlap("tokens", "core") * (
        denominator + numerator
    ) >= 2 * numerator * F.col("size")
    return materialize(
        with_core_df.filter(is_near_core).select(ROW, "copies", "clique")
    )


def _build_tile_routes(
    sets: DataFrame, pairs: DataFrame, tile_tokens: int
) -> DataFrame:
    """Map each ``cell`` to the build-side (``host``) cells it probes, and each host to itself.

    ``chunks`` and ``lanes`` are the host's numbers of build-side and probe-side splits.
    """

    def count_splits(weight: Column) -> Column:
        early_splits = F.least(
            F.ceil(weight * EARLY_CUTS / tile_tokens), F.lit(EARLY_CUTS)
        )
        return F.greatest(F.ceil(weight / tile_tokens), early_splits)

    cells_df = (
        sets.groupBy("cell").agg(_weight()).withColumn("family", F.col("cell.family"))
    )
    cell_pairs_df = pairs.join(cells_df, "family").join(
        cells_df.toDF("host", "host_weight", "other"), "other"
    )
    is_smaller_side = F.struct("weight", "cell") <= F.struct("host_weight", "host")
    in_same_clique = F.coalesce(
        F.col("cell.clique") == F.col("host.clique"), F.lit(False)
    )
    routes_df = materialize(cell_pairs_df.filter(is_smaller_side & ~in_same_clique))
    split_counts_df = routes_df.groupBy("host").agg(
        count_splits(F.max("host_weight")).alias("chunks"),
        count_splits(F.sum("weight")).alias("lanes"),
    )
    return (
        routes_df.select("cell", "host")
        .union(routes_df.select("host", "host"))
        .distinct()
        .join(split_counts_df, "host")
    )


def tiled(
    sets: DataFrame, pairs: DataFrame, cliques: DataFrame | None, tile_tokens: int
) -> DataFrame:
    """Replicate each set to every ``(host, tile)`` where it is indexed (``in_tree``), ``probes`` the tree, or both.

    A cell is the subset of a family inside or outside its clique. The smaller of two cells probes the larger, and
    within a cell a set probes those with a lower salt (``ticket``), so each pair is compared in at most one tile.
    """

    def build_tile_ids(
        last_idx: Column, to_tile_id: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), last_idx), to_tile_id)

    if cliques is None:
        sets = sets.withColumn("clique", F.lit(None).cast("bigint"))
    else:
        sets = sets.join(cliques.drop("copies"), ROW, "left")
    sets = sets.select(
        ROW, "copies", "size", "tokens", F.struct("family", "clique").alias("cell")
    )
    salt = _row_salt()
    is_host = F.col("cell") == F.col("host")
    build_splits = F.col("chunks")
    probe_splits = F.col("lanes")
    build_idx = F.floor(salt * build_splits / SALT_RANGE)
    probe_idx = F.floor(salt * probe_splits / SALT_RANGE)
    is_probe = ~is_host | F.isnull("cell.clique")
    probe_side_tiles = build_tile_ids(
        F.when(is_host, build_idx).otherwise(build_splits - 1),
        lambda i: i * probe_splits + probe_idx,
    )
    build_side_tiles = build_tile_ids(
        probe_splits - 1, lambda i: build_idx * probe_splits + i
    )
    tile = F.explode(
        F.when(~is_host, probe_side_tiles)
        .when(is_probe, F.array_union(probe_side_tiles, build_side_tiles))
        .otherwise(build_side_tiles)
    )
    return (
        skew_aware_join(sets, _build_tile_routes(sets, pairs, tile_tokens), "cell")
        .withColumn("tile", tile)
        .select(
            "host",
            "tile",
            ROW,
            "copies",
            "size",
            "tokens",
            F.when(is_host, salt).otherwise(SALT_RANGE).alias("ticket"),
            (is_host & (F.floor(F.col("tile") / probe_splits) == build_idx)).alias(
                "in_tree"
            ),
            (is_probe & (F.col("tile") % probe_splits == probe_idx)).alias("probes"),
        )
    )
