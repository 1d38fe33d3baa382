"""Near-duplicate detection using an exact, prefix-tree-based Jaccard self-join on word shingles.

1. Collapse documents with identical shingle sets, so the rest of the join processes each distinct set once.
2. Prune sets whose sketch overlaps too little with the rest of the corpus to have a match.
3. Sort the remaining sets' shingles in one global order, rarest first, and group sets into families by a prefix token.
4. Index each family in prefix trees of bounded size, and probe them with the family's own sets and with families
   whose prefixes overlap its own (see :mod:`curbpulse.llm.tiles`).
5. Emit a spanning forest and link counts per tile instead of pairs, then merge the forests into connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.components import connected_components, find_local_roots
from curbpulse.llm.prefix_tree import PrefixTree
from curbpulse.llm.rows import (
    DOC_ID,
    ROW,
    ROW_TYPE,
    skew_aware_join,
    fetch_texts,
    doc_id_from_key,
    select_keyed_texts,
    exclude_documents,
)
from curbpulse.llm.shingles import (
    passes_sketch_filter,
    build_ordered_token_sets,
    count_shared_sketch_hashes,
    sketch,
)
from curbpulse.llm.tiles import (
    TILE_TOKENS,
    find_clique_members,
    find_candidate_family_pairs,
    tiled,
)
from curbpulse.settings import get_shuffle_partition_count
from curbpulse.workspace import materialize, temporary_table

SHINGLE_WORDS = 5
THRESHOLD = 0.75


def _build_spanning_forest(
    sets: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame:
    """Return the smallest reachable row and the linked document count for each linked ``row``, per tile or clique."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(
            np.lexsort([field.to_numpy() for field in reversed(tile[ROW].flatten())])
        )
        tokens = [
            np.frombuffer(packed, np.int64) for packed in tile["tokens"].to_pylist()
        ]
        sizes, copies, tickets = (
            tile[name].to_numpy() for name in ("size", "copies", "ticket")
        )
        build_rows, probe_rows = (
            np.flatnonzero(tile[name].to_numpy()) for name in ("in_tree", "probes")
        )
        order_keys = tickets * len(tile) + np.arange(len(tile))
        links = order_keys[build_rows, None] < order_keys[probe_rows]
        if links.any():
            tree = PrefixTree([tokens[row] for row in build_rows], sizes[build_rows])
            links &= tree.similar(
                [tokens[row] for row in probe_rows], sizes[probe_rows], threshold
            )
        src, dst = np.nonzero(links)
        src, dst = build_rows[src], probe_rows[dst]
        counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = tile[ROW].take(find_local_roots(len(tile), src, dst))
        return pa.table(
            {ROW: tile[ROW], "root": roots, "links": counts.astype(np.int64)}
        ).filter(counts > 0)

    pairs = find_candidate_family_pairs(sets)
    cliques = find_clique_members(sets, pairs, threshold, tile_tokens)
    tiles = tiled(sets, pairs, cliques, tile_tokens).repartition(
        get_shuffle_partition_count(sets.sparkSession), "host", "tile"
    )
    forest = tiles.groupBy("host", "tile").applyInArrow(
        join_tile, f"{ROW} {ROW_TYPE}, root {ROW_TYPE}, links bigint"
    )
    if cliques is None:
        return forest
    totals = cliques.groupBy("clique").agg(
        F.min(ROW).alias("root"), F.sum("copies").alias("documents")
    )
    return forest.union(
        skew_aware_join(cliques, totals, "clique").select(
            ROW, "root", F.col("documents") - F.col("copies")
        )
    )


def _assign_components(
    documents: DataFrame, n: int, min_similarity: float, tile_tokens: int
) -> DataFrame:
    """Return each document's ``row`` key, shingle set ``size``, ``links`` count and component ``root`` key."""
    if n < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = select_keyed_texts(documents)
    with temporary_table(sketch(texts, n, threshold)) as sketches:
        doc_digests = materialize(sketches.drop("sketch"))
        shared_counts = materialize(count_shared_sketch_hashes(sketches))
    distinct_sets = materialize(
        doc_digests.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min(ROW).alias(ROW), F.count("*").alias("copies"))
    )
    filtered = distinct_sets.join(
        shared_counts, F.col(f"{ROW}.id") == F.col("id")
    ).filter(passes_sketch_filter("shared", "size", threshold))
    candidates = materialize(filtered.select(ROW, "copies", "size"))
    [(total_shingles,)] = candidates.agg(F.sum("size")).collect()
    with temporary_table(
        build_ordered_token_sets(
            fetch_texts(texts, candidates), total_shingles, n, threshold
        )
    ) as sets:
        forest = materialize(_build_spanning_forest(sets, threshold, tile_tokens))

    roots = connected_components(forest.select(ROW, "root")).withColumnRenamed(
        "node", ROW
    )
    near_links = forest.drop("root").unionByName(roots, allowMissingColumns=True)
    exact_links = distinct_sets.select(
        ROW, "digest", F.col(ROW).alias("root"), (F.col("copies") - 1).alias("links")
    )
    set_stats = (
        exact_links.unionByName(near_links, allowMissingColumns=True)
        .groupBy(ROW)
        .agg(
            F.max("digest").alias("digest"),
            F.min("root").alias("root"),
            F.sum("links").alias("links"),
        )
    )
    return skew_aware_join(
        doc_digests, set_stats.filter(F.col("links") > 0).drop(ROW), "digest", "left"
    ).select(
        ROW,
        "size",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("root", ROW).alias("root"),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``n``-word shingle sets is greater than or equal to
    ``threshold``. ``n_links`` is the number of directly linked documents, and ``component_id`` is the smallest
    ``doc_id`` in the connected component, nulls last. Texts are never truncated. A null or blank text has an empty
    set and no links. Identical rows are treated like any other duplicates. Other columns are not read.
    """
    return _assign_components(documents, n, threshold, tile_tokens).select(
        doc_id_from_key(ROW).alias(DOC_ID),
        F.col("size").alias("n_shingles"),
        doc_id_from_key("root").alias("component_id"),
        F.col("links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Keep the first document in each component from :func:`find_near_duplicate_groups`, with its columns unchanged.

    Rows with the same id and text are kept or dropped together.
    """
    components = _assign_components(documents, n, threshold, tile_tokens)
    return exclude_documents(documents, components.filter(F.col(ROW) != F.col("root")))
