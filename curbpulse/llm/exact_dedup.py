"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Documents are grouped by length, then by a hash of their prefix. Only those that match another document on both
are re-read and hashed in full. ASCII whitespace is ignored when comparing texts.
Every grouping uses partial aggregation on narrow keys, so even a huge duplicate group shuffles one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.rows import (
    DOC_ID,
    TEXT,
    skew_aware_join,
    might_contain,
    flatten_struct,
    text_or_empty,
)
from curbpulse.workspace import materialize

PREFIX_CHARS = 128


def normalize_text(text: Column | str = TEXT) -> Column:
    """Normalize text for comparison by removing spaces, tabs, line breaks and form feeds."""
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", "")


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` value occurs more than once."""
    return skew_aware_join(
        df,
        df.groupBy(key).count().filter(F.col("count") > 1).select(key),
        key,
        "left_semi",
    )


def _is_duplicate_candidate(documents: DataFrame, prefix_chars: int) -> Column:
    """Build a predicate for documents that share their length and prefix with another. False positives are harmless."""
    normalized = documents.select(DOC_ID, normalize_text().alias("content"))
    length = F.octet_length("content")
    prefix_hash = F.xxhash64(length, F.substring("content", 1, prefix_chars))
    keys = materialize(
        normalized.select(DOC_ID, length.alias("length"), prefix_hash.alias("prefix"))
    )
    candidates = materialize(
        _filter_duplicate_keys(_filter_duplicate_keys(keys, "length"), "prefix").select(
            DOC_ID
        )
    )
    return might_contain(candidates, F.col(DOC_ID))


def _resolve_duplicates(
    documents: DataFrame, columns: Sequence[str], prefix_chars: int
) -> DataFrame:
    is_candidate = _is_duplicate_candidate(documents, prefix_chars)
    document = F.struct(*columns).alias("document")
    precedence = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull(DOC_ID).alias("is_nameless"),
        F.col(DOC_ID),
        F.monotonically_increasing_id().alias("arrival"),
    )
    digest = F.unhex(F.sha2(normalize_text(), 256)).alias("digest")
    hashed = materialize(
        documents.filter(is_candidate).select(
            document, digest, precedence.alias("precedence")
        )
    )
    groups = hashed.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("precedence").alias("first")
    )
    resolved = skew_aware_join(hashed, groups, "digest").select(
        "document",
        F.col(f"first.{DOC_ID}").alias("keep_id"),
        "group_size",
        (F.col("precedence.arrival") == F.col("first.arrival")).alias("kept"),
    )
    return resolved.union(
        documents.filter(~is_candidate).select(document, DOC_ID, F.lit(1), F.lit(True))
    )


def mark_exact_duplicates(
    documents: DataFrame,
    columns: Sequence[str] = ("*",),
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``columns`` for every document, adding or overwriting ``keep_id``, ``group_size`` and ``kept``.

    Each duplicate group keeps its longest text, whitespace included. Ties go to the smallest ``doc_id``, nulls last.
    Exactly one row per group is kept, even among fully identical rows. Null, empty and blank texts form one group.
    Texts are always compared in full; ``prefix_chars`` only affects performance.
    """
    dedup_columns = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    return flatten_struct(
        _resolve_duplicates(documents, columns, prefix_chars),
        "document",
        **dedup_columns,
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the documents that :func:`mark_exact_duplicates` keeps, with their columns unchanged."""
    return (
        _resolve_duplicates(documents, ["*"], prefix_chars)
        .filter("kept")
        .select("document.*")
    )
