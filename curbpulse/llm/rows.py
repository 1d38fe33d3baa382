"""Shared DataFrame helpers for corpus operators: document keys, joins and lookups.

Text is by far the widest column, so the operators work on narrow keys and join back only the texts they need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.values import alias_columns
from curbpulse.workspace import materialize

DOC_ID = "doc_id"
TEXT = "text"

ROW = "row"
ROW_TYPE = "struct<id: bigint, tag: bigint>"
NULL_ID = 2**63 - 1

SIEVE_BITS_PER_KEY = 32
MAX_SIEVE_BITS = 1 << 27


def text_or_empty(text: Column | str = TEXT) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def row_key() -> Column:
    """Build a composite key of id and text hash to handle duplicate or null ids. It sorts by id, nulls last."""
    non_null_id = F.coalesce(F.col(DOC_ID).cast("bigint"), F.lit(NULL_ID))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(text_or_empty()).alias("tag")
    ).cast(ROW_TYPE)


def doc_id_from_key(key: str) -> Column:
    """Extract the original ``doc_id`` from a :func:`row_key`."""
    return F.nullif(F.col(f"{key}.id"), F.lit(NULL_ID))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only each document's ``row`` key and full ``text``, to avoid column name collisions."""
    return documents.select(row_key().alias(ROW), text_or_empty().alias(TEXT))


def flatten_struct(df: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of ``struct_col`` followed by ``extra_cols``, which replace fields of the same name."""
    projected = df.select(struct_col, *alias_columns(extra_cols))
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return projected.select(
        *(projected[struct_col][name].alias(name) for name in field_names), *extra_cols
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` in a way that lets Spark split a skewed key across tasks.

    Adaptive query execution cannot split a join that reads directly from an aggregate, so ``lookup_df`` is
    materialized first. This also gives Spark its actual size, so it is broadcast only if it is small.
    """
    return df.join(materialize(lookup_df), keys, how)


def might_contain(keys: DataFrame, key: Column) -> Column:
    """Test whether ``key`` may be in the single-column table ``keys``, without shuffling the tested rows.

    Uses a single-hash Bloom filter of at most ``MAX_SIEVE_BITS`` bits (16 MB). There are no false negatives, but
    the false positive rate grows with the number of keys. With more keys than bits, most rows would pass anyway,
    so this returns a literal true, which lets Spark prune any scan that filters on its negation.
    """
    if (n_keys := keys.count()) > MAX_SIEVE_BITS:
        return F.lit(True)
    n_words = min(n_keys * SIEVE_BITS_PER_KEY, MAX_SIEVE_BITS) // 64 + 1

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        return F.pmod(F.shiftright(hashed, 6), F.lit(n_words)).cast(
            "int"
        ), hashed.bitwiseAND(63).cast("int")

    word_idx, bit_idx = get_bit_position(keys[0])
    bit_masks = keys.select(
        word_idx.alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx).alias("bits"),
    )
    zero_words = keys.sparkSession.range(n_words).select("id", F.lit(0))
    words = (
        bit_masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bloom_filter = materialize(
        words.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")
        )
    )
    word_idx, bit_idx = get_bit_position(key)
    return F.bit_get(F.get(bloom_filter.scalar(), word_idx), bit_idx) == 1


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in a ``document`` struct and left join the materialized ``results`` on the row key.

    Documents ruled out by the Bloom filter bypass the join, so their texts are not shuffled.
    """
    keyed = documents.select(row_key().alias(ROW), F.struct("*").alias("document"))
    might_match = might_contain(results.select(f"{ROW}.id"), F.col(f"{ROW}.id"))
    return (
        keyed.filter(might_match)
        .join(results, ROW, "left")
        .unionByName(keyed.filter(~might_match), allowMissingColumns=True)
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``row`` column of ``excluded_keys``, preserving all columns."""
    drop_flags = materialize(excluded_keys.select(ROW, F.lit(True).alias("dropped")))
    return (
        join_document_results(documents, drop_flags)
        .filter(F.col("dropped").isNull())
        .select("document.*")
    )


def fetch_texts(
    texts: DataFrame, requested_rows: DataFrame, keys: Sequence[str] = (ROW,)
) -> DataFrame:
    """Join the materialized ``requested_rows`` to their deduplicated texts, prefiltering to reduce the shuffle."""
    candidates = texts.filter(
        might_contain(requested_rows.select(f"{ROW}.id"), F.col(f"{ROW}.id"))
    )
    return candidates.dropDuplicates(list(keys)).join(requested_rows, list(keys))
