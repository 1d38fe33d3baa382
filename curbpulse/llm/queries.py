"""Predefined corpus queries, each taking ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Long
outputs are reported as digests so that runs are easy to compare. Queries that can be expressed in plain SQL have
an equivalent DuckDB statement, which the tests use as a reference.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.llm.bpe import BytePairTokenizer
from curbpulse.llm.decontamination import flag_contaminated
from curbpulse.llm.exact_dedup import mark_exact_duplicates, normalize_text
from curbpulse.llm.html_extraction import extract_articles
from curbpulse.llm.jaccard_join import find_near_duplicate_groups
from curbpulse.llm.kernels import spread
from curbpulse.llm.quality import GOOD_FROM, QualityModel, train_quality_model
from curbpulse.llm.repeated_passages import remove_repeated_passages
from curbpulse.llm.rows import DOC_ID, TEXT, text_or_empty
from curbpulse.llm.secret_scan import PLAIN_RULES, SecretScanner
from curbpulse.llm.sharding import assign_shards
from curbpulse.llm.token_counts import UnigramVocabulary, count_tokens
from curbpulse.sources.tables import read_table

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 40


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(tokenizer_dir, filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, returning each document with any benchmark items it matches."""
    return flag_contaminated(
        _read_repartitioned_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = BytePairTokenizer(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = _read_repartitioned_documents(spark, data_dir).select(
        DOC_ID, tokenizer.round_trip(TEXT).alias("bpe")
    )
    return encoded.select(
        DOC_ID,
        F.size("bpe.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("bpe.token_ids").cast("array<string>"), ","), 256
        ).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest for kinds without a checksum."""
    plain_kinds = [rule.kind for rule in PLAIN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    scanned = _read_repartitioned_documents(spark, data_dir).select(
        DOC_ID, SecretScanner().find(TEXT).alias("found")
    )
    return scanned.select(
        DOC_ID,
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in plain_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*plain_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def _is_held_out() -> Column:
    """Return a predicate that deterministically assigns a third of the ids to the evaluation holdout."""
    return (F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(_read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = fit_quality_model(spark, data_dir).score(TEXT)
    scored = _read_repartitioned_documents(spark, data_dir).select(
        DOC_ID, _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    return find_near_duplicate_groups(_read_repartitioned_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its character count."""
    articles = extract_articles(spread(read_table(spark, data_dir, "pages")))
    return articles.withColumn("n_chars", F.length(TEXT).cast("bigint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 400 bytes, with a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        _read_repartitioned_documents(spark, data_dir)
    ).select(
        DOC_ID,
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size. Identical texts share a shard."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(documents, SHARDS, columns=[DOC_ID, "text_crc32"]).select(
        DOC_ID,
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its exact-duplicate group and a digest of its normalized text."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalize_text(), 256)
    )
    marked = mark_exact_duplicates(documents, [DOC_ID, "text_sha256"])
    return marked.select(DOC_ID, "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM compared WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token count, and the token count and log-probability of its best unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(
        _read_repartitioned_documents(spark, data_dir), vocabulary
    ).drop(TEXT)
