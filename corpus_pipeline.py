"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and ``sf_dir`` is the
data directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve
the input columns. See each operator's docstring for how it handles null, empty, very long and duplicate rows. An
empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.llm.bpe import BytePairTokenizer
from curbpulse.llm.decontamination import drop_contaminated
from curbpulse.llm.exact_dedup import drop_exact_duplicates
from curbpulse.llm.jaccard_join import drop_near_duplicates
from curbpulse.llm.kernels import spread
from curbpulse.llm.queries import BPE_FILE, fit_quality_model, resolve_tokenizer_path
from curbpulse.llm.rows import DOC_ID, TEXT, text_or_empty
from curbpulse.sources.tables import read_table
from curbpulse.workspace import materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace. Null and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and whether the ids decode to the original text."""
    tokenizer = BytePairTokenizer(resolve_tokenizer_path(BPE_FILE))
    return docs.select(DOC_ID, TEXT, tokenizer.round_trip(TEXT).alias("bpe")).select(
        DOC_ID,
        "bpe.token_ids",
        F.size("bpe.token_ids").cast("bigint").alias("n_tokens"),
        (F.col("bpe.decoded") == text_or_empty()).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs
