"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.sources.tables import create_small_table

SYLLABLES = "ba ke di fo gu la me ni po ru sa te vi wo zu é ñ ön".split()

# Column names that collide with the operators' intermediate columns or need special handling.
CLASHING_COLUMNS = [
    "row",
    "document",
    "size",
    "digest",
    "group",
    "spans",
    "id",
    "offset",
    "dropped",
    "count",
    "odd.name",
]


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_words(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(1, rng.getrandbits(32))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CLASHING_COLUMNS, *extra_columns])
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
