"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
row _row key quota copy removed size rank tie level block cell shard score spans fingerprint kept
tokens profile part place one _salt _block
""".split()


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from (id, text[, source]) rows, plus conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(2)
    )
