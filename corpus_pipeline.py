"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is materialized as Parquet on the cluster's shared storage, so losing an executor never
requires recomputing more than one stage.

All stages except the last preserve their input columns, including extra ones. Empty input produces
empty output, and texts are never truncated.

The stages use `SMALL_BATCH_CONF` unless the session overrides it. `run` restores the previous
configuration on exit. A stage called directly leaves it applied, because its result is lazy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tagtide.llm.mixing import mix_sources
from tagtide.llm.packing import pack_pieces, tokenize_into_pieces
from tagtide.llm.quality import filter_by_quality
from tagtide.llm.queries import read_table
from tagtide.llm.secret_scan import redact_secrets
from tagtide.llm.simhash import drop_near_duplicates
from tagtide.llm.tokens import Vocabulary
from tagtide.session import apply_defaults, default_settings
from tagtide.sources.scratch import materialize

# Spark's default batch sizes assume small rows. Batches of documents reach tens of megabytes, and
# each task holds several copies: on-heap, off-heap, and in its Python worker.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents.

    Null and empty texts are dropped. Duplicates and rows with a null id or source follow the same
    rules as any other row.
    """
    apply_defaults(spark, SMALL_BATCH_CONF)
    return _refresh_n_chars(filter_by_quality(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of 2, keeping the lowest id.

    Null ids sort last, exact duplicates are kept once, and all texts without words form one group.
    """
    apply_defaults(spark, SMALL_BATCH_CONF)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null texts and texts without secrets are unchanged."""
    apply_defaults(spark, SMALL_BATCH_CONF)
    return _refresh_n_chars(redact_secrets(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, preserving its id.

    Null is treated as a separate source, and rows with the same id are sampled together.
    """
    apply_defaults(spark, SMALL_BATCH_CONF)
    return mix_sources(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into 2048-token sequences.

    Null text is treated as empty. Each piece includes its `ids` and their checksum;
    `packing.assemble_sequences` concatenates the pieces.
    """
    apply_defaults(spark, SMALL_BATCH_CONF)
    return pack_pieces(
        tokenize_into_pieces(docs, Vocabulary()).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    with default_settings(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column from `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
