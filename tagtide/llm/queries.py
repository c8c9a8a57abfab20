"""Queries that run each corpus operator with default settings on a full table in a data directory.

When an operator returns texts, spans or tokens, its query reduces them to counts and digests so
that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tagtide.llm.html_text import extract_main_text
from tagtide.llm.mixing import mix_counts
from tagtide.llm.multi_index import nearest_neighbours
from tagtide.llm.packing import pack_pieces, tokenize_into_pieces
from tagtide.llm.quality import evaluate_quality
from tagtide.llm.secret_scan import GUESS_KIND, PATTERN_KINDS, find_secrets
from tagtide.llm.simhash import near_duplicate_groups
from tagtide.llm.substring_dedup import deduplicate_substrings
from tagtide.llm.tokens import Vocabulary
from tagtide.llm.toxicity import fit_toxicity, score_toxicity

QUERY_ID_MODULUS = 50
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet corpus table from `data_dir` with all of its columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours, excluding self, for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out labels of a fifth of the ids for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    counts = mix_counts(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packing_layout(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Pack `docs` into 2048-token sequences; return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(docs, Vocabulary(vocabulary_path))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removed and retained bytes after 50-byte substring deduplication."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and pass/fail flags."""
    quality = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality.withColumn("removed_lines", size("removed_lines").cast("bigint"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all its secret spans."""

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span.kind == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span.kind != GUESS_KIND)
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
