"""Mix sources to target weights with hash thresholds, using only built-in Spark functions.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled
deterministically: documents whose hash is below the source's threshold get one extra copy.
Documents are never sorted, and samples are nested: a larger target yields a superset.

Requires `doc_id`, `text` and `source` columns. A document's size is the word count of its full
text, or zero if the text is null or empty. Null is treated as a separate source. Rows with equal
ids, including null, share a hash and are sampled together. A source with no words or no weight is
not sampled, and empty input produces an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tagtide.llm.columns import WORD, unused_column_name
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.skew import lookup_join
from tagtide.sources.scratch import materialize, materialize_counted

_HASH_BITS = 60
_BUCKET_BITS = 12
_SOURCES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mixture.

    `weights` maps sources to weights, or is a sequence assigned round-robin to sources in code
    point order, nulls last. The total budget is `share` times the corpus size. Each source is
    capped at `max_repeats` epochs; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig()


def mix_counts(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Return each row's `doc_id`, `size`, its source's `source_size` and `target`, and `copies`."""
    doc_sizes = _compute_doc_sizes(docs, config)
    copies = _copy_count(col("draw"), col("quota")).alias("copies")
    return lookup_join(doc_sizes, _compute_quotas(doc_sizes, config), ["key"]).select(
        "doc_id", "size", "quota.source_size", "quota.target", copies
    )


def mix_sources(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy and all input columns preserved."""
    key_col, quota_col, copy_col = (
        unused_column_name(docs, name) for name in ("key", "quota", "copy")
    )
    quotas = _compute_quotas(_compute_doc_sizes(docs, config), config).toDF(
        key_col, quota_col
    )
    copies = _copy_count(_sampling_hash(config), col(quota_col))
    return (
        lookup_join(docs.withColumn(key_col, _source_key()), quotas, [key_col])
        .withColumn(copy_col, explode(array_repeat(lit(0), copies)))
        .drop(key_col, quota_col, copy_col)
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("-"))


def _sampling_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 64 - _HASH_BITS)


def _copy_count(doc_hash: Column, quota: Column) -> Column:
    return quota.epochs + (doc_hash < quota.threshold).cast("int")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
    columns = (
        _source_key().alias("key"),
        _sampling_hash(config).alias("draw"),
        word_count.alias("size"),
    )
    return materialize(docs.select("doc_id", *columns), "sizes")


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the `quota` per source `key`: size, target, full `epochs` and hash `threshold`."""
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _with_target(
        materialize(_with_weight(sources, config), "sources"), config
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", epochs.cast("int"))
    remainder = col("target") - col("epochs") * col("source_size")
    thresholds = _compute_thresholds(
        doc_sizes, targets.select("key", remainder.alias("budget"))
    )
    threshold = coalesce("threshold", lit(0)).alias("threshold")
    quota = struct("source_size", "target", "epochs", threshold).alias("quota")
    return materialize(
        targets.join(thresholds, "key", "left").select("key", quota), "quotas"
    )


def _with_weight(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        keys = ["-" if source is None else f"+{source}" for source in config.weights]
        weights = [float(weight) for weight in config.weights.values()]
        mapped_weight = try_element_at(map_from_arrays(lit(keys), lit(weights)), "key")
        return sources.withColumn("weight", coalesce(mapped_weight, lit(0.0)))
    ordered = sources.orderBy("key").withColumns(
        {"place": monotonically_increasing_id(), "one": lit(1)}
    )
    ranked = with_running_aggregates(
        materialize(ordered, "ordered"),
        {"rank": (F.sum, "one")},
        "place",
        _SOURCES_PER_BLOCK,
    )
    weight_cycle = lit([float(weight) for weight in config.weights])
    weight = weight_cycle[(col("rank") - 1) % len(config.weights)]
    return ranked.select("key", "source_size", weight.alias("weight"))


def _with_target(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    max_size = col("source_size") * config.max_repeats
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = max_size < rate * col("weight")
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(max_size, rate * col("weight")))
        rate = max(rate, (config.share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold that brings each source's sampled size closest to its `budget`.

    A histogram over the leading hash bits locates the bucket where the cumulative size exceeds the
    budget. Only that bucket is refined by the next bits, until it holds one distinct hash. Ties
    favour the smaller sample.
    """
    pending = budgets.where(col("budget") > 0).withColumn("prefix", lit(0))
    cumulative_window = Window.partitionBy("key").orderBy("bucket")
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            lookup_join(doc_sizes, pending, ["key"])
            .where(shiftright("draw", shift + _BUCKET_BITS) == col("prefix"))
            .groupBy("key", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("budget").alias("budget"),
                F.min("draw").alias("draw"),
                (F.min("draw") == F.max("draw")).alias("single"),
            )
        )
        remaining_budget = col("budget") - (
            F.sum("size").over(cumulative_window) - col("size")
        )
        is_boundary = (col("budget") >= 0) & (col("budget") < col("size"))
        boundaries, n_pending = materialize_counted(
            histogram.withColumn("budget", remaining_budget).where(is_boundary),
            "boundaries",
            ~col("single"),
        )
        threshold = col("draw") + (2 * col("budget") > col("size")).cast("int")
        thresholds.append(
            boundaries.where("single").select("key", threshold.alias("threshold"))
        )
        if not n_pending:
            break
        pending = boundaries.where(~col("single")).select(
            "key", "budget", col("bucket").alias("prefix")
        )
    return reduce(DataFrame.union, thresholds)
