"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). Each iteration orders the
pending pieces and the gaps (free space in sequences) by descending size. In that order, each gap is
pushed onto a stack and each piece pops its best fit: the smallest gap not used by a longer piece.
The stack is never materialized. Its height at each size is derived from a histogram, so a row's
level follows from its rank within its size, and all levels are processed in parallel. The next
iteration packs the remaining pieces into the reduced gaps. Typical corpora need five to ten
iterations regardless of size.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagtide.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
    release_memory,
)
from tagtide.llm.columns import (
    as_text,
    quoted_col,
    shuffle_partitions,
    unused_column_name,
)
from tagtide.llm.tokens import Vocabulary
from tagtide.operators.running import with_running_aggregates
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import empty_dataframe

CAPACITY = 2048
END_ID = 0

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"
_BYTES_PER_CHUNK = 32 << 20
_BYTES_PER_PART = 1 << 20
_TIE_BITS = 48


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id` and split into pieces of up to `capacity` tokens.

    Only a document's first piece may be shorter. Output rows have `doc_id`, a 0-based `piece`,
    `start` in the document, `length`, and `ids` as little-endian int32. A null or empty text yields
    only `end_id`. Rows with null or duplicate ids are each tokenized. Other columns are ignored.
    """
    texts = docs.select("doc_id", as_text("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(
        partial(_tokenize_batches, vocabulary, capacity, end_id), schema
    )


def _tokenize_batches(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for parts in _rebatch(batches):
        encoded = vocabulary.encode_parts([part["text"] for part in parts])
        for part, (token_ids, offsets) in zip(parts, encoded, strict=True):
            terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<i4", copy=False
            )
            yield _pieces(
                part["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )
        parts.clear()
        release_memory()


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Regroup batches of any size into chunks of small slices whose words are encoded together."""
    parts, n_bytes = [], 0
    for batch in batches:
        for start, end in chunk_ranges(flat_bytes(batch["text"])[1], _BYTES_PER_PART):
            parts.append(batch[start:end])
            n_bytes += parts[-1].nbytes
            if n_bytes >= _BYTES_PER_CHUNK:
                yield parts
                parts, n_bytes = [], 0
    if parts:
        yield parts


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split concatenated `token_ids` into pieces, aligned to the end of each document."""
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    stop = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    byte_offsets = (lengths_to_offsets(stop - start) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, packing pieces contiguously by `length`.

    Existing columns with these two names are replaced; others are preserved. Length ties are broken
    by row hash for determinism, and duplicate rows are placed separately. Rows whose length is
    null, below 1 or above `capacity` get nulls. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unused_column_name(pieces, "row")
    indexed_pieces = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    hashable_cols = [
        quoted_col(name)
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    ]
    tiebreaker = shiftrightunsigned(xxhash64(*hashable_cols), 64 - _TIE_BITS)
    items = indexed_pieces.where(col("length").between(1, capacity)).select(
        col(row_id_col).alias("row"),
        col("length").cast("int").alias("size"),
        tiebreaker.alias("tie"),
    )
    items = materialize(
        _rank_within_size(items, "tie", 1 << _TIE_BITS).drop("tie"), "items"
    )

    total_counts = _size_histogram(items, capacity)
    placed_counts = np.zeros_like(total_counts)
    gaps = empty_dataframe(spark, "sequence_id BIGINT, size INT")
    placements = [
        empty_dataframe(spark, "row BIGINT, sequence_id BIGINT, offset BIGINT")
    ]
    n_sequences = 0
    while (pending_counts := total_counts - placed_counts).any():
        gaps = gaps.where(col("size") >= int(pending_counts.nonzero()[0][0]))
        plan = _plan_sweep(pending_counts, _size_histogram(gaps, capacity))
        new_sequences = spark.range(n_sequences, n_sequences + plan.n_fresh).withColumn(
            "size", lit(capacity)
        )
        n_sequences += plan.n_fresh
        gaps = _rank_within_size(gaps.union(new_sequences), "sequence_id", n_sequences)
        matches = materialize(
            _match_items_to_gaps(items, gaps, plan, placed_counts), "matches"
        )
        offset = capacity - col("room") - col("length")
        filled_slots = matches.where(col("row").isNotNull())
        placements.append(filled_slots.select("row", "sequence_id", offset))
        gaps = matches.where("last").select("sequence_id", col("room").alias("size"))
        placed_counts = placed_counts + plan.matched

    all_placements = reduce(DataFrame.union, placements).toDF(
        row_id_col, "sequence_id", "offset"
    )
    return indexed_pieces.join(all_placements, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` rows into `ids` and `offsets` per `sequence_id`."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(pieces.ids, lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"), pieces.offset.alias("offsets")
    )


@dataclass(frozen=True)
class _SweepPlan:
    """Global statistics for one packing iteration. The arrays are indexed by size."""

    n_fresh: int
    slots_per_gap: np.ndarray
    height_before_gaps: np.ndarray
    height_after_gaps: np.ndarray
    least_later_height: np.ndarray
    matched: np.ndarray


def _plan_sweep(pending_counts: np.ndarray, gap_counts: np.ndarray) -> _SweepPlan:
    """Compute a lower bound on the new sequences needed, and the stack height at each size.

    Each gap is divided into slots sized for the longest pending piece that fits, and pushed once
    per slot. This lets short pieces fill a sequence in one iteration without exceeding capacity.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(capacity + 1)
    n_new_sequences = 0
    for size in pending_counts.nonzero()[0]:
        excess_tokens = (pending_counts - gap_counts)[size:] @ sizes[size:]
        excess_pieces = pending_counts[size:].sum() - gap_counts @ (sizes // size)
        lower_bounds = -(-excess_tokens // capacity), -(
            -excess_pieces // (capacity // size)
        )
        n_new_sequences = int(max(n_new_sequences, *lower_bounds))

    longest_fit = np.maximum.accumulate(np.where(pending_counts > 0, sizes, 0))
    slots_per_gap = np.where(longest_fit > 0, sizes // np.maximum(longest_fit, 1), 0)
    pushes = (gap_counts + n_new_sequences * (sizes == capacity)) * slots_per_gap
    height_before = np.zeros_like(pending_counts)
    matched = np.zeros_like(pending_counts)
    height = 0
    for size in sizes[::-1]:
        height_before[size] = height
        matched[size] = min(height + pushes[size], pending_counts[size])
        height += pushes[size] - matched[size]
    min_later_height = np.minimum.accumulate(height_before + pushes - matched)
    return _SweepPlan(
        n_new_sequences,
        slots_per_gap,
        height_before,
        height_before + pushes,
        min_later_height,
        matched,
    )


def _match_items_to_gaps(
    items: DataFrame, gaps: DataFrame, plan: _SweepPlan, placed_counts: np.ndarray
) -> DataFrame:
    """Match pieces to sequences, returning each piece's `row` and `length`.

    `room` is the remaining capacity after each piece, and `last` flags a sequence's final row.
    """
    n_slots = _lookup_by_size(plan.slots_per_gap)
    min_level = _lookup_by_size(plan.height_before_gaps) + col("rank") * col("n_slots")
    max_level = col("lowest") + col("n_slots") - 1
    # Prune slots that are never popped, keeping at least one to carry the gap to the next iteration.
    min_popped_level = greatest("lowest", _lookup_by_size(plan.least_later_height))
    levels = sequence(least(min_popped_level, max_level), max_level)
    pushes = (
        gaps.withColumn("n_slots", n_slots)
        .withColumn("lowest", min_level)
        .select("size", "sequence_id", explode(levels).alias("level"))
    )
    pops = (
        items.withColumn("rank", col("rank") - _lookup_by_size(placed_counts))
        .where((col("rank") >= 0) & (col("rank") < _lookup_by_size(plan.matched)))
        .withColumn("level", _lookup_by_size(plan.height_after_gaps) - 1 - col("rank"))
        .select("size", "row", "level")
    )
    # Within a level, pushes and pops alternate, with at most one of each per size.
    level_window = Window.partitionBy("level").orderBy(
        desc("size"), asc_nulls_first("row")
    )
    matched_piece = lead(when(col("row").isNotNull(), struct("row", "size"))).over(
        level_window
    )
    slots = (
        pushes.unionByName(pops, allowMissingColumns=True)
        .withColumn("piece", matched_piece)
        .where(col("sequence_id").isNotNull())
        .select(
            "sequence_id",
            "size",
            "level",
            "piece.row",
            col("piece.size").alias("length"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("level"))
    free_space = col("size") - F.sum(coalesce("length", lit(0))).over(sequence_window)
    is_last = lead("level").over(sequence_window).isNull()
    return slots.select(
        "sequence_id",
        "row",
        "length",
        free_space.cast("int").alias("room"),
        is_last.alias("last"),
    ).where(col("last") | col("row").isNotNull())


def _rank_within_size(df: DataFrame, order_col: str, order_span: int) -> DataFrame:
    """Add a 0-based `rank` within each `size`, splitting by `order_col` range to mitigate skew."""
    ranked = with_running_aggregates(
        df.withColumn("one", lit(1)),
        {"rank": (F.sum, "one")},
        order_col,
        block_length=order_span // shuffle_partitions(df) + 1,
        within=["size"],
    )
    return ranked.withColumn("rank", col("rank") - 1).drop("one")


def _size_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in df.groupBy("size").count().collect():
        counts[size] = count
    return counts


def _lookup_by_size(values: np.ndarray) -> Column:
    lookup_array = split(lit(" ".join(map(str, values))), " ").cast("array<bigint>")
    return get(lookup_array, "size")
