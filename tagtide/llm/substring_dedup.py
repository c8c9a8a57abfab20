"""Exact deduplication of long substrings that also occur in an earlier document (Lee et al., 2022).

A suffix array over a whole corpus is too large for one machine, so Spark partitions the work by
anchors (minimizers), which identical substrings have in common:

1. Anchors are counted per block of documents, then aggregated to find those occurring repeatedly.
2. The spans around those anchors are shuffled to the anchor's shard. Identical spans are
   deduplicated to the earliest, both before and after the shuffle, so duplicates cause no skew.
3. Each shard builds the Burrows-Wheeler transform of its spans, derives common prefixes up to the
   minimum length from it, and returns to each block the substrings found in an earlier document.

A hot anchor that occurs in many different contexts would still skew its shard. Its substrings are
partitioned individually instead, by a hash of all their bytes. Hashes are used only for routing: a
collision costs time, but never changes the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tagtide.llm.arrays import (
    flat_bytes,
    lists,
    lengths_to_offsets,
    group_into_lists,
    repeat_per_item,
    chunk_ranges,
    concat_ranges,
    run_offsets,
    flatten_list_column,
)
from tagtide.llm.bwt import min_owner_per_position
from tagtide.llm.columns import as_bytes, shuffle_partitions
from tagtide.llm.minimizers import Stretches, single_window_spans, minimizer_spans

MIN_LENGTH = 50
BLOCK_BYTES = 4 << 20
# Anchors with more occurrences than this have their substrings partitioned individually.
HOT_ANCHOR_THRESHOLD = 50_000

_BLOCKS_PER_COUNTER = 4
_TRANSFORM_BYTES = 1 << 17
_NO_OWNER = np.iinfo(np.int64).max

_ANCHOR_COUNTS_SCHEMA = (
    "counter BIGINT, tags ARRAY<INT>, counts ARRAY<INT>, block BIGINT"
)
_SHARED_ANCHORS_SCHEMA = (
    "block BIGINT, tags ARRAY<INT>, crowded ARRAY<BOOLEAN>, counter BIGINT"
)
_EXCERPTS_SCHEMA = (
    "shard BIGINT, tags ARRAY<INT>, owners ARRAY<BIGINT>, starts ARRAY<INT>, sizes ARRAY<INT>,"
    " known ARRAY<BOOLEAN>, texts BINARY, block BIGINT"
)
_REPEATS_SCHEMA = "block BIGINT, starts ARRAY<INT>, sizes ARRAY<INT>"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a row with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_bytes` (the UTF-8 length of the full `text`), the maximal removed
    `spans`, and the `kept` bytes, in which a removal may have split a character. Null texts are
    treated as empty. Rows with the same id are never deduplicated against each other, and null ids
    sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), as_bytes("text").alias("text"))
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_blocks = max(math.ceil(n_bytes / block_bytes), shuffle_partitions(docs))
    n_counters = max(n_blocks // _BLOCKS_PER_COUNTER, shuffle_partitions(docs))
    job = _DedupJob(min_length, hot_anchor_threshold, n_counters, n_shards=n_blocks)

    def group_by_block():
        """Group texts by block. Each call plans the same shuffle, which Spark runs only once."""
        block = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        return (
            texts.withColumn("block", block)
            .toDF("doc_id", "text", "block")
            .groupBy("block")
        )

    anchor_counts = group_by_block().applyInArrow(
        lambda block: job.sightings(block), _ANCHOR_COUNTS_SCHEMA
    )
    shared_anchors = anchor_counts.groupBy("counter").applyInArrow(
        lambda counts: job.replies(counts), _SHARED_ANCHORS_SCHEMA
    )
    cogrouped = group_by_block().cogroup(shared_anchors.groupBy("block"))
    excerpts = cogrouped.applyInArrow(
        lambda block, anchors: job.excerpts(block, anchors), _EXCERPTS_SCHEMA
    )
    repeats = excerpts.groupBy("shard").applyInArrow(
        lambda shard: job.repeats(shard), _REPEATS_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


class _Block:
    """Documents concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.data, self.offsets = flat_bytes(rows["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def excerpts(self, spans: Stretches) -> pa.Table:
        """Return each span with its text, left empty if an earlier document in the block has it."""
        content = self.data.tobytes()
        slices = map(slice, spans.starts.tolist(), spans.ends.tolist())
        texts = pa.array(
            map(content.__getitem__, slices), pa.binary(), size=len(spans.starts)
        )
        owners = self.doc_ids.fill_null(_NO_OWNER).to_numpy()[
            self.rows_at(spans.starts)
        ]
        _, _, is_duplicate = _group_duplicates(texts, owners)
        return pa.table(
            {
                "anchors": spans.anchors,
                "owners": owners,
                "starts": spans.starts.astype(np.int32),
                "sizes": (spans.ends - spans.starts).astype(np.int32),
                "texts": texts.take(
                    pa.array(np.arange(len(texts)), mask=is_duplicate)
                ).fill_null(b""),
            }
        )


@dataclass(frozen=True)
class _DedupJob:
    """The stages between shuffles. An anchor's high half picks a group; its low half is the tag."""

    min_length: int
    crowded_anchor: int
    n_counters: int
    n_shards: int

    def sightings(self, rows: pa.Table) -> pa.Table:
        """Count anchor occurrences in a block. Long spans of periodic text count multiple times."""
        block = _Block(rows)
        spans = minimizer_spans(block.data, block.offsets, self.min_length)
        keys, anchor_idx = np.unique(
            self._counted_as(spans.anchors), return_inverse=True
        )
        counts = np.bincount(
            anchor_idx, 1 + (spans.ends - spans.starts) // (2 * self.min_length)
        )
        grouped = group_into_lists(
            "counter",
            keys >> 32,
            tags=_anchor_tags(keys),
            counts=counts.astype(np.int32),
        )
        return grouped.append_column("block", pa.repeat(block.number, len(grouped)))

    def replies(self, anchor_counts: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once in the corpus."""
        tags = flatten_list_column(anchor_counts, "tags").to_numpy()
        _, anchor_idx = np.unique(tags, return_inverse=True)
        totals = np.bincount(
            anchor_idx, flatten_list_column(anchor_counts, "counts").to_numpy()
        )[anchor_idx]
        is_shared = totals > 1
        grouped = group_into_lists(
            "block",
            repeat_per_item(anchor_counts, "block", "tags")[is_shared],
            tags=tags[is_shared],
            crowded=totals[is_shared] > self.crowded_anchor,
        )
        return grouped.append_column(
            "counter", pa.repeat(anchor_counts["counter"][0], len(grouped))
        )

    def excerpts(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's spans around shared anchors, grouped by target shard."""
        block = _Block(rows)
        spans = minimizer_spans(block.data, block.offsets, self.min_length)
        tags = flatten_list_column(shared_anchors, "tags").to_numpy().view(np.uint32)
        shared_keys = repeat_per_item(shared_anchors, "counter", "tags") << 32 | tags
        is_hot = np.asarray(flatten_list_column(shared_anchors, "crowded"), bool)
        keys = self._counted_as(spans.anchors)
        parts = [block.excerpts(spans.only(_is_in(keys, shared_keys[~is_hot])))]

        hot_spans = spans.only(_is_in(keys, shared_keys[is_hot]))
        hot_excerpts = block.excerpts(hot_spans)
        is_duplicate = _is_empty(hot_excerpts["texts"].combine_chunks())
        hot_spans = hot_spans.only(~is_duplicate)
        starts = concat_ranges(
            hot_spans.starts, hot_spans.ends - hot_spans.starts - self.min_length + 1
        )
        windows = single_window_spans(block.data, starts, self.min_length)
        all_excerpts = pa.concat_tables(
            [*parts, hot_excerpts.filter(is_duplicate), block.excerpts(windows)]
        )

        columns = {
            name: all_excerpts[name].combine_chunks()
            for name in all_excerpts.column_names
        }
        anchors = columns.pop("anchors").to_numpy()
        shards = (anchors >> np.uint64(32)).astype(np.int64) % self.n_shards
        # Known duplicates need no further matching, so route them to the block's own shard.
        is_known_duplicate = _is_empty(columns["texts"])
        shards[is_known_duplicate] = block.number.as_py()
        grouped = group_into_lists(
            "shard",
            shards,
            tags=_anchor_tags(anchors) * ~is_known_duplicate,
            known=is_known_duplicate,
            **columns,
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        texts = [
            compress(flat_bytes(shard_texts.values)[0])
            for shard_texts in grouped["texts"]
        ]
        grouped = grouped.drop_columns("texts").append_column(
            "texts", pa.array(texts, pa.binary())
        )
        return grouped.append_column("block", pa.repeat(block.number, len(grouped)))

    def repeats(self, excerpts: pa.Table) -> pa.Table:
        """Find a shard's byte ranges that also occur in an earlier document, grouped by block."""
        tags, owners, starts, sizes = (
            flatten_list_column(excerpts, name).to_numpy()
            for name in ("tags", "owners", "starts", "sizes")
        )
        is_known_duplicate = np.asarray(flatten_list_column(excerpts, "known"), bool)
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, excerpts["texts"].to_pylist())
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes * ~is_known_duplicate)),
            pa.py_buffer(data),
        ]
        texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
        text_ids, min_owners, is_duplicate = _group_duplicates(texts, owners)
        is_duplicate |= is_known_duplicate
        duplicates = np.flatnonzero(is_duplicate)
        candidates = np.flatnonzero(~is_duplicate)

        # Keep one representative per distinct text. It can only match another with the same anchor.
        representatives = candidates[
            np.unique(text_ids[candidates], return_index=True)[1]
        ]
        representatives = representatives[np.argsort(tags[representatives])]
        group_sizes = np.diff(run_offsets(tags[representatives]))
        representatives = representatives[np.repeat(group_sizes > 1, group_sizes)]
        representative_idx, offset, size = self._repeated_parts(
            texts.take(representatives),
            tags[representatives],
            min_owners[text_ids[representatives]],
        )
        matches = pa.table(
            {
                "text_no": text_ids[representatives[representative_idx]],
                "offset": offset,
                "size": size,
            }
        )
        matches = pa.table({"text_no": text_ids[candidates], "row": candidates}).join(
            matches, "text_no", join_type="inner", use_threads=False
        )
        matched_rows = matches["row"].to_numpy()
        return group_into_lists(
            "block",
            repeat_per_item(excerpts, "block", "tags")[
                np.append(duplicates, matched_rows)
            ],
            starts=np.append(
                starts[duplicates], starts[matched_rows] + matches["offset"].to_numpy()
            ),
            sizes=np.append(sizes[duplicates], matches["size"].to_numpy()),
        )

    def _repeated_parts(
        self, texts: pa.Array, tags: np.ndarray, owners: np.ndarray
    ) -> tuple:
        """Return the text index, offset and size of each run of substrings a lower owner id has."""
        data, offsets = flat_bytes(texts)
        anchor_offsets = run_offsets(tags)
        is_repeated = np.zeros(len(data), bool)
        for first, end in chunk_ranges(offsets[anchor_offsets], _TRANSFORM_BYTES):
            first = anchor_offsets[first]
            end = anchor_offsets[end]
            chunk = slice(offsets[first], offsets[end])
            sizes = np.diff(offsets[first : end + 1])
            in_bounds = concat_ranges(self.min_length, sizes) <= np.repeat(sizes, sizes)
            owner = np.where(in_bounds, np.repeat(owners[first:end], sizes), _NO_OWNER)
            is_repeated[chunk] = in_bounds & (
                min_owner_per_position(data[chunk], owner, self.min_length) < owner
            )
        positions = np.flatnonzero(is_repeated)
        text_idx = np.searchsorted(offsets, positions, side="right") - 1
        runs = run_offsets(positions - np.arange(len(positions)) + text_idx)
        positions = positions[runs[:-1]]
        text_idx = text_idx[runs[:-1]]
        sizes = np.diff(runs) + self.min_length - 1
        return (
            text_idx,
            (positions - offsets[text_idx]).astype(np.int32),
            sizes.astype(np.int32),
        )

    def _counted_as(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's counter id and tag into a single integer key."""
        counters = (anchors >> np.uint64(32)).astype(np.int64) % self.n_counters
        return counters << 32 | anchors.astype(np.uint32)


def _anchor_tags(anchors: np.ndarray) -> np.ndarray:
    return anchors.astype(np.uint32).view(np.int32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(values, pa.array(value_set)), bool)


def _is_empty(texts: pa.Array) -> np.ndarray:
    return np.diff(flat_bytes(texts)[1]) == 0


def _group_duplicates(
    texts: pa.Array, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's text id, each text's minimum owner, and a mask of rows with later owners."""
    encoded = texts.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    min_owners = np.full(len(encoded.dictionary), _NO_OWNER)
    np.minimum.at(min_owners, text_ids, owners)
    return text_ids, min_owners, min_owners[text_ids] < owners


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    block = _Block(rows)
    starts = flatten_list_column(repeats, "starts").to_numpy()
    coverage_deltas = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.subtract.at(
        coverage_deltas,
        starts + flatten_list_column(repeats, "sizes").to_numpy(),
        np.int32(1),
    )
    is_removed = np.cumsum(coverage_deltas, dtype=np.int32)[:-1] > 0

    boundaries = np.union1d(run_offsets(is_removed), block.offsets)
    is_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    ends = boundaries[1:][is_span]
    doc_starts = block.offsets[block.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, block.offsets)
    kept_offsets = (
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    ).astype(np.int32)
    kept_buffers = [
        None,
        pa.py_buffer(kept_offsets),
        pa.py_buffer(block.data[~is_removed]),
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": lists(spans, span_offsets),
            "kept": pa.Array.from_buffers(
                pa.binary(), len(block.doc_ids), kept_buffers
            ),
        }
    )
