"""Sparse word vectors of posts, packed into blocks, with lookups and aggregations by word.

A *block* is one row holding many posts. It stores each word once, in an indexed *slot* with a
weight, and encodes each post as a sequence of slot indices. A word is therefore looked up once per
block, regardless of its frequency.

A block's words are hash-partitioned into *shards*. Lookups and partial sums are shuffled as one row
per block and shard. Block size is bounded and the shard count grows with the block count, so
neither the posts nor a lookup table has to fit in one task.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    crc32,
    flatten,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tagtide.session import default_settings
from tagtide.sources.scratch import materialize

WORDS_PER_BLOCK = 2_000_000
SLOTS_PER_BLOCK = 200_000

_POSTS_PER_STEP = 1024
_WORDS_WORTH_A_TASK = 250_000
# Write one block per file: the Parquet reader batches thousands of rows regardless of their size.
_BLOCK_FILES = {
    "spark.sql.files.maxRecordsPerFile": 1,
    "spark.sql.parquet.compression.codec": "zstd",
}


class Block:
    """A task-local view of a block row. A post's vector is its L2-normalized slot weights."""

    def __init__(self, row: pa.StructScalar):
        self._row = row
        self.post_ids = row["post_ids"].values
        self.shards = row["words"].values
        self.sizes = np.frombuffer(row["sizes"].as_buffer(), np.int32)
        self.slots = np.frombuffer(row["slots"].as_buffer(), np.int32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.weights = self.values("weights", np.float64)
        self.lengths = np.sqrt(
            np.add.reduceat((self.weights**2).take(self.slots), self.starts)
        )

    def values(self, column: str, dtype: type) -> np.ndarray:
        """Return the values joined by `with_values`, in slot order."""
        parts = self._row[column].values
        return np.concatenate(
            [np.frombuffer(part.as_buffer(), dtype) for part in parts]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each post's best-matching column index in `centroids` and its dot product.

        The best match has the highest dot product. Ties go to the first column.
        """
        weighted = centroids * self.weights[:, None]
        columns = np.empty(len(self.sizes), np.int64)
        max_dots = np.empty(len(self.sizes))
        longest_first = np.argsort(-self.sizes, kind="stable")
        for batch_start in range(0, len(longest_first), _POSTS_PER_STEP):
            post_indices = longest_first[batch_start : batch_start + _POSTS_PER_STEP]
            starts = self.starts[post_indices]
            sizes = self.sizes[post_indices]
            dots = np.zeros((len(post_indices), weighted.shape[1]))
            for pos, n_longer in enumerate(
                np.searchsorted(-sizes, -np.arange(sizes[0]))
            ):
                dots[:n_longer] += weighted.take(
                    self.slots.take(starts[:n_longer] + pos), axis=0
                )
            columns[post_indices] = best_columns = dots.argmax(axis=1)
            max_dots[post_indices] = dots[np.arange(len(post_indices)), best_columns]
        return columns, max_dots / np.where(self.lengths > 0, self.lengths, 1)

    def rows(self, posts: np.ndarray) -> dict:
        """Explode the posts selected by the `posts` mask into `post_id`, `word` and `weight`."""
        post_indices = np.repeat(np.flatnonzero(posts), self.sizes[posts])
        slots = self.slots[np.repeat(posts, self.sizes)]
        return {
            "post_id": self.post_ids.take(post_indices),
            "word": self.shards.flatten().take(slots),
            "weight": self.weights[slots] / self.lengths[post_indices],
        }

    def sums(self, columns: np.ndarray, width: int) -> dict:
        """Sum post vectors per shard. `columns` assigns each post to one of `width` columns."""
        all_cells = self.slots * width + np.repeat(columns, self.sizes)
        sums = np.bincount(all_cells, np.repeat(1 / self.lengths, self.sizes))
        cells = np.flatnonzero(sums > 0)
        sums = sums[cells] * self.weights[cells // width]
        shard_offsets = _offsets(self.shards.value_lengths())[:-1] * width
        split_indices = np.searchsorted(cells, shard_offsets[1:])
        local_cells = map(np.subtract, np.split(cells, split_indices), shard_offsets)
        return {
            "shard": np.arange(len(shard_offsets), dtype=np.int32),
            "words": self.shards,
            "cells": [part.tobytes() for part in local_cells],
            "sums": [part.tobytes() for part in np.split(sums, split_indices)],
        }


def pack_posts(posts: DataFrame) -> DataFrame:
    """Pack posts with `post_id`, `words` and optional `weights` into materialized blocks.

    Rows with the same id are merged into one post. Posts with a null id or no words are dropped.
    """
    spark = posts.sparkSession
    array_cols = [column for column in ("words", "weights") if column in posts.columns]
    posts = posts.select("post_id", *array_cols).where(
        "post_id IS NOT NULL AND size(words) > 0"
    )
    count_exprs = (
        count("*"),
        count_distinct("post_id"),
        zeroifnull(F.sum(size("words"))),
    )
    n_rows, n_posts, n_words = posts.agg(*count_exprs).first()
    if n_posts < n_rows:
        merge_exprs = (
            flatten(collect_list(column)).alias(column) for column in array_cols
        )
        posts = posts.groupBy("post_id").agg(*merge_exprs)
    n_tasks = min(
        spark.sparkContext.defaultParallelism, 1 + n_words // _WORDS_WORTH_A_TASK
    )
    n_shards = max(math.ceil(n_words / WORDS_PER_BLOCK), n_tasks)
    schema = (
        f"post_ids ARRAY<{dict(posts.dtypes)['post_id']}>, sizes BINARY, slots BINARY,"
        f" words ARRAY<ARRAY<STRING>>{', weights ARRAY<BINARY>' if 'weights' in array_cols else ''}"
    )
    blocks = posts.mapInArrow(
        partial(_pack_batches, n_shards, WORDS_PER_BLOCK, SLOTS_PER_BLOCK), schema
    )
    with default_settings(spark, _BLOCK_FILES):
        stored = materialize(
            blocks.withColumn("block", monotonically_increasing_id()), "blocks"
        )
    return stored.withMetadata("words", {"n_shards": n_shards})


def partition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by `block` to match the join in `with_values`."""
    return blocks.repartition(_n_shards(blocks), "block")


def with_values(
    blocks: DataFrame, table: DataFrame, column: str, width: int
) -> DataFrame:
    """Add `column`: `width` values per slot, looked up by `word` in `table` (zeros if missing)."""
    n_shards = _n_shards(blocks)
    requests = blocks.select("block", posexplode_outer("words").alias("shard", "words"))
    lookup = table.select(
        (crc32("word") % n_shards).cast("int").alias("shard"), "word", column
    )
    requests, lookup = (
        df.repartition(n_shards, "shard").groupBy("shard")
        for df in (requests.where(size("words") > 0), lookup)
    )
    block_values = (
        requests.cogroup(lookup)
        .applyInArrow(
            lambda left, right: _lookup_values(left, right, column, width),
            "block BIGINT, shard INT, part BINARY",
        )
        .repartition(n_shards, "block")
        .groupBy("block")
        .agg(sort_array(collect_list(struct("shard", "part")))["part"].alias(column))
    )
    return blocks.join(block_values.hint("merge"), "block")


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], dict], schema: str
) -> DataFrame:
    """Map each block to output columns with `func`. `{id}` in `schema` is the post id type."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(func(Block(row)))

    id_type = blocks.schema["post_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(map_batches, schema.format(id=id_type))


def word_sums(
    blocks: DataFrame, columns: Callable[[Block], np.ndarray], width: int
) -> DataFrame:
    """Aggregate weights by `word` into `width` `sums`. `columns` assigns each post to a sum."""
    schema = "shard INT, words ARRAY<STRING>, cells BINARY, sums BINARY"
    return (
        map_blocks(blocks, lambda block: block.sums(columns(block), width), schema)
        .where(size("words") > 0)
        .repartition(_n_shards(blocks), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda partials: _sum_vectors_by_word(partials, width),
            "word STRING, sums ARRAY<FLOAT>",
        )
    )


def _n_shards(blocks: DataFrame) -> int:
    return blocks.schema["words"].metadata["n_shards"]


def _offsets(sizes: np.ndarray | pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(np.asarray(sizes), dtype=np.int64))


def _lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(_offsets(sizes), pa.int32()), values)


def _pack_batches(
    n_shards: int, block_words: int, block_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_blocks(posts: pa.Table) -> Iterator[pa.RecordBatch]:
        word_lists = posts["words"].combine_chunks()
        is_valid = word_lists.flatten().is_valid()
        words = word_lists.flatten().filter(is_valid)
        if "weights" in posts.column_names:
            slots = np.arange(len(words))
        else:
            dict_encoded = words.dictionary_encode()
            words = dict_encoded.dictionary
            slots = dict_encoded.indices.to_numpy()
        if len(posts) > 1 and (
            len(words) > block_slots or len(slots) > 2 * block_words
        ):
            yield from build_blocks(posts[: len(posts) // 2])
            yield from build_blocks(posts[len(posts) // 2 :])
        elif len(words):
            sizes = np.bincount(
                word_lists.value_parent_indices().filter(is_valid).to_numpy()
            )
            hashes = np.fromiter(
                map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64
            )
            shards = hashes % n_shards
            order = np.argsort(shards, kind="stable")
            words_by_shard = _lists(
                words.take(order), np.bincount(shards, minlength=n_shards)
            )
            post_ids = posts["post_id"].combine_chunks().take(np.flatnonzero(sizes))
            block = {
                "post_ids": _lists(post_ids, [len(post_ids)]),
                "sizes": [sizes[sizes > 0].astype(np.int32).tobytes()],
                "slots": [np.argsort(order).astype(np.int32).take(slots).tobytes()],
                "words": _lists(words_by_shard, [n_shards]),
            }
            if "weights" in posts.column_names:
                weights = (
                    posts["weights"]
                    .combine_chunks()
                    .flatten()
                    .filter(is_valid)
                    .take(order)
                )
                block["weights"] = [[weights.cast(pa.float64()).to_numpy().tobytes()]]
            yield pa.record_batch(block)

    buffered_batches, n_words = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_words += len(batch["words"].flatten())
        if n_words >= block_words:
            yield from build_blocks(pa.Table.from_batches(buffered_batches))
            buffered_batches, n_words = [], 0
    if buffered_batches:
        yield from build_blocks(pa.Table.from_batches(buffered_batches))


def _lookup_values(
    requests: pa.Table, known: pa.Table, column: str, width: int
) -> pa.Table:
    values = known[column].combine_chunks().flatten().to_numpy()
    values = np.append(values, np.zeros(width, values.dtype)).reshape(-1, width)
    words = requests["words"].combine_chunks()
    rows = (
        pc.index_in(words.flatten(), known["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    bounds = pairwise(_offsets(words.value_lengths()))
    parts = [values.take(rows[start:end], axis=0).tobytes() for start, end in bounds]
    return requests.select(["block", "shard"]).append_column(
        "part", pa.array(parts, pa.binary())
    )


def _sum_vectors_by_word(partials: pa.Table, width: int) -> pa.Table:
    words = partials["words"].combine_chunks()
    dict_encoded = words.flatten().dictionary_encode()
    rows = dict_encoded.indices.to_numpy().astype(np.int64)
    totals = np.zeros(len(dict_encoded.dictionary) * width)
    offsets = _offsets(words.value_lengths())[:-1]
    for offset, cells, sums in zip(
        offsets, partials["cells"], partials["sums"], strict=True
    ):
        slots, columns = np.divmod(np.frombuffer(cells.as_buffer(), np.int64), width)
        np.add.at(
            totals,
            rows[offset + slots] * width + columns,
            np.frombuffer(sums.as_buffer()),
        )
    sums = _lists(
        totals.astype(np.float32), np.full(len(dict_encoded.dictionary), width)
    )
    return pa.table({"word": dict_encoded.dictionary, "sums": sums})
