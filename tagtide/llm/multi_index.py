"""Cosine nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is its cell.
A query probes cells by ascending summed distance, then reranks their entries by exact cosine.

Requires an integer `vec_id` and a numeric array `embedding`. A row is dropped if its id is null,
or its vector is null, empty, zero or contains a null or non-finite value. Shorter vectors are
zero-padded. Duplicate rows are indexed separately, but queries are deduplicated. Ties go to the
smaller id. Other columns are ignored, and empty input produces an empty result.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from tagtide.llm.arrays import (
    lengths_to_offsets,
    group_into_lists,
    concat_ranges,
    run_offsets,
)
from tagtide.operators.ranking import first_k
from tagtide.sources.scratch import materialize

NEIGHBOURS = 5
TARGET_RECALL = 0.98
# The centroids are fitted on at most this many rows; every row is indexed.
TRAINING_ROWS = 20_000
# Recall is measured with at most this many rows as queries, each against all entries.
CALIBRATION_QUERIES = 256
ENTRIES_PER_SHARD = 2048

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_MAX_FIT_STEPS = 50
_QUERIES_PER_BLOCK = 512
_PAIRS_PER_CHUNK = 8192
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell INT"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances to each half's centroids, up to a per-vector constant."""
        normalized = _l2_normalize(_to_scaled_matrix(vectors, self.width))
        midpoint = self.first.shape[1]
        return (
            _distances(normalized[:, :midpoint], self.first),
            _distances(normalized[:, midpoint : self.width], self.second),
        )

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the cell id of each vector's nearest pair of centroids."""
        first, second = self.distances(vectors)
        return pa.array(
            first.argmin(axis=1) * len(self.second) + second.argmin(axis=1), pa.int32()
        )

    def traversals(self, vectors: pa.Array) -> Iterator[Iterator[int]]:
        """Return a lazy probe sequence per vector: all cells by ascending summed distance."""
        return map(multi_sequence, *self.distances(vectors))


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield cell ids `i * len(second) + j` by ascending `first[i] + second[j]`, using a heap."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_dists = first[rows].tolist()
    column_dists = second[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Materialized `entries` with their `cell`, plus the metadata needed to plan probes."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame

    def search(
        self,
        queries: DataFrame,
        n_cells: int,
        k: int = NEIGHBOURS,
        entries_per_shard: int = ENTRIES_PER_SHARD,
    ) -> DataFrame:
        """Return the top `k` neighbours per `query_id`, with 1-based `rank`, `vec_id` and `score`.

        Self-matches are excluded. A query probes `n_cells` non-empty cells, continuing until it has
        more than `k` candidates. Cells are laid out contiguously in equal-sized shards, so a skewed
        cell spans many. A task holds one shard at a time and streams its queries in blocks.
        """
        layout = _ShardLayout(lengths_to_offsets(self.cell_sizes), entries_per_shard)

        @arrow_udf("BIGINT")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.shards(cells.to_numpy(), hashes.to_numpy()))

        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        probes = unique_queries.mapInArrow(
            partial(_plan_probes, self.codebooks, layout, n_cells, k),
            "shard BIGINT, cells ARRAY<BIGINT>, vec_id BIGINT, embedding ARRAY<DOUBLE>",
        )
        hits = (
            self.entries.withColumn("shard", assign_shard("cell", xxhash64("vec_id")))
            .unionByName(probes, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", asc_nulls_last("cell"))
            .mapInArrow(partial(_rerank_shards, k), _HITS_SCHEMA)
        )
        return _top_k_hits(hits, k).drop("cell")

    def brute_force(self, queries: pa.RecordBatch, k: int = NEIGHBOURS) -> DataFrame:
        """Return exact neighbours with their `cell`. `queries` must fit in each task's memory."""
        return _top_k_hits(
            self.entries.mapInArrow(
                partial(_brute_force_search, queries, k), _HITS_SCHEMA
            ),
            k,
        )

    def cells_for_recall(
        self,
        recall: float = TARGET_RECALL,
        k: int = NEIGHBOURS,
        n_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the minimum number of cells to probe for sampled queries to reach `recall`."""
        queries = _sample(self.entries, int(self.cell_sizes.sum()), n_queries, "trials")
        ground_truth_cells = {}
        for hit in self.brute_force(queries, k).collect():
            ground_truth_cells.setdefault(hit.query_id, []).append(hit.cell)
        probe_counts = []
        traversals = self.codebooks.traversals(queries["embedding"])
        for query_id, traversal in zip(
            queries["vec_id"].to_pylist(), traversals, strict=True
        ):
            remaining_cells = ground_truth_cells.pop(query_id, [])
            for n_probed, cell in enumerate(filter(self.cell_sizes.item, traversal), 1):
                if not remaining_cells:
                    break
                while cell in remaining_cells:
                    remaining_cells.remove(cell)
                    probe_counts.append(n_probed)
        return int(np.quantile(probe_counts or [1], recall, method="higher"))


def build_index(vectors: DataFrame, training_rows: int = TRAINING_ROWS) -> MultiIndex:
    """Fit both codebooks on a deterministic sample, and assign every row to its cell."""
    valid_vectors = _filter_valid_vectors(vectors)
    n_rows, dim = valid_vectors.agg(count("*"), F.max(size("embedding"))).first()
    sample = _sample(valid_vectors, n_rows, training_rows, "training")
    normalized = _l2_normalize(_to_scaled_matrix(sample["embedding"], dim or 0))
    n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
    halves = np.hsplit(normalized, [normalized.shape[1] // 2])
    codebooks = Codebooks(*(_k_means(half, n_centroids) for half in halves))

    @arrow_udf("INT")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return codebooks.cells(embeddings)

    entries = materialize(
        valid_vectors.withColumn("cell", assign_cell("embedding")), "entries"
    )
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index `vectors`, calibrate the probe count to reach `recall`, and run the search."""
    index = build_index(vectors)
    return index.search(queries, index.cells_for_recall(recall, k), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample(df: DataFrame, n_rows: int, sample_size: int, salt: str) -> pa.RecordBatch:
    id_hash = xxhash64(lit(salt), "vec_id")
    candidates = df.where(pmod(id_hash, lit(max(n_rows, 1))) < 2 * sample_size)
    table = (
        candidates.select("vec_id", "embedding")
        .orderBy(id_hash)
        .limit(sample_size)
        .toArrow()
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    ranked = first_k(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.withColumn("rank", col("rank").cast("int"))


def _to_scaled_matrix(vectors: pa.Array, min_dim: int) -> np.ndarray:
    """Stack vectors, pad to at least `min_dim` and scale by powers of two so squares stay finite."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:k]
    labels = None
    for _ in range(_MAX_FIT_STEPS):
        prev_labels, labels = labels, _distances(points, centroids).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class _ShardLayout:
    """A contiguous layout of cells, split into fixed-size shards."""

    cell_offsets: np.ndarray
    entries_per_shard: int

    def shards(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each entry's shard, using its hash to choose a position within its cell."""
        start = self.cell_offsets[cells]
        end = self.cell_offsets[cells + 1]
        return (start + hashes % (end - start)) // self.entries_per_shard

    def by_shard(self, cells: np.ndarray) -> pa.Table:
        """Group `cells` by `shard`, listing each cell under every shard it overlaps."""
        first_shard = self.cell_offsets[cells] // self.entries_per_shard
        n_shards = (
            (self.cell_offsets[cells + 1] - 1) // self.entries_per_shard
            - first_shard
            + 1
        )
        return group_into_lists(
            "shard",
            concat_ranges(first_shard, n_shards),
            cells=np.repeat(cells, n_shards),
        )


def _plan_probes(
    codebooks: Codebooks,
    layout: _ShardLayout,
    n_cells: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the cells to probe in that shard."""
    cell_sizes = np.diff(layout.cell_offsets).tolist()
    for batch in batches:
        for row_idx, traversal in enumerate(codebooks.traversals(batch["embedding"])):
            cells, n_entries = [], 0
            for cell in filter(cell_sizes.__getitem__, traversal):
                cells.append(cell)
                n_entries += cell_sizes[cell]
                if len(cells) >= n_cells and n_entries > k:
                    break
            probes = layout.by_shard(np.array(cells, np.int64))
            for name in ("vec_id", "embedding"):
                probes = probes.append_column(
                    name, batch[name].take(np.full(len(probes), row_idx))
                )
            yield from probes.to_batches()


def _rerank_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rerank each shard. Rows must be grouped by shard: entries sorted by cell, then queries."""
    current_shard, entries = None, []
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["cell"].is_null())
        for start, end in pairwise(run_offsets(run_keys)):
            shard, is_query_run = divmod(run_keys[start], 2)
            if shard != current_shard:
                current_shard, entries = shard, []
            if not is_query_run:
                entries.append(batch[start:end])
            elif entries:
                entries = [pa.concat_batches(entries)]
                for block_start in range(start, end, _QUERIES_PER_BLOCK):
                    block = batch[
                        block_start : min(block_start + _QUERIES_PER_BLOCK, end)
                    ]
                    yield _rerank(
                        block, entries[0], _probed_tiles(block, entries[0]), k
                    )


def _probed_tiles(queries: pa.RecordBatch, entries: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the query indices and the entry slice for each probed cell."""
    cells = queries["cells"].flatten().to_numpy()
    query_idx = pc.list_parent_indices(queries["cells"]).to_numpy()
    order = np.argsort(cells)
    entry_cells = entries["cell"].to_numpy()
    for start, end in pairwise(run_offsets(cells[order])):
        cell = cells[order[start]]
        yield query_idx[order[start:end]], slice(
            *np.searchsorted(entry_cells, [cell, cell + 1])
        )


def _brute_force_search(
    queries: pa.RecordBatch, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in batches:
        yield _rerank(queries, entries, [(slice(None), slice(None))], k)


def _rerank(
    queries: pa.RecordBatch, entries: pa.RecordBatch, tiles: Iterable[tuple], k: int
) -> pa.RecordBatch:
    """Return each query's top `k` entries within the tiles by cosine similarity.

    Matrix multiplication selects the candidates. They are then rescored pair by pair, since its
    rounding depends on a row's position and could give equal vectors different scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    query_matrix = _to_scaled_matrix(
        queries["embedding"], pc.max(entries["embedding"].value_lengths()).as_py()
    )
    entry_matrix = _to_scaled_matrix(entries["embedding"], query_matrix.shape[1])
    query_norms = np.linalg.norm(query_matrix, axis=1)
    entry_norms = np.linalg.norm(entry_matrix, axis=1)
    approx_scores = np.full((len(query_matrix), len(entry_matrix)), -np.inf)
    for rows, columns in tiles:
        norms = np.outer(query_norms[rows], entry_norms[columns])
        approx_scores[rows, columns] = (
            query_matrix[rows] @ entry_matrix[columns].T / norms
        )
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf

    kth = max(len(entry_matrix) - k, 0)
    threshold = np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
    query_idx, entry_idx = np.nonzero(approx_scores > threshold)
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        scores[chunk] = (
            query_matrix[query_idx[chunk]] * entry_matrix[entry_idx[chunk]]
        ).sum(axis=1)
    scores /= query_norms[query_idx] * entry_norms[entry_idx]
    order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
    top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": entry_ids[entry_idx[top_k]],
            "score": scores[top_k],
            "cell": entries["cell"].take(entry_idx[top_k]),
        }
    )
