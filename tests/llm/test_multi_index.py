import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagtide.llm.multi_index import build_index, multi_sequence, nearest_neighbours
from tagtide.llm.queries import embedding_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def exact_nearest_neighbours(
    vectors: list[tuple], query_id: int, query: list[float]
) -> list[tuple]:
    def cosine_similarity(vector):
        dot = math.fsum(a * b for a, b in zip(query, vector, strict=False))
        return dot / (math.hypot(*query) * math.hypot(*vector))

    ranked = sorted(
        (-cosine_similarity(vector), vec_id)
        for vec_id, vector in vectors
        if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, pytest.approx(-score, abs=1e-12))
        for rank, (score, vec_id) in enumerate(ranked[:5], 1)
    ]


def test_multi_sequence_yields_all_cells_by_ascending_total_distance():
    first, second = np.random.default_rng(0).integers(0, 5, (2, 7)).astype(float)
    cells = list(multi_sequence(first, second[:4]))
    total_distances = [first[cell // 4] + second[cell % 4] for cell in cells]
    assert sorted(cells) == list(range(28)) and total_distances == sorted(
        total_distances
    )


def test_recall_against_brute_force(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = collect_sorted_rows(table)
    expected = [
        hit
        for row in vectors
        if row[0] % 50 == 0
        for hit in exact_nearest_neighbours(vectors, *row)
    ]
    result = embedding_neighbours(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_rows(result)
    }
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [actual.get((query, hit)) == score for query, _, hit, score in expected]
        )
        >= 0.9
    )


def test_probing_all_cells_is_exact_with_duplicates_and_invalid_rows(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).normal(size=(120, 5)).tolist())
    )
    valid_rows += [(vec_id, valid_rows[0][1]) for vec_id in range(200, 260)]
    valid_rows += [valid_rows[1], (300, [1.0, 2.0]), (301, [1e150, 0, 0, 0, -1e150])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 400), (None, [1.0] * 5)]
    df = with_conflicting_columns(
        create_dataframe(spark, VECTOR_SCHEMA, rows).repartition(2)
    )

    index = build_index(df, training_rows=50)
    assert index.cell_sizes.sum() == len(valid_rows) and index.cell_sizes.max() > 60
    result = index.search(df, n_cells=len(index.cell_sizes), entries_per_shard=16)
    queries = sorted(dict(valid_rows).items())
    expected = [
        hit for row in queries for hit in exact_nearest_neighbours(valid_rows, *row)
    ]
    assert collect_sorted_rows(result) == expected
    assert index.search(df, n_cells=1).count() == len(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [2.0]), (2, [-3.0])], [(1, 1, 2, -1.0), (2, 1, 1, -1.0)])],
)
def test_fewer_than_k_candidates(spark, rows, expected):
    df = create_dataframe(spark, VECTOR_SCHEMA, rows)
    assert collect_sorted_rows(nearest_neighbours(df, df)) == expected
