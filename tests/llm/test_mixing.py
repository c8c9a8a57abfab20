from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tagtide.llm.mixing import MixConfig, mix_sources, mix_counts
from tagtide.llm.queries import source_mix
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixture(docs: list[tuple], counts: list[tuple]) -> None:
    """Validate (id, size, source size, target, copies) rows, given in the same order as `docs`."""
    sizes = defaultdict(list)
    sampled_sizes = Counter()
    for (_, text, source), (_, size, _, _, copies) in zip(docs, counts, strict=True):
        assert size == len((text or "").encode().split()) and 0 <= copies <= 3
        sizes[source].append(size)
        sampled_sizes[source] += size * copies
    targets = compute_expected_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    for (*_, source), row in zip(docs, counts, strict=True):
        assert row[2:4] == (sum(sizes[source]), pytest.approx(targets[source]))
        assert abs(sampled_sizes[source] - targets[source]) <= max(sizes[source]) / 2


def test_each_source_is_within_half_a_document_of_target(spark, data_dir):
    docs = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    result = source_mix(spark, data_dir)
    assert_valid_mixture(
        collect_sorted_rows(docs), collect_sorted_rows(result.drop("taken"))
    )


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rows = [
        (None, "no id", "b"),
        (0, None, "empty"),
        (1, "", None),
        (2, "a\xa0b\tc", None),
    ]
    rows += [
        (3, "twice", ""),
        (3, "twice", ""),
        (4, "w " * 50_000, "😀"),
        (5, "x", "￿"),
    ]
    rows += [(n, "w " * (n % 7), "hot") for n in range(10, 20_000)]
    assert_valid_mixture(rows, collect_sorted_rows(mix_counts(documents(spark, rows))))


def test_larger_mix_is_superset_of_smaller_mix(spark):
    docs = documents(spark, [(n, "a b", ("x", "y", None)[n % 3]) for n in range(300)])
    weights = {"x": 1, None: 3}
    small, large = (
        mix_sources(docs, MixConfig(weights, fraction)) for fraction in (0.4, 1.2)
    )
    assert large.columns == docs.columns
    small, large = collect_sorted_rows(small), collect_sorted_rows(large)
    assert Counter(row[2] for row in small) == {"x": 30, None: 90}
    assert Counter(row[2] for row in large) == {"x": 90, None: 270}
    assert Counter(small) <= Counter(large)


def test_empty_input(spark):
    assert collect_sorted_rows(mix_counts(documents(spark, []))) == []
