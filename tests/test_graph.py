import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tagtide.operators import graph
from tagtide.operators.cooccurrence import TagSets
from tagtide.sources.tables import POSTS
from tests.support import create_dataframe, post, collect_sorted_rows


def test_pair_counts_are_exact_regardless_of_tile_size(spark):
    rng = random.Random(2)
    tag_sets = [
        {f"#{rng.randrange(60)}" for _ in range(rng.randrange(25))} for _ in range(40)
    ]
    tag_sets += [{"#0", "#copy"}] * 20 + [
        {f"#rare{n}" for n in range(30)} | {"#0", "#1"}
    ]
    pair_counts = Counter(
        pair for tags in tag_sets for pair in combinations(sorted(tags), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )

    posts = [post(n, 0, " ".join([*tags, *tags])) for n, tags in enumerate(tag_sets)]
    sets = TagSets.of(create_dataframe(spark, POSTS.schema, posts))
    assert (
        collect_sorted_rows(sets.pairs(tile_size=3))
        == collect_sorted_rows(sets.pairs(tile_size=100))
        == expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{n}" for n in range(60)]
    star = [f"s{n}" for n in range(30)]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [("x", "y"), ("y", "x")]
    members = defaultdict(set)
    components_df = graph.connected_components(
        create_dataframe(spark, "src STRING, dst STRING", edges)
    )
    for node, component in collect_sorted_rows(components_df):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [{"x", "y"}, set(star), set(chain)]


def test_page_rank_matches_power_iteration_with_sharded_hubs(spark):
    rng, n = random.Random(3), 20
    pairs = {(0, neighbor) for neighbor in range(1, n)}
    pairs.update(rng.sample([*combinations(range(n), 2)], 15))
    edges = [(a, b, rng.randint(2, 9)) for a, b in sorted(pairs)]
    weights = np.zeros((n, n))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_scores = np.full(n, 1 / n)
    for _ in range(12):
        expected_scores = 0.15 / n + 0.85 * weights @ (
            expected_scores / weights.sum(axis=0)
        )

    edges_df = create_dataframe(spark, "src INT, dst INT, weight INT", edges)
    nodes, degrees, scores = zip(
        *collect_sorted_rows(graph.page_rank(edges_df, 12, 0.85, edges_per_shard=4))
    )
    assert nodes == tuple(range(n))
    assert degrees == tuple(np.count_nonzero(weights, axis=0))
    assert scores == pytest.approx(tuple(expected_scores), rel=1e-12)


def test_shortest_hops_breaks_ties_by_smallest_start_node(spark):
    edges = ["ac", "bc", "bd", "cd", "de", "ef", "fg", "gh", "hi", "ia", "za"]
    starts_df = create_dataframe(
        spark, "search INT, node STRING", [(1, "b"), (1, "a"), (2, "alone")]
    )
    result_df = graph.shortest_hops(
        create_dataframe(spark, "src STRING, dst STRING", edges), starts_df
    )
    assert collect_sorted_rows(result_df) == [
        (1, "a", 0, "a"),
        (1, "b", 0, "b"),
        (1, "c", 1, "a"),
        *((1, node, hops, "b") for hops, node in enumerate("defghi", start=1)),
        (2, "alone", 0, "alone"),
    ]
