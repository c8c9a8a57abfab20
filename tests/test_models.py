"""Evaluate models on held-out data or against simple baselines."""

import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagtide.models import post_blocks
from tagtide.models.accounts import suspect_accounts
from tagtide.models.forecast import hashtag_count_forecast, with_forecast
from tagtide.models.hotspots import find_hotspots, geo_hotspots
from tagtide.models.suggestions import HashtagModel, hashtag_suggestions
from tagtide.models.themes import Centroids, ThemeModel, held_by_post, word_themes
from tagtide.plans.shared_sql import (
    FIRST_DELIVERIES,
    LINE_HASHTAGS,
    HAS_VALID_COORDINATES,
    content_words,
    period_start_sql,
)
from tests import brute_force
from tests.support import (
    run_duckdb_query,
    create_dataframe,
    append_rows,
    post,
    collect_sorted_rows,
)


def test_suggestions_outperform_popularity_baseline(spark, data_dir):
    posts = collect_sorted_rows(
        run_duckdb_query(data_dir, f"SELECT post_id, text FROM {FIRST_DELIVERIES}")
    )
    tags = {post_id: set(brute_force.hashtags(text)) for post_id, text in posts}
    train_counts = Counter(
        tag for post_id in tags if post_id % 5 for tag in tags[post_id]
    )
    candidates = [tag for tag, _ in brute_force.best(train_counts, 50)]
    held_out_ids = [post_id for post_id in tags if post_id % 5 == 0]

    rows = collect_sorted_rows(hashtag_suggestions(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (p, rank) for p in held_out_ids for rank in (1, 2, 3)
    ]
    suggestions = defaultdict(set)
    for post_id, _, hashtag in rows:
        suggestions[post_id].add(hashtag)
    assert all(
        len(top_tags.intersection(candidates)) == 3 for top_tags in suggestions.values()
    )

    eval_ids = [
        post_id for post_id in held_out_ids if tags[post_id].intersection(candidates)
    ]
    hit_rate = np.mean(
        [bool(tags[post_id] & suggestions[post_id]) for post_id in eval_ids]
    )
    baseline_hit_rate = np.mean(
        [bool(tags[post_id].intersection(candidates[:3])) for post_id in eval_ids]
    )
    assert hit_rate >= baseline_hit_rate + 0.1


def test_suggestions_ignore_existing_hashtags_and_include_empty_posts(spark, tmp_path):
    texts = {1: "goal #sport", 2: "goal #sport", 3: "vote poll #news"}
    texts |= {5: "vote poll #sport", 10: ""}
    append_rows(
        tmp_path, "posts", [post(post_id, 0, text) for post_id, text in texts.items()]
    )
    assert collect_sorted_rows(hashtag_suggestions(spark, str(tmp_path))) == [
        (5, 1, "#news"),
        (5, 2, "#sport"),
        (10, 1, "#sport"),
        (10, 2, "#news"),
    ]


def test_held_out_forecast_error_is_within_tolerance_of_best_baseline(spark, data_dir):
    occurrences_sql = f"SELECT hashtag, {period_start_sql(60)} FROM {LINE_HASHTAGS}"
    counts = Counter(collect_sorted_rows(run_duckdb_query(data_dir, occurrences_sql)))
    time_range_sql = f"SELECT min({period_start_sql(60)}), max({period_start_sql(60)}) FROM socket_lines"
    ((first, last),) = collect_sorted_rows(run_duckdb_query(data_dir, time_range_sql))
    minutes = range(first, last + 1, 60)
    train_minutes = minutes[:-20]
    held_out_minutes = minutes[-20:]
    train_counts = Counter(
        tag for tag, minute in counts.elements() if minute in train_minutes
    )
    top_tags = sorted(tag for tag, _ in brute_force.best(train_counts, 50))

    rows = collect_sorted_rows(hashtag_count_forecast(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (t, m, counts[t, m]) for t in top_tags for m in held_out_minutes
    ]
    assert min(forecast for *_, forecast in rows) >= 0
    model_sse = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    last_value_sse = sum(
        (actual - counts[tag, minute - 60]) ** 2 for tag, minute, actual, _ in rows
    )
    train_mean_sse = sum(
        (actual - train_counts[tag] / len(train_minutes)) ** 2
        for tag, _, actual, _ in rows
    )
    assert model_sse <= 1.1 * min(last_value_sse, train_mean_sse)


def test_high_volume_hashtag_forecast_is_robust_to_outages(spark):
    counts = [round(1000 + 500 * np.sin(minute / 6)) for minute in range(90)]
    counts[20:22], counts[55:58] = [100, 3000], [0, 0, 4000]
    rows = [("#busy", minute, count, 10 * count) for minute, count in enumerate(counts)]
    series_df = create_dataframe(
        spark, "hashtag STRING, minute_start LONG, actual LONG, traffic LONG", rows
    )
    forecasts = [
        row[-1]
        for row in collect_sorted_rows(
            with_forecast(series_df, col("minute_start") < 70)
        )
    ]
    model_sse = sum((counts[m] - forecasts[m]) ** 2 for m in range(70, 90))
    assert model_sse <= 1.1 * sum(
        (counts[m] - counts[m - 1]) ** 2 for m in range(70, 90)
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_hotspots_summarize_nearest_posts_and_outperform_grid_baseline(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    coordinates_sql = (
        f"SELECT lon, lat FROM {FIRST_DELIVERIES} WHERE {HAS_VALID_COORDINATES}"
    )
    points = np.array(collect_sorted_rows(run_duckdb_query(input_dir, coordinates_sql)))
    rows = collect_sorted_rows(geo_hotspots(spark, input_dir))
    centroids = [row[1:3] for row in rows]
    assert [row[0] for row in rows] == [*range(1, len(rows) + 1)]
    assert centroids == sorted(centroids) and len(centroids) <= 20

    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for cluster_index, row in enumerate(rows):
        cluster_points = points[squared_distances.argmin(axis=1) == cluster_index]
        assert row[3:] == (
            len(cluster_points),
            *cluster_points.min(axis=0),
            *cluster_points.max(axis=0),
        )
        assert (
            np.linalg.norm(cluster_points.mean(axis=0) - centroids[cluster_index])
            <= 0.5
        )

    cells = np.minimum((points + (180, 90)) // (72, 45), (4, 3)) @ (4, 1)
    grid_sse = sum(
        points[cells == c].var(axis=0).sum() * (cells == c).sum() for c in set(cells)
    )
    assert squared_distances.min(axis=1).sum() <= 0.7 * grid_sse


def test_identical_coordinates_produce_one_hotspot(spark, tmp_path):
    append_rows(tmp_path, "posts", [post(n, 0, "", lon=3, lat=4) for n in range(5)])
    assert collect_sorted_rows(geo_hotspots(spark, str(tmp_path))) == [
        (1, 3, 4, 5, 3, 4, 3, 4)
    ]


def test_hotspots_separate_clusters_within_one_degree(spark):
    rng = random.Random(7)
    corners = [(lon, lat) for lon in (2.1, 2.8) for lat in (48.1, 48.8)]
    points = [
        (rng.gauss(lon, 0.005), rng.gauss(lat, 0.005)) for lon, lat in corners * 50
    ]
    hotspots = collect_sorted_rows(
        find_hotspots(create_dataframe(spark, "lon DOUBLE, lat DOUBLE", points), k=4)
    )
    assert {(round(row[1], 1), round(row[2], 1)) for row in hotspots} == set(corners)


def test_hashtag_model_retains_full_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    posts_df = create_dataframe(
        spark, "text STRING, hashtags ARRAY<STRING>", [(" ".join(words), ["#a"])]
    )
    assert [
        word for word, _ in collect_sorted_rows(HashtagModel.fit(posts_df).evidence)
    ] == words


def test_forecast_trains_on_minutes_with_volatile_traffic(spark):
    rows = [("#a", minute, 10 * minute, 100 * (1 + minute % 2)) for minute in range(30)]
    series_df = create_dataframe(
        spark, "hashtag STRING, minute_start LONG, actual LONG, traffic LONG", rows
    )
    assert (
        collect_sorted_rows(with_forecast(series_df, col("minute_start") < 29))[-1][-1]
        > 270
    )


WORDS_SCHEMA = "post_id BIGINT, words ARRAY<STRING>"


@pytest.mark.usefixtures("two_partitions")
def test_recovers_synthetic_themes_in_held_out_posts(spark):
    rng = random.Random(5)

    def generate_posts(n):
        def sample_words(theme):
            return [f"{theme}:{w}" for w in rng.sample(range(8), 4)] + rng.sample(
                "abcdef", 3
            )

        return create_dataframe(
            spark,
            WORDS_SCHEMA,
            [(post_id, sample_words(post_id % 4)) for post_id in range(n)],
        )

    model = ThemeModel.fit(generate_posts(600), n_themes=6)
    assignments = collect_sorted_rows(model.assign(generate_posts(200)))
    assert len(assignments) == 200
    is_correct = [
        model.names[theme_no - 1].startswith(f"{post_id % 4}:")
        for post_id, theme_no in assignments
    ]
    assert np.mean(is_correct) >= 0.95


@pytest.mark.usefixtures("two_partitions")
def test_finds_rare_word_theme_in_large_vocabulary(spark):
    common = [[f"common{n}" for n in range(9000)]] * 6
    rare = [[f"rare{n}" for n in range(4) if n != missing] for missing in range(4)]
    posts_df = create_dataframe(spark, WORDS_SCHEMA, enumerate(common + rare))
    model = ThemeModel.fit(posts_df, n_themes=2)
    names = [
        model.names[theme_no - 1]
        for _, theme_no in collect_sorted_rows(model.assign(posts_df))
    ]
    assert [name.startswith("rare") for name in names] == [False] * 6 + [True] * 4


@pytest.mark.usefixtures("two_partitions")
def test_theme_assignment_on_cached_vectors_avoids_extra_shuffle(spark, capsys):
    rows = [(1, "a", 1.0), (2, "b", 1.0), (3, "a", 0.6), (3, "b", 0.8)]
    vectors_df = create_dataframe(
        spark, "post_id BIGINT, word STRING, weight DOUBLE", rows
    )
    centroids = Centroids.of(
        vectors_df.where("post_id < 3").selectExpr("*", "post_id AS theme_no"), 2
    )
    with held_by_post(vectors_df) as cached_df:
        members_df = centroids.members(cached_df).select("post_id", "theme_no")
        members_df.explain()
        assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
        assert collect_sorted_rows(members_df) == [(1, 1), (2, 2), (3, 2), (3, 2)]
    assert not cached_df.is_cached


def generate_unclustered_posts(n_posts, n_words):
    """Generate posts with no clear themes, so fitting takes many iterations to converge."""
    rng = random.Random(6)
    words = [f"wörd{n}" for n in range(n_words)]
    return [
        (post_id, rng.sample(words, rng.randint(3, 12))) for post_id in range(n_posts)
    ]


@pytest.mark.usefixtures("two_partitions")
def test_long_fit_retains_few_checkpoints_and_shuffle_files(spark, tmp_path):
    posts_df = create_dataframe(
        spark, WORDS_SCHEMA, generate_unclustered_posts(3000, 300)
    )
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def get_shuffle_ids():
        files_per_dir = (
            Path(local_dir).glob("*/shuffle_*")
            for local_dir in manager.localDirsString()
        )
        return {file.name.split("_")[1] for files in files_per_dir for file in files}

    initial_shuffle_ids = get_shuffle_ids()
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        ThemeModel.fit(posts_df, n_themes=4)
    finally:
        spark.conf.unset("spark.checkpoint.dir")
        spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    # Expect the IDF table, the blocks, four seed samples and the last two iterations' centroids.
    assert len(list(tmp_path.glob("tagtide/*"))) == 8
    assert len(get_shuffle_ids() - initial_shuffle_ids) < 25


@pytest.mark.usefixtures("two_partitions")
def test_multi_block_themes_match_numpy_reference(spark, monkeypatch):
    monkeypatch.setattr(post_blocks, "WORDS_PER_BLOCK", 300)
    monkeypatch.setattr(post_blocks, "SLOTS_PER_BLOCK", 25)
    rows = generate_unclustered_posts(120, 40)
    model = ThemeModel.fit(
        create_dataframe(spark, WORDS_SCHEMA, rows), n_themes=3, tolerance=1e-9
    )

    vocabulary, sums = zip(*model.centres.sums.collect(), strict=True)
    doc_term_matrix = np.array(
        [[word in tokens for word in vocabulary] for _, tokens in rows]
    )
    vectors = doc_term_matrix * np.log(121 / doc_term_matrix.sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    themes = (vectors @ (sums / np.linalg.norm(sums, axis=0))).argmax(axis=1)
    assert np.array(sums) == pytest.approx(vectors.T @ np.eye(3)[themes])

    split_posts = [
        (post_id, part)
        for post_id, tokens in rows
        for part in (tokens[:2], [*tokens[2:], None])
    ]
    unassignable = [
        (200, ["unknown"]),
        (201, []),
        (202, None),
        (203, [None]),
        (None, rows[0][1]),
    ]
    actual = Counter(
        collect_sorted_rows(
            model.assign(
                create_dataframe(spark, WORDS_SCHEMA, split_posts + unassignable)
            )
        )
    )
    expected = [(post_id, themes[post_id] + 1) for post_id, _ in split_posts]
    assert actual == Counter(
        expected + [(post_id, None) for post_id, _ in unassignable]
    )


@pytest.mark.usefixtures("two_partitions")
def test_identical_posts_share_one_theme(spark):
    posts_df = create_dataframe(spark, WORDS_SCHEMA, enumerate([["a"]] * 3))
    assert ThemeModel.fit(posts_df, n_themes=2).names == ["a", ""]


@pytest.mark.usefixtures("two_partitions")
def test_every_post_with_a_content_word_has_a_theme(spark, odd_dir):
    shares, post_counts = Counter(), Counter()
    for minute, theme_no, words, n_posts, share in collect_sorted_rows(
        word_themes(spark, odd_dir, n_themes=5)
    ):
        assert 1 <= theme_no <= 5 and words and n_posts >= 1
        shares[minute] += share
        post_counts[minute] += n_posts
    expected_counts_sql = rf"""
        SELECT {period_start_sql(60)}, count(DISTINCT post_id) FROM {content_words(FIRST_DELIVERIES)}
        WHERE regexp_matches(word, '\pL') GROUP BY ALL
    """
    assert post_counts == dict(
        collect_sorted_rows(run_duckdb_query(odd_dir, expected_counts_sql))
    )
    assert list(shares.values()) == pytest.approx([1] * len(shares))


def test_flags_only_automated_accounts(spark, tmp_path):
    rng = random.Random(8)

    def random_text():
        return "".join(rng.choices("abcdefg ", k=30)) + rng.choice(["", " #tag"])

    events = [
        (user, rng.randrange(5000), random_text())
        for user in range(100)
        for _ in range(user % 20)
    ]
    events += [(200, second, random_text()) for second in range(200)]
    events += [(201, 70 * n, f"buy now {n}") for n in range(30)]
    events += [(202, 70 * n, random_text() + " #ad" * 9) for n in range(30)] + [
        (None, 0, "")
    ] * 99
    posts = [
        post(n, second, text, user_id=user)
        for n, (user, second, text) in enumerate(events)
    ]
    append_rows(tmp_path, "posts", posts + posts[:1] * 50)
    muted_df = (
        suspect_accounts(spark, str(tmp_path))
        .where("mute")
        .select("user_id", "main_sign")
    )
    assert collect_sorted_rows(muted_df) == [
        (200, "pace"),
        (201, "repetition"),
        (202, "tagging"),
    ]
