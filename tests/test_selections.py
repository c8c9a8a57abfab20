import random
from math import inf, nan

import pytest
from tagtide.operators.routing import found_terms, match_selections
from tagtide.operators.skew import MAX_BROADCAST_BYTES, lookup_join
from tagtide.plans.selections import route_posts_to_selections, select_posts
from tagtide.sources.tables import FEED_SELECTIONS, POSTS
from tests.support import create_dataframe, append_rows, post, collect_sorted_rows

SAMPLE_POSTS = [
    post(1, 0, "#a", lon=0, lat=0),
    post(2, 0, "#a"),
    post(3, 0, "x", lon=-130, lat=50),
    post(4, 0, "x", lon=101, lat=0),
    post(5, 0, "#a", lang="fr", lon=0, lat=0),
    post(6, 0, "x.*", lang=None, lon=nan, lat=0),
]


def matches_request(post_row: tuple, selection: tuple) -> bool:
    *_, text, lang, lon, lat = post_row
    _, langs, boxes, terms, match_all = selection
    langs = [code for code in langs or () if code is not None]
    boxes, terms = list(filter(None, boxes or ())), list(filter(None, terms or ()))
    conditions = []
    if terms:
        conditions.append(any(term in text for term in terms))
    if boxes:
        complete_boxes = [box for box in boxes if None not in (*box, lon, lat)]
        conditions.append(
            any(w <= lon <= e and s <= lat <= n for w, s, e, n in complete_boxes)
        )
    return (not langs or lang in langs) and (
        all(conditions) if match_all or not conditions else any(conditions)
    )


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 0}])
def test_random_selections_match_brute_force(spark, limits):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(rng.choices("aab#.\\\n😀", k=rng.randint(0, max_length)))

    def random_coord():
        return rng.choice(
            [None, nan, inf, -inf, 999, -180, 180, -90, 90, *range(-30, 31, 5)]
        )

    def random_lang():
        return rng.choice(["en", "EN", "", None])

    def random_box():
        return tuple(random_coord() for _ in range(4))

    def random_array(factory):
        return rng.choice(
            [None, [], [None], *([factory() for _ in range(n)] for n in (1, 3, 6))]
        )

    posts = [
        post(
            n,
            0,
            random_text(40),
            None,
            1,
            random_lang(),
            random_coord(),
            random_coord(),
        )
        for n in range(300)
    ]

    def random_term():
        return rng.choice(
            [random_text(3), rng.choice(posts)[4][5 : rng.randint(6, 15)]]
        )

    selections = [
        (
            n,
            random_array(random_lang),
            random_array(random_box),
            random_array(random_term),
            n % 2 == 0,
        )
        for n in range(200)
    ]
    expected = [
        (s[0], p[0]) for s in selections for p in posts if matches_request(p, s)
    ]
    matches_df = match_selections(
        create_dataframe(spark, POSTS.schema, posts),
        create_dataframe(spark, FEED_SELECTIONS.schema, selections),
        **limits,
    )
    assert collect_sorted_rows(matches_df.select("selection_id", "post_id")) == expected


@pytest.mark.parametrize("limit", [0, MAX_BROADCAST_BYTES])
def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys, limit):
    skewed_df = spark.range(0, 100, 1, 10).selectExpr("least(id, 3) AS key", "id")
    joined_df = lookup_join(
        skewed_df, create_dataframe(spark, "key BIGINT", [(0,), (3,)]), ["key"], limit
    )
    assert collect_sorted_rows(joined_df) == [(0, 0), *((3, n) for n in range(3, 100))]
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit > 0)


def test_routing_writes_full_posts_partitioned_by_selection(spark, tmp_path):
    append_rows(
        tmp_path, "posts", [*SAMPLE_POSTS, post(5, 0, "again", received=9, lang="fr")]
    )
    append_rows(
        tmp_path,
        "feed_selections",
        [(7, ["fr"], None, None, False), (8, ["xx"], [], [], True)],
    )
    route_posts_to_selections(spark, str(tmp_path), str(tmp_path / "routed"))
    (partition_dir,) = (tmp_path / "routed").glob("selection_id=*")
    assert partition_dir.name == "selection_id=7"
    assert collect_sorted_rows(spark.read.parquet(str(partition_dir))) == [
        SAMPLE_POSTS[4]
    ]


def test_matched_terms_are_deduplicated_across_selections(spark):
    selections = [(n, ["en"], None, ["#"], False) for n in range(10_000)]
    terms_col = found_terms(create_dataframe(spark, FEED_SELECTIONS.schema, selections))
    rows = collect_sorted_rows(
        create_dataframe(spark, POSTS.schema, SAMPLE_POSTS).select("post_id", terms_col)
    )
    assert [row[1] for row in rows] == [["#"], ["#"], [], [], None, None]
