import random
from collections import Counter, defaultdict

from tagtide.streaming.leaderboard import Leaderboard
from tests import brute_force
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "window_end BIGINT, word STRING, word_count BIGINT"


def test_top_k_stays_exact_across_rank_changes_ties_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tagtide.sources.upserted.PIECES_PER_COMPACTION", 2)
    rng = random.Random(9)
    counts = defaultdict(Counter)
    leaderboard = Leaderboard(
        str(tmp_path), create_dataframe(spark, SCHEMA, []), "word", k=3
    )
    for batch_id in range(6):
        events = [(rng.randrange(40), rng.choice("abcdefgh")) for _ in range(300)]
        for window_end, word in events:
            counts[window_end][word] += 1
        updates = [
            (window_end, word, counts[window_end][word])
            for window_end, word in set(events)
        ]
        leaderboard.absorb(create_dataframe(spark, SCHEMA, updates), batch_id)
        assert collect_sorted_rows(leaderboard.read()) == brute_force.top(counts, k=3)
