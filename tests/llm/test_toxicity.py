"""Toxicity scoring tests. All insults and their obfuscated variants are synthetic."""

import itertools
import math
import pickle
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagtide.llm.char_model import CharModel, CostCache, fit_char_model
from tagtide.llm.deobfuscation import Decoder, build_lattice
from tagtide.llm.queries import toxicity_scores
from tagtide.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, prose
from tests.support import create_dataframe, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    suffixes = ("" if n % 4 else " ".join(rng.sample(INSULTS, 2)) for n in range(400))
    texts = [f"{prose(n, 30)} a good {suffix}" for n, suffix in enumerate(suffixes)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, list(enumerate(texts))),
        create_dataframe(spark, LABEL_SCHEMA, labels),
    )


def test_char_model_counts_every_word(spark):
    model = fit_char_model(
        documents(spark, [(1, "Ab, ab1ac"), (2, None), (3, " ab ")]), order=2
    )
    assert model.n_chars == 12
    unigram_prob = (3 + 2 * 1e-3) / (12 + 2)
    assert model.cost("a", "b") == pytest.approx(
        -math.log((3 + 2 * unigram_prob) / (4 + 2))
    )


def test_ngram_counts_do_not_collide_in_large_vocabulary(spark):
    rng = random.Random(7)
    letters = [chr(0x4E00 + n) for n in range(3000)]
    words = list(
        dict.fromkeys("".join(rng.choices(letters, k=4)) for _ in range(40_000))
    )
    model = fit_char_model(documents(spark, [(1, " ".join(words[1000:]))]))
    assert [model.count(word) for word in words[:2000]] == [0] * 1000 + [1] * 1000


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("A 1d10t!", "a idiot!"),
        ("$tup!d l0s3r.", "stupid loser."),
        ("good s t u p i d loser", "good stupid loser"),
        ("a l o s e r", "a loser"),
        ("i.d.1.o.t, st*pid", "idiot, stupid"),
        ("stuuuupiiid worthlesssss goooood", "stupid worthless good"),
        ("iidiot, good stuupid loserr", "idiot, good stupid loser"),
        ("worthle$$", "worthless"),
        ("In 2024 it cost $15... Good!!", "in 2024 it cost $15... good!!"),
    ],
)
def test_restores_obfuscated_words(model, written, meant):
    assert model.decoder.restore(written) == meant


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("stu pid", "stupid"),
        ("i diot", "idiot"),
        ("st up id", "stupid"),
        ("s  t  u  p  i  d", "stupid"),
        ("i. d. i. o. t", "idiot"),
        ("l - o - s - e - r", "loser"),
        ("worth\tless", "worthless"),
        ("5tuuu p1d", "stupid"),
        ("worth lesssss", "worthless"),
        ("1 oser", "loser"),
        ("good stu pid lo ser", "good stupid loser"),
    ],
)
def test_split_words_are_joined_and_score_like_whole_words(model, written, meant):
    assert model.decoder.restore(written) == meant
    assert (
        model.score(f"a good {written}")
        == model.score(f"a good {meant}")
        > model.score("")
    )


def test_preserves_word_and_line_boundaries(model):
    for text in [
        "a good stupid loser. a idiot - good",
        "stu\npid",
        "why quiz jinx",
        " - ",
        "",
    ]:
        assert model.decoder.restore(text) == text


@pytest.mark.parametrize("written", ["1d!0t", "l.o.o.5", "g000d", "a b*1", "9|6"])
def test_viterbi_finds_minimum_cost_path(model, written):
    def compute_path_cost(path):
        context, total = " ", 0.0
        for candidate, channel_cost in (*path, (" ", 0.0)):
            context, model_cost = model.decoder.step(context, candidate)
            total += channel_cost + model_cost
        return total

    best_path = min(itertools.product(*build_lattice(written)), key=compute_path_cost)
    assert model.decoder.decode(written) == "".join(
        candidate for candidate, _ in best_path
    )


def test_decoder_reuses_cached_gap_costs(spark, monkeypatch):
    text = prose("gaps", 400)
    decoder = Decoder(fit_char_model(documents(spark, [(1, text)])))
    lookup_counts = []
    original_costs = CharModel.costs

    def costs_spy(self, chars):
        lookup_counts.append(chars[self.order - 1 :].size)
        return original_costs(self, chars)

    monkeypatch.setattr(CharModel, "costs", costs_spy)
    restored = decoder.restore(text)
    initial_lookups = sum(lookup_counts)
    assert [decoder.restore(f"{n}\n{text}") for n in "ab"] == [
        f"{n}\n{restored}" for n in "ab"
    ]
    assert sum(lookup_counts) < 1.1 * initial_lookups


@pytest.mark.parametrize("bits", [1, 8, 20])
def test_cached_costs_are_exact_despite_slot_collisions(spark, bits):
    text = prose("costs", 500)
    char_model = fit_char_model(documents(spark, [(1, text[:1000])]))
    cache = CostCache(char_model, bits)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.array([*map(ord, text)], np.uint32), 8
    ).T
    for batch in (windows, windows[:5], windows[::-1], windows, windows[:, :0]):
        np.testing.assert_equal(cache.costs(batch), char_model.costs(batch))
    assert cache.cost(text[:3], text[3]) == char_model.cost(text[:3], text[3])
    assert len(pickle.dumps(cache)) < len(pickle.dumps(char_model)) + 1000


def test_batch_restore_matches_individual_restore(model):
    rng = random.Random(9)
    fragments = [
        "stu",
        "pid",
        "i",
        "d",
        "1",
        "ot",
        "lo",
        "$er",
        "ooo",
        "ss",
        "İ",
        *"  .-*\t\n\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    texts += ["stu", "pid", "stu ", " pid", prose("long", 20_000), "", "1d10t"]
    assert list(model.decoder.restore_all(texts)) == list(
        map(model.decoder.restore, texts)
    )
    assert list(model.decoder.restore_all([])) == []


def test_obfuscated_insults_score_like_plain_insults(spark, model):
    filler = prose("new", 30)
    long_text = prose("long", 50_000)
    texts = [
        f"{filler} stupid idiot",
        f"{filler} 5TUUUPID i d 1 o t",
        filler,
        "",
        None,
        long_text,
    ]
    rows = [
        *enumerate(texts),
        (6, long_text + " stupid idiot" * 2000),
        (None, ""),
        (None, ""),
    ]
    actual = collect_sorted_rows(score_toxicity(documents(spark, rows), model))
    scores = dict(actual)
    assert len(actual) == len(rows)
    assert scores[0] == scores[1] > 0.9 and scores[6] > 0.9
    assert scores[3] == scores[4] == scores[None] <= min(scores[2], scores[5])
    assert max(scores[2], scores[5]) < 0.1


def test_learns_rare_insult_among_many_stronger_features(spark):
    long_toxic_text = prose("rant", 30_000)
    texts = [long_toxic_text] * 8 + ["you numbskull"] * 4 + ["you hero"] * 60
    labels_df = create_dataframe(
        spark, LABEL_SCHEMA, [(n, int(n < 12)) for n in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    assert model.score("numbskull") > 0.5 > model.score("hero")


def test_held_out_accuracy(spark, data_dir):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    rows = collect_sorted_rows(toxicity_scores(spark, data_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    eval_pairs = [
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    ]
    assert np.mean([label == predicted for label, predicted in eval_pairs]) >= 0.93
    assert np.mean([predicted for label, predicted in eval_pairs if label]) >= 0.6


def test_handles_empty_training_set(spark):
    docs_df = documents(spark, [])
    model = fit_toxicity(docs_df, create_dataframe(spark, LABEL_SCHEMA, []))
    assert model.score("any w0rd") == 0.5
    assert collect_sorted_rows(score_toxicity(docs_df, model)) == []
