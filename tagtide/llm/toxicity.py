"""Score documents for toxicity after reversing obfuscation used to evade word filters.

Each text is deobfuscated with a character model fitted on the whole corpus. A logistic regression
trained on labelled documents then scores its words and word prefixes.

Documents require `doc_id` and `text`; labels require `doc_id` and `toxic`. Scores depend only on
the full text. Null text is treated as empty and scores like text with no matching terms. Null
labels and ids are excluded from training, and duplicate labels for an id resolve to the maximum.
Unless both classes are present, every score is the smoothed toxic rate. Duplicate rows get the same
score, other columns are ignored, and empty input produces an empty result.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode_outer,
    least,
    sqrt,
    xxhash64,
)

from tagtide.llm.arrays import lengths_to_offsets
from tagtide.llm.char_model import BOUNDARY, fit_char_model, letters_only
from tagtide.llm.columns import map_value_batches, as_text, map_values
from tagtide.llm.deobfuscation import Decoder
from tagtide.sources.scratch import materialize

# Maximum number of labelled documents used to fit the classifier, sampled by a hash of their ids.
TRAINING_ROWS = 20_000

# Minimum z-score of association with the toxic class for a term to be selected as a feature.
_MIN_Z_SCORE = 2.5
_STEM_LENGTHS = (4, 5, 7)
_TYPICAL_CHARS = 300
_L1, _L2 = 0.3, 0.02
_MAX_SWEEPS = 200
_TOLERANCE = 0.02


class Terms:
    """An Aho-Corasick matcher for boundary-delimited words and prefixes in deobfuscated text."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, term in enumerate(terms):
            self._automaton.add_word(term, index)
        self._automaton.make_automaton()

    def features(self, restored: str) -> list[tuple[int, float]]:
        """Return each matched term's index and the square root of its smoothed frequency."""
        if not self.terms:
            return []
        matches = self._automaton.iter(f"{BOUNDARY}{letters_only(restored)}{BOUNDARY}")
        scale = 2 * _TYPICAL_CHARS / (len(restored) + _TYPICAL_CHARS)
        counts = Counter(index for _, index in matches)
        return [(index, math.sqrt(count * scale)) for index, count in counts.items()]


@dataclass(frozen=True)
class ToxicityModel:
    """A decoder and term weights. Weights are non-negative, so no term can offset a toxic one."""

    decoder: Decoder
    terms: Terms
    weights: list[float]
    bias: float

    def score(self, text: str) -> float:
        """Return the probability that `text` is toxic."""
        return next(self.score_all([text]))

    def score_all(self, texts: Iterable[str]) -> Iterator[float]:
        """Score a batch of texts, which is cheaper than calling `score` on each."""
        for restored in self.decoder.restore_all(texts):
            features = self.terms.features(restored)
            weighted_sum = sum(self.weights[index] * value for index, value in features)
            yield float(_sigmoid(self.bias + weighted_sum))


def deobfuscate_texts(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """Lowercase and deobfuscate `text`, preserving all rows and other columns."""
    return docs.withColumn(
        "text", map_value_batches(decoder.restore_all, as_text("text"), "STRING")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row."""
    scores = map_value_batches(model.score_all, as_text("text"), "DOUBLE")
    return docs.select("doc_id", scores.alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all `docs`, and the classifier on a labelled sample.

    All terms associated with the toxic class become features. The sample's sparse feature matrix
    is collected to the driver, so `max_training_rows` controls memory usage.
    """
    decoder = Decoder(fit_char_model(docs))
    doc_labels = (
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(deobfuscate_texts(texts, decoder), "examples")

    n_rows, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    if not 0 < n_toxic < n_rows:
        odds = (n_toxic + 1) / (n_rows - n_toxic + 1)
        return ToxicityModel(decoder, Terms([]), [], math.log(odds))
    terms = _select_toxic_terms(examples, n_toxic / n_rows)
    features = map_values(
        terms.features, col("text"), "ARRAY<STRUCT<term: INT, value: DOUBLE>>"
    )
    sample = examples.select("doc_id", "toxic", features.alias("features")).toArrow()
    sample = sample.sort_by("doc_id")
    feature_lists = sample["features"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = feature_lists.value_parent_indices().to_numpy()
    weights, bias = _fit_weights(rows, columns, values, sample["toxic"].to_numpy())
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        decoder,
        Terms([terms.terms[index] for index in nonzero]),
        weights[nonzero].tolist(),
        bias,
    )


def _extract_terms(restored: str) -> list[str]:
    words = set(letters_only(restored).split())
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return [
        *(f"{BOUNDARY}{word}{BOUNDARY}" for word in words),
        *(BOUNDARY + s for s in stems),
    ]


def _select_toxic_terms(examples: DataFrame, toxic_rate: float) -> Terms:
    """Select terms significantly overrepresented in toxic documents, by descending z-score."""
    terms = map_values(_extract_terms, col("text"), "ARRAY<STRING>")
    expected = col("n_docs") * toxic_rate
    z_score = (col("n_toxic") - expected) / sqrt(expected * (1 - toxic_rate))
    selected_terms = (
        examples.select("toxic", explode_outer(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("term").alias("n_docs"), count_if("toxic").alias("n_toxic"))
        .where(least("n_docs", "n_toxic") > 1)
        .where(z_score >= _MIN_Z_SCORE)
        .orderBy(z_score.desc(), "term")
        .toArrow()
    )
    return Terms(selected_terms["term"].to_pylist())


def _sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def _fit_weights(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative elastic-net logistic regression on a sparse matrix by coordinate descent."""
    order = np.argsort(columns, kind="stable")
    rows = rows[order]
    columns = columns[order]
    values = values[order]
    offsets = lengths_to_offsets(np.bincount(columns))
    weights = np.zeros(len(offsets) - 1)
    bias = math.log(labels.mean() / (1 - labels.mean()))
    logits = np.full(len(labels), bias)

    def compute_newton_step(
        row_indices, x: np.ndarray, penalty_gradient: float
    ) -> float:
        predicted = _sigmoid(logits[row_indices])
        gradient = x @ (predicted - labels[row_indices]) + penalty_gradient
        return float(
            np.clip(-gradient / (x**2 @ (predicted * (1 - predicted)) + _L2), -1, 1)
        )

    for _ in range(_MAX_SWEEPS):
        gradients = np.bincount(columns, values * (_sigmoid(logits) - labels)[rows])
        max_step = 0.0
        for term in np.flatnonzero((weights > 0) | (gradients < -_L1)):
            entries = slice(offsets[term], offsets[term + 1])
            step = compute_newton_step(
                rows[entries], values[entries], _L1 + _L2 * weights[term]
            )
            step = max(step, -weights[term])
            weights[term] += step
            logits[rows[entries]] += step * values[entries]
            max_step = max(max_step, abs(step))
        step = compute_newton_step(slice(None), np.ones(len(labels)), 0.0)
        bias += step
        logits += step
        if max(max_step, abs(step)) < _TOLERANCE:
            break
    return weights, bias
