from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tagtide.llm.packing import END_ID, assemble_sequences
from tagtide.sources.scratch import materialize
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def usual_batches(spark):
    yield
    for key in corpus_pipeline.SMALL_BATCH_CONF:
        spark.conf.unset(key)


def test_each_stage_transforms_full_output_of_previous_stage(spark):
    long_text = prose("long", 5000)
    rows = [(n, f"{prose(n, 60)}\nSubscribe today", "a") for n in range(10)]
    rows += [
        (10, long_text, "b"),
        (11, f"{long_text} more", "b"),
        (10, long_text, "b"),
        (None, long_text, None),
    ]
    # The token is a dummy value, not a real credential.
    rows += [
        (12, f"{prose(12, 40)} token=Zx81Lq40Vb72", None),
        (13, None),
        (14, "spam " * 99),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text"))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        outputs[name] = collect_sorted_rows(docs)

    ids = {name: [row[0] for row in stage_rows] for name, stage_rows in outputs.items()}
    assert ids["quality_rules"] == [None, *range(11), 10, 11, 12]
    assert ids["near_dedup"] == ids["secret_scan"] == [*range(11), 12]
    texts = [*(prose(n, 60) for n in range(10)), long_text, f"{prose(12, 40)} [SECRET]"]
    assert [(row[1], row[-1]) for row in outputs["secret_scan"]] == [
        (t, len(t)) for t in texts
    ]
    assert Counter(ids["source_mixing"]) == dict.fromkeys([*range(10), 12], 3) | {10: 1}
    assert [row[0] for row in outputs["best_fit_packing"] if row[1] == 0] == ids[
        "source_mixing"
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("near_dedup", [None, 1, 3]),
        ("secret_scan", [None, None, 1, 2, 3, 3]),
        ("source_mixing", [None, None, 1, 2, 3, 3]),
        ("best_fit_packing", [None, None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_nulls_empty_texts_and_duplicates(spark, name, ids):
    rows = [
        (None, None),
        (None, prose(0, 30)),
        (1, None),
        (2, ""),
        *[(3, prose(3, 30))] * 2,
    ]
    docs = documents(spark, [(*row, None) for row in rows]).withColumn(
        "tags", expr("map(1, 2)")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert [doc_id for (doc_id,) in collect_sorted_rows(result.select("doc_id"))] == ids


def test_packing_stage_returns_sequence_token_ids(spark, vocabulary):
    texts = [prose(n, 30 + n) for n in range(3)]
    packed = corpus_pipeline.best_fit_packing(
        spark, documents(spark, list(enumerate(texts))), ""
    )
    ordered_texts = [
        texts[doc_id]
        for _, doc_id in collect_sorted_rows(packed.select("offset", "doc_id"))
    ]
    expected = [
        n
        for text in ordered_texts
        for n in [*vocabulary.tokenizer.encode(text).ids, END_ID]
    ]
    (sequence,) = assemble_sequences(packed).collect()
    assert np.frombuffer(sequence.ids, "<i4").tolist() == expected


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed.columns
        == "doc_id piece start length ids ids_crc32 sequence_id offset".split()
    )
    assert collect_sorted_rows(packed) == []
    assert [spark.conf.get(key, None) for key in corpus_pipeline.SMALL_BATCH_CONF] == [
        None,
        None,
    ]


def test_limits_arrow_batch_size_for_long_texts_and_preserves_user_config(spark):
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", 77)
    docs = spark.range(100, numPartitions=1).selectExpr(
        "repeat('a ', 50000 + int(id)) AS text"
    )
    batch_sizes = corpus_pipeline.secret_scan(spark, docs, "").mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size LONG",
    )
    assert max(collect_sorted_rows(batch_sizes)) < (3 << 20,)
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"
