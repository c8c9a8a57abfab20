import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tagtide.llm.quality import (
    METRICS,
    QualityRules,
    filter_by_quality,
    evaluate_quality,
)
from tagtide.llm.queries import document_quality, read_table
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, data_dir):
    docs = collect_sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    actual = collect_sorted_rows(document_quality(spark, data_dir))
    assert [row[:7] for row in actual] == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in docs
    ]
    flag_counts = Counter(row[6:8] for row in actual)
    assert (
        not flag_counts[True, True]
        and flag_counts[False, False] < 0.02 * flag_counts[False, True]
    )


def test_quality_metrics_handle_edge_case_texts(spark):
    eight_words = prose("eight", 8)
    texts = [
        None,
        "",
        " \n\x0b\n \n",
        "é\xa0😀 <#>\r\nx\nx\r\nx",
        "a " * 9,
        prose("long", 100_000),
    ]
    texts.append(
        f"{eight_words} {eight_words} {eight_words} {prose('exactly thirty percent', 56)}"
    )
    rows = [(None, "nameless"), *enumerate(texts), (6, texts[6])]
    metrics_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", *METRICS, "base_failed"
    )
    assert collect_sorted_rows(metrics_df) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    ]


@pytest.mark.parametrize("max_broadcast_lines", [0, 100])
def test_counts_boilerplate_per_host_and_drops_boilerplate_heavy_documents(
    spark, max_broadcast_lines
):
    def make_notice(n):
        return (
            f"Page {n}:  {prose('notice', 25)}"
            if n % 2
            else f"PAGE {n} {prose('notice', 25)}!"
        )

    above_threshold = [
        (n, f"{prose(n, 30)}\n\n{make_notice(n)}", None) for n in range(3)
    ]
    mostly_boilerplate = [(3, f"{make_notice(3)}\n{prose(3, 26)}", None)]
    at_threshold = [(n, f"{prose(n, 30)}\n{make_notice(n)}", "") for n in range(4, 7)]
    duplicates = [(n // 2, prose("copied", 40), "mirror") for n in range(20, 30)]
    docs_df = documents(
        spark,
        [
            *above_threshold,
            *mostly_boilerplate,
            *at_threshold,
            *duplicates,
            (30, None),
            (31, "tiny"),
        ],
    )

    filtered_df = filter_by_quality(
        docs_df, QualityRules(max_line_documents=3), max_broadcast_lines
    )
    assert filtered_df.columns == docs_df.columns
    cleaned = [(n, f"{prose(n, 30)}\n", None) for n in range(3)]
    assert [
        row[:3] for row in collect_sorted_rows(filtered_df)
    ] == cleaned + at_threshold + duplicates


def test_removes_rare_licence_line_but_keeps_rare_short_line_on_large_host(spark):
    footers = {0: "\nAll rights reserved.", 1: "\nThank you."}
    rows = [(n, prose(n, 25) + footers.get(n % 200, "")) for n in range(2000)]
    docs_df = documents(spark, rows)
    removals_df = (
        evaluate_quality(docs_df)
        .where("removed_words > 0")
        .select("doc_id", "removed_words")
    )
    assert collect_sorted_rows(removals_df) == [(n, 3) for n in range(0, 2000, 200)]
    expected = [(n, text.removesuffix(footers[0])) for n, text in rows]
    assert (
        collect_sorted_rows(filter_by_quality(docs_df).select("doc_id", "text"))
        == expected
    )


def test_removes_lines_from_near_duplicates_only_if_other_documents_repeat_them(spark):
    def make_near_duplicate(n):
        words = prose("original", 150).split()
        words[n % 150] = prose(n, 1)
        return "\n".join(" ".join(words[i : i + 50]) for i in range(0, 150, 50))

    bodies = [
        (n, make_near_duplicate(n) if n < 300 else prose(n, 40)) for n in range(306)
    ]
    docs_df = documents(
        spark, [(n, f"{body}\nAll rights reserved.") for n, body in bodies]
    )
    assert (
        collect_sorted_rows(filter_by_quality(docs_df).select("doc_id", "text"))
        == bodies
    )


def test_removes_flagged_lines_in_one_pass_without_shuffling_text(
    spark, data_dir, capsys
):
    docs_df = read_table(spark, data_dir, "documents")
    texts = dict(collect_sorted_rows(docs_df.select("doc_id", "text")))
    quality_rows = (
        evaluate_quality(docs_df)
        .where("kept")
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert any(removed for _, removed in quality_rows)
    expected = {
        doc_id: [
            line
            for line_no, line in enumerate(texts[doc_id].split("\n"))
            if line_no not in removed
        ]
        for doc_id, removed in quality_rows
    }
    filtered_df = filter_by_quality(docs_df).select("doc_id", "text")
    assert {
        doc_id: text.split("\n") for doc_id, text in collect_sorted_rows(filtered_df)
    } == expected

    filtered_df.select("text").explain()
    text_side_plan, _ = capsys.readouterr().out.split("BroadcastExchange")
    assert "documents.parquet" in text_side_plan and "Exchange" not in text_side_plan
    assert text_side_plan.count("ArrowEvalPython") == 1


def test_removes_all_boilerplate_lines_from_large_document(spark):
    words = prose("many lines", 450_000).split()
    lines = [" ".join(words[i : i + 3]) for i in range(0, len(words), 3)]
    rows = [
        (0, "\nShare\n".join(lines)),
        *((n, "share!") for n in (1, 2)),
        (3, "SHARE"),
    ]
    filtered_df = filter_by_quality(
        documents(spark, rows), QualityRules(max_line_documents=2)
    )
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == [
        (0, "\n".join(lines))
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(evaluate_quality(documents(spark, []))) == []
    assert collect_sorted_rows(filter_by_quality(documents(spark, []))) == []
