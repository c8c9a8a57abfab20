from tagtide.functions import registers
from tagtide.plans.registers import (
    distinct_hashtag_estimates,
    merge_slot_registers,
    register_rollup,
)
from tests.support import (
    START_EPOCH_SECONDS,
    evaluate_expression,
    append_rows,
    post,
    collect_sorted_rows,
)


def test_trailing_zeros(spark):
    expected = {0: 32, 1: 0, 2: 1, 12: 2, -8: 3, 1024: 10, 2**31: 31, 2**40: 40}
    assert evaluate_expression(
        spark, registers.trailing_zeros("x"), "BIGINT", expected
    ) == [*expected.values()]


def test_hash32_matches_md5_prefix(spark):
    expected = {"#a": 2950016233, "#b": 1192280995, "c#": 604676814, "#c": 3888132056}
    assert evaluate_expression(spark, registers.hash32("x"), "STRING", expected) == [
        *expected.values()
    ]


def test_estimate_does_not_overflow_at_max_register_value(spark):
    assert evaluate_expression(
        spark, registers.estimate("x"), "BIGINT", [0, 5, 32]
    ) == [1, 32, 2**32]


def test_cumulative_estimate_carries_across_empty_windows_and_days(spark, tmp_path):
    texts = {1: "#a x #a", 25: "c# #b", 45: "#c", 200_000: "#a"}
    append_rows(
        tmp_path,
        "posts",
        [post(second, second, text) for second, text in texts.items()] * 2,
    )
    window_ends = [10, 20, 30, 40, 50, 60, 70, 200_010, 200_020, 200_030]
    window_estimates = [1, 1, 2, 2, 8, 8, 8, 1, 1, 1]
    cumulative_estimates = [1, 1, 2, 2, 8, 8, 8, 8, 8, 8]
    expected = [
        *zip(
            (START_EPOCH_SECONDS + end for end in window_ends),
            window_estimates,
            cumulative_estimates,
        )
    ]
    assert (
        collect_sorted_rows(distinct_hashtag_estimates(spark, str(tmp_path)))
        == expected
    )


def test_rollup_can_be_rebuilt_from_stored_registers(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "slots")
    rollup_df = register_rollup(spark, odd_dir, output_path)
    assert collect_sorted_rows(
        merge_slot_registers(spark.read.parquet(output_path))
    ) == collect_sorted_rows(rollup_df)
