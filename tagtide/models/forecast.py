"""Forecast next-minute counts for the top hashtags."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    median,
    try_divide,
    when,
)

from tagtide.functions.clock import MINUTE, period_start
from tagtide.operators.ranking import overall_top_k
from tagtide.operators.running import generate_series
from tagtide.operators.tokens import explode_line_hashtags
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import SOCKET_LINES

# A sudden change in total traffic indicates a feed outage or catch-up, and a few such minutes
# would dominate the fit. Each minute is weighted by its traffic change ratio ** -OUTAGE_DAMPING.
OUTAGE_DAMPING = 8.0


def hashtag_count_forecast(
    spark: SparkSession,
    data_dir: str,
    n_hashtags: int = 50,
    held_out_minutes: int = 20,
    outage_damping: float = OUTAGE_DAMPING,
) -> DataFrame:
    """Fit on the earlier minutes and return one-step-ahead forecasts for the holdout period."""
    minute = period_start("ts", MINUTE)
    lines = SOCKET_LINES.read(spark, data_dir).withColumn("minute_start", minute)
    traffic = lines.groupBy("minute_start").agg(count("*").alias("traffic"))
    traffic = materialize(traffic, "traffic")
    counts = (
        explode_line_hashtags(lines)
        .groupBy("minute_start", "hashtag")
        .agg(count("*").alias("actual"))
    )
    counts = materialize(counts, "uses")

    last_minute = traffic.agg(F.max("minute_start")).first()[0] or 0
    is_training = col("minute_start") <= last_minute - held_out_minutes * MINUTE
    top_tags = list(
        overall_top_k(counts.where(is_training), "hashtag", n_hashtags, weight="actual")
    )
    series = (
        generate_series(traffic, "minute_start", MINUTE)
        .join(traffic, "minute_start", "left")
        .withColumn("hashtag", explode(lit(top_tags).cast("array<string>")))
        .join(
            counts.where(col("hashtag").isin(top_tags)),
            ["minute_start", "hashtag"],
            "left",
        )
        .fillna(0)
    )
    forecasts = with_forecast(series, is_training, outage_damping).where(~is_training)
    return forecasts.select("hashtag", "minute_start", "actual", "forecast")


def with_forecast(
    series: DataFrame, is_training: Column, outage_damping: float = OUTAGE_DAMPING
) -> DataFrame:
    """Add `forecast` to a gap-filled series of `actual` counts and total `traffic` per minute.

    Fits an AR(1) model per hashtag: the forecast is the mean count plus a coefficient times the
    previous minute's deviation from it. The coefficient is near 0 for rare hashtags, whose
    deviations are noise, and near 1 for frequent ones. All training minutes are used; an
    `outage_damping` of 0 weights them equally.
    """
    hashtag_window = Window.partitionBy("hashtag")
    ordered_window = hashtag_window.orderBy("minute_start")
    traffic = col("traffic") + 1
    prev_traffic = lag("traffic").over(ordered_window) + 1
    change_ratio = greatest(traffic / prev_traffic, prev_traffic / traffic)
    # Traffic is flat during a sustained outage, so also downweight minutes well below the median.
    median_traffic = median(when(is_training, traffic)).over(hashtag_window)
    weight = greatest(change_ratio, median_traffic / (2 * traffic)) ** -outage_damping
    mean = col("usual")
    prev_deviation = col("previous") - mean
    deviation = col("actual") - mean

    def weighted_sum(value: Column) -> Column:
        return F.sum(when(is_training, col("weight") * value)).over(hashtag_window)

    slope = try_divide(
        weighted_sum(prev_deviation * deviation),
        weighted_sum(prev_deviation * prev_deviation),
    )
    ar_coef = least(greatest(slope, lit(0.0)), lit(1.0))
    inputs = {
        "previous": lag("actual").over(ordered_window),
        "weight": weight,
        "usual": avg(when(is_training, col("actual"))).over(hashtag_window),
    }
    forecasts = series.withColumns(inputs).withColumn(
        "forecast", mean + ar_coef * prev_deviation
    )
    return forecasts.drop(*inputs)
