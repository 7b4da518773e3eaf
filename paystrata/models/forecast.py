"""Top-down forecasting of daily transaction counts per merchant category.

The total is forecast first, as it is the least noisy series, and then allocated to the categories. Medians make the
weekly seasonality and the trend robust to outliers such as outages and sales days. The full history is used for
training, with each day weighted by its age rather than its volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero, present
from paystrata.functions.times import explode_date_range
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize

# The weight of the most recent day. Weighted medians require integer weights, and each day's is at least 1.
_WEIGHT_SCALE = 1 << 24


def forecast_volume(
    fact: DataFrame, start: date, days: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Return the daily `forecast_count` and `actual_count` from `start`, for each category seen before that date.

    Training uses all days before `start`, with weights that decay exponentially with a half-life of `half_life_days`.
    """
    day = F.col("day")
    weekday = F.weekday("day").alias("weekday")
    counts = materialize(
        fact.filter(present("transaction_timestamp"))
        .groupBy("merchant_category", F.to_date("transaction_timestamp").alias("day"))
        .count()
    )
    history = counts.filter(day < start)
    weight = F.greatest(
        F.ceil(
            _WEIGHT_SCALE * F.pow(2, F.datediff(day, F.lit(start)) / half_life_days)
        ),
        F.lit(1),
    )
    totals = history.groupBy("day").agg(F.sum("count").alias("total"))
    shares = lookup_join(history, totals, ["day"]).withColumn(
        "share", weight * (F.col("count") / F.col("total"))
    )
    by_category = shares.groupBy("merchant_category").agg(F.sum("share").alias("own"))
    by_category_weekday = shares.groupBy("merchant_category", weekday).agg(
        F.sum("share").alias("own_on_weekday")
    )

    grid = by_category.select(
        "*",
        explode_date_range(F.lit(start), F.lit(start + timedelta(days - 1))).alias(
            "day"
        ),
    )
    grid = lookup_join(
        grid.select("*", weekday),
        _fit_seasonality_and_trend(totals, start, weight),
        ["weekday"],
    )
    grid = lookup_join(
        grid, by_category_weekday, ["merchant_category", "weekday"], match_nulls=True
    )
    grid = lookup_join(grid, counts, ["merchant_category", "day"], match_nulls=True)
    # A category's weekday share is noisy and its overall share ignores weekly seasonality, so average the two.
    overall_share = null_as_zero(F.try_divide("own", "active_days"))
    weekday_share = F.coalesce(
        F.try_divide(null_as_zero("own_on_weekday"), "active_weekdays"), overall_share
    )
    total_forecast = F.col("typical") * (
        F.col("level") + F.col("growth") * F.datediff(day, F.lit(start))
    )
    return grid.select(
        "merchant_category",
        day.alias("forecast_date"),
        null_as_zero("count").alias("actual_count"),
        F.greatest(
            total_forecast * (overall_share + weekday_share) / 2, F.lit(0.0)
        ).alias("forecast_count"),
    )


def _fit_seasonality_and_trend(
    totals: DataFrame, start: date, weight: Column
) -> DataFrame:
    """Return each weekday's `typical` (median) total, with the trend's `level` at `start` and its daily `growth`.

    The trend is the line through the weighted medians of the earlier and later halves of the series, split by weight.
    The windows contain only one row per training day.
    """
    series = (
        totals.agg(F.min("day").alias("first"))
        .select(explode_date_range("first", F.lit(start - timedelta(1))).alias("day"))
        .join(totals, "day", "left")
        .select(
            F.weekday("day").alias("weekday"),
            F.datediff("day", F.lit(start)).alias("offset"),
            null_as_zero("total").alias("total"),
            weight.alias("weight"),
        )
    )

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("weight"))

    global_window = Window.partitionBy()
    in_late_half = F.col("late")
    active_weight = F.sum(F.when(F.col("total") > 0, F.col("weight")))
    medians_by_half = {
        f"{half}_{name}": weighted_median(F.when(condition, F.col(name))).over(
            global_window
        )
        for half, condition in (("early", ~in_late_half), ("late", in_late_half))
        for name in ("offset", "ratio")
    }
    return (
        series.withColumn(
            "typical",
            weighted_median(F.col("total")).over(Window.partitionBy("weekday")),
        )
        .withColumn("ratio", F.try_divide("total", "typical"))
        .withColumn(
            "late",
            F.col("offset") >= weighted_median(F.col("offset")).over(global_window),
        )
        .withColumns(
            medians_by_half | {"active_days": active_weight.over(global_window)}
        )
        .withColumn(
            "growth",
            null_as_zero(
                F.expr(
                    "try_divide(late_ratio - early_ratio, late_offset - early_offset)"
                )
            ),
        )
        .withColumn("level", F.expr("coalesce(late_ratio, 1) - growth * late_offset"))
        .groupBy("weekday", "typical", "level", "growth", "active_days")
        .agg(active_weight.alias("active_weekdays"))
    )
