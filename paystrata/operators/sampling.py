"""Deterministic, exact-size sampling with replacement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.running import sum_before
from paystrata.scratch import materialize


def sample_weighted(
    population: DataFrame, key: str, weight: Column, draws: int | None, seed: int
) -> DataFrame:
    """Sample rows independently, with replacement, with probability proportional to the integer `weight`.

    Returns a 1-based `draw_no` and the sampled row. `draws` defaults to the number of rows with a positive weight;
    if there are none, the result is empty. Weights are accumulated in order of the unique `key` and each draw hashes
    to a position in that range, so the sample depends only on the input rows and the seed.
    """
    weighted_df = materialize(
        population.withColumn("_tickets", weight.cast("long")).filter("_tickets > 0")
    )
    row_count, total_weight = weighted_df.agg(F.count("*"), F.sum("_tickets")).first()
    if not row_count:
        return population.select(F.lit(0).cast("long").alias("draw_no"), "*").limit(0)

    # Bin the range join by the mean weight, so a heavily weighted row is spread across many bins and tasks.
    bin_width = total_weight // row_count
    binned_df = sum_before(
        weighted_df, [], [key], F.col("_tickets"), "_first"
    ).withColumn(
        "_bin",
        F.explode(
            F.expr(
                f"sequence(_first div {bin_width}, (_first + _tickets - 1) div {bin_width})"
            )
        ),
    )
    draws_df = (
        population.sparkSession.range(1, (row_count if draws is None else draws) + 1)
        .select(
            F.col("id").alias("draw_no"),
            F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(total_weight)).alias("_ticket"),
        )
        .withColumn("_bin", F.expr(f"_ticket div {bin_width}"))
    )
    return (
        draws_df.join(binned_df, "_bin")
        .filter("_ticket >= _first AND _ticket < _first + _tickets")
        .select("draw_no", *population.columns)
    )


def sample_uniform(
    population: DataFrame, key: str, draws: int | None, seed: int
) -> DataFrame:
    """Sample rows uniformly with replacement. See `sample_weighted`."""
    return sample_weighted(population, key, F.lit(1), draws, seed)
