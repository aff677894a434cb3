"""Lightweight statistical models trained on the published readings."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    cos,
    date_sub,
    datediff,
    hypot,
    lag,
    lit,
    sin,
    size,
    when,
)

from lakeferry.operators.clustering import k_means
from lakeferry.operators.regression import fit_linear, predict
from lakeferry.readings import (
    aggregate_daily_measure,
    filter_valid_readings,
    plausible,
    read_lake,
)
from lakeferry.sources.scratch import materialize

_EPOCH = datetime.date(2020, 1, 1)
_DAYS_PER_YEAR = 365.25
_DAYS_FOR_A_TREND = 365

# Smoothing weight: a group's wet-day rate outweighs its prior above about this many examples.
_PRIOR_EXAMPLES = 20
_RAIN_CELL = ["station", "month", "after_wet"]


def impute_tavg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``tavg`` values from ``tmin`` and ``tmax`` using least-squares regression.

    A single model is fitted to all rows with in-range temperatures and ``tmin <= tavg <= tmax``.
    """
    features = ["tmin", "tmax"]
    eligible = read_lake(spark, data_dir).filter(plausible("tmin") <= plausible("tmax"))
    training = eligible.filter(col("tavg").between(col("tmin"), col("tmax")))
    model = fit_linear(training, features, "tavg").select("model").scalar()
    missing = eligible.filter(col("tavg").isNull()).withColumn("model", model)
    estimate = predict(col("model"), features).alias("tavg_estimate")
    return missing.select("station", "time", *features, estimate)


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's temperature into annual seasonality and a long-term trend.

    Fits a linear trend plus a sinusoid to the daily means of stations with at least a year of data.
    """
    years = datediff("day", lit(_EPOCH)) / _DAYS_PER_YEAR
    features = {
        "years": years,
        "cos": cos(math.tau * years),
        "sin": sin(math.tau * years),
    }
    daily = aggregate_daily_measure(
        read_lake(spark, data_dir), "tavg", avg
    ).withColumns(features)
    models = fit_linear(daily, list(features), "tavg", ["station"])
    return models.filter(col("row_count") >= _DAYS_FOR_A_TREND).select(
        "station",
        col("row_count").alias("day_count"),
        col("model.years").alias("trend_per_year"),
        hypot("model.cos", "model.sin").alias("amplitude"),
        "rmse",
    )


def rain_next_day(
    spark: SparkSession,
    data_dir: str,
    first_scored: datetime.date = datetime.date(2023, 7, 1),
) -> DataFrame:
    """Train a rain probability model on the days before ``first_scored`` and score the rest.

    The model is a Markov chain on whether the previous day was wet. Transition probabilities are
    estimated globally, then per station, then per station and month. Each level is smoothed
    toward the previous one to compensate for sparse data.
    """
    # Training only needs counts, so null out the day to aggregate down to a few rows per group.
    scored_day = when(col("day") >= lit(first_scored), col("day")).alias("day")
    examples = _build_rain_examples(read_lake(spark, data_dir)).groupBy(
        *_RAIN_CELL, "wet", scored_day
    )
    examples = materialize(examples.count(), "examples")
    is_training = col("day").isNull()
    scored = examples.filter(~is_training).join(
        _estimate_rain_probabilities(examples, is_training), _RAIN_CELL
    )
    return scored.select("station", "day", "wet", "probability")


def _build_rain_examples(readings: DataFrame) -> DataFrame:
    """Return the days with a known ``wet`` label and previous-day ``after_wet`` feature."""
    window = Window.partitionBy("station").orderBy("day")
    daily = aggregate_daily_measure(readings, "prcp", F.max).withColumn(
        "wet", col("prcp") > 0
    )
    is_consecutive = lag("day").over(window) == date_sub("day", 1)
    after_wet = when(is_consecutive, lag("wet").over(window)).alias("after_wet")
    examples = daily.select(
        "station", "day", F.month("day").alias("month"), "wet", after_wet
    )
    return examples.filter(col("after_wet").isNotNull())


def _estimate_rain_probabilities(examples: DataFrame, is_training: Column) -> DataFrame:
    """Estimate ``probability`` for every group in ``examples``, using only the training rows."""
    train_count = col("count") * is_training.cast("int")
    counts = examples.groupBy(*_RAIN_CELL).agg(
        F.sum(train_count).alias("days"),
        F.sum(train_count * col("wet").cast("int")).alias("wets"),
    )

    def estimate_prior(after_wet: bool) -> Column:
        indicator = (col("after_wet") == after_wet).cast("int")
        return (F.sum(indicator * col("wets")) + 1) / (
            F.sum(indicator * col("days")) + 2
        )

    def smooth(prior: Column, wet_days: Column, total_days: Column) -> Column:
        return (wet_days + _PRIOR_EXAMPLES * prior) / (total_days + _PRIOR_EXAMPLES)

    window = Window.partitionBy("station", "after_wet")
    probability = col("overall")[col("after_wet").cast("int")]
    probability = smooth(
        probability, F.sum("wets").over(window), F.sum("days").over(window)
    )
    probability = smooth(probability, col("wets"), col("days"))
    global_priors = counts.agg(
        array(estimate_prior(False), estimate_prior(True))
    ).scalar()
    return counts.withColumn("overall", global_priors).withColumn(
        "probability", probability
    )


def station_climate_clusters(
    spark: SparkSession, data_dir: str, climates: int = 5
) -> DataFrame:
    """Cluster stations by their monthly mean temperatures using k-means.

    Only stations with data for all twelve months are included. A station's ``distance`` to its
    centroid measures how atypical it is of its cluster.
    """
    months = range(1, 13)
    monthly_means = (avg(when(col("month") == month, col("tavg"))) for month in months)
    profiles = (
        filter_valid_readings(read_lake(spark, data_dir), "tavg")
        .withColumn("month", F.month("day"))
        .groupBy("station")
        .agg(array_compact(array(*monthly_means)).alias("profile"))
        .filter(size("profile") == len(months))
    )
    annual_mean = aggregate("profile", lit(0.0), lambda acc, x: acc + x) / len(months)
    clustered = k_means(materialize(profiles, "profiles"), "profile", climates)
    return clustered.select(
        "station", annual_mean.alias("annual_mean"), "cluster", "distance"
    )
