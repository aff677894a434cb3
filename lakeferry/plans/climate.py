"""Daily time series summaries of the published readings.

A row's date is parsed from the prefix of its key, as dd-MM-yyyy or yyyy-MM-dd; rows without one are
ignored. The valid (``plausible``) ranges are -90 to 60 degrees and 0 to 2000 mm, which excludes
sentinel values such as -999.

Readings are aggregated by day before any per-station window runs, so a window costs no more for a
station that reports every second than for one that reports daily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    month,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from lakeferry.operators.clipping import sigma_clip
from lakeferry.operators.series import find_consecutive_day_runs
from lakeferry.readings import (
    aggregate_daily_measure,
    dated,
    filter_valid_readings,
    plausible,
    read_lake,
)


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("station").orderBy("day")


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid values by station and month, after removing exact duplicate rows."""
    readings = dated(read_lake(spark, data_dir).distinct())
    # A month's days fit in a single integer bitmap, which avoids a second distinct aggregation.
    day_bitmap = bit_or(expr("shiftleft(1L, dayofmonth(day))"))
    return readings.groupBy("station", trunc("day", "month").alias("month")).agg(
        bit_count(day_bitmap).cast("bigint").alias("day_count"),
        avg(plausible("tavg")).alias("tavg_mean"),
        F.min(plausible("tmin")).alias("tmin_low"),
        F.max(plausible("tmax")).alias("tmax_high"),
        F.sum(plausible("prcp")).alias("prcp_sum"),
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges within each station's series, for backfill requests."""
    runs = find_consecutive_day_runs(dated(read_lake(spark, data_dir)), ["station"])
    next_run_start = lead("first_day").over(
        Window.partitionBy("station").orderBy("first_day")
    )
    gaps = runs.withColumn("resumed", next_run_start).filter(col("resumed").isNotNull())
    return gaps.select(
        "station",
        date_add("last_day", 1).alias("gap_start"),
        date_sub("resumed", 1).alias("gap_end"),
        (datediff("resumed", "last_day") - 1).alias("missing_days"),
    )


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each station's daily mean temperature by linear interpolation."""
    daily = aggregate_daily_measure(read_lake(spark, data_dir), "tavg", avg)
    intervals = daily.withColumns(
        {
            "span": coalesce(
                datediff(lead("day").over(_station_day_window()), "day"), lit(1)
            ),
            "rise": lead("tavg").over(_station_day_window()) - col("tavg"),
        }
    )
    step, tavg = col("step"), col("tavg")
    return intervals.withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "station",
        date_add("day", step).alias("day"),
        when(step > 0, tavg + col("rise") * step / col("span"))
        .otherwise(tavg)
        .alias("tavg"),
        (step > 0).alias("filled"),
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's temperature with the station's 30-day rolling mean and monthly normal."""
    day_window = Window.partitionBy("station").orderBy("day_number")

    def compute_rolling_30d(agg_expr: Column) -> Column:
        # Spark recomputes a sliding frame for every row, but an expanding frame is incremental.
        running_total = agg_expr.over(
            day_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        lagged_total = agg_expr.over(
            day_window.rangeBetween(Window.unboundedPreceding, -30)
        )
        return running_total - zeroifnull(lagged_total)

    day_count = compute_rolling_30d(count("*"))
    month_window = Window.partitionBy("station", month("day"))
    return (
        aggregate_daily_measure(read_lake(spark, data_dir), "tavg", avg)
        .withColumn("day_number", unix_date("day"))
        .withColumns(
            {
                "mean_30d": compute_rolling_30d(F.sum("tavg")) / day_count,
                "days_30d": day_count,
            }
        )
        .withColumn("month_normal", avg("tavg").over(month_window))
        .withColumn("anomaly", col("tavg") - col("month_normal"))
        .drop("day_number")
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's longest run of dry days. A day without a value ends a run."""
    prcp_readings = filter_valid_readings(read_lake(spark, data_dir), "prcp")
    spells = find_consecutive_day_runs(
        prcp_readings, ["station"], spoils=col("prcp") > 0
    )
    length = datediff("last_day", "first_day") + 1
    spell = struct(
        col("first_day").alias("spell_start"),
        col("last_day").alias("spell_end"),
        length.alias("spell_days"),
    )
    station_stats = spells.groupBy("station").agg(
        min_by(spell, struct(-length, "first_day")).alias("longest"),
        count("*").alias("spell_count"),
    )
    return station_stats.select("station", "longest.*", "spell_count")


def hottest_days(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each station's top ``places`` hottest days, breaking ties by earliest date."""
    rank_window = Window.partitionBy("station").orderBy(desc("tmax"), "day")
    daily = aggregate_daily_measure(read_lake(spark, data_dir), "tmax", F.max)
    ranked = daily.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= places).select(
        "station", "place", "day", "tmax"
    )


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly normals, clipping sentinels and unit errors at three sigma.

    A large outlier masks smaller ones by inflating the standard deviation, so clipping repeats
    until no more rows are removed.
    """
    readings = dated(read_lake(spark, data_dir)).withColumn("month_no", month("day"))
    return sigma_clip(readings, ["station", "month_no"], "tavg").withColumnsRenamed(
        {"passes": "rounds", "mean": "tavg_mean", "stddev": "tavg_stddev"}
    )
