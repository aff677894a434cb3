"""Jobs that read, validate and repair the lake readings."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    lower,
    struct,
    when,
)

from lakeferry import readings
from lakeferry.catalog.model import Catalog
from lakeferry.functions.declarations import PUBLISHED_TEXT_LENGTH
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.keys import repeated_keys
from lakeferry.operators.numbering import with_row_numbers
from lakeferry.operators.profile import column_profile, exceeds_lengths
from lakeferry.readings import (
    COLUMNS,
    DECLARED_TIME_LENGTH,
    KEY,
    MEASURES,
    READINGS,
    read_lake,
)
from lakeferry.sources.external import Database
from lakeferry.sources.store import Replace, TableStore
from lakeferry.sources.tables import SCHEMAS, table_path

logger = logging.getLogger(__name__)

_DECLARED_COLUMNS = (
    f"station string, time varchar({DECLARED_TIME_LENGTH}),"
    " tavg double, tmin double, tmax double, prcp double"
)


def external_table_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register three external tables on one readings folder, drop one, and query another.

    Rows whose ``time`` exceeds the declared length are quarantined in ``overlong_rows`` and their
    count is logged. Values are never truncated.
    """
    store = TableStore(spark, output_dir)
    store.create_if_absent({READINGS: Replace(read_lake(spark, data_dir))})
    (folder,) = store.folders(READINGS)
    database = Database.for_folder(spark, store.path)
    for name in ("readings", "readings_reporting", "readings_legacy"):
        database.declare_table(name, _DECLARED_COLUMNS, folder)
    database.drop_table("readings_legacy")

    df = database.table("READINGS_REPORTING")
    is_too_long = exceeds_lengths({"time": DECLARED_TIME_LENGTH})
    store.commit({"overlong_rows": Replace(df.filter(is_too_long))})
    logger.info(
        "set aside %d rows with too long a time", store.read("overlong_rows").count()
    )
    return df.filter(~is_too_long)


def registered_table_counts(
    spark: SparkSession, data_dir: str, schema_name: str = "weather"
) -> DataFrame:
    """Count rows per station, including unregistered stations and catalog entries with no data."""
    folder = table_path(data_dir, "lake_readings")
    database = Database.for_folder(spark, folder)
    database.declare_table("lake_readings", SCHEMAS["lake_readings"], folder)
    by_station = database.table("LAKE_READINGS").groupBy("station")
    counts = (
        by_station.agg(count("*").alias("rows"), count("time").alias("keys"))
        .groupBy(lower("station").alias("table_name"))
        .agg(F.sum("rows").alias("row_count"), F.sum("keys").alias("key_count"))
    )
    entries = Catalog.read(spark, data_dir).entries_in(schema_name)
    tables = entries.select(
        col("table_key").alias("table_name"), lit(True).alias("registered")
    )
    return counts.join(tables.distinct(), "table_name", "full").fillna(0).fillna(False)


def lake_rekey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by station and parsed timestamp, keeping the most complete row.

    String keys allow duplicates of a reading in different time formats. Rows whose time can't be
    parsed are quarantined in ``unreadable_rows``.
    """
    store = TableStore(spark, output_dir)
    df = with_columns_once(
        read_lake(spark, data_dir), observed_at=readings.observed_at()
    )
    has_valid_time = col("observed_at").isNotNull()
    non_null_count = sum(col(name).isNotNull().cast("int") for name in MEASURES)
    deduplicated = (
        df.filter(has_valid_time)
        .groupBy("station", "observed_at")
        .agg(
            F.max(struct(non_null_count, *MEASURES)).alias("best"),
            count("*").alias("source_rows"),
        )
        .select(
            "station",
            "observed_at",
            *(f"best.{name}" for name in MEASURES),
            "source_rows",
        )
    )
    unparseable = df.filter(~has_valid_time).select(*COLUMNS)
    store.commit(
        {"repaired": Replace(deduplicated), "unreadable_rows": Replace(unparseable)}
    )
    return store.read("repaired")


def lake_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the lake readings to help choose schema types and lengths."""
    return column_profile(read_lake(spark, data_dir))


def lake_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that exceed the length limit of hand-written or generated external tables."""
    overlong = read_lake(spark, data_dir).filter(
        exceeds_lengths({"time": DECLARED_TIME_LENGTH})
    )
    length = F.length("time")
    limit = when(length > PUBLISHED_TEXT_LENGTH, PUBLISHED_TEXT_LENGTH)
    return overlong.groupBy(*KEY).agg(
        length.alias("time_length"),
        limit.otherwise(DECLARED_TIME_LENGTH).alias("broken_limit"),
        count("*").alias("row_count"),
    )


def lake_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys and the number of distinct versions of each.

    Key uniqueness isn't enforced elsewhere: a merge inserts all duplicates of a new key.
    """
    return repeated_keys(read_lake(spark, data_dir), KEY)


def lake_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the lake readings, ordered by all columns."""
    return with_row_numbers(read_lake(spark, data_dir), COLUMNS).select(
        "row_no", *COLUMNS
    )


def reading_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station with invalid keys or null, out-of-range or inconsistent measures."""
    out_of_range = (
        col(m).isNotNull() & readings.plausible(m).isNull() for m in MEASURES
    )
    tavg, tmin, tmax = map(readings.plausible, ["tavg", "tmin", "tmax"])
    by_station = readings.with_day(read_lake(spark, data_dir)).groupBy("station")
    return by_station.agg(
        count("*").alias("row_count"),
        count_if(col("time").isNull()).alias("null_time_rows"),
        (count("time") - count("day")).alias("bad_time_rows"),
        count_if(readings.is_empty()).alias("empty_rows"),
        count_if(reduce(or_, out_of_range)).alias("range_rows"),
        count_if((tmin > tavg) | (tavg > tmax) | (tmin > tmax)).alias("order_rows"),
    )


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's latest stored and delivered reading dates, and its arrival delays.

    The median delay is exact. It is computed from a histogram of delays in days, which stays
    small regardless of how many updates a station has.
    """
    stored = readings.dated(read_lake(spark, data_dir)).groupBy("station")
    stored = stored.agg(F.max("day").alias("stored_until"))

    updates = readings.dated(readings.read_updates(spark, data_dir))
    histogram = updates.groupBy(
        "station", datediff("arrived_at", "day").alias("delay")
    ).agg(count("*").alias("updates"), F.max("day").alias("last_day"))
    window = Window.partitionBy("station")
    running_total, total = (
        F.sum("updates").over(w) for w in (window.orderBy("delay"), window)
    )
    delivered = (
        histogram.withColumn("past_middle", 2 * running_total >= total)
        .groupBy("station")
        .agg(
            F.max("last_day").alias("delivered_until"),
            F.sum("updates").alias("update_rows"),
            F.min(when(col("past_middle"), col("delay"))).alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return stored.join(delivered, "station", "full").fillna(0, ["update_rows"])
