"""Ingestion jobs that turn landed files into lake tables, result messages and catalog entries.

Each row of ``landed_files`` is one *run*: a file and the parameters that identify its container,
dataset and table. ``landed_lines`` holds the file contents. Runs are applied in order of landing
time, then file ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    from_json,
    inline,
    lit,
    lower,
    min_by,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from lakeferry import readings
from lakeferry.catalog import model
from lakeferry.catalog.messages import (
    MESSAGE_SCHEMA,
    build_result_message,
    parse_messages,
)
from lakeferry.catalog.model import Catalog, to_requests, open_catalog_store
from lakeferry.functions import paths, stored_names
from lakeferry.lake.landing import load_landing_area, restore_deliveries
from lakeferry.lake.layouts import WEATHER_LAYOUT, InferredLayout
from lakeferry.lake.loader import RUNS, Lake
from lakeferry.lake.runs import (
    LANDING_ORDER_COLUMNS,
    TABLE,
    RunParameters,
    resolve_runs,
    get_valid_runs,
)
from lakeferry.operators.csv_inference import infer_file_schemas
from lakeferry.operators.csv_rows import headers
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.keys import latest_per_key
from lakeferry.operators.sizing import task_count
from lakeferry.sources.files import qualify_path
from lakeferry.sources.scratch import materialize, scratch_path, scratch_scope
from lakeferry.sources.store import Append, Replace, TableStore
from lakeferry.sources.tables import read_table
from lakeferry.sources.text_files import read_documents, write_files

_RUN_COUNTS = "run_counts"
_RUN_COUNT_COLUMNS = (
    "run_month string, container string, dataset string, table_name string,"
    " files_loaded bigint, row_count bigint, tmax_count bigint"
)


def _read_landed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landed_files"), read_table(
        spark, data_dir, "landed_lines"
    )


def ingest_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_path_prefix: str | None = None,
    file_name: str | None = None,
    storage_account: str | None = None,
) -> DataFrame:
    """Load all landed weather files in landing order and return all rows in the lake.

    A table's first file creates and registers it, and later files are upserted on ``time``. Invalid
    lines and rejected files are quarantined, and each loaded file produces a result message. Each
    table is stored at its published location under ``output_dir`` and can be read by name through
    a ``Lake`` opened on that directory.

    If any of the three run parameters is set, only the matching files are loaded. The table
    identified by the parameters, or their defaults, is also exposed to Spark SQL.
    """
    files, lines = _read_landed_tables(spark, data_dir)
    params = RunParameters(input_path_prefix, file_name, storage_account)
    lake = Lake(TableStore(spark, output_dir), WEATHER_LAYOUT)
    lake.load(files if params == RunParameters() else params.select(files), lines)
    target = params.resolve(spark)
    lake.expose(target["dataset"], target["table_name"])
    return lake.rows().select(*TABLE, *readings.CSV_COLUMNS)


def ingest_file_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all landed weather files and report each as ``created``, ``merged`` or ``refused``.

    The report gives the sender any rejection reason and the valid and invalid row counts.
    """
    lake = Lake(TableStore(spark, output_dir), WEATHER_LAYOUT)
    lake.load(*_read_landed_tables(spark, data_dir))
    initial_files = lake.tables().select("file_id", lit("created").alias("founded"))
    outcome = coalesce(
        when(col("reason").isNotNull(), "refused"), "founded", lit("merged")
    )
    runs = lake.runs().join(initial_files, "file_id", "left")
    return runs.select(
        "file_id", *TABLE, outcome.alias("outcome"), "reason", "good_rows", "bad_rows"
    )


def ingest_inferred_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed files using schema inference and summarize each resulting table.

    A table's schema is inferred from its first file that has a ``time`` column. Later files are
    conformed to it by column name, widening types as needed, and upserted on ``time``. The
    summary includes the schema and the counts of rows, loaded files, rejected files and
    quarantined lines.
    """
    lake = Lake(TableStore(spark, output_dir), InferredLayout(key="time"))
    lake.load(*_read_landed_tables(spark, data_dir))
    return _tables_with_history(lake)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore all landed files to their staging directories and load them using schema inference.

    This backfill uses the same code path as new files: each file is discovered in storage and
    parsed with its own header. Returns the same table summary as ``ingest_inferred_tables``.
    """
    lake = Lake(TableStore(spark, output_dir), InferredLayout(key="time"))
    restore_deliveries(*_read_landed_tables(spark, data_dir), lake.store.path)
    load_landing_area(lake, lake.store.path)
    return _tables_with_history(lake)


def ingest_staging_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load staged weather files in monthly batches, recording row counts after each.

    A month's files are staged after the previous batch finishes. Each batch relies only on
    persisted state to discover new files and rewrites only the affected tables. The result has
    one row per batch and loaded table, and is persisted in the ``run_counts`` table.
    """
    files, lines = _read_landed_tables(spark, data_dir)
    root = TableStore(spark, output_dir).path
    month = _landing_month()
    for (run_month,) in sorted(files.select(month).distinct().collect()):
        lake = Lake(TableStore(spark, root), WEATHER_LAYOUT)
        _record_latest_row_counts(lake)
        restore_deliveries(lake.unseen(files.filter(month == run_month)), lines, root)
        load_landing_area(lake, root)
        _record_latest_row_counts(lake)
    return TableStore(spark, root).read_or_empty(_RUN_COUNTS, _RUN_COUNT_COLUMNS)


def _landing_month() -> Column:
    return substring(col("landed_at").cast("string"), 1, 7)


def _record_latest_row_counts(lake: Lake) -> None:
    """Record row counts for the tables written by the latest load, unless already recorded."""
    store = lake.store
    if RUNS not in store or store.marks.get(_RUN_COUNTS) == store.version:
        return
    loads_by_table = lake.latest_runs().filter(col("reason").isNull()).groupBy(*TABLE)
    month = F.max(_landing_month()).alias("run_month")
    load_stats = loads_by_table.agg(month, count("*").alias("files_loaded"))
    table_stats = lake.with_row_counts(lake.latest_tables(), tmax_count="tmax").join(
        load_stats, TABLE
    )
    counts = table_stats.select(*StructType.fromDDL(_RUN_COUNT_COLUMNS).names)
    store.commit({_RUN_COUNTS: Append(counts)}, {_RUN_COUNTS: store.version + 1})


def published_table_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "WEATHER.BANGALORE",
) -> DataFrame:
    """Load and register the weather tables, then count their rows by location and by catalog name.

    The counts can differ if a name was already registered: it still resolves to its
    ``registered_location``, and ``name_rows`` is null if nothing was loaded there. The loaded
    ``table``, matched case-insensitively, can then be queried in Spark SQL.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    lake = Lake(store, WEATHER_LAYOUT)
    lake.load(*_read_landed_tables(spark, data_dir))
    with scratch_scope(spark):
        store.commit(
            Catalog.stored(store)
            .additions(_parse_catalog_requests(lake.messages()))
            .as_addition()
        )

    location = col("location")
    is_preexisting = col("created_by").isNull()
    table_path = when(is_preexisting, paths.strip_trailing_slashes(location)).otherwise(
        location
    )
    catalog_entries = Catalog.stored(store).standing()
    registered = catalog_entries.select(
        *model.TABLE_KEY_COLUMNS, table_path.alias("registered_location")
    )
    join_keys = dict(
        zip(model.TABLE_KEY_COLUMNS, map(lower, ["dataset", "table_name"]))
    )
    table_counts = lake.with_row_counts(lake.tables()).withColumns(join_keys)
    tables = materialize(
        lookup_join(table_counts, registered, model.TABLE_KEY_COLUMNS), "table-counts"
    )
    location_counts = tables.selectExpr(
        "location AS registered_location", "row_count AS name_rows"
    )
    tables = lookup_join(tables, location_counts, ["registered_location"], "left")

    dataset, _, table_name = table.partition(".")
    matches = tables.filter(
        concat_ws(".", *model.TABLE_KEY_COLUMNS) == lower(lit(table))
    )
    entry = matches.filter(col("name_rows").isNotNull()).first()
    lake.expose(dataset, table_name, entry and entry["registered_location"])
    folder_rows = col("row_count").alias("folder_rows")
    return tables.select("location", folder_rows, "registered_location", "name_rows")


def _parse_catalog_requests(messages: DataFrame) -> DataFrame:
    """Parse result messages into catalog requests, materialized once for both schemas and tables.

    Messages compress so well that Spark would assign them too few tasks without a repartition.
    """
    parsed = parse_messages(
        messages.repartition(task_count(messages), "message_id")
    ).drop("doc")
    return to_requests(materialize(parsed, "requests"), "received_at", "message_id")


def _tables_with_history(lake: Lake) -> DataFrame:
    history = (
        lake.runs()
        .groupBy(*TABLE)
        .agg(
            count("message").alias("files_loaded"),
            count("reason").alias("files_refused"),
            F.sum("bad_rows").alias("lines_quarantined"),
        )
    )
    return _describe_tables(lake).drop("file_id").join(history, TABLE)


def ingest_first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and register each table from its first file, and report its row count and types.

    No rows are merged or dropped: duplicate keys, null keys and ragged rows are all loaded.
    """
    lake = Lake(TableStore(spark, output_dir), InferredLayout(key="time"))
    lake.load_first_files(*_read_landed_tables(spark, data_dir))
    return _describe_tables(lake).select(*TABLE, "file_id", "row_count", "column_types")


def _describe_tables(lake: Lake) -> DataFrame:
    return lake.with_row_counts(lake.tables()).select(
        *TABLE,
        "file_id",
        "location",
        col("columns.name").alias("column_names"),
        col("columns.type").alias("column_types"),
        "row_count",
    )


def ingest_result_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one message per file to a manifest and return the parsed manifest.

    A message contains the file's target table, location and inferred columns, using the SQL
    catalog's type names. Files already in the manifest are skipped.
    """
    store = TableStore(spark, output_dir)
    files, lines = _read_landed_tables(spark, data_dir)
    published = store.read_or_empty("manifest", "file_id bigint")
    runs = get_valid_runs(files.join(published, "file_id", "left_anti"))
    entries = runs.join(infer_file_schemas(lines), "file_id").select(
        "file_id",
        build_result_message().alias("message"),
        current_timestamp().alias("published_at"),
    )
    store.commit({"manifest": Append(entries)})

    parsed = store.read("manifest").withColumn(
        "said", from_json("message", MESSAGE_SCHEMA)
    )
    return parsed.select(
        "file_id",
        "said.schema_name",
        "said.table_name",
        "said.location",
        col("said.columns.name").alias("column_names"),
        col("said.columns.type").alias("sql_types"),
    )


def save_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each dataset's ``result.json`` for its latest run, and read the files back.

    Earlier runs are skipped because their results would be overwritten. ``path`` identifies the
    file that was read. Names unsupported by storage are escaped on write and decoded in the result.
    """
    root = qualify_path(spark, output_dir or scratch_path(spark, "results"))
    runs = get_valid_runs(read_table(spark, data_dir, "landed_files"))
    latest = latest_per_key(
        runs.select(*TABLE, *LANDING_ORDER_COLUMNS, "location"),
        TABLE[:2],
        LANDING_ORDER_COLUMNS,
    )
    container, dataset = (
        stored_names.encode_folder_name(col(name)) for name in TABLE[:2]
    )
    path = paths.storage_path(
        container, paths.RESULT_AREA, dataset, lit(paths.RESULT_FILE_NAME)
    )
    result = struct(col("dataset").alias("schema_name"), "table_name", "location")
    payload = to_json(result, {"pretty": "true"})
    with scratch_scope(spark):
        write_files(
            latest.withColumns({"path": path, "line_no": lit(1), "line": payload}), root
        )

    documents = read_documents(spark, root, paths.RESULT_FILE_NAME)
    depth = len(paths.RESULT_AREA.split("/")) + 3
    segments = F.slice(stored_names.decode_path_names(col("path")), -depth, depth)
    parsed = from_json("doc", "schema_name string, table_name string, location string")
    return documents.select(
        concat_ws("/", lit(""), segments).alias("path"), inline(array(parsed))
    )


def landing_to_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each landed file's table in the SQL catalog and return the newly created tables.

    A file triggers registration if its header contains the merge key, so only headers are read.
    Skipped files are recorded in the ``silent_files`` table.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    runs = resolve_runs(read_table(spark, data_dir, "landed_files"))
    runs = runs.join(
        headers(read_table(spark, data_dir, "landed_lines")), "file_id", "left"
    )
    reason = (
        when(~col("valid"), "no_table_name")
        .when(col("header").isNull(), "no_header")
        .when(~array_contains("folded", WEATHER_LAYOUT.key), "no_key_column")
    )
    message = to_json(
        struct(col("dataset").alias("schema_name"), "table_name", "location")
    )
    outbox = runs.select(
        *LANDING_ORDER_COLUMNS, reason.alias("reason"), message.alias("doc")
    )

    is_valid = col("reason").isNull()
    with scratch_scope(spark):
        outbox = materialize(outbox, "announcements")
        requests = to_requests(
            parse_messages(outbox.filter(is_valid)), *LANDING_ORDER_COLUMNS
        )
        replace_skipped = Replace(outbox.filter(~is_valid).select("file_id", "reason"))
        additions = Catalog.stored(store).additions(requests)
        store.commit({**additions.as_addition(), "silent_files": replace_skipped})

    new_tables = Catalog(
        store.read(model.SCHEMAS), store.read_last_written(model.TABLES)
    ).entries()
    new_schemas = store.read_last_written(model.SCHEMAS).select(
        "schema_id", lit(True).alias("new")
    )
    return lookup_join(new_tables, new_schemas, ["schema_id"], "left").select(
        col("schema_key").alias("schema_name"),
        col("table_key").alias("table_name"),
        col("created_by").alias("file_id"),
        "location",
        col("new").isNotNull().alias("new_schema"),
    )


def resolve_run_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file's run parameters to a storage account, target names and paths.

    Null or empty parameters use their defaults. A run isn't ``valid``, and would be rejected, if
    its resolved container, dataset or table name is empty.
    """
    runs = resolve_runs(read_table(spark, data_dir, "landed_files"))
    return runs.select(
        "file_id", "account", *TABLE, "staging_path", "location", "valid"
    )


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog names that multiple sources resolve to.

    Sources that share a location, such as ``A.B.csv`` and ``A_B.csv``, load into the same table.
    If sources share a name but have different locations, only the first is registered.
    """
    runs = get_valid_runs(read_table(spark, data_dir, "landed_files"))
    sources = runs.groupBy(*TABLE, "location", "file_name").agg(
        count("*").alias("files"), F.min(struct(*LANDING_ORDER_COLUMNS)).alias("first")
    )
    locations = sources.groupBy(*TABLE, "location").agg(
        count("*").alias("sources"),
        F.sum("files").alias("files"),
        F.min("first").alias("first"),
    )
    catalog_key = [
        lower("dataset").alias("schema_name"),
        lower("table_name").alias("table_name"),
    ]
    targets = locations.groupBy(*catalog_key).agg(
        F.sum("sources").alias("source_count"),
        count("*").alias("location_count"),
        F.sum("files").alias("file_count"),
        min_by("location", "first").alias("registered_location"),
    )
    return targets.filter(col("source_count") > 1)
