"""Messages from a large load are parsed once and in parallel."""

from __future__ import annotations

from lakeferry.catalog.model import Catalog
from lakeferry.operators.sizing import TASK_ROWS
from lakeferry.plans import ingest
from lakeferry.session import default_settings
from tests.support import assert_same_rows, at, write_tables

NUM_FILES = 40


def test_publishing_parses_messages_once_in_parallel(spark, tmp_path, monkeypatch):
    call_stats = []
    original_additions = Catalog.additions

    def spy_on_additions(catalog, requests):
        plan = requests._jdf.queryExecution().optimizedPlan().toString()
        call_stats.append((plan.count("parseJson"), len(requests.inputFiles())))
        return original_additions(catalog, requests)

    monkeypatch.setattr(Catalog, "additions", spy_on_additions)
    lines = list(enumerate(["time,tavg,tmin,tmax,prcp", ",1,,,"], start=1))
    input_dir = write_tables(
        tmp_path,
        landed_files=[
            (i, at(i), None, "box/gauges", "Weir.csv") for i in range(NUM_FILES)
        ],
        landed_lines=[(i, *line) for i in range(NUM_FILES) for line in lines],
    )

    with default_settings(spark, {TASK_ROWS: "10"}):
        counts_df = ingest.published_table_counts(spark, input_dir)

    ((remaining_parses, num_parse_tasks),) = call_stats
    assert remaining_parses == 0 and num_parse_tasks >= 4
    assert_same_rows(
        counts_df.select("folder_rows", "name_rows"), [(NUM_FILES, NUM_FILES)]
    )
