"""Tests that streaming jobs handle restarts, replayed batches and late-arriving data."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.errors import StreamingQueryException

from lakeferry.catalog.messages import QUARANTINE_TABLE, get_registered_tables
from lakeferry.catalog.model import Catalog
from lakeferry.sources.store import TableStore
from lakeferry.sources.tables import SCHEMAS
from lakeferry.streaming import jobs, merges
from lakeferry.streaming.runner import LAST_BATCH
from tests.support import assert_same_rows, at, create_dataframe, write_tables

_NULL_FIELDS = (None,) * 3
_BANGALORE = ("weather-external", "weather", "Bangalore")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that crashes a job between committing and checkpointing its second batch."""
    original_publish = TableStore.publish

    def publish_and_crash(store: TableStore, draft: str) -> None:
        original_publish(store, draft)
        if store.marks.get(LAST_BATCH) == 1:
            raise OSError("power cut")

    def run_until_crash(job, *args) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(*args)

    return run_until_crash


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, crash):
    keys = ["k", None] * 3
    updates = [
        (i, at(-i), "s", key, 1.0, None, None, None) for i, key in enumerate(keys)
    ]
    input_dir = write_tables(tmp_path / "tables", reading_updates=updates)
    output_dir = str(tmp_path / "out")

    crash(jobs.stream_upsert, spark, input_dir, output_dir)
    jobs.stream_upsert(spark, input_dir, output_dir)
    version = TableStore(spark, output_dir).version
    result_df = jobs.stream_upsert(spark, input_dir, output_dir)

    expected = [("k", 0), (None, 1), (None, 3), (None, 5)]
    assert_same_rows(result_df.select("time", "update_id"), expected)
    assert TableStore(spark, output_dir).version == version
    assert TableStore(spark, output_dir).marks[LAST_BATCH] == 2


def test_deduplicates_against_readings_archived_before_crash(spark, tmp_path, crash):
    # Rows are split round-robin across three batches, so the third duplicates the second.
    measures = [1.0, 0.0, -0.0, 1.0, math.nan, -math.nan, 1.0, None, None]
    updates = [
        (i, at(i), "s", None, tavg, None, None, None) for i, tavg in enumerate(measures)
    ]
    input_dir = write_tables(tmp_path / "tables", reading_updates=updates)
    original_conf = spark.conf.getAll

    crash(jobs.stream_drop_resent, spark, input_dir, str(tmp_path / "out"))
    archive_df = jobs.stream_drop_resent(spark, input_dir, str(tmp_path / "out"))

    assert_same_rows(archive_df.select("tavg"), [(1.0,), (0.0,), (math.nan,), (None,)])
    assert spark.conf.getAll == original_conf


def _build_late_arriving_logs(count: int) -> dict[str, list[tuple]]:
    """Build the first ``count`` entries of each log, newest first to simulate late arrival."""
    ids = range(count)
    header = "time,tavg,tmin,tmax,prcp"
    keys = [[None, "a", "b", "a"][i % 4] for i in ids]
    message = {"schema_name": "s", "location": "/t", "query": "q"}
    messages = [json.dumps({**message, "table_name": key}) for key in keys]
    return {
        "reading_updates": [
            (i, at(-i / 2), "s", keys[i], i // 4, *_NULL_FIELDS) for i in ids
        ],
        "landed_files": [(i, at(-i), None, None, None) for i in ids],
        "landed_lines": [
            (i, line_no, line)
            for i in ids
            for line_no, line in enumerate(
                [header, f"{keys[i] or ''},{i},,,", "ragged"], start=1
            )
        ],
        "result_messages": [(i, at(-i), messages[i]) for i in ids],
        "people_docs": [
            (i, at(-i), json.dumps([{"id": i}, {}])) for i in ids for _ in "ab"
        ],
    }


# Expected merge result for the first five entries. Entry 3 shares a key with entry 1 but is older.
_LATEST_RECORDS = [(None, 0), ("a", 1), ("b", 2), (None, 4)]


@pytest.mark.parametrize(
    "job, expected, quarantine",
    [
        (
            jobs.stream_upsert,
            [("s", key, i // 4, *_NULL_FIELDS, i) for key, i in _LATEST_RECORDS],
            None,
        ),
        (
            jobs.stream_drop_resent,
            [
                ("s", *reading, *_NULL_FIELDS)
                for reading in [(None, 0), (None, 1), ("a", 0), ("b", 0)]
            ],
            None,
        ),
        (
            jobs.stream_load_monitor,
            [(at(0), 1, 1, 1, 0), (at(-1), 2, 1, 0, 0), (at(-2), 2, 1, 1, 0)],
            None,
        ),
        (
            jobs.stream_landed_files,
            [(*_BANGALORE, key, i, *_NULL_FIELDS, i, 2) for key, i in _LATEST_RECORDS],
            ("bad_lines", 5),
        ),
        (
            jobs.stream_register_tables,
            [("s", "a", "/t", 3), ("s", "b", "/t", 2)],
            (QUARANTINE_TABLE, 2),
        ),
        (
            jobs.stream_people_skills,
            [(i, 1, 0, i, *[None] * 5) for i in range(5)],
            ("quarantined_elements", 5),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_after_crash_and_processes_new_input(
    spark, tmp_path, crash, job, expected, quarantine
):
    output_dir = str(tmp_path / "out")
    crash(
        job,
        spark,
        write_tables(tmp_path / "first", **_build_late_arriving_logs(3)),
        output_dir,
    )

    result_df = job(
        spark,
        write_tables(tmp_path / "grown", **_build_late_arriving_logs(5)),
        output_dir,
    )

    assert_same_rows(result_df, expected)
    if quarantine:
        assert (
            TableStore(spark, output_dir).read(quarantine[0]).count() == quarantine[1]
        )


def test_late_arriving_older_message_replaces_table_registration(spark):
    def make_message(msg_id: int, table: str) -> tuple:
        payload = {
            "schema_name": "s",
            "table_name": table,
            "location": f"/{msg_id}",
            "query": "q",
        }
        return (msg_id, at(msg_id), json.dumps(payload))

    store = TableStore(spark)
    for batch in (
        [make_message(5, "t"), make_message(6, "u")],
        [make_message(4, "T"), make_message(7, "U")],
    ):
        messages_df = create_dataframe(
            spark, SCHEMAS["result_messages"], [*batch, make_message(9, "")]
        )
        store.commit(merges.register_tables(store, messages_df))

    catalog = Catalog.stored(store)
    assert_same_rows(
        get_registered_tables(catalog), [("s", "t", "/4", 4), ("s", "u", "/6", 6)]
    )
    assert (catalog.schemas.count(), catalog.tables.count()) == (1, 2)
    assert_same_rows(
        store.read(QUARANTINE_TABLE).select("message_id", "reason"), [(9, "incomplete")]
    )
