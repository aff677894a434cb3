"""Retrying a task that fails partway through must not change a job's result."""

import pytest
from pyspark import TaskContext

from lakeferry.llm import jobs
from tests.support import assert_same_rows, collect_rows


def inject_first_attempt_failure(df, marker_path):
    """Wrap ``df`` so first task attempts emit half a batch, touch ``marker_path`` and fail."""

    def fail_on_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                marker_path.touch()
                raise OSError("a failure made up for the test")
            yield batch

    return df.mapInArrow(fail_on_first_attempt, df.schema)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_job_result_is_unchanged_when_every_scan_fails_once(
    spark, samples, tmp_path, monkeypatch, name
):
    job = jobs.JOBS[name]
    data_dir = str(samples / "sf0.001")
    original_read = jobs.read_corpus_table
    expected = collect_rows(job(spark, data_dir))
    marker_path = tmp_path / "failed"

    monkeypatch.setattr(
        jobs,
        "read_corpus_table",
        lambda *args: inject_first_attempt_failure(original_read(*args), marker_path),
    )
    assert_same_rows(job(spark, data_dir), expected)
    assert marker_path.exists()
