"""Full table rewrites merge in a single pass and run independent steps concurrently."""

from __future__ import annotations

from threading import Barrier

import pytest

from lakeferry.operators.ordered_merge import OrderedMerge
from lakeferry.sources.scratch import scratch_path, scratch_scope, run_concurrently
from tests.support import assert_same_rows, create_dataframe

INITIAL_VALUES = {
    "kept": [1],
    "changed": [2],
    "twins": [3, 4],
    "changed twins": [5, 6],
    None: [7],
}
BATCHES = [
    {
        "changed": [10],
        "changed twins": [11],
        "new twins": [12, 13],
        "sent again": [14, 15],
    },
    {"kept": [20, 21], "refused": [22], None: [23]},
    {"changed": [None], "sent again": [30], "new": [31], None: [32, 32]},
]
EXPECTED_VALUES = {
    "kept": [1],
    "changed": [None],
    "twins": [3, 4],
    "changed twins": [11, 11],
    "new twins": [12, 13],
    "sent again": [30, 30],
    "new": [31],
    None: [7, 32, 32],
}


def _rows(table: str, values_by_key: dict, *extra: int) -> list[tuple]:
    return [
        (table, key, value, *extra)
        for key, values in values_by_key.items()
        for value in values
    ]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_rewrite_returns_merged_rows_without_outer_join(request, session):
    spark = request.getfixturevalue(session)
    schema = "t string, k string, v int"
    target_df = create_dataframe(
        spark, schema, _rows("a", INITIAL_VALUES) + _rows("b", INITIAL_VALUES)
    )
    update_rows = [
        row for seq, batch in enumerate(BATCHES) for row in _rows("a", batch, seq)
    ]
    updates_df = create_dataframe(spark, f"{schema}, turn int", update_rows)

    result_df = OrderedMerge(target_df, updates_df, ["t"], "k", ["turn"]).rewritten()

    assert_same_rows(
        result_df, _rows("a", EXPECTED_VALUES) + _rows("b", INITIAL_VALUES)
    )
    assert "Outer" not in result_df._jdf.queryExecution().optimizedPlan().toString()


def test_concurrent_steps_inherit_enclosing_scratch_scope(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_get_scratch_dir() -> str:
        barrier.wait()
        return scratch_path(spark, "step").rpartition("/")[0]

    with scratch_scope(spark):
        scratch_dirs = run_concurrently(
            spark, wait_and_get_scratch_dir, wait_and_get_scratch_dir
        )
        assert scratch_dirs == [scratch_path(spark, "own").rpartition("/")[0]] * 2
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
