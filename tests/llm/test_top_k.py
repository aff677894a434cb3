import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.llm import jobs, top_k
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in items
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def generate_vectors(count, width=6):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(count, width)) * rng.lognormal(4, 1, (count, 1))
    return list(enumerate(values.astype(int).tolist()))


def test_matches_brute_force_across_blocks_with_ties_and_edge_cases(spark):
    items = generate_vectors(900)
    items += [(1000 + i, [9000, 0, 0, 0, 0, 1]) for i in range(300)]
    items += [
        (2000, [0] * 6),
        (2020, []),
        (2040, [5, -7]),
        (2060, [1] * 9),
        (2080, [2**31] * 2),
    ]
    items += [items[3], items[20]]
    invalid_items = [(3000, None), (3020, [1, None, 2]), (None, [10**6] * 6)]
    df = spark.createDataFrame(items + invalid_items, VECTOR_SCHEMA)
    result = top_k.top_k_products(
        df.filter("vec_id % 20 = 0"), df, k=4, block_rows=150, queries_per_task=25
    )
    queries = {i: vector for i, vector in items if i % 20 == 0}
    assert_same_rows(result, brute_force_top_k(queries.items(), items, 4))


@pytest.mark.parametrize("items", [[], [(0, [1])], [(0, [1]), (1, [-2]), (2, [-2])]])
def test_returns_all_items_when_fewer_than_k(spark, items):
    df = spark.createDataFrame(items, VECTOR_SCHEMA)
    assert_same_rows(top_k.top_k_products(df, df), brute_force_top_k(items, items, 10))


def test_handles_large_tile_of_equal_norm_vectors_with_duplicates(spark):
    values = np.random.default_rng(2).choice([-9, 9], (1500, 16))
    values[::3] = values[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(1500), "vector": values.tolist()})
    )
    scores = values @ values.T
    np.fill_diagonal(scores, -(10**6))
    expected = [
        (query_id, rank, item_id, int(scores[query_id, item_id]))
        for query_id, top_ids in enumerate(
            np.argsort(-scores, kind="stable")[:, :3].tolist()
        )
        for rank, item_id in enumerate(top_ids, 1)
    ]
    assert_same_rows(top_k.top_k_products(df, df, k=3), expected)


def test_ranking_is_exact_beyond_double_precision(spark):
    items = [(i, [2**30, i % 7]) for i in range(120)]
    df = spark.createDataFrame(items, VECTOR_SCHEMA)
    assert_same_rows(
        top_k.top_k_products(df, df, k=2), brute_force_top_k(items, items, 2)
    )


def test_pruning_skips_most_inner_products(monkeypatch):
    counts, original = [], top_k._products
    monkeypatch.setattr(
        top_k, "_products", lambda *a: counts.append(a[2].sum()) or original(*a)
    )
    ids, values = zip(*generate_vectors(3000, width=3))
    items = top_k._Vectors.of(pa.table({"vec_id": ids, "vector": values}))
    result = (
        top_k._TopKSearch(items[np.arange(50)], np.full(50, -np.inf), 3)
        .scan(items)
        .results()
    )
    assert sum(counts) < 0.05 * 50 * 3000
    expected = brute_force_top_k(list(zip(ids, values))[:50], list(zip(ids, values)), 3)
    assert result["vec_id"].to_pylist() == [vec_id for _, _, vec_id, _ in expected]


def test_job_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    vectors = [
        [1, -0.0001],
        [0.5, 1],
        [math.nan, 1],
        [-math.inf, 1],
        None,
        [None, 1],
        [0.5, 1],
    ]
    table = pa.table(
        {"vec_id": range(7), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(
        table.append_column("vector", [["mine"] * 7]), tmp_path / "embeddings.parquet"
    )
    score = 1024 * 512 - 1024
    assert_same_rows(
        jobs.top_k_search(spark, str(tmp_path)), [(0, 1, 1, score), (0, 2, 6, score)]
    )
