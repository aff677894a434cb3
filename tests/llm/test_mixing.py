import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from lakeferry.llm.mixing import apply_mix, round_robin_weights, named_weights, plan_mix
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows


def compute_redistributed_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        uncapped_weight = sum(weights[s] for s in sizes if s not in capped)
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (over_cap := {s for s in sizes if targets[s] > 3 * sizes[s]}):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 900 + ["Z"] * 300 + ["é"] * 170 + ["tiny"] * 2
    rows = [
        (i, corpus.generate_text(rng, rng.randint(1, 60)), None, s)
        for i, s in enumerate(sources)
    ]
    return [*rows, (5000, "", None, "blank"), *corpus.edge_case_documents()]


def test_sampled_sizes_are_within_half_a_document_of_capped_targets(
    spark, cluster_like, rows
):
    weight = round_robin_weights([1, 2, 3])
    plan = collect_rows(plan_mix(corpus.documents(spark, rows), weight, fan_in=12))
    assert_same_rows(
        [(r.doc_id, r.size) for r in plan],
        [(r[0], len(corpus.split_words(r[1]))) for r in rows],
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {source: sum(r.size for r in group) for source, group in by_source.items()}
    source_order = ["Z", "blank", "hot", "odd", "tiny", "é", None]
    targets = compute_redistributed_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(source_order)}
    )
    assert targets["tiny"] == 3 * sizes["tiny"]
    for source, group in by_source.items():
        assert {r.source_size for r in group} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) for r in group)
        assert (
            abs(sum(r.taken for r in group) - targets[source])
            <= max(r.size for r in group) / 2
        )
        assert all(
            abs(r.copies - r.target / r.source_size) < 1 for r in group if r.size
        )

    reordered_df = corpus.documents(cluster_like, rows[::-1]).repartition(5)
    assert_same_rows(plan_mix(reordered_df, weight, fan_in=12), plan)


def test_redistributes_excess_across_many_skewed_sources(cluster_like):
    rng = random.Random(3)
    sizes = {f"site{i:04d}": int(2000 ** rng.random() ** 3) for i in range(1500)}
    rows = [
        (i, "word " * size, None, source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        corpus.documents(cluster_like, rows), round_robin_weights([1, 2, 3])
    )
    targets = compute_redistributed_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sizes)}
    )
    assert {r.source: r.target for r in collect_rows(plan)} == pytest.approx(targets)


@pytest.mark.parametrize(("share", "copies"), [(0, 0), (2, 2), (7, 3)])
def test_size_proportional_weights_sample_uniformly_up_to_cap(spark, share, copies):
    rows = [(i, "word " * (i + 1), None, f"s{i % 4}") for i in range(12)]
    plan = plan_mix(corpus.documents(spark, rows), col("source_size"), share)
    assert [r.copies for r in collect_rows(plan)] == [copies] * 12


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = corpus.texts_as_documents(spark, ["word", "word " * 30] * 3000)
    plan = collect_rows(plan_mix(docs, named_weights({"web": 1}), share=0.3))
    for size in (1, 30):
        assert sum(r.copies for r in plan if r.size == size) / 3000 == pytest.approx(
            0.3, abs=0.03
        )


def test_mix_replicates_rows_and_excludes_zero_weight_sources(spark, rows):
    docs = corpus.documents(spark, rows)
    plan = plan_mix(docs, named_weights({"Z": 1, "odd": 5, None: 1}))
    mixed_df = apply_mix(docs, plan)
    expected = Counter(r.doc_id for r in collect_rows(plan) for _ in range(r.copies))
    actual = collect_rows(mixed_df.select("doc_id", "source"))
    assert Counter(r.doc_id for r in actual) == expected
    assert {r.source for r in actual} == {"Z", "odd", None}
    assert mixed_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(mixed_df)
    corpus.assert_no_python_udfs(mixed_df)


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs = corpus.documents(
        spark, [(None, f"text {i}", None, "web") for i in range(200)]
    )
    mixed_df = apply_mix(docs, plan_mix(docs, named_weights({"web": 1}), share=1.25))
    assert Counter(Counter(collect_rows(mixed_df.select("text"))).values()) == {
        1: 150,
        2: 50,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = corpus.documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, round_robin_weights([1]))).count() == 0
