import random
from itertools import combinations

import numpy as np
import pytest

from lakeferry.llm import jobs
from lakeferry.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    find_rare_shingle_edges,
)
from lakeferry.llm.shingles import half_keys
from lakeferry.llm.workers import ship_package
from tests.llm import corpus
from tests.support import assert_same_rows, create_dataframe, read_rows


def brute_force_near_duplicates(rows, shingle_size):
    def extract_shingles(text):
        words = corpus.split_words(text)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingles = {row[0]: extract_shingles(row[1]) for row in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations([i for i in shingles if i is not None and shingles[i]], 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and components[a] != components[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [(i, len(shingles[i]), components[i], components[i] == i) for i, *_ in rows]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = corpus.generate_text(rng, 1, "south")
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold duplicates, variants of them, a transitive chain and edge cases."""
    rng = random.Random(10)
    original = corpus.generate_text(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(200)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:60]] + [
        original.upper()
    ] * 150
    texts.append(corpus.generate_text(rng, 120))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        "a b c d e",
        "a b c d e f",
        "one",
        "ONE\n",
        "b a",
        "a b",
        "a b a",
        "b a b",
    ]
    rng.shuffle(texts)
    return [
        (i, text, None, None) for i, text in enumerate(texts)
    ] + corpus.edge_case_documents()


@pytest.fixture(scope="module")
def crowd():
    """Return texts dominated by shared boilerplate. Only 200-209 are near-duplicates (of 0-9)."""
    rng = random.Random(12)
    boilerplate = corpus.generate_text(rng, 75)
    texts = [
        f"{boilerplate} " + " ".join(f"{i}-{j}" for j in range(25)) for i in range(200)
    ]
    return [*texts, *(f"{text} more" for text in texts[:10])]


@pytest.mark.parametrize("crowd_blocks", [0, 1000])
def test_matches_brute_force_when_candidate_groups_span_many_blocks(
    cluster_like, rows, crowd_blocks
):
    settings = MinHashSettings(
        shingle_words=2, block_shingles=20_000, crowd_blocks=crowd_blocks
    )
    groups_df = near_duplicate_groups(corpus.documents(cluster_like, rows), settings)
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, 2))


def test_finds_near_duplicates_among_texts_with_shared_boilerplate(spark, crowd):
    settings = MinHashSettings(block_shingles=10_000)
    groups_df = near_duplicate_groups(corpus.texts_as_documents(spark, crowd), settings)
    duplicates_df = groups_df.filter("NOT kept").select("doc_id", "component_id")
    assert_same_rows(duplicates_df, [(200 + i, i) for i in range(10)])


def test_shared_boilerplate_alone_creates_no_edges(spark, crowd):
    ship_package(spark)
    texts_df = create_dataframe(
        spark, "node bigint, text string", list(enumerate([*crowd, None, ""]))
    )
    edges_df = find_rare_shingle_edges(texts_df, MinHashSettings()).filter("a != b")
    assert_same_rows(edges_df, [(200 + i, i) for i in range(10)])


def test_similarity_exactly_at_threshold_creates_edge(spark):
    ship_package(spark)
    texts_df = create_dataframe(
        spark,
        "node bigint, text string",
        [(1, "a b c d"), (2, "a b c d e"), (3, "a x")],
    )
    assert_same_rows(
        find_rare_shingle_edges(texts_df, MinHashSettings(shingle_words=1)).filter(
            "a != b"
        ),
        [(2, 1)],
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = corpus.documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {row[:1] for row in brute_force_near_duplicates(rows, 5) if row[3]},
    )
    assert deduplicated_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(deduplicated_df)


def test_heavily_duplicated_rows_do_not_overload_comparison_tile(spark):
    text = corpus.generate_text(random.Random(13), 60)
    docs = corpus.texts_as_documents(spark, [text, f"{text} more", f"{text} again"])
    duplicated_df = docs.selectExpr(
        "doc_id", "text", "explode(sequence(1, 100000))"
    ).drop("col")
    counts_df = (
        near_duplicate_groups(duplicated_df).groupBy("doc_id", "component_id").count()
    )
    assert_same_rows(counts_df, [(doc_id, 0, 100_000) for doc_id in range(3)])


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_id_resolution_is_independent_of_row_order(spark, step):
    rows = [(1, "a"), (1, None), (1, "b"), (2, None), (2, None)]
    docs = create_dataframe(spark, "doc_id bigint, text string", rows[::step])
    assert_same_rows(drop_near_duplicates(docs), [(1, "b"), (2, None)])


def test_half_key_collision_rate_matches_theoretical_probability():
    hashes = np.random.default_rng(11).integers(0, 2**64, (2000, 100), np.uint64)
    left_keys, right_keys = (
        half_keys(list(part), 24, 4, seed=0)
        for part in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**4, abs=0.01)
    assert ((left_keys == right_keys).sum(axis=1) >= 2).mean() >= 0.999
    assert MinHashSettings().miss_chance(0.8) < 1e-4


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_samples(spark, samples):
    expected = brute_force_near_duplicates(
        read_rows(samples / "sf0.001", "documents"), 2
    )
    assert_same_rows(jobs.near_duplicates(spark, str(samples / "sf0.001")), expected)
