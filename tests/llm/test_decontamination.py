import random

import pytest

from lakeferry.llm import decontamination
from tests.llm import corpus
from tests.support import assert_same_rows, create_dataframe, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(text, items):
    words = corpus.split_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = corpus.split_words(item_text, WORD_PATTERN)
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_matches_brute_force_with_and_without_broadcast(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(9)
    long_text, other_text, short_text, null_id_text = (
        corpus.generate_text(rng, n, "south") for n in (25, 14, 3, 12)
    )
    items = [
        (2, long_text),
        (10, f"{long_text} more"),
        (3, other_text),
        (4, short_text),
        (4, short_text),
        (None, null_id_text),
    ]
    items += [(5, None), (6, "?!"), (7, "É")]
    texts = [
        f"{corpus.generate_text(rng, 30)} {long_text}, and again: {long_text.replace(' ', '_ ')}",
        other_text.encode().upper().decode(),
        " ".join(long_text.split()[3:12]),
        " ".join(long_text.split()[3:13]),
        f"x{short_text} {short_text}",
        null_id_text,
        *[f"{other_text} {short_text}"] * 50,
    ]
    rows = [
        (i, text, None, None) for i, text in enumerate(texts)
    ] + corpus.edge_case_documents()
    docs = corpus.documents(spark, rows)
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, items)
    marked_df = decontamination.mark_contamination(docs, benchmark_df)
    expected = [(row[0], *brute_force(row[1], items)) for row in rows]
    assert [row[2] for row in expected[:6]] == [50, 14, 0, 10, 3, 12]
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    corpus.assert_conflicting_columns_preserved(marked_df)
    corpus.assert_no_python_udfs(marked_df)


def test_removes_contaminated_spans_or_documents(spark):
    texts = ["  Keep: Red, green; BLUE. Keep\ntoo red green", "Only red here.", None]
    docs = corpus.texts_as_documents(spark, texts)
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, [(1, "red green blue")])
    marked_df = decontamination.mark_contamination(docs, benchmark_df, window=2)
    assert marked_df.filter("doc_id = 0").first()["spans"] == [(1, 3), (6, 7)]
    cleaned_df = decontamination.remove_contaminated_spans(docs, benchmark_df, window=2)
    assert_same_rows(cleaned_df.select("text"), zip(["  Keep: Keep\ntoo ", *texts[1:]]))
    filtered_df = decontamination.drop_contaminated(docs, benchmark_df, window=2)
    assert_same_rows(filtered_df, collect_rows(docs)[1:])


def test_matches_short_items_of_every_length_through_end_of_text(spark):
    rng = random.Random(19)

    def generate_text(num_words):
        return " ".join(rng.choices("abc", k=num_words))

    items = list(enumerate(map(generate_text, [*range(3, 13)] * 3)))
    texts = [generate_text(rng.randint(0, 30)) for _ in range(300)] + [
        item for _, item in items
    ]
    docs = corpus.texts_as_documents(spark, texts)
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, items)
    marked_df = decontamination.mark_contamination(docs, benchmark_df)
    expected = [(i, *brute_force(text, items)) for i, text in enumerate(texts)]
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_all_contaminated_spans_from_long_text(spark):
    docs = corpus.texts_as_documents(spark, ["x y, keep " * 100_000, "X y"])
    benchmark_df = create_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, "x y"), (2, "a b c"), (3, "a b c d")]
    )
    cleaned_df = decontamination.remove_contaminated_spans(docs, benchmark_df)
    assert_same_rows(cleaned_df.select("text"), [("keep " * 100_000,), ("",)])


def test_empty_inputs_have_no_contamination(spark):
    docs = corpus.texts_as_documents(spark, ["a b"])
    empty_benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, [])
    assert decontamination.drop_contaminated(docs, empty_benchmark_df).count() == 1
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert decontamination.mark_contamination(docs.limit(0), benchmark_df).count() == 0
