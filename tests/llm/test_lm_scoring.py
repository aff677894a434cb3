import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lakeferry.llm import jobs
from lakeferry.llm.gru import END_SYMBOL, Network, NetworkShape
from lakeferry.llm.lm_scoring import score_documents, train_language_model
from tests.llm import corpus
from tests.support import assert_same_rows, read_rows, collect_rows

SMALL_SHAPE = NetworkShape(classes=4, members=5, width=3)


def random_network():
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(12).normal(0, 0.7, len(Network(SMALL_SHAPE).flat)),
    )


def reference_forward_pass(net, stream):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(SMALL_SHAPE.width)
    previous = END_SYMBOL
    for symbol in stream:
        state = state * (previous != END_SYMBOL)
        input_proj = np.split(net.from_input @ np.append(net.embedding[previous], 1), 3)
        state_proj = np.split(net.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[i] - state_proj[i])) for i in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        hidden, (class_id, member_id) = np.append(state, 1), divmod(
            symbol, SMALL_SHAPE.members
        )
        yield (
            log_softmax(net.to_class @ hidden)[class_id]
            + log_softmax(net.to_member[class_id] @ hidden)[member_id]
        )
        previous = symbol


def unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*corpus.split_words(text), ""]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*corpus.split_words(text), ""]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 0.5) / total) for c in token_counts
        )


def test_batched_window_scoring_matches_sequential_forward_pass():
    rng = np.random.default_rng(13)
    sizes = [0, 700, 15, 16, 0, *rng.integers(0, 5, 900)]
    stream = np.concatenate(
        [np.append(rng.integers(1, 20, n), END_SYMBOL) for n in sizes]
    ).astype("u2")
    net = random_network()
    assert net.log_probabilities(stream) == pytest.approx(
        list(reference_forward_pass(net, stream)), abs=1e-5
    )


def test_gradient_matches_finite_differences():
    stream = np.append(
        np.random.default_rng(14).integers(0, 20, 40), END_SYMBOL
    ).astype("u2")

    def get_first_window(params):
        return next(Network(SMALL_SHAPE, params).windows(stream, np.array([0, 16, 32])))

    def compute_loss(params):
        return -get_first_window(params).log_probabilities.mean()

    params = random_network().flat
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    assert get_first_window(params).gradient() == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_counts_are_exact_for_common_rare_and_unknown_words(cluster_like):
    rng = random.Random(15)
    rows = [(i, corpus.generate_text(rng, 30).title(), None, None) for i in range(99)]
    rows += corpus.edge_case_documents()
    rows_to_score = [*rows, (500, corpus.generate_text(rng, 20, "east"), None, None)]
    model = train_language_model(
        corpus.documents(cluster_like, rows), SMALL_SHAPE, common_words=40
    )
    docs = corpus.documents(cluster_like, rows_to_score).withColumnRenamed(
        "lang", "score"
    )
    scored_df = score_documents(docs, model)
    expected = unigram_scores(
        [row[1] for row in rows], [row[1] for row in rows_to_score]
    )
    assert_same_rows(
        scored_df.filter("score < 0").select(
            "doc_id", "n_tokens", "n_known", "base_score"
        ),
        [(row[0], *values) for row, values in zip(rows_to_score, expected)],
        tolerance=1e-6,
    )
    corpus.assert_conflicting_columns_preserved(scored_df)

    vocabulary = model.vocabulary.toArrow()
    lexicon = model.lexicon.value
    _, symbols = lexicon.look_up(vocabulary["word"].combine_chunks())
    oov_masses = lexicon.masses - np.bincount(
        symbols, vocabulary["count"].to_numpy() + 0.5, 20
    )
    assert oov_masses.tolist() == [0] * 10 + [0.5] * 10


def test_model_learns_word_order(spark):
    texts = ["a b c d " * n for n in range(60)] * 40
    model = train_language_model(corpus.texts_as_documents(spark, texts))
    docs = corpus.texts_as_documents(spark, ["a b c d " * 20, "d c b a " * 20])
    forward_row, reversed_row = sorted(collect_rows(score_documents(docs, model)))
    assert (
        forward_row.score > forward_row.base_score / 3
        and reversed_row.score < reversed_row.base_score
    )


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = train_language_model(corpus.documents(spark, []))
    (row,) = collect_rows(
        score_documents(corpus.texts_as_documents(spark, ["a b"]), model)
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(3 * math.log10(1 / 1024))
    assert score_documents(corpus.documents(spark, []), model).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_samples(spark, samples):
    docs = sorted(read_rows(samples / "sf0.001", "documents"))
    training_texts = [
        doc.text for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 5 != 1
    ]
    result = sorted(collect_rows(jobs.lm_scores(spark, str(samples / "sf0.001"))))
    expected = [
        base_score
        for _, _, base_score in unigram_scores(
            training_texts, [doc.text for doc in docs]
        )
    ]
    assert [row.base_score for row in result] == pytest.approx(expected)
    assert result[0].train_tokens == sum(
        row.n_tokens for row in result if not row.held_out
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
