"""Tests for unigram scores and the attention model's causality, normalization and training."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from curbpulse.llm import attention, lm_scoring
from curbpulse.llm.attention import (
    FIRST_SYMBOL,
    AttentionNetwork,
    NetworkConfig,
    TokenizedTexts,
)
from curbpulse.llm.queries import (
    SUBWORD_RANKS,
    language_model_scores,
    get_tokenizer_path,
)
from curbpulse.llm.word_counts import TokenizedWords
from tests.llm import corpus

SHAPE = NetworkConfig(
    symbols=8, classes=6, width=8, context=4, stride=5, batch_windows=64
)


@pytest.fixture(scope="module")
def subwords():
    return lm_scoring.SubwordVocabulary(get_tokenizer_path(SUBWORD_RANKS))


def make_texts(*sequences) -> TokenizedTexts:
    classes = np.concatenate(sequences).astype(int)
    return TokenizedTexts(
        classes + FIRST_SYMBOL, classes, np.array(list(map(len, sequences)))
    )


def make_random_network(config: NetworkConfig = SHAPE) -> AttentionNetwork:
    return AttentionNetwork(config, AttentionNetwork(config).weights * 6)


def tokenize(text: str | None) -> list[str]:
    return [*corpus.split_words(corpus.lower_ascii(text)), ""]


def reference_word_metrics(text: str | None, counts: Counter) -> tuple:
    tokens = tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = math.fsum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-10),
    )


def test_scores_all_documents_with_model_fit_on_training_split(spark, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = corpus.edge_case_documents() + corpus.sample_rows(
        "documents", "doc_id", "text"
    )
    counts = Counter(
        token for n, text in rows if not is_held_out(n) for token in tokenize(text)
    )
    result = language_model_scores(
        spark, corpus.write_tables(tmp_path, documents=rows)
    ).collect()
    unmatched = [
        (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.base_score) for r in result
    ]
    for doc_id, text in rows:
        unmatched.remove(
            (doc_id, is_held_out(doc_id), *reference_word_metrics(text, counts))
        )
    assert unmatched == []
    assert all(
        r.train_tokens == counts.total() and -math.inf < r.score < 0 for r in result
    )


@pytest.mark.parametrize("bound, n_training", [(1, 20), (500, 20), (500, 0)])
def test_word_scores_are_independent_of_broadcast_limit(
    spark, subwords, bound, n_training
):
    rows = corpus.sample_rows("documents", "doc_id", "text")[:30]
    counts = Counter(token for _, text in rows[:n_training] for token in tokenize(text))
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows), "word", "row", "others", "n_known"
    )
    scored_df = lm_scoring.score_corpus(
        docs, docs.doc_id < n_training, subwords, bound, phases=1
    )
    actual = [
        (r.n_tokens, r.n_known, r.base_score, r.word)
        for r in sorted(scored_df.collect())
    ]
    assert actual == [
        (*reference_word_metrics(text, counts), "word") for _, text in sorted(rows)
    ]


def test_model_prefers_held_out_prose_and_is_independent_of_partitioning(
    spark, subwords
):
    rows = corpus.sample_rows("documents", "doc_id", "text")
    held_out = " ".join(text for _, text in rows[:20])
    shuffled = "".join(random.Random(0).sample(held_out, len(held_out)))
    docs = corpus.make_dataframe(spark, [(0, held_out), (1, shuffled), *rows[20:]])

    def score_held_out(docs, **options) -> list[float]:
        scored_df = lm_scoring.score_corpus(docs, docs.doc_id > 1, subwords, **options)
        return [row.score for row in sorted(scored_df.collect())[:2]]

    prose_score, noise_score = score_held_out(docs, phases=2, shard_tokens=50_000)
    assert score_held_out(
        docs.repartition(5), phases=2, shard_tokens=50_000
    ) == pytest.approx([prose_score, noise_score])
    assert (
        prose_score > 0.9 * score_held_out(docs, phases=1, learning_rate=0)[0]
        and prose_score > 0.6 * noise_score
    )


def pack_token_ids(sequences) -> pa.Array:
    return pa.array([np.array(ids, "<u2").tobytes() for ids in sequences])


def train_scoring_model(spark, subwords, sequences) -> lm_scoring.ScoringModel:
    tokenized_df = spark.createDataFrame(
        pa.table({"subword_ids": pack_token_ids(sequences)})
    )
    return lm_scoring.train_model(tokenized_df, subwords, phases=1)


def test_context_disambiguates_subwords_with_common_prefix(spark, subwords):
    red, blue, cat, car = map(
        subwords.tokens.index, [b" red", b" blue", b" cat", b" car"]
    )
    pairs = np.random.default_rng(0).choice([[red, cat], [blue, car]], (500, 16))
    model = train_scoring_model(spark, subwords, pairs.reshape(500, -1))
    correct_score, swapped_score = model.scores(
        pack_token_ids([[red, cat, blue, car], [red, car, blue, cat]])
    )
    assert correct_score > swapped_score + 2


def test_large_vocabulary_has_distinct_input_and_target_per_subword(spark, subwords):
    training_ids = np.arange(40_000).reshape(-1, 100)
    model = train_scoring_model(spark, subwords, training_ids)
    texts = model.inputs(pack_token_ids(training_ids))[1]
    targets = model.network.windows(texts)[1]
    assert (
        len(set(texts.symbols)) == len(set(targets[targets >= 0])) == training_ids.size
    )
    scores = model.scores(
        pack_token_ids([[7], *([7, n] for n in range(len(subwords.tokens)))])
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, abs=1e-4)


def test_subword_encoding_round_trips_words_and_appends_end_token(subwords):
    texts = ["", " The\tWÖRDS  語\n", "a" * 500 + " <|endoftext|> a", ""]
    for text, packed in zip(
        texts, subwords.encode(TokenizedWords(pa.array(texts))).to_pylist()
    ):
        *tokens, end_token = (
            subwords.tokens[token_id] for token_id in np.frombuffer(packed, "<u2")
        )
        assert b"".join(tokens).decode() == "".join(
            f" {word}" for word in tokenize(text)[:-1]
        )
        assert end_token == b""


def test_each_token_is_scored_once_regardless_of_stride():
    rng = np.random.default_rng(0)
    sequences = [rng.integers(6, size=size) for size in (1, 4, 5, 6, 700)]
    unbatched_probs = np.concatenate(
        [make_random_network().chances(make_texts(seq)) for seq in sequences]
    )
    for stride in (1, 5, 64):
        batched_probs = make_random_network(replace(SHAPE, stride=stride)).chances(
            make_texts(*sequences)
        )
        np.testing.assert_allclose(batched_probs, unbatched_probs, rtol=1e-4)


def test_probabilities_are_normalized_and_causal():
    sequences = [[1, 4, 2, 0, 3, 5, token, 2] for token in range(SHAPE.classes)]
    probs = (
        make_random_network()
        .chances(make_texts(*sequences))
        .reshape(len(sequences), -1)
    )
    assert probs[:, 6].sum() == pytest.approx(1, abs=1e-4)
    np.testing.assert_allclose(probs[:, :6], probs[[0] * len(sequences), :6], rtol=1e-4)
    assert len(set(probs[:, 7])) == len(sequences)


@pytest.mark.parametrize("shape", [SHAPE, replace(SHAPE, classes=2)])
def test_gradient_matches_finite_differences(monkeypatch, shape):
    for name, exact_value in {
        "_from_bits": np.exp2,
        "_ZERO_EXPONENT": 0,
        "_EXPONENT_UNIT": 1,
    }.items():
        monkeypatch.setattr(attention, name, exact_value)
    network = make_random_network(shape)
    texts = make_texts([1, 4, 2, 0, 3, 5, 5, 2], [3, 1])
    gradient = network.gradient(*(rows.T for rows in network.windows(texts)))

    def loss(step: np.ndarray) -> float:
        return -np.log2(
            AttentionNetwork(shape, network.weights + step).chances(texts)
        ).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.02 for step in 0.01 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=3e-3)


def test_attention_learns_to_copy_earlier_token():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(SHAPE)
    sequences = [np.tile(rng.integers(6, size=3), 10) for _ in range(3000)]
    network.learn(make_texts(*sequences[100:]), rate=0.04)
    probs = network.chances(make_texts(*sequences[:100])).reshape(100, -1)
    assert probs[:, 3:].mean() > 0.9
