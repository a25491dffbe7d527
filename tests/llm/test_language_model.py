"""Test the unigram and Bloom filter language models against in-memory reference counts."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from sparklingo.llm import bloom, queries
from sparklingo.llm.language_model import BloomLanguageModel, UnigramModel
from sparklingo.llm.words import combine_hashes
from tests.frames import make_df, collect_rows, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    lower,
    with_conflicting_columns,
    words,
)


def tokens(text: str | None) -> list[str]:
    return [*words(lower(text)), " end"]


def reference_unigram_score(
    text: str | None, counts: Counter, denominator: int
) -> float:
    return sum(math.log10((counts[token] + 1) / denominator) for token in tokens(text))


def reference_trigram_scores(train_texts: list, texts: list) -> list[float]:
    sequences = [(" begin", *tokens(text)) for text in train_texts]
    counts = Counter(
        seq[i : i + n]
        for seq in sequences
        for n in (1, 2, 3)
        for i in range(len(seq) - n + 1)
    )
    unigrams = Counter(token for seq in sequences for token in seq[1:])

    def quantized_count(ngram: tuple) -> float:
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / (unigrams.total() + len(unigrams) + 1)
        lower_order_prob = probability(ngram[1:])
        context_count = quantized_count(ngram[:-1])
        return (
            0.2 * quantized_count(ngram) / context_count + 0.8 * lower_order_prob
            if context_count
            else lower_order_prob
        )

    return [
        sum(
            math.log10(probability(seq[max(i - 2, 0) : i + 1]))
            for i in range(1, len(seq))
        )
        for seq in ((" begin", *tokens(text)) for text in texts)
    ]


def generate_markov_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts from a 200-word Markov chain in which each word has three successors."""
    rng, texts = Random(seed), []
    for _ in range(n_texts):
        word_ids = [rng.randrange(200)]
        for _ in range(60):
            word_ids.append((word_ids[-1] * 7 + rng.randrange(3)) % 200)
        texts.append(" ".join(f"w{word_id}" for word_id in word_ids))
    return texts


def test_base_scores_match_unigram_reference(spark, corpus_dir, corpus):
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
        for row in corpus
    }
    train_texts = [row["text"] for row in corpus if not held_out[row["doc_id"]]]
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    scores_by_id = index_by_key(
        collect_rows(queries.language_model_scores(spark, corpus_dir))
    )
    assert len(scores_by_id) == len(corpus)
    for row in corpus:
        actual, doc_tokens = scores_by_id[row["doc_id"]], tokens(row["text"])
        assert (actual["held_out"], actual["train_tokens"]) == (
            held_out[row["doc_id"]],
            total,
        )
        assert (actual["n_tokens"], actual["n_known"]) == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
        )
        expected = reference_unigram_score(row["text"], counts, total + len(counts) + 1)
        assert actual["base_score"] == pytest.approx(expected, rel=1e-10)
        assert -math.inf < actual["score"] < 0


def test_words_over_broadcast_limit_fall_back_to_join(spark):
    train_texts = [*generate_markov_texts(0, 20), "one"]
    rows = [
        (None, text) for text in [*generate_markov_texts(1, 5), *EDGE_CASE_TEXTS] * 2
    ]
    model = UnigramModel.fit(documents(spark, train_texts))
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    actual = model.score(df, max_words=80).collect()
    counts = Counter(token for text in train_texts for token in tokens(text))
    expected = [
        reference_unigram_score(text, counts, counts.total() + len(counts) + 1)
        for _, text in rows
    ]
    assert sorted(row.score for row in actual) == pytest.approx(sorted(expected))
    assert sum(row.n_known for row in actual) == sum(
        t in counts for _, text in rows for t in tokens(text)
    )


def test_large_bloom_filter_matches_quantized_trigram_reference(spark):
    train_texts = [*generate_markov_texts(0, 80), *EDGE_CASE_TEXTS]
    texts = [*generate_markov_texts(1, 10), *EDGE_CASE_TEXTS, "new"]
    model = BloomLanguageModel.fit(
        documents(spark, train_texts), bits_per_entry=48, segment_keys=4000
    )
    actual = values(model.score(documents(spark, texts)), "score", by="doc_id")
    assert actual == pytest.approx(reference_trigram_scores(train_texts, texts))


def test_held_out_text_outscores_shuffled_text_with_or_without_broadcast(spark):
    model = BloomLanguageModel.fit(
        documents(spark, generate_markov_texts(0, 200)), segment_keys=3000
    )
    held_out = generate_markov_texts(1, 10)
    shuffled = [" ".join(Random(0).sample(text.split(), 61)) for text in held_out]
    df = documents(spark, [*held_out, *shuffled, *EDGE_CASE_TEXTS])
    scores = values(model.score(df), "score", by="doc_id")
    assert min(scores[:10]) > max(scores[10:20]) + 30
    duplicated_df = df.union(df)
    assert (
        values(model.score(duplicated_df, max_bytes=0), "score", by="doc_id")[::2]
        == scores
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts(spark):
    def extract_keys(texts):
        return combine_hashes(
            np.array(" ".join(texts.to_pylist()).split(), np.uint64), 7
        )

    counts = np.arange(6000) % 20
    texts = [
        " ".join(map(str, np.flatnonzero(counts > threshold)))
        for threshold in range(19)
    ]
    bloom_filter = bloom.LogFrequencyFilter.build(
        documents(spark, texts), extract_keys, 57_000, 8, 10_000
    )
    addresses = bloom_filter.layout.addresses(
        combine_hashes(np.arange(6000, dtype=np.uint64), 7)
    )
    errors = bloom_filter.load().levels(addresses) - bloom.quantize_counts(counts)
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.04


@pytest.mark.parametrize("max_bytes", [-1, 1000])
def test_handles_empty_input(spark, max_bytes):
    model = BloomLanguageModel.fit(documents(spark, []))
    assert [
        row.score for row in model.score(documents(spark, ["a b"]), max_bytes).collect()
    ] == [0]
    assert model.score(documents(spark, []), max_bytes).collect() == []
