"""Test source mixing targets against a reference allocation, and the resulting shard layout."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from sparklingo.llm import queries
from sparklingo.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
)
from tests.frames import make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    index_by_key,
    documents,
    has_conflicting_columns,
    with_conflicting_columns,
    words,
)


def reference_mixture_allocation(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir, corpus):
    mixture_by_id = index_by_key(
        collect_rows(queries.source_mixture(spark, corpus_dir))
    )
    rows_by_source = defaultdict(list)
    for row in corpus:
        assert mixture_by_id[row["doc_id"]]["size"] == len(words(row["text"]))
        rows_by_source[row["source"]].append(mixture_by_id[row["doc_id"]])
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in reference_mixture_allocation(sizes).items():
        rows = rows_by_source[name]
        assert all(row["source_size"] == sizes[name] for row in rows)
        assert all(row["target"] == pytest.approx(float(target)) for row in rows)
        assert all(
            row["taken"] in [n_epochs * row["size"] for n_epochs in range(4)]
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )


def test_shards_are_balanced_and_preserve_source_proportions(spark):
    rows = [(i, "one two", "en", "hot" if i % 5 else None) for i in range(14_000)]
    sizes_df = compute_document_sizes(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (-1, "left out", "en", "unweighted")])
    )
    weights_df = make_df(
        spark, "source string, weight int", [("hot", 1), (None, 1), ("absent", 9)]
    )
    draws = collect_rows(mix_sources(sizes_df, weights_df, n_shards=70).draws)

    draws_by_shard = defaultdict(list)
    for draw in draws:
        draws_by_shard[draw["shard"]].append(draw)
    assert Counter(draw["source"] for draw in draws) == {"hot": 7000, None: 7000}
    assert len({(draw["doc_id"], draw["epoch"]) for draw in draws}) == len(draws)
    assert sorted(draws_by_shard) == list(range(70))
    for shard_draws in draws_by_shard.values():
        assert sorted(draw["position"] for draw in shard_draws) == list(
            range(len(shard_draws))
        )
        assert 160 < len(shard_draws) < 240
        assert (
            0.35
            < sum(draw["source"] == "hot" for draw in shard_draws) / len(shard_draws)
            < 0.65
        )

    repartitioned_draws = collect_rows(
        mix_sources(sizes_df.repartition(7), weights_df, n_shards=70).draws
    )
    assert sorted(repartitioned_draws, key=repr) == sorted(draws, key=repr)


def test_mixing_preserves_columns_and_duplicate_rows(spark):
    rows = [*[(1, "a b", "en", "x")] * 2, (None, "c", None, None), (2, None, "en", "x")]
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    sizes_df = compute_document_sizes(df)
    mixed = collect_rows(
        mix_sources(sizes_df, assign_cyclic_weights(sizes_df, [1]), share=9).apply(df)
    )
    assert Counter(row["doc_id"] for row in mixed) == {1: 6, None: 3}
    assert has_conflicting_columns(mixed)
    assert list(mixed[0]) == [*df.columns, "epoch", "shard", "position"]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mixture(spark, texts):
    sizes_df = compute_document_sizes(documents(spark, texts))
    assert (
        mix_sources(sizes_df, assign_cyclic_weights(sizes_df, [5, 2])).draws.collect()
        == []
    )
