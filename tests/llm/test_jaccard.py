"""Tests that compare the Jaccard similarity join with a brute-force all-pairs implementation."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from sparklingo.llm import jaccard, queries
from sparklingo.llm.components import connected_components
from sparklingo.llm.jaccard import drop_near_duplicates, jaccard_join
from sparklingo.llm.shingles import N_SKETCH_COUNTERS, Shingler
from tests.frames import make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    lower,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(texts: dict, n: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        starts = range(max(len(tokens) - n + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + n]) for i in starts}
    neighbors = {doc_id: set() for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (
            100 * len(shingles[left] & shingles[right])
            >= percent * len(shingles[left] | shingles[right])
            > 0
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    roots = {}
    for root in sorted(texts):
        frontier = {root}
        while frontier := frontier - set(roots):
            roots |= dict.fromkeys(frontier, root)
            frontier = set().union(*(neighbors[doc_id] for doc_id in frontier))
    return sorted(
        (doc, len(shingles[doc]), roots[doc], len(neighbors[doc])) for doc in texts
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = [f"w{rng.randrange(9)}"] * rng.randint(0, 1)
    return " ".join(tokens)


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in corpus}, 4, 85
    )
    assert sorted(queries.similar_documents(spark, corpus_dir).collect()) == expected
    assert any(doc_id != root for doc_id, _, root, _ in expected)


@pytest.mark.parametrize(("n", "percent", "block_members"), [(5, 80, 16), (1, 50, 512)])
def test_counts_each_similar_pair_exactly_once(spark, n, percent, block_members):
    rng = Random(n)
    hot_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    long_text = generate_text(rng, 30_000)
    texts = [
        *(apply_random_edits(rng, hot_text, rng.randint(0, 4)) for _ in range(120)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)),
        *(" ".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(60)),
        *edit_chain,
        *(long_text, apply_random_edits(rng, long_text, 50)),
    ]
    rng.shuffle(texts)
    result = jaccard_join(
        documents(spark, texts), n, percent / 100, block_members=block_members
    )
    assert sorted(result.collect()) == brute_force_clusters(
        dict(enumerate(texts)), n, percent
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_with_outliers_match_brute_force(spark, count_links):
    rng = Random(7)
    base_text = generate_text(rng, 200)
    originals = [
        base_text,
        apply_random_edits(rng, base_text, 6),
        generate_text(rng, 90),
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 9))
        for text in originals
        for _ in range(90)
    ]
    texts = [*texts, *rng.sample(texts, 20), *EDGE_CASE_TEXTS]
    result = jaccard_join(
        documents(spark, texts), count_links=count_links, block_members=8
    )
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert sorted(result.collect()) == [
        row if count_links else row[:3] for row in expected
    ]


@pytest.mark.parametrize(("count_links", "n_edits"), [(True, 2), (False, 4)])
def test_near_duplicates_of_one_text_skip_pairwise_comparison(
    spark, monkeypatch, count_links, n_edits
):
    def make_near_duplicate(seed: int) -> str:
        edit_positions = Random(seed).sample(range(200), n_edits if seed else 0)
        return " ".join(
            f"x{seed}" if i in edit_positions else f"w{i}" for i in range(200)
        )

    def spy_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    texts = list(map(make_near_duplicate, range(200)))
    candidate_counts = []
    original_verify = jaccard._verify
    monkeypatch.setattr(jaccard, "_verify", spy_verify)
    result = jaccard_join(
        documents(spark, texts), count_links=count_links, block_members=16
    )
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert sorted(result.collect()) == [
        row if count_links else row[:3] for row in expected
    ]
    assert sum(candidate_counts) < len(texts)


@pytest.mark.parametrize(
    ("n", "percent", "count_links"), [(4, 85, True), (5, 80, False)]
)
def test_links_sets_with_same_prefix_and_size_and_no_other_neighbors(
    spark, monkeypatch, n, percent, count_links
):
    # Simulate a large corpus, where the sketch cannot distinguish document frequencies of 1 and 2.
    frequency_sketch = spark.sparkContext.broadcast(
        np.zeros(N_SKETCH_COUNTERS, np.uint8)
    )
    monkeypatch.setattr(
        Shingler, "fit", lambda _, n_words: Shingler(n_words, frequency_sketch)
    )
    # The texts and their edited copies are synthetic test data.
    rng, texts = Random(n), []
    for _ in range(100):
        tokens = generate_text(rng, 200).split()
        texts.append(" ".join(tokens))
        tokens[rng.randrange(200)] = "replaced"
        texts.append(" ".join(tokens))
    shared_prefix = generate_text(rng, 200)
    texts += [*texts[:20:2], *(f"{shared_prefix} end{i}" for i in range(40))]
    result = jaccard_join(
        documents(spark, texts),
        n,
        percent / 100,
        count_links=count_links,
        block_members=8,
    )
    expected = brute_force_clusters(dict(enumerate(texts)), n, percent)
    assert sorted(result.collect()) == [
        row if count_links else row[:3] for row in expected
    ]


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_text(n_shingles: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text(100)),
        (1, make_text(100)),
        (2, make_text(80)),
        (3, make_text(100, "v")),
        (4, make_text(79, "v")),
    ]
    rows += [(5, None), (6, None), (None, make_text(100)), (None, make_text(100))]
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduped_rows = collect_rows(drop_near_duplicates(df))
    assert sorted(row["doc_id"] or 0 for row in deduped_rows) == [0, 0, 1, 3, 4, 5, 6]
    assert has_conflicting_columns(deduped_rows) and list(deduped_rows[0]) == df.columns


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_shuffled_path_and_star_graph_form_two_components(spark):
    path = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 150)),
        (7, 7),
        (999, 100),
    ]
    result = connected_components(make_df(spark, "a long, b long", edges)).collect()
    star_component = dict.fromkeys([*range(101, 150), 999], 100)
    assert dict(result) == dict.fromkeys(range(1, 60), 0) | star_component
