"""Test text statistics against plain Python and robust estimates against known distributions."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from sparklingo.llm import queries
from sparklingo.llm.quality import drop_low_quality, compute_text_statistics
from sparklingo.llm.robust import RobustModel, chi_square_quantile
from tests.frames import make_df, get_query_plan, collect_rows, read_stored_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    has_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> list[int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    ]


def test_statistics_match_reference_for_repetitive_and_edge_case_texts(spark):
    rng = Random(0)
    texts = ["".join(rng.choices(["a ", "b ", "A\n", "| "], k=n)) for n in range(120)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 20_000) + " 1 2 3 4 5 6" * 2]
    stats_df = compute_text_statistics(documents(spark, texts))
    actual = stats_df.orderBy("doc_id").select(*COUNT_COLUMNS).collect()
    assert list(map(list, actual)) == list(map(counted, texts))
    assert not re.search("Python|Arrow", get_query_plan(stats_df))


def test_quality_filter_agrees_with_labels(spark, corpus_dir, corpus, sample_dir):
    results_by_id = index_by_key(
        collect_rows(queries.quality_verdicts(spark, corpus_dir))
    )
    for row in corpus:
        actual, expected = results_by_id[row["doc_id"]], counted(row["text"])
        assert [actual[name] for name in COUNT_COLUMNS] == expected
        assert actual["base_failed"] == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert not (actual["base_failed"] and actual["kept"])
    labelled = [
        row | results_by_id[row["doc_id"]]
        for row in read_stored_rows(sample_dir, "labels")
    ]
    outcomes = {
        (row["quality"], row["kept"]) for row in labelled if not row["base_failed"]
    }
    assert outcomes == {(0, False), (1, True)}


def test_estimates_are_robust_to_40_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 3.0], [3.0, 4.0]])
    rows = []
    for cohort, centre in enumerate([0, 50]):
        inliers = rng.multivariate_normal([centre, 1], covariance, 3000)
        outliers = rng.normal([centre + 8, -7], 1.5, (2000 * cohort, 2))
        rows += [
            (cohort, *point) for point in np.concatenate([inliers, outliers]).tolist()
        ]
    df = make_df(spark, "cohort long, x0 double, x1 double", rows)
    model = RobustModel([0.01] * 2)
    estimates_df = model.fit(df)

    for cohort, (m0, m1), (l00, l10, l11) in estimates_df.collect():
        fitted_covariance = np.array([[l00, 0], [l10, l11]]) @ np.array(
            [[l00, l10], [0, l11]]
        )
        assert [m0, m1] == pytest.approx([50 * cohort, 1], abs=0.15)
        assert fitted_covariance == pytest.approx(covariance, rel=0.2)
        row = model.distances(df.filter(f"cohort = {cohort}"), estimates_df, 2).first()
        offset = np.array([row.x0 - m0, row.x1 - m1])
        assert row.distance == pytest.approx(
            offset @ np.linalg.solve(fitted_covariance, offset)
        )


def test_detects_outliers_per_source(spark):
    rng = Random(0)

    def generate_tabular_text() -> str:
        return generate_text(rng, 200).replace(" ", " | ")

    inliers = [(i, generate_text(rng, 200), "en", "news") for i in range(60)]
    inliers += [(i, generate_tabular_text(), None, None) for i in range(100, 160)]
    inliers += [(None, generate_text(rng, 200), "en", "tiny"), inliers[0]]
    outliers = [
        (0, generate_tabular_text(), "en", "news"),
        (100, generate_text(rng, 200), None, None),
    ]
    outliers += [
        (None, generate_tabular_text(), "en", "tiny"),
        (7, None, "en", "news"),
    ] * 2
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, inliers + outliers))
    actual = collect_rows(drop_low_quality(df))
    assert sorted(row["text"] for row in actual) == sorted(row[1] for row in inliers)
    assert has_conflicting_columns(actual) and list(actual[0]) == df.columns


@pytest.mark.parametrize("n_copies", [0, 3])
def test_drops_no_rows_from_empty_or_uniform_input(spark, n_copies):
    assert (
        drop_low_quality(
            documents(spark, [generate_text(Random(0), 30)] * n_copies)
        ).count()
        == n_copies
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-4)
