"""Tests that compare suffix-array matching with a brute-force sliding-window scan."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import pytest

from sparklingo.llm import queries
from sparklingo.llm.decontamination import decontaminate, find_contamination
from tests.frames import make_df, collect_rows, read_stored_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    has_conflicting_columns,
    lower,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def plain_words(text: str | None) -> tuple[str, ...]:
    return tuple(words(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def run_contamination_scan(
    texts: list, items: list[tuple], window_size: int
) -> list[tuple]:
    """Return the word count, matched word count and matched item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = plain_words(text)
        for i in range(max(len(tokens) - window_size + 1, 1) if tokens else 0):
            ngram_index[tokens[i : i + window_size]].add(str(item_id))
    results, sizes = [], set(map(len, ngram_index))
    for tokens in map(plain_words, texts):
        hit_positions, item_ids = set(), set()
        for size in sizes:
            for i in range(len(tokens) - size + 1):
                if tokens[i : i + size] in ngram_index:
                    hit_positions.update(range(i, i + size))
                    item_ids |= ngram_index[tokens[i : i + size]]
        results.append((len(tokens), len(hit_positions), sorted(item_ids)))
    return results


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir, corpus):
    items = [tuple(row.values()) for row in read_stored_rows(corpus_dir, "benchmark")]
    result = index_by_key(collect_rows(queries.benchmark_overlap(spark, corpus_dir)))
    for row, (n_words, n_hit, item_ids) in zip(
        corpus, run_contamination_scan([r["text"] for r in corpus], items, 10)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected = [row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0]
        assert list(result[row["doc_id"]].values())[:6] == expected
    assert any(row["contaminated"] for row in result.values())


@pytest.mark.parametrize("block_bytes", [10**6, 600])
def test_handles_repetitive_texts_and_short_items(spark, block_bytes):
    rng = Random(0)

    def generate_repetitive_text(max_words: int) -> str:
        tokens = rng.choices(["a", "B", "é", "7"], k=rng.randint(3, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in tokens)

    items = list(
        enumerate(
            [
                *(generate_repetitive_text(12) for _ in range(20)),
                "a " * 40,
                "One!",
                "...",
                None,
            ]
        )
    )
    texts = [*(generate_repetitive_text(60) for _ in range(150)), *EDGE_CASE_TEXTS]
    benchmark = make_df(spark, ITEMS_SCHEMA, items + items[:3])
    result = find_contamination(
        documents(spark, texts), benchmark, 5, block_bytes=block_bytes
    )
    rows = result.orderBy("doc_id").select("n_words", "n_hit", "items").collect()
    assert rows == run_contamination_scan(texts, items, 5)
    clean_df = decontaminate(
        documents(spark, texts), benchmark, 5, block_bytes=block_bytes
    )
    assert sorted(index_by_key(collect_rows(clean_df))) == [
        i for i, row in enumerate(rows) if not row.n_hit
    ]


def test_decontaminate_scans_once_without_shuffle(spark, corpus_dir):
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    clean_df = decontaminate(df, queries.read_benchmark(spark, corpus_dir))
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert 0 < clean_df.count() < df.count()


def test_reports_full_match_with_document_and_item_offsets(spark):
    rng = Random(1)
    item_words = generate_text(rng, 3000).split()
    text = " ".join(
        [generate_text(rng, 40_000), *item_words[100:2600], "other", *item_words[:9]]
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))])
    [result] = find_contamination(documents(spark, [text]), benchmark).collect()
    assert result.matches == [(40_000, 2500, "7", 100)]
    assert result.longest_match == result.n_hit == 2500


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "the answer"),
        (1, "clean"),
        (None, "The, answer."),
        (None, None),
        (2, "the"),
    ] * 2
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows + [(3, "answer")])
    )
    clean_rows = collect_rows(
        decontaminate(df, make_df(spark, ITEMS_SCHEMA, [(None, "THE ANSWER")]))
    )
    assert Counter(row["text"] for row in clean_rows) == {
        None: 2,
        "answer": 1,
        "clean": 2,
        "the": 2,
    }
    assert has_conflicting_columns(clean_rows) and list(clean_rows[0]) == df.columns


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["a", None]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 2
    )
    assert (
        decontaminate(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
