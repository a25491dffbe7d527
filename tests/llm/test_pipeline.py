"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import Counter
from random import Random

import corpus_pipeline
from sparklingo.llm import queries
from sparklingo.session import materialize
from tests.frames import collect_rows, read_stored_rows
from tests.llm.corpus import documents, generate_text
from tests.llm.test_decontamination import run_contamination_scan
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_sharding import loads


def test_each_stage_produces_expected_output(spark, corpus_dir, corpus):
    docs_df = queries.read_documents(spark, corpus_dir)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        outputs.append(collect_rows(docs_df))
    filtered, deduped, decontaminated, mixed, sharded = outputs
    assert all(row in corpus for rows in outputs[:4] for row in rows)

    def sorted_ids(rows: list[dict]) -> list[int]:
        return sorted(row["doc_id"] for row in rows)

    assert (
        len(corpus)
        > len(filtered)
        > len(deduped)
        > len(decontaminated)
        > 0.6 * len(corpus)
    )
    clusters = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in filtered}, 5, 80
    )
    assert sorted_ids(deduped) == sorted({root for _, _, root, _ in clusters})
    benchmark_items = [
        tuple(row.values()) for row in read_stored_rows(corpus_dir, "benchmark")
    ]
    hits = run_contamination_scan([row["text"] for row in deduped], benchmark_items, 10)
    assert sorted_ids(decontaminated) == sorted_ids(
        [row for row, (_, n_hit, _) in zip(deduped, hits) if not n_hit]
    )
    assert set(sorted_ids(mixed)) < set(sorted_ids(decontaminated))
    assert max(Counter(sorted_ids(mixed)).values()) == 3
    assert sorted_ids(sharded) == sorted_ids(mixed) and len(loads(sharded)) == 24


def test_keeps_only_first_of_isolated_near_duplicate_pair(spark, corpus_dir):
    # The texts are synthetic. Both endings also occur in other documents, so the shingles that
    # distinguish the near-duplicates are their most frequent and sort after their shared prefix.
    rng = Random(0)
    body = generate_text(rng, 200)
    endings = ["and so it ends well", "and so it ends badly"]
    near_duplicates = [f"{body} {ending}" for ending in endings]
    other_texts = [f"{generate_text(rng, 200)} {ending}" for ending in endings * 4]
    df = documents(spark, [*near_duplicates, *other_texts])
    deduped_df = corpus_pipeline.keep_one_of_each_class(spark, df, corpus_dir)
    assert sorted(row["doc_id"] for row in collect_rows(deduped_df)) == [
        0,
        *range(2, 10),
    ]


def test_fully_filtered_corpus_produces_no_shards(spark, corpus_dir, tmp_path):
    for name in ("documents", "benchmark"):
        df = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        df.filter("text IS NULL").write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "shard" in result_df.columns
