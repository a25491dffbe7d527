"""Test shard balance, contiguous positions and minimal slot movement when resharding."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from sparklingo.llm import queries
from sparklingo.llm.sharding import SlotMapStore, shard_documents
from tests.frames import make_df, get_query_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    index_by_key,
    documents,
    has_conflicting_columns,
    with_conflicting_columns,
)


def loads(rows: list[dict], position_col: str = "position") -> list[int]:
    """Return each shard's size in bytes, asserting that its positions are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row[position_col] for row in shard_rows) == list(
            range(len(shard_rows))
        )
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


def generate_variable_length_texts(n_texts: int) -> list[str]:
    rng = Random(0)
    return [f"{i} " + "x" * int(rng.expovariate(1 / 200)) for i in range(n_texts)]


def test_corpus_is_split_into_24_balanced_shards(spark, corpus_dir, corpus):
    assignments_df = queries.shard_assignment(spark, corpus_dir)
    assignments_by_id = index_by_key(collect_rows(assignments_df))
    group_sizes = Counter()
    for row in corpus:
        content = (row["text"] or "").encode()
        actual = assignments_by_id[row["doc_id"]]
        assert (actual["size"], actual["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        assert (actual["law"], actual["grown_shard"]) == ("bytes", None)
        group_sizes[row["text"], actual["shard"]] += actual["size"]
    shard_sizes = loads(list(assignments_by_id.values()), "slot")
    assert len(shard_sizes) == 24 and max(shard_sizes) <= max(
        1.05 * sum(shard_sizes) / 24, *group_sizes.values()
    )
    assert "Python" not in get_query_plan(
        assignments_df
    ) and "SinglePartition" not in get_query_plan(assignments_df)


def test_duplicates_are_colocated_unless_they_would_overload_a_shard(spark, tmp_path):
    texts = [*generate_variable_length_texts(3000) * 2, *["hot " * 50] * 3000]
    rows = collect_rows(shard_documents(documents(spark, texts), 10, str(tmp_path)))
    assert max(loads(rows)) < 1.02 * min(loads(rows))
    assert len({(row["text"], row["shard"]) for row in rows}) == 3000 + 10


def test_resharding_moves_few_slots_and_retains_all_versions(spark, tmp_path):
    df = documents(spark, generate_variable_length_texts(8000))
    store = SlotMapStore(spark, str(tmp_path))
    initial, rerun, scaled_up, scaled_down = (
        index_by_key(collect_rows(shard_documents(df, n, str(tmp_path))))
        for n in (10, 10, 11, 9)
    )
    assert initial == rerun
    assert [store.load(version).n_shards for version in (1, 2, 3, None)] == [
        10,
        11,
        9,
        9,
    ]
    assert index_by_key(collect_rows(store.load(1).assign(df))) == initial
    for rows in (scaled_up, scaled_down):
        assert max(loads(list(rows.values()))) < 1.02 * min(loads(list(rows.values())))
    moved = [
        row
        for doc_id, row in scaled_up.items()
        if row["shard"] != initial[doc_id]["shard"]
    ]
    assert {row["virtual_slot"] for row in moved} == set(
        store.load(2).moved_slots(store.load(1))
    )
    assert sum(row["size"] for row in moved) < 0.1 * sum(
        row["size"] for row in initial.values()
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (1, ""), (1, "")]])
def test_handles_empty_input_nulls_and_duplicates(spark, tmp_path, rows):
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).withColumn(
        "shard", F.lit("old")
    )
    sharded = collect_rows(shard_documents(df, 1, str(tmp_path)))
    assert sum(loads(sharded)) == 8 * len(rows)
    assert has_conflicting_columns(sharded) or not rows
