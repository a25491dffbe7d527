"""Weighted source mixing using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled, repeated as needed to reach its target, and split into
*blocks* with equal word counts. This gives every source an exact block quota. The range of output
shards is then bisected recursively, and at each split the quotas are divided between the halves
by sampling without replacement. Each shard gets the same mixture as it would from a global shuffle
of blocks, without performing one: it takes a contiguous range of each source's permuted blocks
and shuffles only its own documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparklingo.functions.names import div
from sparklingo.llm.frames import WORD_PATTERN
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import materialize, prepare_workers

SHARD_WORDS = 1 << 24
MIN_SHARDS = 16
BLOCKS_PER_SHARD = 512
# NumPy's multivariate hypergeometric sampler requires a population smaller than this.
_MAX_BLOCKS = 10**9
# A prime larger than any quota, so modular multiplication by it permutes the block indices.
_STRIDE = 2_654_435_761
# Number of tree levels a task expands before the nodes are redistributed across tasks.
_LEVELS_PER_STEP = 6
_QUOTA_SCHEMA = pa.schema(
    {
        "low": pa.int64(),
        "high": pa.int64(),
        "source": pa.string(),
        "first": pa.int64(),
        "n_blocks": pa.int64(),
    }
)


@dataclass(frozen=True, eq=False)
class MixturePlan:
    """A sampling and sharding plan for a source mixture.

    `targets` lists each `source` with its `source_size` and `target` in words. `draws` has one row
    per sampled copy of a document: `doc_id`, `source`, `size`, `epoch`, `shard` and `position`.
    """

    targets: DataFrame
    draws: DataFrame
    n_shards: int

    def apply(self, documents: DataFrame, *, placed: bool = True) -> DataFrame:
        """Return `documents` once per draw, partitioned by shard and sorted by position.

        If `placed` is true, the output also includes `epoch`, `shard` and `position`.
        """
        join_keys = ["doc_id", "source"]
        placement_cols = ["epoch", "shard", "position"]
        input_df = documents.drop(*placement_cols) if placed else documents
        packed_df = input_df.select(*join_keys, F.struct("*").alias("row"))
        sampled_df = skew_join(packed_df, self.draws, join_keys, nulls_match=True)
        sorted_df = sampled_df.repartitionById(
            self.n_shards, "shard"
        ).sortWithinPartitions("position")
        return sorted_df.select("row.*", *(placement_cols if placed else []))


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return the word count (`size`) per `doc_id` and `source`. Null text counts as zero.

    Rows with the same key, including nulls, count as one document and are always sampled together.
    """
    word_count = F.zeroifnull(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN))))
    return materialize(
        documents.groupBy("doc_id", "source").agg(word_count.alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(sizes.select("source").distinct(), "sources")
    ranked_sources = add_row_numbers(sources, [F.isnull("source"), "source"])
    weight = F.get(
        F.lit(list(map(float, weight_cycle))),
        (F.col("position") % len(weight_cycle)).cast("int"),
    )
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    n_shards: int | None = None,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of `share` times the total word count in `sizes`.

    `sizes` is the output of `compute_document_sizes`. `weights` maps each `source` to a `weight`.
    Null is treated as a regular source, and sources without a positive weight are excluded. Each
    target is capped at `max_repeats` times the source size, and the excess is redistributed to the
    other sources by weight. A document is included in full if its midpoint falls within the
    target, so a source deviates from its target by at most half a document. Documents without
    words are never sampled. By default, each shard holds about `SHARD_WORDS` words. The plan is
    deterministic for the same rows and `seed`, and empty input produces an empty plan.
    """
    if share < 0 or max_repeats < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError("A mixture needs a share of 0 or more, a repeat and a shard.")
    targets = _compute_source_targets(sizes, weights, share, max_repeats)
    total_words, n_sources = targets.agg(
        F.zeroifnull(F.sum(F.ceil("target"))), F.count("*")
    ).first()
    n_shards = n_shards or max(MIN_SHARDS, math.ceil(total_words / SHARD_WORDS))
    words_per_block = 1 + total_words // min(
        n_shards * BLOCKS_PER_SHARD, _MAX_BLOCKS - n_sources
    )
    quotas = targets.withColumn("n_blocks", F.ceil(F.col("target") / words_per_block))

    sampled_df = _sample_blocks(sizes, quotas, words_per_block, max_repeats, seed)
    block_assignments = _assign_blocks_to_shards(quotas, n_shards, seed)
    shuffle_key = F.xxhash64(F.lit(seed), "epoch", "doc_id", "source")
    shard_window = Window.partitionBy("shard").orderBy(
        shuffle_key, "doc_id", "source", "epoch"
    )
    draws = skew_join(
        sampled_df, block_assignments, ["source", "rank"], nulls_match=True
    ).select(
        *sizes.columns,
        "epoch",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )
    return MixturePlan(targets, draws, n_shards)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute word targets by water-filling, so uncapped sources absorb the excess by weight."""
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        skew_join(source_sizes, weights, ["source"], "left", nulls_match=True),
        "weights",
    )
    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * max_repeats
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _sample_blocks(
    sizes: DataFrame,
    quotas: DataFrame,
    words_per_block: int,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with the permuted `rank` of its block."""
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    offsets_df = add_row_numbers(
        sizes.where("size > 0"), sort_keys, ["source"], totals={"before": "size"}
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size") / 2
    )
    block_index = div(F.floor(midpoint), words_per_block)
    rank_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), "n_blocks")
    return (
        skew_join(
            offsets_df, quotas.where("n_blocks > 0"), ["source"], nulls_match=True
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .where(midpoint < F.col("target"))
        .select(
            *sizes.columns,
            "epoch",
            F.pmod(block_index * _STRIDE + rank_offset, "n_blocks").alias("rank"),
        )
    )


def _assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Map each `source` and block `rank` to a `shard`. A tree node covers shards `[low, high)`."""

    def expand_node(node: pa.Table) -> pa.Table:
        node = node.cast(_QUOTA_SCHEMA).sort_by("source")
        return pa.concat_tables(_split_quota_node(node, _LEVELS_PER_STEP, seed))

    prepare_workers(quotas.sparkSession)
    nodes = quotas.where("n_blocks > 0").selectExpr(
        "0L AS low", f"{n_shards}L AS high", "string(source)", "0L AS first", "n_blocks"
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STEP):
        nodes = nodes.groupBy("low").applyInArrow(
            expand_node, from_arrow_schema(_QUOTA_SCHEMA)
        )
    return nodes.selectExpr(
        "source",
        "explode(sequence(first, first + n_blocks - 1)) AS rank",
        "int(low) AS shard",
    )


def _split_quota_node(node: pa.Table, levels: int, seed: int) -> Iterator[pa.Table]:
    """Split `node` recursively, up to `levels` deep, and yield the resulting nodes.

    Each split is seeded independently, so any task can reproduce it.
    """
    if not len(node):
        return
    low = node["low"][0].as_py()
    high = node["high"][0].as_py()
    if high - low == 1 or not levels:
        yield node
        return
    first_ranks = node["first"].to_numpy()
    quotas = node["n_blocks"].to_numpy()
    mid = (low + high) // 2
    n_left_blocks = int(quotas.sum()) * (mid - low) // (high - low)
    left_counts = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
        quotas, n_left_blocks
    )
    for bounds, starts, counts in (
        ((low, mid), first_ranks, left_counts),
        ((mid, high), first_ranks + left_counts, quotas - left_counts),
    ):
        columns = [
            *(np.full(len(node), bound) for bound in bounds),
            node["source"],
            starts,
            counts,
        ]
        yield from _split_quota_node(
            pa.table(columns, schema=_QUOTA_SCHEMA).filter(counts > 0), levels - 1, seed
        )
