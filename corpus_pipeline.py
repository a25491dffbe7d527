"""Corpus pipeline from raw documents to training shards: filter, dedupe, decontaminate, mix, shard.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Each
result is materialized as Parquet on shared storage and read back, so losing an executor does not
trigger recomputation of completed stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklingo.llm import decontamination, jaccard, mixing, quality, queries, sharding
from sparklingo.session import materialize, scratch_tables, new_scratch_dir


def keep_usual_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-gram of a benchmark item, or a shorter item in full."""
    return decontamination.decontaminate(
        docs, queries.read_benchmark(spark, sf_dir), window=10
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving total corpus size."""
    sizes = mixing.compute_document_sizes(docs)
    mix = mixing.mix_sources(
        sizes, mixing.assign_cyclic_weights(sizes, queries.WEIGHT_CYCLE)
    )
    return mix.apply(docs, placed=False)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's `shard` and `position` within it, balancing shards by byte size."""
    return sharding.shard_documents(
        docs, queries.N_SHARDS, new_scratch_dir(spark, "slots")
    )


STAGES = [
    ("quality", keep_usual_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, retaining only the final output."""
    docs = queries.read_documents(spark, sf_dir)
    with scratch_tables(spark):
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), name, keep=name == STAGES[-1][0]
            )
    return docs
