"""Predefined corpus jobs. Each applies one operator to a full table and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.llm import (
    decontamination,
    jaccard,
    line_dedup,
    mixing,
    pii,
    quality,
    sharding,
    warc,
)
from sparklingo.llm.language_model import (
    ROW_KEY_COLUMNS,
    BloomLanguageModel,
    UnigramModel,
)
from sparklingo.operators.joins import skew_join
from sparklingo.session import new_scratch_dir
from sparklingo.sources.tables import read_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (5, 2, 1)
N_SHARDS = 24
# A line that appears in at least this many documents is boilerplate, regardless of its length.
BOILERPLATE_MIN_DOCUMENTS = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if its file layout would leave cores idle."""
    return read_table(spark, data_dir, "documents", spread=True)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return read_table(spark, data_dir, "pages", spread=True, schema=PAGES_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that training data must not contain. IDs may be of any type."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard.jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document (`taken`) for a corpus-sized mixture."""
    sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    plan = mixing.mix_sources(sizes, mixing.assign_cyclic_weights(sizes, WEIGHT_CYCLE))
    placements = F.sort_array(F.collect_list(F.concat_ws(":", "shard", "position")))
    sampled_df = plan.draws.groupBy("doc_id", "source").agg(
        F.sum("size").alias("taken"), F.array_join(placements, ",").alias("places")
    )
    documents = skew_join(sizes, plan.targets, ["source"], nulls_match=True)
    return skew_join(
        documents, sampled_df, ["doc_id", "source"], "left", nulls_match=True
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "places",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with unigram and trigram models, holding out 1/7 from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_df = documents.filter(~is_held_out)
    unigram_model = UnigramModel.fit(train_df)
    unigram_scores = unigram_model.score(documents).withColumnRenamed(
        "score", "base_score"
    )
    trigram_scores = BloomLanguageModel.fit(train_df, unigram_model).score(documents)
    trigram_scores = trigram_scores.groupBy(*ROW_KEY_COLUMNS).agg(
        F.min("score").alias("score")
    )
    return skew_join(
        unigram_scores, trigram_scores, ROW_KEY_COLUMNS, nulls_match=True
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, matching on 10-grams or whole items."""
    documents = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return decontamination.find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its cohort's quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages to `archive_dir`, look each up by URL, and return its record metadata."""
    pages = read_pages(spark, data_dir)
    archive = warc.write_archive(
        pages, archive_dir or new_scratch_dir(spark, "archive")
    )
    return archive.read(archive.captures_of(pages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, storing the slot maps in `slot_map_dir`."""
    documents = read_table(spark, data_dir, "documents")
    checksum = F.zeroifnull(F.crc32("text"))
    sharded_df = sharding.shard_documents(
        documents.withColumn("text_crc32", checksum),
        N_SHARDS,
        slot_map_dir or new_scratch_dir(spark, "slots"),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines and runs of 3 lines or 200 characters, keeping first copies."""
    documents = read_documents(spark, data_dir)
    deduplicated_df = line_dedup.drop_repeated_lines(
        documents, min_documents=BOILERPLATE_MIN_DOCUMENTS
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated_df.select("doc_id", n_removed, "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind and all PII spans as `kind:start:end`."""
    documents = read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return pii.detect_pii(documents, pii.train_detector(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )
