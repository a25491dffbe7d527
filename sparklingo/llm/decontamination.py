"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a suffix array per shard.
Every suffix of every benchmark item is binary-searched in every shard, and its occurrences are
extended to maximal exact matches. The corpus is never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import div
from sparklingo.llm.frames import Batches, map_batches
from sparklingo.llm.suffix_array import SuffixArray
from sparklingo.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    split_words,
)
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import materialize, prepare_workers

# The benchmark is broadcast in blocks of this size, plus at most one item.
# Each block requires one pass over the corpus.
BLOCK_BYTES = 16 * 1024 * 1024
# All non-alphanumeric ASCII characters are word separators.
SEPARATORS = "".join(
    sorted(set(map(chr, range(128))) - set(string.ascii_letters + string.digits))
)

_ROW_KEY_COLUMNS = ["doc_id", "text_key"]
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "n_words": pa.int64(),
        "matches": pa.list_(_MATCH_TYPE),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row, describing its overlap with `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with only A-Z lowercased. `matches`
    lists every maximal exact match of at least `window` words, or of a whole shorter item: its
    `start` and `length` in words, the `item_id` as a string and the `item_start`. The other
    columns are `doc_id`, `text_key`, `n_words`, `n_hit` (words covered by a match),
    `longest_match`, the sorted distinct `items`, and `contaminated`.

    Null texts have no words and match nothing. An item with a null ID counts as contamination but
    is omitted from `items`. Duplicate items count once; duplicate documents and documents with null
    IDs each keep their row. With an empty benchmark every document is clean. Other input columns
    are ignored.
    """
    if window < 1:
        raise ValueError("A window needs a word.")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    block_results = (
        _search_benchmark_block(texts, block, window)
        for block in _blocks(benchmark, block_bytes)
    )
    results = next(block_results)
    remaining_hits = [
        materialize(hits.filter("size(matches) > 0"), "hits") for hits in block_results
    ]
    if remaining_hits:
        extra_matches = reduce(DataFrame.union, remaining_hits).groupBy(
            *_ROW_KEY_COLUMNS
        )
        extra_matches = extra_matches.agg(
            F.flatten(F.collect_set("matches")).alias("more")
        )
        results = skew_join(
            results, extra_matches, _ROW_KEY_COLUMNS, "left", nulls_match=True
        )
        results = results.withColumn(
            "matches", F.nvl2("more", F.concat("matches", "more"), "matches")
        )

    results = results.withColumn("matches", F.array_distinct(F.sort_array("matches")))
    return results.select(
        *_ROW_KEY_COLUMNS,
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
        F.sort_array(F.array_distinct(F.array_compact("matches.item_id"))).alias(
            "items"
        ),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of `documents` that `find_contamination` would flag, keeping all columns.

    Each row is filtered by the task that finds its match, which avoids a join on document IDs.
    """
    if window < 1:
        raise ValueError("A window needs a word.")
    blocks = _blocks(benchmark, block_bytes)
    clean_docs = _drop_matching_documents(documents, next(blocks), window)
    for block in blocks:
        # Materialize between passes so that no task holds more than one block.
        clean_docs = _drop_matching_documents(
            materialize(clean_docs, "partly-clean"), block, window
        )
    return clean_docs


@dataclass(frozen=True)
class _BenchmarkBlock:
    """The item IDs and tokenized texts of one benchmark block."""

    ids: pa.Array
    words: TokenizedTexts


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_BenchmarkBlock]:
    """Split the benchmark into one or more blocks, each small enough to broadcast."""
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 16
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    items = items.withColumn("size", item_bytes)
    total_bytes = items.agg(F.zeroifnull(F.sum("size"))).first()[0]
    block_dfs = [items]
    if total_bytes > block_bytes:
        sort_keys = [F.xxhash64("item_id", "text")]
        with_offsets = materialize(
            add_row_numbers(items, sort_keys, totals={"before": "size"}), "benchmark"
        )
        block_id = div(F.col("before"), block_bytes)
        block_dfs = [
            with_offsets.filter(block_id == i)
            for (i,) in with_offsets.select(block_id).distinct().collect()
        ]
    for block_df in block_dfs:
        table = block_df.toArrow()
        yield _BenchmarkBlock(
            table["item_id"].combine_chunks(), _tokenize(table["text"].combine_chunks())
        )


def _search_benchmark_block(
    texts: DataFrame, block: _BenchmarkBlock, window: int
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Batches) -> Batches:
        for shard in rebatch_by_size(batches):
            words = _tokenize(shard["text"])
            columns = [
                words.counts,
                _find_shard_matches(words, broadcast_block.value, window),
            ]
            yield pa.record_batch(
                shard.select(_ROW_KEY_COLUMNS).columns + columns,
                schema=_SEARCH_RESULT_SCHEMA,
            )

    return map_batches(texts, search_partition, _SEARCH_RESULT_SCHEMA)


def _drop_matching_documents(
    documents: DataFrame, block: _BenchmarkBlock, window: int
) -> DataFrame:
    prepare_workers(documents.sparkSession)
    broadcast_block = documents.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("int")
    def count_matches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard in rebatch_by_size(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield _find_shard_matches(
                _tokenize(shard["text"]), broadcast_block.value, window
            ).value_lengths()

    return documents.filter(count_matches("text") == 0)


def _find_shard_matches(
    words: TokenizedTexts, block: _BenchmarkBlock, window: int
) -> pa.ListArray:
    """Return the list of benchmark matches for each document in a shard."""
    # End each document with a unique sentinel and each item with -1, so no match crosses a boundary.
    doc_starts = lengths_to_offsets(words.counts + 1)
    symbols = np.empty(doc_starts[-1], np.int64)
    symbols[words.places(doc_starts[:-1])] = words.ids
    symbols[doc_starts[1:] - 1] = len(words.vocabulary) + np.arange(len(words.counts))

    item_lengths = block.words.counts
    item_starts = lengths_to_offsets(item_lengths + 1)
    shard_word_ids = (
        pc.index_in(block.words.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    pattern = np.full(item_starts[-1], -1)
    pattern[block.words.places(item_starts[:-1])] = shard_word_ids[block.words.ids]

    min_lengths = np.minimum(item_lengths, window)
    n_suffixes = np.where(item_lengths > 0, item_lengths - min_lengths + 1, 0)
    suffixes = concat_ranges(item_starts[:-1], n_suffixes), np.repeat(
        min_lengths, n_suffixes
    )
    raw_matches = SuffixArray(symbols).maximal_matches(pattern, *suffixes)
    raw_matches = np.concatenate([np.empty((0, 3), np.int64), *raw_matches])
    pattern_pos, shard_pos, lengths = raw_matches[np.argsort(raw_matches[:, 1])].T

    doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
    item_idx = np.searchsorted(item_starts, pattern_pos, "right") - 1
    fields = [
        shard_pos - doc_starts[doc_idx],
        lengths,
        block.ids.take(item_idx),
        pattern_pos - item_starts[item_idx],
    ]
    matches = pa.StructArray.from_arrays(
        fields, [field.name for field in _MATCH_TYPE]
    ).cast(_MATCH_TYPE)
    return pa.ListArray.from_arrays(np.searchsorted(shard_pos, doc_starts), matches)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, SEPARATORS)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        total = acc["total"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(total.alias("total"), end.alias("end"))

    initial_value = F.expr("named_struct('total', 0L, 'end', 0L)")
    return F.aggregate(matches, initial_value, merge_match, lambda acc: acc["total"])
