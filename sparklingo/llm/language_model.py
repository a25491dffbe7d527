"""Score documents with count-based language models fitted on a corpus.

Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an end token. Null
texts are treated as empty. Tokens are identified by 64-bit hashes, and a score is the log10
probability of the whole text. Both models read only `doc_id` and `text`, and return one row per
input row, even if its `doc_id` is null or duplicated. A model fitted on an empty corpus scores
every text as 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparklingo.llm import bloom
from sparklingo.llm.frames import Batches, rows_to_batches, map_batches
from sparklingo.llm.words import (
    ROW_OVERHEAD_BYTES,
    TEXT_BATCH_BYTES,
    combine_hashes,
    lengths_to_offsets,
    run_start_mask,
    rebatch_by_size,
    split_words,
    unpack,
)
from sparklingo.operators.joins import skew_join
from sparklingo.session import materialize, scratch_tables

# Broadcast limits: the number of word counts (16 bytes each) and the Bloom filter size in bytes.
MAX_BROADCAST_WORDS = 1 << 20
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Composite key of a result row. It is unique unless rows share both id and text.
ROW_KEY_COLUMNS = ["doc_id", "text_key"]

_BEGIN, _END = 1, 2
_ROW_KEY_FIELDS = {"doc_id": pa.int64(), "text_key": pa.int64()}
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})
_PARTIAL_SCORE_SCHEMA = pa.schema(
    _ROW_KEY_FIELDS
    | {"n_tokens": pa.int64(), "logs": pa.float64(), "rare": pa.list_(pa.int64())}
)
_SCORE_SCHEMA = pa.schema(
    _ROW_KEY_FIELDS | {"n_tokens": pa.int64(), "score": pa.float64()}
)
_MESSAGE_SCHEMA = pa.schema(
    {"slab": pa.int64(), "segment": pa.int64(), "content": pa.binary()}
)


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """A unigram model with add-one smoothing; `counts` holds the exact `count` of each `word`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> UnigramModel:
        """Fit the model by counting all tokens in `documents`."""

        def count_tokens(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches):
                token_counts = np.unique(
                    _tokenize(batch["text"])[0].view(np.int64), return_counts=True
                )
                yield pa.record_batch(list(token_counts), schema=_WORD_COUNT_SCHEMA)

        partial_counts = map_batches(
            documents.select("text"), count_tokens, _WORD_COUNT_SCHEMA
        )
        by_word = partial_counts.where(F.col("word") != _BEGIN).groupBy("word")
        counts = materialize(by_word.agg(F.sum("count").alias("count")), "word-counts")
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    @property
    def mass(self) -> int:
        """The smoothing denominator: token count plus vocabulary size, plus 1 for unknown words."""
        return self.n_tokens + self.n_distinct + 1

    def score(
        self, documents: DataFrame, max_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return `doc_id`, `text_key`, `n_tokens`, `n_known` and `score` for each document.

        Up to `max_words` of the most frequent words are broadcast for a map-side lookup. The rest
        are looked up with a join, which is then small and has no hot keys.
        """
        frequent_words = documents.sparkSession.sparkContext.broadcast(
            self._commonest(max_words)
        )

        def score_frequent_words(batches: Batches) -> Batches:
            vocabulary = pd.Index(frequent_words.value[0])
            log_counts = np.log10(np.append(frequent_words.value[1], 0) + 1)
            for batch in rebatch_by_size(batches):
                tokens, offsets = _tokenize(batch["text"])
                vocab_indices = vocabulary.get_indexer(tokens.view(np.int64))
                rare_positions = np.flatnonzero(
                    (vocab_indices < 0) & (tokens != _BEGIN)
                )
                rare_lists = np.searchsorted(rare_positions, offsets), tokens[
                    rare_positions
                ].view(np.int64)
                log_sums = np.add.reduceat(log_counts[vocab_indices], offsets[:-1])
                columns = [
                    np.diff(offsets) - 1,
                    log_sums,
                    pa.ListArray.from_arrays(*rare_lists),
                ]
                yield pa.record_batch(
                    batch.select(ROW_KEY_COLUMNS).columns + columns,
                    schema=_PARTIAL_SCORE_SCHEMA,
                )

        partial_scores = materialize(
            map_batches(
                _select_keyed_texts(documents),
                score_frequent_words,
                _PARTIAL_SCORE_SCHEMA,
            ),
            "scores",
        )
        rare_words = partial_scores.dropDuplicates(ROW_KEY_COLUMNS).select(
            *ROW_KEY_COLUMNS, F.explode("rare").alias("word")
        )
        rare_scores = (
            skew_join(rare_words, self.counts, ["word"])
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        n_tokens = F.col("n_tokens")
        total_log_count = F.col("logs") + F.zeroifnull("rare_logs")
        return skew_join(
            partial_scores, rare_scores, ROW_KEY_COLUMNS, "left", nulls_match=True
        ).select(
            *ROW_KEY_COLUMNS,
            n_tokens,
            (n_tokens - F.size("rare") + F.zeroifnull("n_rare")).alias("n_known"),
            (total_log_count - n_tokens * F.log10(F.lit(self.mass))).alias("score"),
        )

    def _commonest(self, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect the most frequent words and their counts.

        The count cutoff is the smallest power of two that selects at most `max_words` words.
        """
        bit_length = F.length(F.bin("count"))
        histogram = dict(self.counts.groupBy(bit_length).count().collect())
        min_bit_length = next(
            cutoff
            for cutoff in range(65)
            if sum(n for n_bits, n in histogram.items() if n_bits >= cutoff)
            <= max_words
        )
        frequent_words = self.counts.where(bit_length >= min_bit_length).toArrow()
        return frequent_words["word"].to_numpy(), frequent_words["count"].to_numpy()


@dataclass(frozen=True, eq=False)
class BloomLanguageModel:
    """An interpolated n-gram model that stores all counts in a log-frequency Bloom filter."""

    counts: bloom.LogFrequencyFilter
    smoothing: _JelinekMercerSmoother

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        unigrams: UnigramModel | None = None,
        *,
        order: int = 3,
        weight: float = 0.2,
        bits_per_entry: int = 8,
        segment_keys: int = bloom.KEYS_PER_SEGMENT,
    ) -> BloomLanguageModel:
        """Fit the model by counting all n-grams of up to `order` tokens, including singletons.

        Each order whose context has been seen gets interpolation weight `weight`, and the next
        lower order gets the remainder, down to add-one smoothed unigrams. Pass `unigrams` fitted
        on the same documents to save a pass over the data.
        """
        if order < 1 or not 0 <= weight < 1:
            raise ValueError(
                "The order is 1 or more, and the weight from 0 up to but not 1."
            )
        unigrams = unigrams or UnigramModel.fit(documents)
        smoothing = _JelinekMercerSmoother(order, weight, unigrams.mass)
        counts = bloom.LogFrequencyFilter.build(
            documents,
            smoothing.keys,
            order * unigrams.n_tokens,
            bits_per_entry,
            segment_keys,
        )
        return cls(counts, smoothing)

    def score(
        self, documents: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `text_key`, `n_tokens` and `score` for each document.

        A filter of up to `max_bytes` is broadcast. A larger one stays distributed, and lookups are
        shuffled to its segments. Both strategies produce the same scores.
        """
        can_broadcast = self.counts.n_bytes <= max_bytes
        with scratch_tables(documents.sparkSession):
            scores = (
                self._score_in_place if can_broadcast else self._score_by_shuffle
            )(_select_keyed_texts(documents))
            return materialize(scores, "scores", keep=True)

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        segments = texts.sparkSession.sparkContext.broadcast(self.counts.load())
        smoothing = self.smoothing
        layout = self.counts.layout

        def score_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches, TEXT_BATCH_BYTES // 4):
                yield smoothing.score(batch, layout, segments.value.levels)

        return map_batches(texts, score_batches, _SCORE_SCHEMA)

    def _score_by_shuffle(self, texts: DataFrame) -> DataFrame:
        """Score documents in batches, shuffling each batch's distinct n-grams to the segments."""
        smoothing = self.smoothing
        layout = self.counts.layout

        def build_requests(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            addresses = np.sort(
                layout.addresses(smoothing.keys(pa.concat_batches(batches)["text"]))
            )
            parts = bloom.split_by_segment(addresses[run_start_mask(addresses)])
            yield from rows_to_batches(
                ((key[0].as_py(), *part[:2]) for part in parts), _MESSAGE_SCHEMA
            )

        def probe_segment(
            key: tuple, requests: pa.Table, segment_table: pa.Table
        ) -> pa.Table:
            segment = key[0].as_py()
            payloads = requests["content"].to_pylist()
            bits = np.frombuffer(b"".join(segment_table["bits"].to_pylist()), np.uint8)
            segment_range = bloom.SegmentRange(
                layout, bits, lengths_to_offsets([len(bits)]), segment
            )
            levels = segment_range.levels(
                segment << 32 | np.concatenate([unpack(b""), *map(unpack, payloads)])
            )
            parts = np.split(
                levels, lengths_to_offsets([len(payload) // 4 for payload in payloads])
            )[1:-1]
            columns = [
                requests["slab"],
                requests["segment"],
                [part.tobytes() for part in parts],
            ]
            return pa.table(columns, schema=_MESSAGE_SCHEMA)

        def score_batch(text_table: pa.Table, responses: pa.Table) -> pa.Table:
            levels = b"".join(responses.sort_by("segment")["content"].to_pylist())
            batch = pa.concat_batches(text_table.to_batches())
            scored = smoothing.score(
                batch, layout, lambda _: np.frombuffer(levels, np.uint8)
            )
            return pa.Table.from_batches([scored])

        row_bytes = F.zeroifnull(F.octet_length("text")) + ROW_OVERHEAD_BYTES
        n_bytes = texts.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
        batch_id = F.pmod(
            F.xxhash64(*ROW_KEY_COLUMNS), F.lit(1 + n_bytes // TEXT_BATCH_BYTES)
        )
        by_batch = (
            texts.withColumn("slab", batch_id)
            .repartition("slab")
            .distinct()
            .groupBy("slab")
        )
        message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
        segments = self.counts.table.groupBy("segment")
        requests = by_batch.applyInArrow(build_requests, message_schema).groupBy(
            "segment"
        )
        responses = materialize(
            requests.cogroup(segments).applyInArrow(probe_segment, message_schema),
            "levels",
        )
        cogrouped = by_batch.cogroup(responses.groupBy("slab"))
        scores = cogrouped.applyInArrow(score_batch, from_arrow_schema(_SCORE_SCHEMA))
        return skew_join(
            texts.select(*ROW_KEY_COLUMNS), scores, ROW_KEY_COLUMNS, nulls_match=True
        )


@dataclass(frozen=True)
class _JelinekMercerSmoother:
    """Jelinek-Mercer smoothing over quantized counts."""

    order: int
    weight: float
    unigram_mass: int

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the hash of every n-gram occurrence in `texts`."""
        keys, is_valid = self._ngrams(*_tokenize(texts))
        return keys[is_valid]

    def score(
        self,
        batch: pa.RecordBatch,
        layout: bloom.FilterLayout,
        probe: Callable[[np.ndarray], np.ndarray],
    ) -> pa.RecordBatch:
        """Score a batch; `probe` maps its sorted, distinct addresses to quantized count levels."""
        tokens, offsets = _tokenize(batch["text"])
        keys, is_valid = self._ngrams(tokens, offsets)
        addresses, inverse = np.unique(
            layout.addresses(keys[is_valid]), return_inverse=True
        )
        levels = np.zeros(keys.shape, np.uint8)
        levels[is_valid] = probe(addresses)[inverse]

        capped_level = levels[0]
        probs = np.minimum(
            (bloom.dequantize_levels(capped_level) + 1) / self.unigram_mass, 1
        )
        for level in levels[1:]:
            # An n-gram cannot be more frequent than its prefix or suffix, so capping its count at
            # theirs removes most false positives.
            context_level = np.roll(capped_level, 1)
            capped_level = np.minimum(level, np.minimum(capped_level, context_level))
            ngram_probs = bloom.dequantize_levels(capped_level) / np.maximum(
                bloom.dequantize_levels(context_level), 1
            )
            probs += self.weight * (context_level > 0) * (ngram_probs - probs)
        probs[offsets[:-1]] = 1
        columns = [np.diff(offsets) - 1, np.add.reduceat(np.log10(probs), offsets[:-1])]
        return pa.record_batch(
            batch.select(ROW_KEY_COLUMNS).columns + columns, schema=_SCORE_SCHEMA
        )

    def _ngrams(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes by order and end position, and a mask of those within one text."""
        keys = np.empty((self.order, len(tokens)), np.uint64)
        keys[0] = combine_hashes(tokens, 0)
        for length in range(1, self.order):
            keys[length] = combine_hashes(np.roll(keys[length - 1], 1), tokens)
        positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
        return keys, positions >= np.arange(self.order)[:, None]


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    text_key = F.xxhash64("text").alias("text_key")
    return documents.select(F.col("doc_id").cast("long"), text_key, "text")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of each text within it.

    Each text starts with a begin token, which serves only as context.
    """
    words = split_words(texts)
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _BEGIN
    tokens[words.places(offsets[:-1] + 1)] = words.hashes()
    return tokens, offsets
