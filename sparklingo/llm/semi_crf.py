"""A semi-Markov conditional random field for bounded-length entities (Sarawagi and Cohen, 2004).

A line is segmented into non-entity tokens, which score 0, and entities of any type with up to
`MAX_SPAN_TOKENS` tokens. An entity's score is the sum of the weights for the words and shapes at
its start, inside it and at its end, for its context tokens, and for its span-level features.
Adjacent entities also get a transition weight for their pair of types. Viterbi decoding selects
the highest-scoring segmentation, so boundaries and types are predicted jointly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from sparklingo.llm.span_features import (
    CONTEXT,
    MAX_SPAN_TOKENS,
    Lexicon,
    Tokens,
    features_without_digits,
)
from sparklingo.llm.words import lengths_to_offsets

# Token roles relative to a span: first token or left context, inside, last token, right context.
_OPENING = range(CONTEXT + 1)
_INSIDE = CONTEXT + 1
_LAST = CONTEXT + 2
_AFTER = CONTEXT + 3
_SPAN_LENGTHS = np.arange(1, MAX_SPAN_TOKENS + 1)
_TEXT_SEPARATOR = "\n" * CONTEXT
_IMPOSSIBLE_SCORE = -1e4
_WINDOW_TOKENS = 8192


class Span(NamedTuple):
    """An entity covering the code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A short training text with all of its entities labeled."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class _WeightTable:
    """Weights for each frequent value of a feature; rare and unseen values share the last row."""

    values: pd.Index
    weights: np.ndarray

    @classmethod
    def of(
        cls, observed: np.ndarray, min_count: int, shape: tuple[int, ...]
    ) -> _WeightTable:
        values, counts = np.unique(observed, return_counts=True)
        values = values[counts >= min_count]
        return cls(pd.Index(values), np.zeros((len(values) + 1, *shape), np.float32))

    def rows(self, values: np.ndarray) -> np.ndarray:
        return self.values.get_indexer(values.ravel()).reshape(values.shape) % len(
            self.weights
        )


@dataclass(frozen=True)
class SemiMarkovCRF:
    """The weights of a trained model: roughly 1 MB, bounded by the size of the training set."""

    kinds: Sequence[str]
    lexicon: Lexicon
    words: _WeightTable
    shapes: _WeightTable
    wholes: Sequence[_WeightTable]
    touching: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        word_classes: Sequence[Sequence[str]] = (),
        epochs: int = 3,
        batch_size: int = 64,
        learning_rate: float = 0.4,
    ) -> SemiMarkovCRF:
        """Maximize the conditional likelihood of the labeled segmentations using AdaGrad.

        Spans that are too long or not aligned with token boundaries are treated as non-entity text.
        """
        kinds = sorted({span.kind for example in examples for span in example.spans})
        examples = sorted(examples, key=lambda example: len(example.text))
        lexicon = Lexicon.of(word_classes)
        batches = [
            _TrainingBatch.of(examples[start : start + batch_size], kinds, lexicon)
            for start in range(0, len(examples), batch_size)
        ]
        role_dims = (_AFTER + 1, len(kinds))
        gold_features = zip(*([f[b.gold[:2]] for f in b.wholes] for b in batches))
        model = cls(
            kinds,
            lexicon,
            _WeightTable.of(
                np.concatenate([batch.tokens.word for batch in batches]), 8, role_dims
            ),
            _WeightTable.of(
                np.concatenate([batch.tokens.shape for batch in batches]), 2, role_dims
            ),
            [
                _WeightTable.of(np.concatenate(values), 2, (len(kinds),))
                for values in gold_features
            ],
            np.zeros((len(kinds), len(kinds)), np.float32),
        )
        tables = [model.words, model.shapes, *model.wholes]
        weights = [*(table.weights for table in tables), model.touching]
        sq_sums = [np.ones_like(weight) for weight in weights]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for index in rng.permutation(len(batches)):
                for weight, sq_sum, grad in zip(
                    weights, sq_sums, model._gradient(batches[index])
                ):
                    sq_sum += grad**2
                    weight += learning_rate * grad / np.sqrt(sq_sum)
        return model

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each text."""
        tokens, text_starts = _tokenize_concatenated(texts, self.lexicon)
        candidates = []
        for start in range(0, len(tokens), _WINDOW_TOKENS):
            candidates += self._candidates(
                tokens, start, min(start + _WINDOW_TOKENS, len(tokens))
            )
        entities: list[list[Span]] = [[] for _ in texts]
        for first, stop, kind in viterbi_decode(candidates, self.touching):
            idx = int(np.searchsorted(text_starts, tokens.starts[first], "right")) - 1
            bounds = tokens.starts[first], tokens.ends[stop - 1]
            entities[idx].append(
                Span(self.kinds[kind], *(int(b - text_starts[idx]) for b in bounds))
            )
        return entities

    def _candidates(self, tokens: Tokens, start: int, stop: int) -> list[tuple]:
        """Return the spans starting in [`start`, `stop`) that could be in the best segmentation.

        A span whose score is too low for transition weights to offset always loses to non-entity
        text. Where no digit is within range, an upper bound on the span-level weights prunes
        nearly all such spans before their features are computed.
        """
        threshold = -2 * max(float(self.touching.max()), 0)
        start_scores, end_scores = self._boundary_scores(
            *self._token_rows(tokens, start, stop)
        )
        end_bound = np.full_like(start_scores, _IMPOSSIBLE_SCORE)
        for step, bound in enumerate(self._bounds_without_digits):
            np.maximum(
                end_bound,
                end_scores[step : step + len(start_scores)] + bound,
                out=end_bound,
            )
        has_digits = tokens.digits(np.arange(start, stop), MAX_SPAN_TOKENS) > 0
        unpruned = np.flatnonzero(
            has_digits | (start_scores + end_bound > threshold).any(axis=1)
        )
        features = tokens.whole_span_features(start + unpruned)
        scores = self._span_scores(
            start_scores, end_scores, unpruned, self._whole_rows(features)
        )
        scores[~tokens.allows(start + unpruned[:, None], _SPAN_LENGTHS)] = (
            _IMPOSSIBLE_SCORE
        )
        idx, length, kind = np.nonzero(scores > threshold)
        first = start + unpruned[idx]
        columns = first, first + length + 1, kind, scores[idx, length, kind]
        return list(zip(*(column.tolist() for column in columns)))

    @cached_property
    def _bounds_without_digits(self) -> np.ndarray:
        """Upper bounds on the span-level score of a span without digits, by length and type."""
        return sum(
            (
                table.weights.max(axis=0)
                if values is None
                else table.weights[table.rows(values)]
            )
            for table, values in zip(self.wholes, features_without_digits())
        )

    def _token_rows(
        self, tokens: Tokens, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up weight table rows for all tokens that affect a span starting in this range."""
        window = np.arange(start - CONTEXT, stop + MAX_SPAN_TOKENS).clip(
            0, len(tokens) - 1
        )
        return self.words.rows(tokens.word[window]), self.shapes.rows(
            tokens.shape[window]
        )

    def _whole_rows(self, features: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [table.rows(values) for table, values in zip(self.wholes, features)]

    def _boundary_scores(
        self, word_rows: np.ndarray, shape_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the scores for starting and for ending a span, by token and entity type.

        The weights of the tokens inside the span are included as a difference of prefix sums.
        """
        by_role = self.words.weights.take(word_rows, axis=0)
        by_role += self.shapes.weights.take(shape_rows, axis=0)
        by_role = np.ascontiguousarray(by_role.transpose(1, 0, 2))
        n_starts = len(word_rows) - CONTEXT - MAX_SPAN_TOKENS
        prefix_sums = np.cumsum(by_role[_INSIDE], axis=0, dtype=np.float64)
        start_scores = sum(by_role[lag, CONTEXT - lag :][:n_starts] for lag in _OPENING)
        end_scores = prefix_sums[CONTEXT:-1] + (
            by_role[_LAST, CONTEXT:-1] + by_role[_AFTER, CONTEXT + 1 :]
        )
        return start_scores - prefix_sums[CONTEXT - 1 :][:n_starts], end_scores

    def _span_scores(
        self,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
        first: np.ndarray,
        span_rows: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Score every span, indexed by `first` token, length and entity type."""
        scores = start_scores[first, None] + end_scores.take(
            first[:, None] + _SPAN_LENGTHS - 1, axis=0
        )
        for table, rows in zip(self.wholes, span_rows):
            scores += table.weights.take(rows, axis=0)
        return scores

    def _gradient(self, batch: _TrainingBatch) -> list[np.ndarray]:
        """Compute the log-likelihood gradient: observed minus expected feature counts."""
        n = len(batch.tokens)
        first = np.arange(n)
        span_rows = self._whole_rows(batch.wholes)
        word_rows, shape_rows = self._token_rows(batch.tokens, 0, n)
        scores = self._span_scores(
            *self._boundary_scores(word_rows, shape_rows), first, span_rows
        )
        scores[~batch.tokens.allows(first[:, None], _SPAN_LENGTHS)] = _IMPOSSIBLE_SCORE

        marginals, transition_counts = compute_span_marginals(
            scores[batch.grid], self.touching
        )
        span_grad = np.zeros_like(scores)
        span_grad[batch.grid] = -marginals
        span_grad[batch.gold] += 1
        pos, length, kind = batch.gold
        is_adjacent = pos[1:] == (pos + length + 1)[:-1]
        np.subtract.at(
            transition_counts, (kind[:-1][is_adjacent], kind[1:][is_adjacent]), 1
        )

        start_grad, end_grad = np.zeros((2, len(word_rows), len(self.kinds)))
        start_grad[CONTEXT:][:n] = span_grad.sum(axis=1)
        for step in range(MAX_SPAN_TOKENS):
            end_grad[CONTEXT + step :][:n] += span_grad[:, step]
        after_grad = np.roll(end_grad, 1, axis=0)
        left_grads = [np.roll(start_grad, -lag, axis=0) for lag in _OPENING]
        by_role = np.stack(
            [
                *left_grads,
                np.cumsum(start_grad - after_grad, axis=0),
                end_grad,
                after_grad,
            ],
            axis=1,
        )
        table_grads = [
            (self.words, word_rows, by_role),
            (self.shapes, shape_rows, by_role),
        ]
        table_grads += [
            (table, rows, span_grad) for table, rows in zip(self.wholes, span_rows)
        ]
        return [*(_sum_by_row(*args) for args in table_grads), -transition_counts]


def viterbi_decode(candidates: Sequence[tuple], transitions: np.ndarray) -> list[tuple]:
    """Decode (first, stop, kind, score) candidates, sorted by first, into (first, stop, kind)."""
    # A path is a score and a linked list of its entities in reverse order.
    best_path: tuple = (0.0, None)
    paths_by_end: dict[int, list[tuple]] = defaultdict(list)
    for first, stop, kind, score in candidates:
        for earlier_end in [end for end in paths_by_end if end < first]:
            best_path = max(
                [best_path, *paths_by_end.pop(earlier_end)], key=lambda path: path[0]
            )
        adjacent = [
            (total + transitions[node[2], kind], node)
            for total, node in paths_by_end.get(first, ())
        ]
        total, node = max([best_path, *adjacent], key=lambda path: path[0])
        paths_by_end[stop].append((total + score, (first, stop, kind, node)))
    paths = [best_path, *(path for paths in paths_by_end.values() for path in paths)]
    node, entities = max(paths, key=lambda path: path[0])[1], []
    while node:
        entities.append(node[:3])
        node = node[3]
    return entities[::-1]


def compute_span_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over `scores`, indexed by first token, line, length and entity type.

    Returns the marginal probability of every span and the expected count of each transition
    between adjacent entities.
    """
    n_tokens, n_lines, n_lengths, n_kinds = scores.shape
    # The last state represents a non-entity token.
    exp_trans = np.exp(np.pad(transitions, (0, 1)).astype(np.float64))
    weights = np.exp(scores)
    alpha, beta = np.zeros((2, n_tokens + n_lengths + 1, n_lines, n_kinds + 1))
    alpha[0, :, -1] = beta[n_tokens] = 1
    for t in range(n_tokens):
        incoming = alpha[t] @ exp_trans
        alpha[t + 1, :, -1] = incoming[:, -1]
        alpha_window = alpha[t + 1 : t + 1 + n_lengths, :, :-1]
        alpha_window += incoming[:, :-1] * weights[t].transpose(1, 0, 2)
    for t in reversed(range(n_tokens)):
        weights[t] *= beta[t + 1 : t + 1 + n_lengths, :, :-1].transpose(1, 0, 2)
        beta[t] = (
            np.column_stack([weights[t].sum(axis=1), beta[t + 1, :, -1]]) @ exp_trans.T
        )
    alpha_norm = alpha[:n_tokens] / alpha[n_tokens].sum(axis=1, keepdims=True)
    transition_counts = (
        np.einsum("tlj,tlk->jk", alpha_norm[..., :-1], weights.sum(axis=2))
        * exp_trans[:-1, :-1]
    )
    return (alpha_norm @ exp_trans)[:, :, None, :-1] * weights, transition_counts


@dataclass(frozen=True)
class _TrainingBatch:
    """Batched examples. `grid` has a column of token indices for each; `gold` indexes the spans."""

    tokens: Tokens
    wholes: Sequence[np.ndarray]
    grid: np.ndarray
    gold: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(
        cls, examples: Sequence[Example], kinds: Sequence[str], lexicon: Lexicon
    ) -> _TrainingBatch:
        tokens, text_starts = _tokenize_concatenated(
            [example.text for example in examples], lexicon
        )
        bounds = np.searchsorted(tokens.starts, text_starts)
        grid = np.minimum(
            bounds[:-1] + np.arange(np.diff(bounds).max())[:, None], bounds[1:] - 1
        )
        spans = sorted(
            (offset + span.start, offset + span.end, kinds.index(span.kind))
            for example, offset in zip(examples, text_starts)
            for span in example.spans
        )
        starts, ends, kind = np.array(spans, np.int64).reshape(-1, 3).T
        first = np.searchsorted(tokens.starts, starts)
        last = np.searchsorted(tokens.ends, ends)
        is_valid = (tokens.starts[first] == starts) & (tokens.ends[last] == ends)
        is_valid &= (last - first < MAX_SPAN_TOKENS) & tokens.allows(
            first, last - first + 1
        )
        gold = first[is_valid], (last - first)[is_valid], kind[is_valid]
        return cls(
            tokens, tokens.whole_span_features(np.arange(len(tokens))), grid, gold
        )


def _tokenize_concatenated(
    texts: Sequence[str], lexicon: Lexicon
) -> tuple[Tokens, np.ndarray]:
    """Tokenize texts together, padded so that they share no context; also return their offsets."""
    starts = lengths_to_offsets(
        [len(text) + len(_TEXT_SEPARATOR) for text in texts]
    ) + len(_TEXT_SEPARATOR)
    return lexicon.mark(Tokens.of(_TEXT_SEPARATOR.join(["", *texts, ""]))), starts


def _sum_by_row(
    table: _WeightTable, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    columns = values.reshape(rows.size, -1).T
    sums = [np.bincount(rows.ravel(), column, len(table.weights)) for column in columns]
    return np.column_stack(sums).reshape(table.weights.shape)
