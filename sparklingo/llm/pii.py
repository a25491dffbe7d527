"""Detection and masking of personally identifiable information (PII).

Strict regexes detect email and IP addresses, card numbers and international phone numbers. A
semi-Markov CRF detects what the regexes miss: names, street addresses, secrets, and loosely
formatted account numbers and contact details. Detection runs per partition, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.llm.pii_examples import WORD_CLASSES, generate_synthetic_examples
from sparklingo.llm.semi_crf import SemiMarkovCRF, Span
from sparklingo.llm.words import rebatch_by_size
from sparklingo.session import prepare_workers

N_EXAMPLES = 6000
N_BACKGROUND_TEXTS = 2000
# Matches a single-line snippet that starts and ends on a word boundary.
_SNIPPET_PATTERN = r"(?<!\S)\S.{0,300}(?!\S)"
_BATCH_BYTES = 128 * 1024
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 8 <= sum(map(str.isdigit, match[0])) <= 15


# Maps each PII kind to a regex and a match validator. The first two regexes also consume
# incomplete candidates, so a long run is scanned once instead of once per starting character.
_PATTERN_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        itemgetter(1),
    ),
    "ip": (
        r"[0-9][0-9]*+((?:\.[0-9]++){3})?",
        lambda match: match[1] and _is_ip(match),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = list(_PATTERN_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERN_RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def train_detector(
    documents: DataFrame,
    n_examples: int = N_EXAMPLES,
    n_background_texts: int = N_BACKGROUND_TEXTS,
    seed: int = 0,
) -> SemiMarkovCRF:
    """Train a PII model on the driver, using `n_examples` synthetic labelled examples.

    Examples are generated by inserting synthetic entities into up to `n_background_texts` corpus
    snippets, which are sampled by hash and contain no digit or `@`. To train on your own labelled
    data, call `SemiMarkovCRF.fit` instead.
    """
    # Downsample before the limit; otherwise every task would send a full sample's worth of rows.
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(documents.count() + 1)
    )
    snippet = F.explode(F.regexp_extract_all("text", F.lit(_SNIPPET_PATTERN), 0)).alias(
        "stretch"
    )
    clean_df = (
        documents.filter(hash_bucket < n_background_texts)
        .select(snippet)
        .filter("stretch NOT RLIKE '[0-9@]'")
    )
    sample_df = (
        clean_df.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "stretch"))
        .limit(n_background_texts)
    )
    background_texts = [row.stretch for row in sample_df.collect()]
    return SemiMarkovCRF.fit(
        list(generate_synthetic_examples(background_texts, n_examples, seed)),
        WORD_CLASSES,
    )


def detect_pii(documents: DataFrame, detector: SemiMarkovCRF) -> DataFrame:
    """Add a `pii` array column of spans, each with a `kind`, `start` and exclusive `end`.

    Offsets are in code points. Regex spans come first, in `PATTERN_KINDS` order. Model spans
    follow, sorted by kind, unless they are fully covered by regex spans. Within a kind, spans are
    sorted by start. Null or empty text has no spans. Rows are processed independently, so IDs,
    duplicates and other columns do not affect the result.
    """
    prepare_workers(documents.sparkSession)

    def combine_spans(text: str, model_spans: list[Span]) -> list[Span]:
        pattern_spans = find_pattern_spans(text)
        covered = bytearray(len(text) if model_spans else 0)
        for _, start, end in pattern_spans if model_spans else ():
            covered[start:end] = b"\1" * (end - start)
        return pattern_spans + sorted(
            span for span in model_spans if not all(covered[span.start : span.end])
        )

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find_spans(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_array in text_arrays:
            spans_per_row = []
            for batch in rebatch_by_size(
                [pa.record_batch({"text": text_array})], _BATCH_BYTES
            ):
                encoded_texts = (
                    batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
                )
                texts = [text.decode(errors="replace") for text in encoded_texts]
                spans_per_row += map(combine_spans, texts, detector.find(texts))
            yield pa.array(spans_per_row, _SPANS_TYPE)

    return documents.withColumn("pii", find_spans("text"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its kind, e.g. `<email>`. Overlapping spans are merged."""
    sorted_spans = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )

    def mask_next_span(acc: Column, span: Column) -> Column:
        prefix = F.substr(text, acc["at"] + 1, span["start"] - acc["at"])
        segment = F.when(
            span["start"] >= acc["at"], F.format_string("%s<%s>", prefix, span["kind"])
        )
        next_offset = F.greatest(acc["at"], span["end"])
        return F.struct(
            F.concat_ws("", acc["text"], segment).alias("text"), next_offset.alias("at")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["at"] + 1))

    return F.aggregate(
        sorted_spans,
        F.expr("named_struct('text', '', 'at', 0)"),
        mask_next_span,
        append_remainder,
    )
