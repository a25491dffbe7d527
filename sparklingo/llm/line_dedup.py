"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

A *window* is the shortest run starting or ending at a given line that is long enough to count as
a duplicate. Its *fingerprint* is the line with the smallest hash. Identical windows select the
same line, so every duplicate run is guaranteed to share a fingerprint with its earlier occurrence,
and only fingerprints need to be joined. Each fingerprint stores the hashes of the surrounding
lines, which are used to extend a match in both directions. Adjacent fingerprints are at most one
window apart, so their matches together cover the whole run.

Each occurrence of a fingerprint is joined only with the first occurrence, never with all of them.
A line that appears in a third of the corpus therefore costs no more than any other.

A short line that repeats on its own does not fill a window. Such boilerplate is detected from the
exact document frequency of each line.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.llm.frames import WHITE_SPACE, join_on_expressions, let
from sparklingo.operators.joins import skew_join
from sparklingo.session import materialize, scratch_tables

_MAX_DOC_ID = 2**63 - 1


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove duplicate lines from each row's `text` and list their numbers in `removed_lines`.

    A run of consecutive lines is a duplicate if it has at least `min_lines` lines or `min_chars`
    characters and also starts at an earlier position: in a document with a smaller `doc_id`, or
    earlier in the same document. Lines are split on `\\n`, numbered from 0, and compared by a
    64-bit hash after trimming whitespace. Blank lines are ignored when matching and removed only
    along with the preceding line. If `min_documents` is set, a line that appears in at least that
    many documents is also removed everywhere but its first occurrence, regardless of its length.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with a null
    id are ordered last. Rows that share an id are ordered by text hash, and rows that share both
    count as one document. Empty input gives an empty result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A repeat needs a line and a character.")
    if min_documents is not None and min_documents < 1:
        raise ValueError("A common line needs a document.")
    join_keys = {
        "doc": F.coalesce("doc_id", F.lit(_MAX_DOC_ID)),
        "text_key": F.xxhash64("text"),
    }
    texts = documents.select(
        *(expr.alias(name) for name, expr in join_keys.items()), "text"
    )
    with scratch_tables(documents.sparkSession):
        fingerprints = materialize(
            _compute_fingerprints(texts, min_lines, min_chars), "fingerprints"
        )
        lines = _find_repeated_runs(fingerprints).select(
            *join_keys, F.explode(F.sequence("low", "high")).alias("at")
        )
        if min_documents is not None:
            lines = lines.unionByName(_find_boilerplate_lines(texts, min_documents))
        duplicates = lines.groupBy(*join_keys).agg(
            F.collect_set("at").alias("removed_lines")
        )
        duplicates = materialize(duplicates, "repeated-lines", keep=True)

    removed, lines = F.col("removed_lines"), F.split("text", "\n")
    line_numbers = F.when(removed.isNull(), F.array()).otherwise(
        _resolve_line_numbers(lines, removed)
    )
    # Force a sort-merge join: consecutive line numbers compress so well that the size on disk
    # could trigger a broadcast that is far larger in memory.
    annotated = join_on_expressions(
        documents, duplicates.hint("merge"), join_keys
    ).withColumn("removed_lines", line_numbers)
    deduplicated_text = F.array_join(
        let(lines, lambda lines: _remove_lines(lines, removed)), "\n"
    )
    return annotated.withColumn(
        "text", F.when(F.size(removed) > 0, deduplicated_text).otherwise(F.col("text"))
    )


def _non_blank_lines() -> Column:
    """Return the non-blank lines of `text`, with leading and trailing whitespace trimmed."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    return F.array_remove(trimmed, "")


def _find_boilerplate_lines(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return all but the first occurrence of each line in at least `min_documents` documents."""
    hashes = F.posexplode_outer(
        F.transform(_non_blank_lines(), lambda line: F.xxhash64(line))
    )
    lines = texts.select("doc", "text_key", hashes.alias("at", "hash")).filter(
        "hash IS NOT NULL"
    )
    lines = materialize(lines, "lines")
    position = F.struct("doc", "text_key", "at")
    line_stats = lines.groupBy("hash").agg(
        F.count_distinct("doc", "text_key").alias("n_documents"),
        F.min(position).alias("earliest"),
    )
    occurrences = skew_join(
        lines, line_stats.filter(F.col("n_documents") >= min_documents), ["hash"]
    )
    return occurrences.filter(position != F.col("earliest")).select(
        "doc", "text_key", "at"
    )


def _compute_fingerprints(
    texts: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return one row per fingerprint, with its `hash` and its index `at` among non-blank lines.

    `windows` lists the windows that selected it, as line offsets `back` and `ahead` of it.
    `before` and `after` hold the hashes of the surrounding lines, nearest first.
    """
    hashes = F.col("hashes")
    lengths = F.col("lengths")
    lines = texts.withColumn("lines", _non_blank_lines()).select(
        "doc",
        "text_key",
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("lengths"),
    )

    def is_window_fingerprint(window: Column, index: Column) -> Column:
        first = index - window["back"]
        last = index + window["ahead"]
        n_lines = last - first + 1
        window_hashes = F.slice(hashes, first + 1, n_lines)

        def is_minimal_window(n_chars: Column) -> Column:
            shortened_chars = n_chars - F.greatest(lengths[first], lengths[last])
            return ((n_lines == min_lines) | (n_chars >= min_chars)) & (
                shortened_chars < min_chars
            )

        is_minimum = (
            F.array_position(window_hashes, F.array_min(window_hashes))
            == window["back"] + 1
        )
        window_lengths = F.slice(lengths, first + 1, n_lines)
        is_window = F.aggregate(window_lengths, F.lit(0), add, is_minimal_window)
        return F.when((first >= 0) & (last < F.size(hashes)), is_minimum & is_window)

    def build_fingerprint(line_hash: Column, index: Column) -> Column:
        first = F.greatest(index - min_lines + 1, F.lit(0))
        return F.struct(
            index.alias("at"),
            line_hash.alias("hash"),
            F.reverse(F.slice(hashes, first + 1, index - first)).alias("before"),
            F.slice(hashes, index + 2, min_lines - 1).alias("after"),
            F.filter(
                _window_offsets(min_lines),
                lambda window: is_window_fingerprint(window, index),
            ).alias("windows"),
        )

    fingerprints = F.filter(
        F.transform(hashes, build_fingerprint), lambda line: F.size(line["windows"]) > 0
    )
    return lines.select("doc", "text_key", F.inline_outer(fingerprints)).filter(
        "hash IS NOT NULL"
    )


def _window_offsets(min_lines: int) -> Column:
    """Return all possible (`back`, `ahead`) offsets of a window relative to one of its lines."""
    offsets = [
        (back, ahead) for back in range(min_lines) for ahead in range(min_lines - back)
    ]
    struct_exprs = (
        f"named_struct('back', {back}, 'ahead', {ahead})" for back, ahead in offsets
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def _find_repeated_runs(fingerprints: DataFrame) -> DataFrame:
    """Return inclusive line ranges (`low`, `high`) that together cover every duplicate window."""
    position = F.struct("doc", "text_key", "at")
    shared_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    fingerprints = materialize(
        skew_join(fingerprints, shared_hashes, ["hash"], "left_semi"),
        "shared-fingerprints",
    )

    first_occurrence = F.min(
        F.struct(position.alias("place"), "before", "after")
    ).alias("first")
    matches = (
        skew_join(
            fingerprints, fingerprints.groupBy("hash").agg(first_occurrence), ["hash"]
        )
        .filter(position != F.col("first.place"))
        .withColumn(
            "back", _common_prefix_length(F.col("before"), F.col("first.before"))
        )
        .withColumn(
            "ahead", _common_prefix_length(F.col("after"), F.col("first.after"))
        )
    )
    is_matched = (F.col("window.back") <= F.col("back")) & (
        F.col("window.ahead") <= F.col("ahead")
    )
    windows = matches.withColumn("window", F.explode("windows"))

    # A frequent line can be the fingerprint of unrelated runs. Windows that do not match its first
    # occurrence may still duplicate each other, so match them on a hash of their full content.
    back = F.col("window.back")
    ahead = F.col("window.ahead")
    content_hash = F.xxhash64(
        back, F.slice("before", 1, back), "hash", F.slice("after", 1, ahead)
    )
    unmatched = windows.filter(~is_matched).select(
        "doc", "text_key", "at", back, ahead, content_hash.alias("content")
    )
    first_positions = unmatched.groupBy("content").agg(
        F.min(position).alias("earliest")
    )
    content_matches = skew_join(unmatched, first_positions, ["content"]).filter(
        position != F.col("earliest")
    )

    run_exprs = ["doc", "text_key", "at - back AS low", "at + ahead AS high"]
    return (
        windows.filter(is_matched)
        .selectExpr(*run_exprs)
        .union(content_matches.selectExpr(*run_exprs))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _resolve_line_numbers(lines: Column, indices: Column) -> Column:
    """Map non-blank line `indices` to original line numbers, including trailing blank lines."""

    def number_if_non_blank(line: Column, line_number: Column) -> Column:
        return F.when(F.btrim(line, F.lit(WHITE_SPACE)) != "", line_number)

    def expand_to_ranges(starts: Column) -> Column:
        return F.transform(
            indices, lambda index: F.sequence(starts[index], starts[index + 1] - 1)
        )

    starts = F.array_compact(
        F.transform(F.array_append(lines, "end"), number_if_non_blank)
    )
    return F.sort_array(F.flatten(let(starts, expand_to_ranges)))


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
    )
    return F.transform(remaining_numbers, lambda line_number: lines[line_number])
