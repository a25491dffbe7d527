"""Point-in-time URL filtering against the blocklists and allowlists in effect at fetch time.

A list is a changelog of timestamped entries with these columns:

- `list_name`, such as `malware`;
- `pattern`: a domain, which also matches its subdomains, with an optional path, which also
  matches its subpaths;
- `action`: `block`, `allow`, or `remove` to delete the pattern from that list;
- `effective_at`, and optionally `expires_at`.

This module uses DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import div
from sparklingo.llm.frames import join_on_expressions
from sparklingo.llm.urls import host_labels, path_segments
from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import materialize, scratch_tables

# In ascending precedence, to break ties between entries with the same pattern, list and timestamp.
ACTIONS = ["remove", "allow", "block"]
# Sentinels for an unbounded start and end, in microseconds; their difference fits in a long.
_EVER, _FOREVER = -(2**61), 2**61


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute each entry's validity interval, [`valid_from`, `valid_to`), in epoch microseconds.

    An entry is valid until it expires or is superseded by the next one for its list and pattern.
    A null `effective_at` means an unbounded start. Entries without a host or a known action are
    ignored.
    """
    expires_at = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    labels = host_labels(F.col("pattern"))
    segments = path_segments(F.col("pattern"))
    events = entries.select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("n_labels"),
        F.size(segments).alias("n_segments"),
        _to_epoch_micros(F.col("effective_at"), _EVER).alias("valid_from"),
        F.array_position(F.lit(ACTIONS), F.col("action")).cast("int").alias("rank"),
        _to_epoch_micros(expires_at, _FOREVER).alias("expires"),
    ).filter("n_labels > 0 AND rank > 0")
    key_cols = ["list_name", "pattern"]
    events = events.groupBy(*key_cols, "n_labels", "n_segments", "valid_from").agg(
        F.max(F.struct("rank", "expires")).alias("entry")
    )
    with scratch_tables(entries.sparkSession):
        # Number rows by key range, since a window would send a key's whole history to one task.
        events = add_row_numbers(
            materialize(events, "list-events"), ["valid_from"], key_cols
        )
        next_events = events.select(
            *key_cols,
            (F.col("position") - 1).alias("position"),
            F.col("valid_from").alias("next"),
        )
        joined = skew_join(
            events, next_events, [*key_cols, "position"], "left", nulls_match=True
        )
        intervals = joined.select(
            *key_cols,
            "n_labels",
            "n_segments",
            F.element_at(F.lit(ACTIONS), F.col("entry.rank")).alias("action"),
            "valid_from",
            F.least("next", "entry.expires").alias("valid_to"),
        )
        valid_intervals = intervals.filter(
            "action != 'remove' AND valid_from < valid_to"
        )
        return materialize(valid_intervals, "list-intervals", keep=True)


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked`, and the `action`, `list_name` and `pattern` of the best-matching entry.

    `captures` must have `url` and `fetched_at` columns. Matching entries valid at fetch time are
    ranked by longest host, then longest path, then allow over block, then list name. If none
    matches, as for a null or hostless URL, the capture is not blocked and the other three columns
    are null. A null `fetched_at` matches only open-ended entries. Every input row is returned
    exactly once, including duplicates.
    """
    intervals = build_validity_intervals(entries)
    join_keys = {
        "url": F.col("url"),
        "at": _to_epoch_micros(F.col("fetched_at"), _FOREVER - 1),
    }
    fetches = captures.select(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).distinct()
    precedence = F.struct(
        (-F.col("n_labels")).alias("host"),
        (-F.col("n_segments")).alias("path"),
        "action",
        "list_name",
        "pattern",
    )
    best_matches = (
        _point_in_time_join(_expand_candidate_patterns(fetches, intervals), intervals)
        .groupBy(*join_keys)
        .agg(F.min(precedence).alias("entry"))
        .select(*join_keys, "entry.action", "entry.list_name", "entry.pattern")
    )
    return join_on_expressions(captures, best_matches, join_keys).withColumn(
        "blocked", F.col("action").eqNullSafe("block")
    )


def _expand_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into all patterns that would match it, up to the maximum entry depth."""
    max_labels, max_segments = intervals.agg(
        F.zeroifnull(F.max("n_labels")), F.zeroifnull(F.max("n_segments"))
    ).first()
    url, n_labels = F.col("url"), F.col("n_labels")
    depths = {
        "n_labels": F.sequence(
            F.lit(1), F.least(F.size("labels"), F.lit(max(max_labels, 1)))
        ),
        "n_segments": F.sequence(
            F.lit(0), F.least(F.size("segments"), F.lit(max_segments))
        ),
    }
    parsed = fetches.withColumns(
        {"labels": host_labels(url), "segments": path_segments(url)}
    )
    parsed = parsed.filter(F.size("labels") > 0)
    for name, values in depths.items():
        parsed = parsed.withColumn(name, F.explode(values))
    host = F.slice("labels", -n_labels, n_labels)
    path = F.slice("segments", 1, F.col("n_segments"))
    return parsed.select(*fetches.columns, _build_pattern(host, path).alias("pattern"))


def _point_in_time_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the intervals of its `pattern` that contain its timestamp `at`.

    This is a binned range join: each pattern's history is split into as many equal-width bins as
    it has intervals, and the bin is part of the join key. Each fetch of a popular site with a long
    history is therefore compared with only a few nearby intervals rather than all of them.
    """
    min_start = F.zeroifnull(F.min(F.nullif("valid_from", F.lit(_EVER))))
    max_start = F.greatest(F.max("valid_from"), min_start)
    bin_width = div(max_start - min_start, F.count("*")) + 1
    bin_specs = intervals.groupBy("pattern").agg(
        min_start.alias("first"), max_start.alias("last"), bin_width.alias("step")
    )

    def to_bin(timestamp: Column) -> Column:
        return div(
            F.least(F.greatest(timestamp, "first"), "last") - F.col("first"),
            F.col("step"),
        )

    covered_bins = F.sequence(
        to_bin(F.col("valid_from")), to_bin(F.col("valid_to") - 1)
    )
    binned_intervals = skew_join(intervals, bin_specs, ["pattern"]).select(
        *intervals.columns, F.explode(covered_bins).alias("cell")
    )
    binned_probes = skew_join(probes, bin_specs, ["pattern"]).select(
        *probes.columns, to_bin(F.col("at")).alias("cell")
    )
    return skew_join(binned_probes, binned_intervals, ["pattern", "cell"]).filter(
        "valid_from <= at AND at < valid_to"
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _to_epoch_micros(timestamp: Column, default: int) -> Column:
    return F.coalesce(F.unix_micros(timestamp.cast("timestamp")), F.lit(default))
