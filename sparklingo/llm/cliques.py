"""Find the shingle sets in a near-duplicate candidate group that need no pairwise comparison.

In column names, a candidate group is a `crowd` and such a subset of it is a `core`.

A set that lacks `a` shingles of a *centroid* C and has `b` extra ones deviates from it by
a + t * b. Its Jaccard similarity to the centroid reaches the threshold t if that deviation is
within the *slack* (1 - t) * |C|. Two sets reach t if the sum of their deviations is. Therefore:

- the sets within half the slack form a *clique*, whose size determines their link count;
- if the centroid is itself one of the sets, those within the full slack form a *star*: they are
  connected through it, which is sufficient for deduplication.

Both hold for any centroid; a poor one just prunes fewer comparisons. The shingles in a majority of
the sets in a group's first block make a good centroid, since they approximate the original text.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparklingo.llm.shingles import Shingler
from sparklingo.llm.words import rebatch_by_size
from sparklingo.operators.joins import skew_join

_SET_FIELDS = {
    "crowd": pa.int64(),
    "set_key": pa.binary(),
    "member": pa.int64(),
    "copies": pa.int64(),
}
_DEVIATION_SCHEMA = pa.schema(
    _SET_FIELDS | {"deviation": pa.int64(), "slack": pa.int64()}
)
_CENTROID_SCHEMA = pa.schema(
    {"crowd": pa.int64(), "n_blocks": pa.int64(), "centre": pa.binary()}
)


def find_cliques(
    crowds: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Return `set_key`, `member`, `copies` and `core` for sets that are pairwise similar in a core.

    `crowds` has one row per set, with the first three columns plus `text`, `crowd`, `block` and
    `n_blocks`. Each group is split into `n_blocks` blocks so that one block fits in a task.
    """
    deviations = _compare_to_centroids(
        crowds, crowds.where("block = 0"), shingler, threshold
    )
    return _to_clique_members(deviations.where("2 * deviation <= slack"))


def find_stars(crowds: DataFrame, shingler: Shingler, threshold: Fraction) -> DataFrame:
    """Return the set nearest to each group's centroid, along with all sets similar to that set.

    The input and output schemas are the same as for `find_cliques`.
    """
    deviations = _compare_to_centroids(
        crowds, crowds.where("block = 0"), shingler, threshold
    )
    nearest_set_key = F.min(F.struct("deviation", "set_key"))["set_key"].alias(
        "set_key"
    )
    hubs = skew_join(
        crowds, deviations.groupBy("crowd").agg(nearest_set_key), ["crowd", "set_key"]
    )
    return _to_clique_members(
        _compare_to_centroids(crowds, hubs, shingler, threshold).where(
            "deviation <= slack"
        )
    )


def compute_clique_links(clique_members: DataFrame) -> DataFrame:
    """Return each `set_key` and `member` with `n_links` and its core's smallest member as `root`.

    `n_links` counts the documents in the core that have a different shingle set, so it is exact
    only for cliques.
    """
    totals = clique_members.groupBy("core").agg(
        F.min("member").alias("root"), F.sum("copies").alias("n_documents")
    )
    n_links = (F.col("n_documents") - F.col("copies")).alias("n_links")
    return skew_join(clique_members, totals, ["core"]).select(
        "set_key", "member", "root", n_links
    )


def _compare_to_centroids(
    crowds: DataFrame,
    reference_sets: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
) -> DataFrame:
    """Compare each set to its group's centroid: the shingles in a majority of its `reference_sets`.

    `deviation` and `slack` are scaled by the threshold's denominator to keep them integers.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def shingle_block(block: pa.Table) -> list[np.ndarray]:
        return [
            keys
            for batch in rebatch_by_size(block.to_batches())
            for keys in shingler.sets(batch["text"])
        ]

    def compute_centroid(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            np.concatenate(shingle_block(block)), return_counts=True
        )
        centroid = keys[2 * counts > len(block)].tobytes()
        return pa.table(
            [block["crowd"][:1], block["n_blocks"][:1], [centroid]],
            schema=_CENTROID_SCHEMA,
        )

    def compute_deviations(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        centroid = np.frombuffer(b"".join(centroid_table["centre"].to_pylist()), "u8")
        sets = shingle_block(block)
        sizes = np.array([len(keys) for keys in sets], np.int64)
        intersections = (
            np.intersect1d(keys, centroid, assume_unique=True) for keys in sets
        )
        n_shared = np.fromiter(map(len, intersections), np.int64)
        deviation = denominator * (len(centroid) - n_shared) + numerator * (
            sizes - n_shared
        )
        slack = np.full(len(sets), (denominator - numerator) * len(centroid))
        return pa.table(
            [*block.select(list(_SET_FIELDS)).columns, deviation, slack],
            schema=_DEVIATION_SCHEMA,
        )

    centroids = reference_sets.groupBy("crowd").applyInArrow(
        compute_centroid, from_arrow_schema(_CENTROID_SCHEMA)
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    centroids = centroids.withColumn("block", block_ids).groupBy("crowd", "block")
    cogrouped = crowds.groupBy("crowd", "block").cogroup(centroids)
    return cogrouped.applyInArrow(
        compute_deviations, from_arrow_schema(_DEVIATION_SCHEMA)
    )


def _to_clique_members(sets: DataFrame) -> DataFrame:
    return sets.select("set_key", "member", "copies", F.xxhash64("crowd").alias("core"))
