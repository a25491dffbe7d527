"""An exact n-gram Jaccard self-join by grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Two sets can only reach the threshold if their prefixes (their rarest few shingles) overlap, and
each shingle added to the prefix length raises the required overlap by one (Wang, Li and Feng,
2012). This filter depends only on prefix and set size, so the join runs in three steps:

1. Collapse documents with the same prefix and size into a *group*, whose *members* are its
   distinct shingle sets.
2. Generate candidate group pairs using prefix, size and positional filters.
3. Expand the candidate pairs to their members and verify them on the full sets.

A cluster of near-duplicates has a quadratic number of pairs, so pairs are never materialized as
rows. Each group is assigned to a *bucket* (the `home` column), keyed by the most frequent shingle
in its prefix, and large buckets are split into *blocks*. Step 2 finds the buckets that may contain
a match for each group. Each pair of blocks to compare forms a *tile* of bounded size, in which
filtering is completed and candidates are verified by matrix multiplication. Any two members are
compared in at most one tile, so link counts are exact.

A hot bucket would still produce a quadratic number of tiles. Its members are therefore first
compared with the bucket's center, and those whose mutual links can be inferred from that move to
a separate *clique* bucket (the `core` column). A clique's blocks are compared with all of their
other candidates, but not with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import div
from sparklingo.llm.cliques import compute_clique_links, find_cliques, find_stars
from sparklingo.llm.components import connected_components
from sparklingo.llm.frames import Batches, join_on_expressions, map_batches, map_to_rows
from sparklingo.llm.shingles import Shingler
from sparklingo.llm.words import lengths_to_offsets, rebatch_by_size
from sparklingo.operators.joins import broadcast_if_small, skew_join
from sparklingo.session import materialize, scratch_tables

# Target block size, in members and in total shingles, whichever is reached first.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 1 << 19
# With this many blocks or more, clique detection shuffles fewer texts than tiling the bucket.
_HOT_BUCKET_BLOCKS = 3
_MATRIX_CELLS = 1 << 22
# Prefixes exceed the minimum length by one shingle, plus one per this many shingles in the set.
_EXTRA_PREFIX_INTERVAL = 32

_MEMBER_COLUMNS = ["set_key", "size", "member", "text_key", "copies"]
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "group_key": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema(
    {
        "set_key": pa.binary(),
        "member": pa.int64(),
        "root": pa.int64(),
        "n_links": pa.int64(),
    }
)


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    `shingle_words` words yields a single shingle. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`, compared using integer arithmetic.
    `component_id` is the smallest id in the connected component, and `n_links` is the number of
    directly linked documents, including exact duplicates. If `count_links` is false, `n_links` is
    omitted and large clusters need far fewer comparisons.

    Texts that are null or contain no words have no shingles and no links. Rows with a null id have
    no links and a null component. Rows that share an id belong to the same component. Shingles are
    identified by 56-bit hashes. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold lies above 0 and up to 1."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    shingler = Shingler.fit(texts, shingle_words)
    with scratch_tables(documents.sparkSession):
        signatures = materialize(
            _compute_signatures(texts, shingler, min_jaccard), "signatures"
        )
        valid_signatures = signatures.filter("size > 0 AND doc_id IS NOT NULL")
        members = materialize(_deduplicate_sets(valid_signatures), "members")
        candidate_buckets = _find_candidate_buckets(
            _find_shared_postings(valid_signatures), min_jaccard
        )
        routes = materialize(skew_join(members, candidate_buckets, ["group"]), "routes")
        clique_finder = find_cliques if count_links else find_stars
        links = materialize(
            _compute_links(
                routes, texts, shingler, min_jaccard, block_members, clique_finder
            ),
            "links",
        )
        duplicates = skew_join(
            valid_signatures, members.filter("copies > 1"), ["set_key", "size"]
        )
        roots = connected_components(
            links["member", "root"].union(duplicates["doc_id", "member"])
        )
        results = _build_document_results(signatures, members, links, roots)
        results = results if count_links else results.drop("n_links")
        return materialize(results, "classes", keep=True)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each `jaccard_join` component.

    Ties on that id are broken by the smallest text hash. Rows with a null id are all kept.
    Documents with no words are also kept, since they match nothing.
    """
    components = jaccard_join(documents, shingle_words, threshold, count_links=False)
    id_counts = (
        components.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_duplicate = F.col("doc_id") != F.col("component_id")
    excluded_ids = materialize(
        id_counts.filter(is_duplicate | (F.col("count") > 1)), "surplus"
    )
    n_excluded, n_tied = excluded_ids.agg(
        F.count("*"), F.count_if(~is_duplicate)
    ).first()
    join_keys = {"doc_id": F.col("doc_id")}
    unique_rows = join_on_expressions(
        documents,
        broadcast_if_small(excluded_ids.select(*join_keys), n_excluded),
        join_keys,
        "left_anti",
    )
    if not n_tied:
        return unique_rows
    tied_rows = join_on_expressions(
        documents,
        excluded_ids.filter(~is_duplicate).select(*join_keys),
        join_keys,
        "left_semi",
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64("text"))
    )
    return unique_rows.union(deduplicated.toDF("doc_id", "row").select("row.*"))


def _get_prefix(shingles: np.ndarray, min_jaccard: Fraction) -> np.ndarray:
    max_missing = (
        len(shingles)
        * (min_jaccard.denominator - min_jaccard.numerator)
        // min_jaccard.denominator
    )
    return shingles[: max_missing + 2 + len(shingles) // _EXTRA_PREFIX_INTERVAL]


def _compute_group_key(shingles: np.ndarray, min_jaccard: Fraction) -> bytes:
    return xxhash.xxh3_128_digest(
        _get_prefix(shingles, min_jaccard), seed=len(shingles)
    )


def _compute_signatures(
    texts: DataFrame, shingler: Shingler, min_jaccard: Fraction
) -> DataFrame:
    """Compute each document's signature for prefix filtering, without storing the full set."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            sets = list(shingler.sets(batch["text"]))
            prefixes = [
                _get_prefix(shingles, min_jaccard).view(np.int64) for shingles in sets
            ]
            offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
            columns = [
                batch["doc_id"],
                batch["text_key"],
                [len(shingles) for shingles in sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                [_compute_group_key(shingles, min_jaccard) for shingles in sets],
                pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
            ]
            yield pa.record_batch(columns, schema=_SIGNATURE_SCHEMA)

    return map_batches(texts, compute_batch_signatures, _SIGNATURE_SCHEMA)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, identified by its smallest `doc_id`."""
    return signatures.groupBy(
        "set_key", F.xxhash64("group_key").alias("group"), "size"
    ).agg(
        F.min("doc_id").alias("member"),
        F.min_by("text_key", "doc_id").alias("text_key"),
        F.count("*").alias("copies"),
    )


def _find_shared_postings(signatures: DataFrame) -> DataFrame:
    """Return each group's prefix shingles that occur in the prefixes of two or more distinct sets.

    A group with multiple members is a candidate match for itself, so it gets a `weight` of 2.
    """
    weight = (
        F.when(F.min("set_key") != F.max("set_key"), 2).otherwise(1).alias("weight")
    )
    groups = signatures.groupBy("group_key", "size").agg(
        F.first("prefix").alias("prefix"), weight
    )
    group = F.xxhash64("group_key").alias("group")
    tokens = F.posexplode("prefix")
    with scratch_tables(signatures.sparkSession):
        # Materialize each step so that only one of these three large shuffles is on disk at a time.
        groups = materialize(groups, "groups")
        postings = groups.select(group, "size", "weight", tokens.alias("at", "token"))
        token_counts = postings.groupBy("token").agg(F.sum("weight").alias("n_groups"))
        shared_tokens = materialize(
            token_counts.filter("n_groups > 1"), "shared-shingles"
        )
        return materialize(
            skew_join(postings, shared_tokens, ["token"]), "postings", keep=True
        )


def _find_candidate_buckets(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each `group` with its own bucket (`home`) and each candidate bucket (`other`).

    Groups with fewer shared shingles than their extended prefix requires are pruned. For the rest,
    `reach` is the size of the largest set that could still match if the current shingle were the
    first one in common, which combines the size and positional filters. A group with multiple
    members passes all of these filters and always has its own bucket as a candidate.
    """
    size, (numerator, denominator) = F.col("size"), min_jaccard.as_integer_ratio()
    min_match_size = div(size * numerator + denominator - 1, denominator)
    min_overlap = F.least(
        2 + div(min_match_size, _EXTRA_PREFIX_INTERVAL), min_match_size
    )
    group_buckets = (
        postings.groupBy("group", "size")
        .agg(
            F.max(F.struct("n_groups", "token")).alias("busiest"),
            F.count("*").alias("n_shared"),
        )
        .filter(F.col("n_shared") >= min_overlap)
        .select("group", F.col("busiest.token").alias("home"))
    )
    bounded_postings = postings.withColumn(
        "reach", div((size - F.col("at")) * (numerator + denominator), numerator) - size
    )
    bucketed_postings = skew_join(
        bounded_postings.filter(F.col("reach") >= min_match_size),
        group_buckets,
        ["group"],
    )
    bucket_stats = bucketed_postings.groupBy("token", F.col("home").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.sum("weight").alias("n_offers"),
    )
    is_candidate = (
        "least_size <= reach AND size <= most_reach AND (other != home OR n_offers > 1)"
    )
    pairs = skew_join(bucketed_postings, bucket_stats, ["token"]).filter(is_candidate)
    return pairs.select("group", "home", "other").distinct()


def _compute_links(
    routes: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    min_jaccard: Fraction,
    block_members: int,
    clique_finder: Callable[[DataFrame, Shingler, Fraction], DataFrame],
) -> DataFrame:
    """Compute links between members.

    `routes` maps each member from its own bucket (`home`) to each candidate bucket (`other`).
    """
    hot_members = materialize(_find_hot_bucket_members(routes, block_members), "crowds")
    if hot_members.isEmpty():
        return _verify(
            _assign_tiles(routes, block_members), texts, shingler, min_jaccard
        )
    hot_members = materialize(_join_texts(hot_members, texts), "crowd-texts")
    cliques = materialize(clique_finder(hot_members, shingler, min_jaccard), "cores")
    tile_assignments = _assign_tiles(
        materialize(_reroute_to_cliques(routes, cliques), "routes"), block_members
    )
    return _verify(tile_assignments, texts, shingler, min_jaccard).unionByName(
        compute_clique_links(cliques)
    )


def _block() -> Column:
    return F.pmod(F.xxhash64("set_key"), "n_blocks")


def _count_blocks(members: DataFrame, bucket_col: str, block_members: int) -> DataFrame:
    """Return the number of blocks (`n_blocks`) needed for the distinct members of each bucket."""
    member_cost = F.greatest("size", F.lit(math.ceil(BLOCK_SHINGLES / block_members)))
    by_bucket = (
        members.select(bucket_col, "set_key", "size").distinct().groupBy(bucket_col)
    )
    return by_bucket.agg(F.ceil(F.sum(member_cost) / BLOCK_SHINGLES).alias("n_blocks"))


def _find_hot_bucket_members(routes: DataFrame, block_members: int) -> DataFrame:
    """Return the members routed to a hot bucket, with the largest such bucket as `crowd`."""
    block_counts = _count_blocks(routes, "home", block_members).withColumnRenamed(
        "home", "other"
    )
    hot_routes = skew_join(
        routes, block_counts.filter(F.col("n_blocks") >= _HOT_BUCKET_BLOCKS), ["other"]
    )
    largest_bucket = F.max(F.struct("n_blocks", "other"))["other"]
    hot_members = hot_routes.groupBy(*_MEMBER_COLUMNS).agg(
        largest_bucket.alias("crowd")
    )
    with_block_counts = skew_join(
        hot_members, _count_blocks(hot_members, "crowd", block_members), ["crowd"]
    )
    return with_block_counts.withColumn("block", _block())


def _reroute_to_cliques(routes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Move each clique to its own bucket and redirect routes to the members' new buckets."""
    with_cliques = skew_join(
        routes, cliques.select("set_key", "core"), ["set_key"], "left"
    )
    new_bucket = F.coalesce("core", "home")
    bucket_mapping = with_cliques.select(
        F.col("home").alias("other"), new_bucket.alias("target")
    ).distinct()
    rerouted = skew_join(with_cliques, bucket_mapping, ["other"]).filter(
        "target IS DISTINCT FROM core"
    )
    bucket_cols = new_bucket.alias("home"), F.col("target").alias("other")
    return rerouted.select(*_MEMBER_COLUMNS, *bucket_cols).distinct()


def _assign_tiles(routes: DataFrame, block_members: int) -> DataFrame:
    """Return one row for each member and `tile` it belongs to."""
    block_counts = _count_blocks(routes, "home", block_members)
    routes = skew_join(routes, block_counts, ["home"])
    routes = skew_join(routes, block_counts.toDF("other", "n_other_blocks"), ["other"])
    own_key = F.array("home", _block())
    other_key = F.array("other", "other_block")
    other_blocks = F.sequence(F.lit(0), F.col("n_other_blocks") - 1)
    tile_assignments = routes.withColumn("other_block", F.explode(other_blocks)).select(
        F.concat(F.least(own_key, other_key), F.greatest(own_key, other_key)).alias(
            "tile"
        ),
        (own_key <= other_key).alias("left"),
        "member",
        "text_key",
        "set_key",
        "copies",
    )
    return materialize(tile_assignments, "visits")


def _verify(
    visits: DataFrame, texts: DataFrame, shingler: Shingler, min_jaccard: Fraction
) -> DataFrame:
    """Verify the candidate pairs within each tile, given the tile assignments in `visits`.

    Returns one row per tile and linked member, with its link count and the smallest member
    connected to it within that tile.
    """

    def attach_shingle_sets(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_size(batches):
            members = batch.drop_columns(["tile", "text"]).to_pylist()
            yield from zip(
                batch["tile"].to_pylist(), members, shingler.sets(batch["text"])
            )

    def verify_partition(batches: Batches) -> Iterator[tuple]:
        for tile, tile_rows in groupby(attach_shingle_sets(batches), key=itemgetter(0)):
            _, members, sets = zip(*tile_rows)
            yield from _link_tile(
                members, sets, min_jaccard, one_block=tile[:2] == tile[2:]
            )

    tiles = _join_texts(visits, texts).repartition("tile")
    return map_to_rows(
        tiles.sortWithinPartitions("tile", "member"), verify_partition, _LINK_SCHEMA
    )


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = ["member", "text_key"]
    member_keys = broadcast_if_small(members.select(*join_keys), members.count())
    member_texts = skew_join(
        texts.withColumnRenamed("doc_id", "member"), member_keys, join_keys, "left_semi"
    )
    return skew_join(members, member_texts.distinct(), join_keys)


def _link_tile(
    members: Sequence[dict],
    sets: Sequence[np.ndarray],
    min_jaccard: Fraction,
    *,
    one_block: bool,
) -> Iterator[tuple]:
    if len(sets) < 2:
        return
    is_left = np.array([member["left"] for member in members])
    candidates = _candidates(sets, min_jaccard)
    candidates &= (
        ~np.eye(len(sets), dtype=bool) if one_block else is_left[:, None] != is_left
    )
    active = np.flatnonzero(candidates.any(axis=1))
    if not len(active):
        return
    sizes = np.array([len(sets[index]) for index in active])
    overlaps = _compute_intersection_sizes([sets[index] for index in active])
    is_similar = min_jaccard.denominator * overlaps >= min_jaccard.numerator * (
        sizes[:, None] + sizes - overlaps
    )
    adjacency = candidates[np.ix_(active, active)] & is_similar
    members = [members[index] for index in active]
    n_links = adjacency @ np.array([member["copies"] for member in members])
    for member, root, count in zip(
        members, _find_component_roots(adjacency), n_links.tolist()
    ):
        if count:
            yield member["set_key"], member["member"], members[root]["member"], count


def _candidates(sets: Sequence[np.ndarray], min_jaccard: Fraction) -> np.ndarray:
    """Return a mask of candidate member pairs, filtering on prefix and size once per group pair."""
    group_keys = np.array(
        [_compute_group_key(shingles, min_jaccard) for shingles in sets]
    )
    _, first_indices, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    sizes = np.array([len(sets[index]) for index in first_indices])
    size_mask = (
        min_jaccard.denominator * sizes[:, None] >= min_jaccard.numerator * sizes
    )
    pair_mask = (
        size_mask
        & size_mask.T
        & (
            _compute_intersection_sizes(
                [_get_prefix(sets[index], min_jaccard) for index in first_indices]
            )
            > 0
        )
    )
    np.fill_diagonal(pair_mask, True)
    return pair_mask[np.ix_(group_ids, group_ids)]


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    set_ids = set_ids[is_shared[token_ids]]
    columns = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _build_document_results(
    signatures: DataFrame, members: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    link_counts = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    members = skew_join(members, link_counts, ["set_key"], "left")
    set_results = skew_join(
        members, roots.toDF("member", "root"), ["member"], "left"
    ).select(
        "set_key",
        "size",
        F.coalesce("root", "member").alias("root"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    has_id = F.isnotnull("doc_id")
    return skew_join(signatures, set_results, ["set_key", "size"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_id, F.coalesce("root", "doc_id")).alias("component_id"),
        F.zeroifnull(F.when(has_id, F.col("n_links"))).alias("n_links"),
    )
