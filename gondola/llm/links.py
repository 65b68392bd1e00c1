"""Compute connected components from candidate groups without materializing the matching pairs.

Each group is split into blocks of bounded weight, and each pair of blocks forms a *tile*. A tile emits one row per
linked item with its local link count and component root, which is enough to derive exact link counts and components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.llm.frames import save, split_join

# Takes two blocks and a boolean matrix of candidate pairs, and returns a boolean matrix of linked pairs.
Comparison = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]


def compare_in_tiles(
    members: DataFrame, weight: Column, capacity: int, compare: Comparison
) -> DataFrame:
    """Run ``compare`` within each numeric ``group``. Members must have a binary ``key`` and a ``copies`` count.

    Regardless of group size, a task holds two blocks of about ``capacity`` at a time. Tiles are spread across tasks.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n"), ceil(F.sum(weight) / capacity).alias("blocks")
    )
    tile_members = (
        split_join(
            members,
            group_sizes.where("n > 1").select(
                "group", least("n", "blocks").alias("blocks")
            ),
            "group",
        )
        .withColumn("block", pmod(xxhash64("key", "group"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        is_linked = (left[:, None] < right) | (low != high)
        if is_linked.any():
            is_linked = compare(tile.take(left), tile.take(right), is_linked)
        rows, columns = np.nonzero(is_linked)
        return _summarize_tile(tile, left[rows], right[columns])

    # Hash the group id to force a shuffle. Otherwise a group's tiles would all stay in one partition after the join.
    tiles = tile_members.withColumn("lot", xxhash64("group")).groupBy(
        "lot", "low", "high"
    )
    return save(
        tiles.applyInArrow(compare_tile, "key binary, links long, root binary"), "links"
    )


def assign_components(items: DataFrame, tile_summaries: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum id) and ``leads`` (true for its representative).

    Each item is a ``key`` representing ``copies`` duplicate rows whose minimum id is ``first_id``. Duplicates count as
    linked to each other. Null ids sort last. Any other columns of ``items`` are preserved.
    """
    link_counts = tile_summaries.groupBy("key").agg(F.sum("links").alias("links"))
    with_roots = (
        items.join(link_counts, "key", "left")
        .join(_contract_to_stars(tile_summaries.select("key", "root")), "key", "left")
        .withColumn("root", coalesce("root", "key"))
    )
    representatives = with_roots.groupBy("root").agg(
        F.min(struct(isnull("first_id"), "first_id", "key")).alias("leader")
    )
    return split_join(with_roots, representatives, "root").select(
        *items.drop("copies", "first_id").columns,
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        col("leader.first_id").alias("component_id"),
        (col("key") == col("leader.key")).alias("leads"),
    )


def _summarize_tile(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return each linked row's link count, weighted by ``copies``, and the root of its component within the tile."""
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = np.arange(len(tile))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "key": tile["key"].take(linked_rows),
            "links": link_counts[linked_rows],
            "root": tile["key"].take(roots[linked_rows]),
        }
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges from ``key`` to a smaller ``root`` until every key points to the minimum key in its component.

    Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014. Tiles already emit stars, so most inputs need at most one iteration.
    """

    def min_roots(edges: DataFrame, join_key: str) -> DataFrame:
        return (
            edges.groupBy("key")
            .agg(F.min("root").alias("least"))
            .withColumnRenamed("key", join_key)
        )

    edges = edges.where(col("key") != col("root")).distinct()
    while not _is_star_forest(edges):
        large_star_edges = split_join(edges, min_roots(edges, "root"), "root", "left")
        large_star_edges = large_star_edges.select(
            "key", coalesce("least", "root").alias("root")
        )
        small_star_src = when(col("root") == col("least"), col("key")).otherwise(
            col("root")
        )
        joined = split_join(large_star_edges, min_roots(large_star_edges, "key"), "key")
        edges = save(
            joined.select(
                small_star_src.alias("key"), col("least").alias("root")
            ).distinct(),
            "stars",
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every key has exactly one root and is not itself a root."""
    endpoints = edges.select(posexplode(array("key", "root")).alias("as_root", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (count_if(col("as_root") == 0) + F.max("as_root")).alias("roles")
    )
    return role_counts.where(col("roles") > 1).count() == 0
