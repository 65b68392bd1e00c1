"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Documents are linked if they share a group, such as identical text, a thread or a hyperlink. Linked documents are first
assigned round-robin. In each iteration, they propose a move to the shard with most of their neighbours, and moves are
accepted as far as shard capacity allows. Unlinked documents then fill the remaining capacity.

Neighbours are counted per group and shard, so any group needs at most one count per shard and no pairwise edges.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.llm.frames import join_annotations, save, split_join, with_row_ids
from gondola.operators.ordering import add_row_numbers

# Move quotas need one count per pair of shards; this limit caps that at about a million counts.
MAX_SHARDS = 1024


def assign_shards(
    docs: DataFrame, groups: Column, shards: int, *, max_iterations: int = 8
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based position in the shuffled shard.

    ``groups`` is an array of the groups a row belongs to; null arrays and null elements create no links. Shard sizes
    differ by at most one row, so a group larger than a shard is split. Duplicate rows each get their own slot.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}.")
    rows, row_id = with_row_ids(docs, "shard-input")
    nodes = rows.select(
        col(row_id).alias("node"),
        xxhash64("doc_id", groups).alias("draw"),
        groups.alias("groups"),
    )
    base_size, remainder = divmod(rows.count(), shards)
    capacities = [base_size + (shard < remainder) for shard in range(shards)]

    linked = _propagate_labels(_explode_memberships(nodes), capacities, max_iterations)
    unlinked = _assign_unlinked_nodes(
        nodes.select("node", "draw").join(linked, "node", "anti"), linked, capacities
    )
    slots = add_row_numbers(
        linked.unionByName(unlinked), ["draw", "node"], "place", group_by=["shard"]
    )
    return join_annotations(
        rows,
        col(row_id),
        slots.withColumnRenamed("node", "key"),
        lambda assignment: {
            "shard": assignment["shard"],
            "slot": assignment["place"] - 1,
        },
    ).drop(row_id)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields rows by slot."""
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def _explode_memberships(nodes: DataFrame) -> DataFrame:
    """Return one row per node and group, excluding singleton groups."""
    group = explode(array_distinct(array_compact("groups"))).alias("group")
    exploded = nodes.select(
        "node", "draw", (size("groups") > 1).alias("has_others"), group
    )
    members = exploded.withColumn("group", xxhash64("group"))
    shared_groups = members.groupBy("group").count().where(col("count") > 1)
    return save(split_join(members, shared_groups, "group", "semi"), "members")


def _propagate_labels(
    members: DataFrame, capacities: Sequence[int], max_iterations: int
) -> DataFrame:
    """Return each linked node's ``shard`` from the iteration with the smallest edge cut."""
    numbered = add_row_numbers(
        members.select("node", "draw").distinct(), ["draw", "node"], "place"
    )
    assignments = numbered.select(
        "node",
        "draw",
        ((col("place") - 1) % len(capacities)).cast("int").alias("shard"),
    )
    best_assignments, min_cut, free_slots = (
        assignments,
        None,
        _remaining_capacity(assignments, capacities),
    )
    for iteration in range(max_iterations + 1):
        proposals = save(
            _propose_moves(
                members,
                assignments,
                [shard for shard, free in enumerate(free_slots) if free],
            ),
            "wishes",
        )
        aggregates = (
            count("*").alias("nodes"),
            avg("gain").alias("gain"),
            F.sum("cut").alias("cut"),
        )
        flows = proposals.groupBy("shard", "target").agg(*aggregates).collect()
        edge_cut = sum(flow.cut for flow in flows)
        if min_cut is not None and edge_cut >= min_cut:
            break
        best_assignments = proposals.select("node", "draw", "shard")
        min_cut = edge_cut
        move_flows = [flow for flow in flows if flow.shard != flow.target]
        quotas, free_slots = _compute_move_quotas(move_flows, free_slots)
        if iteration == max_iterations or not quotas.total():
            break
        assignments = _apply_moves(proposals, move_flows, quotas)
    return best_assignments


def _remaining_capacity(assignments: DataFrame, capacities: Sequence[int]) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _propose_moves(
    members: DataFrame, assignments: DataFrame, open_shards: Sequence[int]
) -> DataFrame:
    """Return each node's proposed ``target`` shard, its ``gain`` in neighbours there, and its current ``cut`` edges.

    A node counts towards its own shard, and ties are broken by a hash shared by all members of a group, so neighbours
    converge on one shard instead of swapping. Shards with spare capacity are preferred to full ones, and neighbours
    scattered across full shards use the same hash to pick a shard with capacity.
    """
    is_current = col("target") == col("shard")
    candidates = (
        _find_candidate_shards(
            members.drop("draw").join(assignments, "node"), open_shards
        )
        .repartition("node")
        .groupBy("node", "draw", "shard", "target")
        .agg(
            F.sum(col("count") - is_current.cast("int")).alias("neighbours"),
            F.min(xxhash64("group", "target")).alias("lot"),
            F.sum(when(is_current, col("size") - 1)).alias("degree"),
        )
    )
    score = col("neighbours") + is_current.cast("int")
    is_open = col("target").isin(open_shards)
    rank_key = struct(
        score.alias("pull"), is_open.alias("is_open"), "lot", "target", "neighbours"
    )
    top_candidates = candidates.groupBy("node", "draw", "shard").agg(
        F.max(when(is_current, rank_key)).alias("home"),
        F.max(when(is_open, rank_key)).alias("best_open"),
        F.max(rank_key).alias("best"),
        F.sum("degree").alias("degree"),
    )
    chosen = when(col("best_open") > col("home"), col("best_open")).otherwise(
        col("best")
    )
    if open_shards:
        fallback_shard = lit(list(open_shards))[
            pmod("best.lot", lit(len(open_shards))).cast("int")
        ]
        needs_fallback = col("best_open").isNull() & (col("home.neighbours") == 0)
        chosen = when(
            needs_fallback, col("home").withField("target", fallback_shard)
        ).otherwise(chosen)
    return top_candidates.select(
        *("node", "draw", "shard"),
        chosen["target"].alias("target"),
        chosen["lot"].alias("lot"),
        (chosen["neighbours"] - col("home.neighbours")).alias("gain"),
        (col("degree") - col("home.neighbours")).cast("double").alias("cut"),
    )


def _find_candidate_shards(
    assigned_members: DataFrame, open_shards: Sequence[int]
) -> DataFrame:
    """Return each member's candidate ``target`` shards, with the group's ``size`` and member ``count`` in each shard.

    A node in a single group can only choose its current shard, the group's best shard or its best open shard. Pruning
    the others does not affect the result, and avoids a row per member and shard for large groups.
    """
    is_open = col("target").isin(open_shards)
    rank_key = struct("count", is_open, xxhash64("group", "target"), "target")
    shard_counts = assigned_members.groupBy(
        "group", col("shard").alias("target")
    ).count()
    group_stats = shard_counts.groupBy("group").agg(
        collect_list(struct("target", "count")).alias("tallies"),
        array(
            F.max(rank_key)["target"], F.max(when(is_open, rank_key))["target"]
        ).alias("leading"),
        F.sum("count").alias("size"),
    )

    def is_candidate(entry: Column) -> Column:
        return (
            col("has_others")
            | (entry["target"] == col("shard"))
            | array_contains("leading", entry["target"])
        )

    joined = split_join(assigned_members, group_stats, "group")
    return joined.select(
        "node",
        "draw",
        "shard",
        "group",
        "size",
        inline(F.filter("tallies", is_candidate)),
    )


def _compute_move_quotas(
    flows: Sequence[Row], free_slots: Sequence[int]
) -> tuple[Counter, list[int]]:
    """Return move quotas per shard pair and the remaining capacity. Cycles are allocated first, then free slots."""
    sorted_flows = sorted(flows, key=lambda flow: (-flow.gain, flow.shard, flow.target))
    quotas = _find_move_cycles(sorted_flows)
    free_slots = list(free_slots)
    for flow in sorted_flows:
        extra = min(
            flow.nodes - quotas[flow.shard, flow.target], free_slots[flow.target]
        )
        quotas[flow.shard, flow.target] += extra
        free_slots[flow.target] -= extra
        free_slots[flow.shard] += extra
    return quotas, free_slots


def _find_move_cycles(sorted_flows: Sequence[Row]) -> Counter:
    """Find cycles of moves, which preserve shard sizes, by following each shard's highest-gain remaining flow."""
    residual, quotas = defaultdict(dict), Counter()
    for flow in reversed(sorted_flows):
        residual[flow.shard][flow.target] = flow.nodes
    for path in ([shard] for shard in list(residual)):
        while path:
            if not residual[path[-1]]:
                path.pop()
                if path:
                    residual[path[-1]].popitem()
            elif (target := next(reversed(residual[path[-1]]))) not in path:
                path.append(target)
            else:
                cycle = list(pairwise([*path[path.index(target) :], target]))
                n_moves = min(residual[src][dst] for src, dst in cycle)
                for src, dst in cycle:
                    quotas[src, dst] += n_moves
                    residual[src][dst] -= n_moves
                    if not residual[src][dst]:
                        del residual[src][dst]
                del path[path.index(target) + 1 :]
    return quotas


def _apply_moves(
    proposals: DataFrame, flows: Sequence[Row], quotas: Counter
) -> DataFrame:
    """Return the updated shard assignments. If proposals exceed a quota, the nodes with the highest gain move."""
    route = col("shard") * MAX_SHARDS + col("target")
    exceeded_quotas = {
        flow.shard * MAX_SHARDS + flow.target: quotas[flow.shard, flow.target]
        for flow in flows
        if quotas[flow.shard, flow.target] < flow.nodes
    }
    if not exceeded_quotas:
        return proposals.select("node", "draw", col("target").alias("shard"))
    limits = proposals.sparkSession.createDataFrame(
        list(exceeded_quotas.items()), "route int, quota long"
    )
    routed = proposals.withColumns({"route": route, "loss": -col("gain")}).join(
        broadcast(limits), "route", "left"
    )
    needs_ranking = zeroifnull("quota") > 0
    ranked = add_row_numbers(
        routed.where(needs_ranking),
        ["loss", "lot", "draw", "node"],
        "place",
        group_by=["route"],
    )
    is_accepted = col("quota").isNull() | (col("place") <= col("quota"))
    all_nodes = ranked.unionByName(
        routed.where(~needs_ranking), allowMissingColumns=True
    )
    shard = when(is_accepted, col("target")).otherwise(col("shard"))
    return save(all_nodes.select("node", "draw", shard.alias("shard")), "placement")


def _assign_unlinked_nodes(
    unlinked: DataFrame, linked: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Fill the remaining shard capacity with unlinked nodes in shuffled order."""
    end_offsets = lit(list(accumulate(_remaining_capacity(linked, capacities))))
    shard = size(F.filter(end_offsets, lambda end: end < col("place")))
    return add_row_numbers(unlinked, ["draw", "node"], "place").select(
        "node", "draw", shard.alias("shard")
    )
