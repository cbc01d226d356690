"""Iterative graph algorithms for resolving arbitrarily long chains of linked names.

Both algorithms need a number of passes logarithmic in the length of the longest chain. Each
pass is checkpointed to scratch space, so losing an executor recomputes at most one pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.operators.skew import find_hot_keys, lookup_join
from annals.sources.scratch import ScratchSpace, materialize


def connected_components(
    input_edges: DataFrame, source_col: str, target_col: str, ordered_passes: int = 0
) -> DataFrame:
    """Return each linked ``node`` with its component's minimum node (``least``) and ``size``.

    Uses randomised contraction: each pass maps every node to the lowest-hash node among itself
    and its neighbours. That removes a roughly constant fraction of the nodes regardless of graph
    shape, so all passes together cost about twice the first (Boegeholz, Brand and Todor,
    "In-database connected component analysis").

    The first ``ordered_passes`` passes pick the minimum node instead. That does little for long
    chains, but immediately contracts edges that already point to a local minimum.
    """
    valid_edges = input_edges.select(
        F.col(source_col).alias("node"), F.col(target_col).alias("other")
    ).dropna()
    with ScratchSpace(input_edges.sparkSession) as scratch:
        leader_mappings, edges = [], valid_edges
        for seed in count():
            leaders = _choose_leaders(edges, None if seed < ordered_passes else seed)
            leader_mappings.append(scratch.keep(leaders))
            edges = scratch.keep(_contract_edges(edges, leader_mappings[-1]))
            if edges.isEmpty():
                break
        members = leader_mappings.pop().select("node", "leader")
        for mapping in reversed(leader_mappings):
            roots = members.toDF("leader", "_top")
            joined = lookup_join(mapping.select("node", "leader"), roots, ["leader"])
            members = joined.select(
                "node", F.coalesce("_top", "leader").alias("leader")
            )
        members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["leader"], "inner").drop("leader")


def resolve_chains(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return each source ``node`` with its terminal node (``end``) and the ``hops`` to reach it.

    Each node must have at most one outgoing edge. Both results are null if the chain leads into
    a cycle. Uses pointer jumping, which doubles each pointer's reach per pass. A terminating
    chain has nodes at every distance from its end, so once a pass resolves no new nodes, all
    remaining nodes are flagged ``in_loop``.
    """
    pointers = edges.select(
        F.col(source_col).alias("node"), F.col(target_col).alias("end")
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        pointers = pointers.withColumns(
            {"hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
        )
        pointers = scratch.keep(pointers)
        pending_count, previous_count = pointers.count(), None
        while pending_count and pending_count != previous_count:
            pointers = scratch.keep(_jump_pointers(pointers))
            pending_count, previous_count = (
                pointers.filter(~F.col("done")).count(),
                pending_count,
            )
        is_resolved = F.col("done")
        chain_ends = pointers.select(
            "node",
            F.when(is_resolved, F.col("end")).alias("end"),
            F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
            (~is_resolved).alias("in_loop"),
        )
        return materialize(chain_ends)


def _choose_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return each node's ``degree`` and its ``leader``, chosen from itself and its neighbours."""

    def build_sort_key(col_name: str) -> Column:
        node_hash = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), col_name)
        return F.struct(node_hash.alias("hash"), F.col(col_name).alias("name"))

    min_sort_key = F.least(build_sort_key("node"), build_sort_key("other"))
    endpoints = edges.select(
        min_sort_key.alias("_lower"), F.explode(F.array("node", "other")).alias("node")
    )
    return endpoints.groupBy("node").agg(
        F.min("_lower")["name"].alias("leader"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints with their leaders, dropping self-loops and duplicate edges."""
    hot_keys = find_hot_keys(
        leaders.filter(F.col("degree") > 1), ["node"], F.col("degree")
    )

    def relabel_and_swap(df: DataFrame) -> DataFrame:
        """Replace ``node`` with its leader and swap endpoints, ready to relabel the other one."""
        joined = lookup_join(df, leaders.drop("degree"), ["node"], "inner", hot_keys)
        return joined.select("other", "leader").toDF("node", "other")

    return (
        relabel_and_swap(relabel_and_swap(edges))
        .filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to the node that its target points to."""
    next_pointers = pointers.select("node", "end", "hops", "done").toDF(
        "end", "_end", "_hops", "_done"
    )
    advanced = lookup_join(
        pointers.filter(~F.col("done")), next_pointers, ["end"]
    ).select(
        "node",
        F.coalesce("_end", "end").alias("end"),
        (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
        F.coalesce("_done", F.lit(True)).alias("done"),
    )
    return pointers.filter("done").unionByName(advanced)
