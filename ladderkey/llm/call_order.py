"""Topological sort of calls that preserves the logged turn order where possible, using only joins on call IDs.

A call is *ready* in its own turn or in the latest turn of any transitive dependency, whichever is later. Calls ready
in the same turn are ordered by *depth*, their longest dependency chain among those calls. Both values propagate
iteratively with pointer jumping: each call also reads its farthest known ancestor, doubling its reach per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ladderkey.llm.frames import StagedTable, staged
from ladderkey.operators.joins import union_by_name


def resolve_call_order(nodes: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return at most one row per ``link``, with the turn it is ``delayed`` to, its ``depth``, and its error flags.

    ``nodes`` holds each ``link`` and the turn it was ``logged`` in; ``dependencies`` holds ``link``/``parent`` edges.
    ``lacks_parent`` is set if a parent is missing from ``nodes``, and ``cyclic`` if the call is in a cycle or depends
    on a cycle that is ready in the same turn. Columns that do not apply are null.
    """
    parents = nodes.selectExpr("link AS parent", "logged AS parent_logged")
    edges = staged(
        dependencies.distinct().join(nodes, "link").join(parents, "parent", "left")
    )
    orphans = edges.frame.filter("parent_logged IS NULL").selectExpr(
        "link", "true AS lacks_parent"
    )
    valid_edges = edges._replace(frame=edges.frame.filter("parent_logged IS NOT NULL"))
    if valid_edges.frame.filter("parent_logged > logged").isEmpty():
        delays = nodes.selectExpr("link", "logged AS delayed").limit(0)
    else:
        delays = _compute_delays(valid_edges)
    depths = _compute_depths(staged(_same_turn_edges(valid_edges.frame, delays)))
    combined = union_by_name(delays, depths, orphans)
    return combined.groupBy("link").agg(
        *[F.max(name).alias(name) for name in combined.columns[1:]]
    )


def _compute_delays(edges: StagedTable) -> DataFrame:
    """Return each ``link`` that depends on a call from a later turn, with the turn it is ``delayed`` to."""
    chains = _init_chains(
        edges, "max(logged) AS logged", "max(greatest(logged, parent_logged)) AS ready"
    )
    self_exprs = ["logged AS own_logged", "ready AS own_ready"]
    ready_expr = "greatest(max(own_ready), max(ready))"
    agg_exprs = (
        "max(own_logged) AS logged",
        f"{ready_expr} AS ready",
        f"{ready_expr} > max(own_ready) AS is_new",
    )
    while True:
        chains = _extend_chains(edges, chains, self_exprs, *agg_exprs)
        if chains.filter("is_new").isEmpty():
            return chains.filter("ready > logged").selectExpr(
                "link", "ready AS delayed"
            )


def _same_turn_edges(edges: DataFrame, delays: DataFrame) -> DataFrame:
    """Return the edges between calls that are ready in the same turn. Cycles can only occur among these edges."""
    parent_delays = delays.selectExpr("link AS parent", "delayed AS parent_delayed")
    joined = edges.join(delays, "link", "left").join(parent_delays, "parent", "left")
    return joined.filter(
        "coalesce(delayed, logged) = coalesce(parent_delayed, parent_logged)"
    ).select("link", "parent")


def _compute_depths(edges: StagedTable) -> DataFrame:
    """Compute the ``depth`` of each ``link`` that has a ``parent``, or flag it as ``cyclic``.

    A call is ``settled`` once all its parents are. If an iteration settles no new calls, the rest depend on a cycle.
    """
    chains = _init_chains(edges, "false AS settled")
    prev_settled = 0
    prev_depth_sum = None
    while True:
        chains = _extend_chains(
            edges,
            chains,
            [],
            "every(NOT is_parent OR coalesce(settled, true)) AS settled",
        )
        num_rows, num_settled, depth_sum = chains.selectExpr(
            "count(*)", "count_if(settled)", "sum(depth::decimal(38))"
        ).first()
        if num_settled in (num_rows, prev_settled):
            return chains.selectExpr("link", "depth", "NOT settled AS cyclic")
        if depth_sum == prev_depth_sum:
            return chains.selectExpr("link", "depth", f"depth > {edges.rows} AS cyclic")
        prev_settled = num_settled
        prev_depth_sum = depth_sum


def _init_chains(edges: StagedTable, *agg_exprs: str) -> DataFrame:
    """Start a chain of ``depth`` 1 for each call with a parent, preferring a non-root (``goes_on``) ``origin``."""
    non_roots = edges.frame.selectExpr("link AS parent", "true AS goes_on").distinct()
    chain_expr = "max(struct(1L AS depth, goes_on, parent AS origin)) AS chain"
    chains = (
        edges.frame.join(non_roots, "parent", "left")
        .groupBy("link")
        .agg(*map(expr, [chain_expr, *agg_exprs]))
    )
    return chains.select("*", "chain.*").drop("chain")


def _extend_chains(
    edges: StagedTable, chains: DataFrame, self_exprs: list[str], *agg_exprs: str
) -> DataFrame:
    """Run one iteration: keep each call's longest chain via a parent or its origin, and apply ``agg_exprs`` to those rows.

    ``self_exprs`` exposes the call's own columns to the aggregations. A chain through a cycle is longer than any other.
    """
    lookups = union_by_name(
        edges.frame.selectExpr(
            "link", "parent AS via", "1L AS gain", "true AS is_parent"
        ),
        chains.selectExpr(
            "link", "origin AS via", "depth AS gain", "false AS is_parent", *self_exprs
        ),
    )
    chain_expr = "max(struct(gain + coalesce(depth, 0) AS depth, goes_on, coalesce(origin, via) AS origin)) AS chain"
    candidates = lookups.join(chains.withColumnRenamed("link", "via"), "via", "left")
    extended = candidates.groupBy("link").agg(*map(expr, [chain_expr, *agg_exprs]))
    cycle_depth = edges.rows + 1
    depth_expr = f"IF(chain.origin = link, {cycle_depth}L, least(chain.depth, {cycle_depth}L)) AS depth"
    return staged(
        extended.selectExpr("*", depth_expr, "chain.goes_on", "chain.origin").drop(
            "chain"
        )
    ).frame
