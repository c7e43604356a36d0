"""Longest paths through a task dependency graph.

Traversing one link per Spark job would take as many jobs as the longest chain has links. Instead, tasks are
partitioned into bounded-size blocks that colocate each plan, and each block resolves all its internal links in
one pass. Only cross-block links need another pass, which repartitions the unresolved tasks and links. If
ordering by plan and task ID gives poor locality, the tasks are reordered by dependency chain.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from daymark.operators.joins import (
    join_measured_lookup,
    estimate_row_bytes,
    spread,
    get_shuffle_partitions,
)
from daymark.operators.shipping import runs_on_executors
from daymark.sources.workspace import checkpoint, write_and_reread

TASKS_PER_BLOCK = 20_000
LINKS_PER_BLOCK = 5_000_000

_PASSES_BETWEEN_REORDERINGS = 8

# Sort key for partitioning tasks into blocks. Initially (plan_id, task_id).
_ORDER = ("chain", "step")
_TASK_COLUMNS = ("task_id", "plan_id", "duration", "start", "depth", *_ORDER)
_SETTLED_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _TASK_COLUMNS)
    + ", deferred boolean, settled boolean"
)


@runs_on_executors
def _propagate_start_times(block: pa.Table) -> pa.Table:
    """Propagate resolved start times along a block's internal links in topological order, one level at a time."""
    dependencies = block["needs"].combine_chunks()
    predecessors = pc.index_in(dependencies.flatten(), block["task_id"]).to_numpy()
    sort_order = np.argsort(predecessors)
    predecessors = predecessors[sort_order]
    successors = pc.list_parent_indices(dependencies).to_numpy()[sort_order]
    link_offsets = np.searchsorted(predecessors, np.arange(len(block) + 1))

    start, depth, duration = (
        block[name].to_numpy().copy() for name in ("start", "depth", "duration")
    )
    in_degree = (
        np.bincount(successors, minlength=len(block)) + block["deferred"].to_numpy()
    )
    frontier = np.flatnonzero(in_degree == 0)
    while frontier.size:
        out_degree = link_offsets[frontier + 1] - link_offsets[frontier]
        link_indices = np.repeat(
            link_offsets[frontier + 1] - out_degree.cumsum(), out_degree
        ) + np.arange(out_degree.sum())
        src = predecessors[link_indices]
        dst = successors[link_indices]
        np.maximum.at(start, dst, start[src] + duration[src])
        np.maximum.at(depth, dst, depth[src] + 1)
        np.subtract.at(in_degree, dst, 1)
        frontier = np.unique(dst[in_degree[dst] == 0])
    passthrough_columns = {
        name: block[name]
        for name in ("task_id", "plan_id", "duration", "deferred", *_ORDER)
    }
    return pa.table(
        {
            **passthrough_columns,
            "start": start,
            "depth": depth,
            "settled": in_degree == 0,
        }
    )


def _in_blocks(
    pending: DataFrame, count: int, links: DataFrame, tasks_per_block: int
) -> DataFrame:
    """Add a ``block`` ID, grouping up to ``tasks_per_block`` consecutive tasks and about :data:`LINKS_PER_BLOCK` links."""
    # A task's dependencies within its own block cannot exceed the block size.
    link_counts = links.groupBy("task_id").agg(
        least(F.count("*"), lit(tasks_per_block)).alias("load")
    )
    num_partitions = min(
        count // tasks_per_block + 1, get_shuffle_partitions(pending.sparkSession)
    )
    joined = pending.join(link_counts.hint("merge"), "task_id", "left")
    sorted_tasks = joined.repartitionByRange(
        num_partitions, *_ORDER
    ).sortWithinPartitions(*_ORDER)
    chunk_id = call_function("div", monotonically_increasing_id(), lit(tasks_per_block))
    cumulative_links = F.sum(coalesce("load", lit(0))).over(
        Window.partitionBy("run").orderBy(*_ORDER, "task_id")
    )
    block_id = xxhash64(
        "run", call_function("div", cumulative_links, lit(LINKS_PER_BLOCK))
    )
    return (
        checkpoint(sorted_tasks.withColumn("run", chunk_id))
        .withColumn("block", block_id)
        .drop("run", "load")
    )


def _get_pending_links(
    links: DataFrame, pass_result: DataFrame, task_bytes: int
) -> DataFrame:
    """Return the links for the next pass: from an unresolved task to one that was pending at the start of this pass."""
    unresolved_links = join_measured_lookup(
        links,
        pass_result.filter("NOT settled").select("task_id"),
        ["task_id"],
        task_bytes,
        "semi",
    )
    predecessors = pass_result.selectExpr("task_id AS needs_task_id")
    return write_and_reread(
        join_measured_lookup(
            unresolved_links, predecessors, ["needs_task_id"], task_bytes, "semi"
        ),
        "open-links",
    )


def _with_chain_position(pending: DataFrame, count: int, links: DataFrame) -> DataFrame:
    """Follow one predecessor per task, setting ``chain`` to the root task and ``step`` to the distance from it.

    Uses pointer jumping: each join doubles the distance covered, so the join count is logarithmic in the task count.
    """
    task_bytes = count * estimate_row_bytes(pending.schema)
    active_links = join_measured_lookup(
        links,
        pending.selectExpr("task_id AS needs_task_id"),
        ["needs_task_id"],
        task_bytes,
        "inner",
    )
    predecessors = active_links.groupBy("task_id").agg(
        F.min("needs_task_id").alias("previous")
    )
    pointers = pending.join(predecessors.hint("merge"), "task_id", "left").selectExpr(
        "task_id",
        "coalesce(previous, task_id) AS chain",
        "IF(previous IS NULL, 0L, 1L) AS step",
    )
    for _ in range(count.bit_length()):
        pointers = write_and_reread(pointers, "task-chains")
        joined = join_measured_lookup(
            pointers, pointers.toDF("chain", "further", "more"), ["chain"], task_bytes
        )
        pointers = joined.selectExpr(
            "task_id", "further AS chain", "step + more AS step"
        )
    return checkpoint(pending.drop(*_ORDER).join(pointers.hint("merge"), "task_id"))


def _summarize_dependencies(
    assigned_tasks: DataFrame,
    newly_resolved: DataFrame,
    links: DataFrame,
    task_bytes: int,
) -> DataFrame:
    """Return in-block dependencies, a cross-block flag, and start and depth lower bounds per pending task with links."""
    predecessors = assigned_tasks.unionByName(
        newly_resolved, allowMissingColumns=True
    ).selectExpr(
        "task_id AS needs_task_id",
        "block AS its_block",
        "start + duration AS free",
        "depth + 1 AS deeper",
    )
    active_links = join_measured_lookup(
        links,
        assigned_tasks.select("task_id", "block"),
        ["task_id"],
        task_bytes,
        "inner",
    )
    active_links = join_measured_lookup(
        active_links, predecessors, ["needs_task_id"], task_bytes, "inner"
    )
    is_resolved = col("its_block").isNull()
    is_same_block = col("block") == col("its_block")
    return active_links.groupBy("task_id").agg(
        collect_set(when(is_same_block, col("needs_task_id"))).alias("needs"),
        bool_or(~is_same_block).alias("deferred"),
        F.max(when(is_resolved, col("free"))).alias("free"),
        F.max(when(is_resolved, col("deeper"))).alias("deeper"),
    )


def _resolve_blocks(assigned_tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    updates = {
        "start": greatest("start", "free"),
        "depth": greatest("depth", "deeper"),
        "deferred": coalesce("deferred", lit(False)),
    }
    blocks = (
        assigned_tasks.join(dependencies.hint("merge"), "task_id", "left")
        .withColumns(updates)
        .drop("free", "deeper")
    )
    result = (
        spread(blocks, "block")
        .groupBy("block")
        .applyInArrow(_propagate_start_times, _SETTLED_SCHEMA)
    )
    return write_and_reread(result, "settled-tasks")


def compute_earliest_starts(
    tasks: DataFrame, links: DataFrame, tasks_per_block: int = TASKS_PER_BLOCK
) -> DataFrame:
    """Delay each task's ``start`` until all of its dependencies have finished (``start + duration``).

    ``tasks`` has the integer columns ``task_id``, ``plan_id``, ``duration`` and ``start``; ``links`` has
    ``task_id`` and ``needs_task_id``. Links that reference an unknown task are ignored. The result adds ``depth``,
    the number of links on the longest path to the task, and excludes tasks in or downstream of a cycle.
    """
    pending = tasks.withColumns(
        {"depth": lit(0), "chain": col("plan_id"), "step": col("task_id")}
    )
    pending = pending.select(*(col(name).cast("bigint") for name in _TASK_COLUMNS))
    resolved_dfs = [pending.limit(0)]
    resolved_count = 0
    pending_count = pending.count()
    for pass_number in itertools.count(1):
        assigned_tasks = _in_blocks(pending, pending_count, links, tasks_per_block)
        task_bytes = (resolved_count + pending_count) * estimate_row_bytes(
            assigned_tasks.schema
        )
        pass_result = _resolve_blocks(
            assigned_tasks,
            _summarize_dependencies(
                assigned_tasks, resolved_dfs[-1], links, task_bytes
            ),
        )
        resolved_dfs.append(pass_result.filter("settled").select(*_TASK_COLUMNS))
        resolved_count, deferred_count = pass_result.agg(
            count_if("settled"), count_if("deferred")
        ).first()
        if not (resolved_count and deferred_count):
            break
        pending = pass_result.filter("NOT settled").select(*_TASK_COLUMNS)
        pending_count = pending_count - resolved_count
        links = _get_pending_links(links, pass_result, task_bytes)
        if (
            pass_number % _PASSES_BETWEEN_REORDERINGS == 0
            and deferred_count > resolved_count
        ):
            pending = _with_chain_position(pending, pending_count, links)
    return reduce(DataFrame.union, resolved_dfs[1:]).drop(*_ORDER)
