"""Test that longest paths match a naive reference regardless of how the graph is partitioned into blocks."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import add_months, col, explode, lit, sequence

from daymark.functions.ordinals import BusinessOrdinals
from daymark.operators import paths
from daymark.operators.paths import compute_earliest_starts
from daymark.reports.schedules import compute_earliest_schedule
from daymark.sources.tables import SCHEMAS
from tests import naive
from tests.comparison import collect_sorted_rows


def naive_resolve_tasks(tasks, links):
    tasks_by_id = {task_id: (duration, start) for task_id, _, duration, start in tasks}
    dependencies = {
        task_id: {
            dep_id
            for successor_id, dep_id in links
            if successor_id == task_id and dep_id in tasks_by_id
        }
        for task_id in tasks_by_id
    }
    resolved = {}
    while ready := [
        task_id
        for task_id in tasks_by_id
        if task_id not in resolved and dependencies[task_id] <= resolved.keys()
    ]:
        for task_id in ready:
            start = max(
                [
                    tasks_by_id[task_id][1],
                    *(
                        resolved[dep_id][0] + tasks_by_id[dep_id][0]
                        for dep_id in dependencies[task_id]
                    ),
                ]
            )
            resolved[task_id] = start, max(
                (resolved[dep_id][1] + 1 for dep_id in dependencies[task_id]), default=0
            )
    return sorted(
        (task_id, *start_and_depth) for task_id, start_and_depth in resolved.items()
    )


@pytest.mark.parametrize("tasks_per_block", [25, 1000])
def test_random_graph_with_cycles_matches_reference(spark, tasks_per_block):
    rng = random.Random(5)
    tasks = [
        (task_id, rng.randrange(3), rng.randint(1, 9), rng.randint(-20, 20))
        for task_id in range(100)
    ]
    links = [
        (task_id, task_id - rng.randint(1, 30))
        for task_id in rng.choices(range(105), k=150)
    ]
    links += [(70, 70), (80, 95), (95, 80), *links[:10]]
    result_df = compute_earliest_starts(
        spark.createDataFrame(
            tasks, "task_id bigint, plan_id bigint, duration int, start int"
        ),
        spark.createDataFrame(links, "task_id bigint, needs_task_id bigint"),
        tasks_per_block,
    )
    expected = naive_resolve_tasks(tasks, links)
    assert 50 < len(expected) < 98
    assert collect_sorted_rows(result_df, "task_id", "start", "depth") == expected


def test_resolves_chain_longer_than_block_size(spark):
    tasks_df = spark.range(30_000).selectExpr(
        "id AS task_id", "1 AS plan_id", "2 AS duration", "0 AS start"
    )
    result_df = compute_earliest_starts(
        tasks_df,
        tasks_df.select("task_id", (col("task_id") - 1).alias("needs_task_id")),
    )
    assert result_df.filter("depth = task_id AND start = 2 * task_id").count() == 30_000


def test_resolves_long_chain_across_plans_with_unordered_ids(spark):
    task_order = random.Random(3).sample(range(3000), k=3000)
    tasks_df = spark.range(3000).selectExpr(
        "id AS task_id", "id % 50 AS plan_id", "1 AS duration", "0 AS start"
    )
    links_df = spark.createDataFrame(
        pa.table({"task_id": task_order[1:], "needs_task_id": task_order[:-1]})
    )
    result_df = compute_earliest_starts(tasks_df, links_df, tasks_per_block=1200)
    assert collect_sorted_rows(result_df, "depth", "task_id") == list(
        enumerate(task_order)
    )


@pytest.fixture
def links_by_pass(monkeypatch):
    """Record the number of input links for each pass."""
    link_counts = []
    original_in_blocks = paths._in_blocks

    def spy_in_blocks(pending, count, links, tasks_per_block):
        link_counts.append(links.count())
        return original_in_blocks(pending, count, links, tasks_per_block)

    monkeypatch.setattr(paths, "_in_blocks", spy_in_blocks)
    return link_counts


@pytest.mark.parametrize("width", [256, 257])
def test_resolves_fully_connected_layers_in_one_pass(spark, links_by_pass, width):
    tasks_df = spark.range(4 * width).selectExpr(
        "id AS task_id", "1 AS plan_id", "1 AS duration", "0 AS start"
    )
    previous_layer_expr = f"sequence((task_id div {width} - 1) * {width}, task_id div {width} * {width} - 1)"
    result_df = compute_earliest_starts(
        tasks_df,
        tasks_df.selectExpr(
            "task_id", f"explode({previous_layer_expr}) AS needs_task_id"
        ),
    )
    assert result_df.filter(f"start = task_id div {width}").count() == 4 * width
    assert len(links_by_pass) == 1


def test_uses_multiple_passes_when_links_exceed_block_limit(
    spark, links_by_pass, monkeypatch
):
    monkeypatch.setattr(paths, "LINKS_PER_BLOCK", 70_000)
    tasks_df = spark.range(600).selectExpr(
        "id AS task_id", "1 AS plan_id", "1 AS duration", "0 AS start"
    )
    dense_links_df = tasks_df.select(
        "task_id", explode(sequence(lit(-1), col("task_id") - 1))
    )
    result_df = compute_earliest_starts(
        tasks_df, dense_links_df.toDF("task_id", "needs_task_id")
    )
    assert result_df.filter("depth = task_id AND start = task_id").count() == 600
    assert (
        len(links_by_pass) == 3
        and links_by_pass[0] > links_by_pass[1] > links_by_pass[2]
    )


def test_business_day_ordinals_are_contiguous_in_any_century(spark):
    years = (1, 1181, 1581, 1981, 1999, 2382, 2783, 9996)
    days = [
        day
        for year in years
        for day in naive.date_range(dt.date(year, 2, 1), dt.date(year + 2, 12, 31))
    ]
    ordinals, day = BusinessOrdinals(), col("day")
    ordinals_df = spark.createDataFrame(pa.table({"day": days})).checkpoint()
    ordinals_df = ordinals_df.withColumn("number", ordinals.on_or_after(day))
    dates_df = ordinals.with_date(
        ordinals.with_date(ordinals_df, col("number"), "rolled"),
        col("number") - 1,
        "before",
    )
    expected = [
        (day, naive.shift(day - dt.timedelta(1), 1), naive.shift(day, -1))
        for day in days
    ]
    assert collect_sorted_rows(dates_df, "day", "rolled", "before") == expected


def test_schedules_task_lasting_three_million_business_days(spark):
    ready_date = dt.date(2024, 1, 2)
    business_days_per_cycle = 400 * 365.2425 * 5 / 7 - 400 * 10
    cycles, remaining_days = divmod(3_000_000 - 1, round(business_days_per_cycle))
    finish_date = naive.shift(ready_date, remaining_days)
    schedule_df = compute_earliest_schedule(
        spark.createDataFrame(
            [(1, 1, ready_date, 3_000_000, None), (2, 1, ready_date, 1, None)],
            SCHEMAS["plan_tasks"],
        ),
        spark.createDataFrame([(2, 1)], SCHEMAS["task_links"]),
    )
    first_cycle_finish = add_months("finish_date", -cycles * 400 * 12).alias("finish")
    assert collect_sorted_rows(schedule_df.select("blocked", first_cycle_finish)) == [
        (False, finish_date),
        (False, naive.shift(finish_date, 1)),
    ]


def test_schedules_plans_in_any_year(spark):
    tasks = [(1, 1, dt.date(1899, 12, 30), 60_000), (2, 1, dt.date(1950, 1, 1), None)]
    schedule_df = compute_earliest_schedule(
        spark.createDataFrame(
            tasks, "task_id bigint, plan_id bigint, ready_date date, work_days int"
        ),
        spark.createDataFrame([(2, 1)], "task_id bigint, needs_task_id bigint"),
    )
    finish_date = naive.shift(dt.date(1899, 12, 30), 60_000)
    next_business_day = naive.shift(finish_date, 1)
    assert collect_sorted_rows(schedule_df, "start_date", "finish_date") == [
        (dt.date(1900, 1, 2), finish_date),
        (next_business_day, next_business_day),
    ]
