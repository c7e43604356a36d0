"""Validate estimates against exact counts, and models against holdout data or their invariants."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when, year

from daymark import BUILT_IN_HOLIDAYS, HolidayRule
from daymark.models.closures import discover_closures
from daymark.models.deadlines import predict_miss_probabilities
from daymark.models.forecast import forecast_volume
from daymark.models.rhythms import SHARE_COLUMNS, cluster_accounts
from daymark.operators.rules import audit_rules
from daymark.plans import models, postings
from daymark.plans.shared_sql import POSTING_CTES, STANDARD_CALENDAR
from daymark.sources.tables import read_table
from tests import naive
from tests.awkward import write_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.costs import measured

CUTOFF_DATE = dt.date(2025, 1, 1)
FORECAST_BOUNDARY_DATES = (
    dt.date(2020, 1, 1),
    dt.date(2024, 12, 31),
    dt.date(2025, 12, 31),
)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return str(request.getfixturevalue(request.param))


def test_approx_active_accounts_is_within_tolerance(spark, any_dir):
    exact_pdf = run_sql(
        f"""WITH {POSTING_CTES}
        SELECT grain, period_start, count(DISTINCT account_id) AS exact
        FROM (SELECT account_id, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain,
                  unnest([d, week_start, month_start, quarter_start, year_start]) AS period_start
              FROM posted WHERE account_id IS NOT NULL) GROUP BY ALL""",
        any_dir,
    ).to_pandas()
    merged_pdf = (
        postings.approx_active_accounts(spark, any_dir)
        .toArrow()
        .to_pandas()
        .merge(exact_pdf, how="outer")
    )
    assert (
        (merged_pdf.active_accounts - merged_pdf.exact).abs()
        <= np.maximum(0.05 * merged_pdf.exact, 2)
    ).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    account_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 WHEN id % 150 = 2 THEN -3 ELSE nullif(id, 5) END"
    date_expr = (
        "CASE WHEN id < 90000 THEN '2025-01-01' WHEN id < 95000 THEN '2025-01-02' END"
    )
    df = spark.range(99_000).selectExpr(
        f"{account_expr} AS account_id",
        f"CAST({date_expr} AS timestamp_ntz) AS posted_at",
    )
    df.write.parquet(f"{tmp_path}/postings.parquet")
    top_accounts = collect_sorted_rows(
        postings.approx_season_top_accounts(spark, str(tmp_path))
    )
    assert [row[:3] for row in top_accounts] == [(2024, -2, 89_999), (2024, -1, 89_999)]
    assert [row[3] for row in top_accounts] == pytest.approx(
        [3000, 30_000], abs=0.005 * 90_000
    )


def test_seasonal_profile_is_multiplicative_and_matches_marginal_totals(spark, any_dir):
    profile_df = models.seasonal_profile_fit(spark, any_dir)
    expected_sql = f"""WITH {POSTING_CTES},
        counts AS (SELECT category, d, y, count(*) AS n FROM posted WHERE closing_holiday IS NULL GROUP BY ALL)
        SELECT years.category, calendar_year, calendar_month, day_of_week, count(*)::INT AS day_count,
            coalesce(sum(n), 0)::BIGINT AS posting_count
        FROM (SELECT DISTINCT category, y FROM counts) AS years JOIN calendar USING (y)
        LEFT JOIN counts ON counts.category IS NOT DISTINCT FROM years.category AND counts.d = calendar.d
        WHERE closing_holiday IS NULL GROUP BY ALL"""
    assert_same_rows(
        profile_df.drop("expected_per_day"), run_sql(expected_sql, any_dir)
    )

    factors = ["calendar_year", "calendar_month", "day_of_week"]
    for _, category_pdf in (
        profile_df.toArrow()
        .to_pandas()
        .sort_values(factors)
        .groupby("category", dropna=False)
    ):
        for factor in factors:
            grouped = category_pdf.assign(
                fitted=category_pdf.expected_per_day * category_pdf.day_count
            ).groupby(factor)
            np.testing.assert_allclose(
                grouped.fitted.sum(), grouped.posting_count.sum(), rtol=1e-9
            )
        rates = category_pdf.expected_per_day.to_numpy().reshape(-1, 12, 7)
        product = (
            np.einsum(
                "y,m,w->ymw", rates.sum((1, 2)), rates.sum((0, 2)), rates.sum((0, 1))
            )
            / rates.sum() ** 2
        )
        np.testing.assert_allclose(rates, product, rtol=1e-9)


def test_forecast_beats_weekday_mean_baseline_on_holdout_year(spark, sample_dir):
    reference = run_sql(
        f"""WITH {POSTING_CTES},
        daily AS (
            SELECT c.category, calendar.d, calendar.y, calendar.dow, count(posting_id) AS actual
            FROM (SELECT DISTINCT category FROM posted WHERE y BETWEEN 2020 AND 2024) AS c
            JOIN calendar ON calendar.y BETWEEN 2020 AND 2025
            LEFT JOIN posted ON posted.category IS NOT DISTINCT FROM c.category AND posted.d = calendar.d GROUP BY ALL)
        SELECT category, d AS calendar_date, actual,
            avg(actual) FILTER (y < 2025) OVER (PARTITION BY category, dow) AS usual
        FROM daily QUALIFY y = 2025""",
        sample_dir,
    )
    forecast_df = models.daily_volume_forecast(spark, sample_dir)
    assert_same_rows(forecast_df.drop("forecast"), reference.drop_columns("usual"))
    model_pdf = forecast_df.toArrow().to_pandas()
    baseline_pdf = reference.to_pandas()
    assert ((model_pdf.forecast - model_pdf.actual) ** 2).sum() < 0.95 * (
        (baseline_pdf.usual - baseline_pdf.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_future_postings(spark, awkward_dir):
    postings_df = read_table(spark, str(awkward_dir), "postings")
    history_df = postings_df.where(year("posted_at") < 2025)
    expected = (
        forecast_volume(history_df, *FORECAST_BOUNDARY_DATES).drop("actual").toArrow()
    )
    assert_same_rows(
        forecast_volume(postings_df, *FORECAST_BOUNDARY_DATES).drop("actual"), expected
    )
    assert all(0 <= value < 100 for value in expected["forecast"].to_pylist())


def test_forecast_is_robust_to_single_day_outlier(spark, sample_dir):
    fees_df = read_table(spark, sample_dir, "postings").where("category = 'fees'")
    spike_df = spark.range(-20_000, 0).selectExpr(
        "id AS posting_id",
        "'fees' AS category",
        "TIMESTAMP_NTZ '2024-11-05 10:00:00' AS posted_at",
    )
    baseline_total, total_with_spike = (
        forecast_volume(history_df, *FORECAST_BOUNDARY_DATES)
        .agg(F.sum("forecast"))
        .first()[0]
        for history_df in (
            fees_df,
            fees_df.unionByName(spike_df, allowMissingColumns=True),
        )
    )
    assert total_with_spike == pytest.approx(baseline_total, rel=0.05)


def test_forecast_captures_recurring_annual_peak(spark):
    days = naive.date_range(FORECAST_BOUNDARY_DATES[0], FORECAST_BOUNDARY_DATES[2])
    counts = pd.DataFrame(
        [(day, 1000 if (day.month, day.day) > (12, 28) else 5) for day in days],
        columns=["day", "n"],
    )
    synthetic_df = spark.createDataFrame(pa.table(counts)).selectExpr(
        "day", "explode(sequence(1, n)) AS n"
    )
    synthetic_df = synthetic_df.selectExpr(
        "xxhash64(day, n) AS posting_id", "'fees' AS category", "day AS posted_at"
    )
    squared_error = (
        forecast_volume(synthetic_df, *FORECAST_BOUNDARY_DATES)
        .selectExpr("sum(pow(forecast - actual, 2))")
        .first()[0]
    )
    weekday = counts.day.map(dt.date.weekday)
    is_history = counts.day < CUTOFF_DATE
    baseline = weekday.map(counts[is_history].groupby(weekday).n.mean())
    assert squared_error < 0.01 * ((baseline - counts.n)[~is_history] ** 2).sum()


def test_ticket_outcomes_use_business_days(spark, any_dir):
    expected_sql = f"""WITH {STANDARD_CALENDAR}
        SELECT ticket_id, if(closed_at IS NULL, NULL, count(d) > allowed_days) AS missed
        FROM tickets LEFT JOIN (FROM days WHERE is_business_day) ON d > opened_at::DATE AND d <= closed_at::DATE
        WHERE year(opened_at) BETWEEN 2025 AND 2100 AND allowed_days >= 0 AND coalesce(closed_at >= opened_at, true)
        GROUP BY ticket_id, closed_at, allowed_days"""
    scored_df = models.deadline_miss_model(spark, any_dir).where(
        "miss_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df.drop("miss_probability"), run_sql(expected_sql, any_dir))


def test_deadline_model_meets_auc_and_calibration_targets_without_leakage(
    spark, sample_dir
):
    scored_pdf = (
        models.deadline_miss_model(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("ticket_id")
        .dropna()
    )
    missed = scored_pdf.missed.astype(bool)
    ranks = scored_pdf.miss_probability.rank()
    roc_auc = (ranks[missed].mean() - (missed.sum() + 1) / 2) / (~missed).sum()
    assert roc_auc > 0.75
    assert scored_pdf.miss_probability.mean() == pytest.approx(missed.mean(), abs=0.05)

    masked_closed_at = when(to_date("closed_at") < CUTOFF_DATE, col("closed_at"))
    as_of_scores = predict_miss_probabilities(
        read_table(spark, sample_dir, "tickets").withColumn(
            "closed_at", masked_closed_at
        ),
        CUTOFF_DATE,
    )
    as_of_scores = as_of_scores.toArrow().to_pandas().set_index("ticket_id")
    np.testing.assert_allclose(
        as_of_scores.miss_probability[scored_pdf.index],
        scored_pdf.miss_probability,
        atol=1e-3,
    )


def test_scores_tickets_without_training_data(spark, awkward_dir):
    scored_df = predict_miss_probabilities(
        read_table(spark, str(awkward_dir), "tickets"), dt.date(2000, 1, 1)
    )
    assert collect_sorted_rows(scored_df.select("miss_probability").distinct()) == [
        (0.5,)
    ]


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(spark, sample_dir):
    clustered_df = models.account_rhythm_clusters(spark, sample_dir)
    expected_sql = f"""WITH {POSTING_CTES}
        SELECT account_id, count(*) AS posting_count, avg((NOT is_business_day)::INT) AS closed_share,
            avg((d + 3 > month_end)::INT) AS month_end_share, avg(is_holiday_season::INT) AS season_share
        FROM posted WHERE account_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    assert_same_rows(clustered_df.drop("cluster_id"), run_sql(expected_sql, sample_dir))

    accounts_pdf = clustered_df.toArrow().to_pandas()
    features = accounts_pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = accounts_pdf.groupby("cluster_id")[list(SHARE_COLUMNS)].mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == accounts_pdf.cluster_id).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("accounts", "expected"), [("account_id = 1", [(0,)]), ("false", [])]
)
def test_clustering_handles_fewer_profiles_than_clusters(
    spark, awkward_dir, accounts, expected
):
    filtered_df = read_table(spark, str(awkward_dir), "postings").where(accounts)
    assert collect_sorted_rows(cluster_accounts(filtered_df), "cluster_id") == expected


def test_discovers_injected_closures_without_false_positives(spark, tmp_path):
    # Synthetic data: unit 1 reports daily counts and observes five closures, one with an existing rule. Unit 2
    # has no closures, but has low Monday volume, an annual half day and a one-off outage. Unit 3 posts
    # less than twice a week for three years, and never in August.
    holiday_rules = (
        *BUILT_IN_HOLIDAYS,
        HolidayRule("known", "last_weekday", 3, day_of_week=6, closes=True),
        HolidayRule(
            "unlisted", "weekday_in_range", 4, 1, 7, 3, year_step=2, closes=True
        ),
        HolidayRule("unlisted", "observed", 6, 19, closes=True),
        HolidayRule("unlisted", "weekday_in_range", 9, 8, 14, 4, closes=True),
        HolidayRule(
            "unlisted", "weekday_in_range", 10, 15, 21, 5, first_year=2020, closes=True
        ),
    )
    rng, rows, batches = np.random.default_rng(0), [], []
    for day_index, day in enumerate(
        naive.date_range(dt.date(2015, 1, 1), dt.date(2024, 12, 31))
    ):
        batches.append(
            (
                day_index,
                1,
                day,
                int(
                    rng.poisson(30 if naive.is_business_day(day, holiday_rules) else 1)
                ),
            )
        )
        is_outage = (day.year, day.month) == (2020, 4) and day.day < 10
        is_half_day = (day.month, day.day) == (2, 5)
        counts_by_unit = {
            2: (
                0
                if is_outage
                else 6 if is_half_day else rng.poisson(12 if day.weekday() else 3)
            ),
            3: day.year > 2021
            and day.month != 8
            and day.weekday() < 5
            and day_index % 3 == 0,
        }
        for unit_id, count in counts_by_unit.items():
            timestamp = dt.datetime.combine(day, dt.time())
            rows += [
                (len(rows) + n, 1, unit_id, None, None, timestamp, timestamp)
                for n in range(count)
            ]
    assert sum(row[2] == 3 for row in rows) < 250
    write_table(
        tmp_path,
        "postings",
        [*rows, *rows[:500], (-1, 1, None, None, None, None, None)],
    )
    write_table(
        tmp_path, "posting_batches", [*batches, *batches[:500], (-1, None, None, None)]
    )
    write_table(
        tmp_path,
        "holiday_rules",
        [(1, 1, 1, "known", "last_weekday", 3, None, None, 6, None, None, True)],
    )

    discovered_df = models.closure_rule_discovery(spark, str(tmp_path)).checkpoint()
    rule_columns = (
        "rule_month",
        "rule_kind",
        "day_from",
        "day_to",
        "day_of_week",
        "first_year",
        "year_step",
    )
    assert collect_sorted_rows(discovered_df, "calendar_id", *rule_columns) == [
        (1, 4, "weekday_in_range", 1, 7, 3, None, 2),
        (1, 6, "observed", 19, None, None, None, None),
        (1, 9, "weekday_in_range", 8, 14, 4, None, None),
        (1, 10, "weekday_in_range", 15, 21, 5, 2020, None),
        *(
            (3, 8, "weekday_in_range", 1, 31, weekday, None, None)
            for weekday in range(2, 7)
        ),
    ]
    assert audit_rules(discovered_df).where("status <> 'ok'").isEmpty()


def test_closure_discovery_does_not_shuffle_empty_days_or_candidate_rules(spark):
    # Six years of synthetic data: unit 0 has high volume except on March 12, and 19 others post every ninth day.
    num_units, num_days = 20, 2192
    daily_df = spark.range(num_units * num_days).selectExpr(
        f"id % {num_units} AS calendar_id",
        f"date_add(DATE '2019-01-01', int(id div {num_units})) AS calendar_date",
        "IF(calendar_id = 0, 50L, 1L) AS posting_count",
    )
    has_postings = "IF(calendar_id = 0, date_format(calendar_date, 'MM-dd') <> '03-12', unix_date(calendar_date) % 9 = 0)"
    with measured(spark) as metrics:
        closures = collect_sorted_rows(
            discover_closures(daily_df.where(has_postings), None),
            "calendar_id",
            "holiday_name",
        )
    assert closures == [(0, "Closed on March 12")]
    assert 0 < metrics.shuffled_bytes < 10 * num_units * num_days
