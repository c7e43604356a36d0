"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`daymark.plans.postings`."""

from daymark.plans.shared_sql import (
    DIFFERING_COLUMN_EXPR,
    POSTING_CTES,
    RULE_MATCH_CTES,
    build_calendar_ctes,
    build_legacy_ctes,
)


def _sum_amount_expr(condition: str = "true") -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)::DECIMAL(24, 2)"


_DAILY_CATEGORY_CTES = f"""{POSTING_CTES},
daily AS (SELECT category, d, count(*) AS postings, {_sum_amount_expr()} AS amount FROM posted GROUP BY ALL)"""

FISCAL_ROLLUP = f"""
WITH {POSTING_CTES},
periods AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain,
        unnest([month_start, quarter_start, year_start]) AS period_start,
        unnest([month_year_label, year_quarter_label, fiscal_year_label]) AS period_label
    FROM posted
)
SELECT category, grain, period_start, period_label, count(*) AS posting_count,
    count(DISTINCT account_id) AS active_accounts, {_sum_amount_expr()} AS amount,
    {_sum_amount_expr("is_business_day")} AS business_day_amount
FROM periods GROUP BY ALL
"""

BUSINESS_DAY_RUN_RATE = f"""
WITH {POSTING_CTES}, {RULE_MATCH_CTES},
months AS (SELECT calendar_id, month_start, count(*) AS posting_count, {_sum_amount_expr()} AS amount FROM posted GROUP BY ALL),
rated AS (
    SELECT months.*, count_if(is_business_day AND closed.d IS NULL)::INT AS business_days
    FROM months JOIN days USING (month_start)
    LEFT JOIN closed ON closed.calendar_id = months.calendar_id AND closed.d = days.d
    GROUP BY ALL
)
SELECT *, amount::DOUBLE / nullif(business_days, 0) AS amount_per_business_day FROM rated
"""

_YEARS_TO_LAST_ARRIVAL = """
    SELECT unnest(generate_series(2000, greatest(2100, year(max(received_at))) + 1)) FROM postings"""

MONTH_END_CLOSE = f"""
WITH {build_calendar_ctes(_YEARS_TO_LAST_ARRIVAL)},
closings AS (
    SELECT (month_start - INTERVAL 1 MONTH)::DATE AS booked_month, min(d, 5)[5] AS close_date
    FROM days WHERE is_business_day GROUP BY ALL
),
arrivals AS (
    SELECT DISTINCT posting_id, category, amount, date_trunc('month', posted_at)::DATE AS posted_month,
        received_at::DATE AS received
    FROM postings WHERE year(posted_at) BETWEEN 2000 AND 2100
),
booked AS (
    SELECT arrivals.*, greatest(posted_month, closings.booked_month) AS booked_month
    FROM arrivals ASOF JOIN closings ON received <= close_date
)
SELECT category, posted_month, booked_month, close_date, count(*) AS posting_count, {_sum_amount_expr()} AS amount
FROM booked JOIN closings USING (booked_month) GROUP BY ALL
"""

WEEKLY_TREND = f"""
WITH {POSTING_CTES},
weeks AS (
    SELECT account_id, week_start, count(*) AS posting_count, {_sum_amount_expr()} AS amount
    FROM posted WHERE account_id IS NOT NULL GROUP BY ALL
),
lengths AS (SELECT week_start, count_if(is_business_day)::INT AS business_days FROM days GROUP BY ALL)
SELECT w.account_id, w.week_start, business_days, w.posting_count, w.amount,
    coalesce(prior.amount, 0)::DECIMAL(24, 2) AS previous_amount,
    (w.amount - previous_amount)::DECIMAL(24, 2) AS amount_change
FROM weeks AS w JOIN lengths USING (week_start)
LEFT JOIN weeks AS prior ON prior.account_id = w.account_id AND prior.week_start = w.week_start - 7
"""

PERIOD_TO_DATE = f"""
WITH {POSTING_CTES},
daily AS (
    SELECT account_id, d, week_start, month_start, quarter_start, y, {_sum_amount_expr()} AS day_amount
    FROM posted WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, d AS calendar_date, day_amount,
    (sum(day_amount) OVER (PARTITION BY account_id, week_start ORDER BY d))::DECIMAL(24, 2) AS week_to_date,
    (sum(day_amount) OVER (PARTITION BY account_id, month_start ORDER BY d))::DECIMAL(24, 2) AS month_to_date,
    (sum(day_amount) OVER (PARTITION BY account_id, quarter_start ORDER BY d))::DECIMAL(24, 2) AS quarter_to_date,
    (sum(day_amount) OVER (PARTITION BY account_id, y ORDER BY d))::DECIMAL(24, 2) AS year_to_date
FROM daily
"""

CURRENT_YEAR_SCORECARD = f"""
WITH {POSTING_CTES},
totals AS (
    SELECT account_id,
        {_sum_amount_expr("d = '2025-09-15'")} AS today_amount,
        {_sum_amount_expr("d = '2025-09-12'")} AS previous_business_day_amount,
        {_sum_amount_expr("d BETWEEN '2025-01-01' AND '2025-09-15'")} AS year_to_date,
        {_sum_amount_expr("d BETWEEN '2024-01-01' AND '2024-09-15'")} AS prior_year_to_date
    FROM posted WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT *, (year_to_date - prior_year_to_date)::DOUBLE / nullif(abs(prior_year_to_date), 0)::DOUBLE AS growth FROM totals
"""

ROLLING_BUSINESS_DAYS = f"""
WITH {POSTING_CTES},
daily AS (
    SELECT account_id, if(is_business_day, d, next_business_day) AS business_date, count(*) AS postings,
        {_sum_amount_expr()} AS day_amount
    FROM posted WHERE account_id IS NOT NULL GROUP BY ALL
),
windows AS (SELECT d AS business_date, lag(d, 19) OVER (ORDER BY d) AS since FROM days WHERE is_business_day)
SELECT today.account_id, today.business_date, today.day_amount,
    sum(recent.postings)::BIGINT AS rolling_count, sum(recent.day_amount)::DECIMAL(24, 2) AS rolling_amount
FROM daily AS today JOIN windows USING (business_date)
JOIN daily AS recent
    ON recent.account_id = today.account_id AND recent.business_date BETWEEN since AND today.business_date
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH {POSTING_CTES},
members AS (
    SELECT account_id, min(quarter_start) AS cohort_start, min(year_quarter_label) AS cohort_label
    FROM posted WHERE account_id IS NOT NULL GROUP BY ALL
),
sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_start, (date_diff('month', cohort_start, quarter_start) // 3)::INT AS quarters_since, cohort_label,
    cohort_size, count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_size AS retention
FROM posted JOIN members USING (account_id) JOIN sizes USING (cohort_start) GROUP BY 1, 2, 3, 4
"""

SAME_WEEKDAY_LAST_YEAR = f"""
WITH {_DAILY_CATEGORY_CTES}
SELECT daily.category, daily.d AS calendar_date, daily.amount, earlier.d AS prior_date,
    if(earlier.d IS NULL, NULL, coalesce(prior.amount, 0))::DECIMAL(24, 2) AS prior_amount,
    today.is_business_day = earlier.is_business_day AS comparable,
    (daily.amount - prior_amount)::DOUBLE / nullif(abs(prior_amount), 0)::DOUBLE AS growth
FROM daily JOIN calendar AS today USING (d)
LEFT JOIN calendar AS earlier
    ON earlier.y = today.y - 1 AND earlier.m = today.m AND earlier.dow = today.dow AND earlier.nth = today.nth
LEFT JOIN daily AS prior ON prior.category IS NOT DISTINCT FROM daily.category AND prior.d = earlier.d
"""

HOLIDAY_LIFT = f"""
WITH {_DAILY_CATEGORY_CTES},
nearby AS (
    SELECT h.d AS holiday_date, h.holiday_name, other.d, (count(*) OVER (PARTITION BY h.d) - 1)::INT AS comparison_days
    FROM (FROM calendar WHERE is_holiday) AS h
    JOIN calendar AS other ON other.d BETWEEN h.d - 28 AND h.d + 28 AND other.dow = h.dow
    WHERE other.d = h.d OR NOT other.is_holiday
),
counts AS (
    SELECT category, holiday_date, holiday_name,
        coalesce(sum(postings) FILTER (d = holiday_date), 0)::BIGINT AS posting_count, comparison_days,
        coalesce(sum(postings) FILTER (d <> holiday_date), 0) / comparison_days AS baseline
    FROM daily JOIN nearby USING (d) GROUP BY category, holiday_date, holiday_name, comparison_days
)
SELECT *, posting_count / nullif(baseline, 0) AS lift FROM counts
"""

SEASON_PACING = f"""
WITH {_DAILY_CATEGORY_CTES},
active AS (SELECT DISTINCT category, season_year FROM posted),
paced AS (
    SELECT active.category, season_year, (row_number() OVER season)::INT AS season_day, calendar_date,
        coalesce(amount, 0)::DECIMAL(24, 2) AS day_amount,
        coalesce(sum(amount) OVER season, 0)::DECIMAL(24, 2) AS season_to_date
    FROM active JOIN days USING (season_year)
    LEFT JOIN daily ON daily.category IS NOT DISTINCT FROM active.category AND daily.d = days.d
    WINDOW season AS (PARTITION BY active.category, season_year ORDER BY calendar_date)
)
SELECT paced.*, arg_max(prior.season_to_date, prior.season_day) AS prior_season_to_date
FROM paced LEFT JOIN paced AS prior
    ON prior.category IS NOT DISTINCT FROM paced.category
    AND prior.season_year = paced.season_year - 1 AND prior.season_day <= paced.season_day
GROUP BY ALL
"""

UNUSUAL_DAYS = f"""
WITH {_DAILY_CATEGORY_CTES},
active AS (SELECT DISTINCT category, quarter_start FROM posted),
filled AS (
    SELECT active.category, quarter_start, calendar_date, is_business_day, coalesce(postings, 0) AS posting_count
    FROM active JOIN days USING (quarter_start)
    LEFT JOIN daily ON daily.category IS NOT DISTINCT FROM active.category AND daily.d = days.d
),
centred AS (
    SELECT *, median(posting_count) OVER (PARTITION BY category, quarter_start, is_business_day) AS typical_count
    FROM filled
)
SELECT category, calendar_date, is_business_day, posting_count, typical_count,
    median(abs(posting_count - typical_count)) OVER (PARTITION BY category, quarter_start, is_business_day) AS spread,
    (posting_count - typical_count) / greatest(spread, 1) AS score,
    abs(score) > 5 AS is_unusual
FROM centred
"""

PARITY_RESTATEMENT = f"""
WITH {POSTING_CTES}, {build_legacy_ctes("SELECT 1, min(d), max(d), TIMESTAMP '2025-09-15 12:00:00' FROM calendar")},
changed AS (SELECT d, {DIFFERING_COLUMN_EXPR} FROM legacy JOIN days USING (d))
SELECT category, quarter_start, column_name, count(*) AS posting_count, {_sum_amount_expr()} AS amount
FROM posted JOIN changed USING (d) WHERE column_name IS NOT NULL GROUP BY ALL
"""
