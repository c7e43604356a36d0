"""DuckDB SQL equivalents of the queries in :mod:`daymark.plans.finance`."""

from daymark.plans.shared_sql import (
    POSTING_CTES,
    RULE_MATCH_CTES,
    STANDARD_CALENDAR,
    rounded_share_expr,
)

_LATEST_READING = "row_number() OVER (PARTITION BY account_id, balance_date ORDER BY reported_at DESC, reading_id DESC) = 1"

DATE_GAP_FILL = f"""
WITH winners AS (SELECT * FROM daily_balances WHERE balance_date IS NOT NULL QUALIFY {_LATEST_READING}),
series AS (
    SELECT account_id,
        unnest(generate_series(min(balance_date), max(balance_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM winners GROUP BY account_id
)
SELECT series.*, reading_id, balance, reading_id IS NULL AS is_added
FROM series
LEFT JOIN winners ON winners.account_id IS NOT DISTINCT FROM series.account_id AND balance_date = calendar_date
"""

MONTHLY_BALANCES = f"""
WITH {STANDARD_CALENDAR},
winners AS (
    SELECT * FROM daily_balances
    WHERE account_id IS NOT NULL AND balance IS NOT NULL AND year(balance_date) BETWEEN 2000 AND 2100
    QUALIFY {_LATEST_READING}
),
series AS (
    SELECT account_id, d, month_start
    FROM (SELECT account_id, min(balance_date) AS since, last_day(max(balance_date)) AS until FROM winners GROUP BY ALL)
    JOIN days ON d BETWEEN since AND until
),
carried AS (
    SELECT series.*, balance
    FROM series ASOF JOIN winners ON winners.account_id = series.account_id AND d >= balance_date
),
closings AS (SELECT month_start, max(d) AS last_business_day FROM days WHERE is_business_day GROUP BY ALL)
SELECT account_id, month_start, count(*)::INT AS days_counted,
    {rounded_share_expr("sum(balance)", "1", "count(*)")} AS average_balance,
    last_business_day, max(balance) FILTER (d = last_business_day) AS closing_balance
FROM carried JOIN closings USING (month_start) GROUP BY account_id, month_start, last_business_day
"""

MISSING_BUSINESS_DAYS = f"""
WITH {STANDARD_CALENDAR},
delivered AS (
    SELECT DISTINCT account_id, d, true AS has_reading
    FROM daily_balances JOIN calendar ON d = balance_date WHERE account_id IS NOT NULL
),
expected AS (
    SELECT account_id, d, has_reading, count(has_reading) OVER (PARTITION BY account_id ORDER BY d) AS gap
    FROM (SELECT account_id, min(d) AS since, max(d) AS until FROM delivered GROUP BY ALL)
    JOIN (FROM days WHERE is_business_day) ON d BETWEEN since AND until
    LEFT JOIN delivered USING (account_id, d)
)
SELECT account_id, min(d) AS gap_start, max(d) AS gap_end, count(*)::INT AS missing_days
FROM expected WHERE has_reading IS NULL GROUP BY account_id, gap
"""

AGREEMENT_PRORATION = f"""
WITH {STANDARD_CALENDAR},
months AS (
    SELECT agreement_id, amount, month_start, fiscal_year_label, count(*)::INT AS days_covered,
        max(d - start_date) + 1 AS days_so_far, max(end_date - start_date) + 1 AS all_days
    FROM agreements JOIN calendar ON d BETWEEN start_date AND end_date
    WHERE amount IS NOT NULL AND year(start_date) >= 2000 AND year(end_date) <= 2100 GROUP BY ALL
),
running AS (SELECT *, {rounded_share_expr("amount", "days_so_far", "all_days")} AS to_date FROM months)
SELECT agreement_id, month_start, fiscal_year_label, days_covered,
    (to_date - lag(to_date, 1, 0) OVER (PARTITION BY agreement_id ORDER BY month_start))::DECIMAL(14, 2)
        AS month_amount,
    to_date AS recognised_to_date
FROM running
"""

BILLING_SCHEDULE = f"""
WITH {STANDARD_CALENDAR},
steps AS (
    SELECT *, unnest(range(0, 27 * 12, every_months)) AS months_in
    FROM (FROM agreements WHERE every_months >= 1 AND year(start_date) BETWEEN 2000 AND 2100)
)
SELECT agreement_id, (months_in // every_months + 1)::INT AS bill_number, d AS nominal_date,
    CASE WHEN is_business_day THEN d
         WHEN roll_rule = 'following' OR roll_rule = 'modified_following' AND month(next_business_day) = m
             THEN next_business_day
         WHEN roll_rule IN ('preceding', 'modified_following') THEN previous_business_day
         ELSE d END AS billing_date
FROM steps JOIN calendar ON d = (start_date + to_months(months_in::INT))::DATE
WHERE d <= DATE '2026-12-31' AND (end_date IS NULL OR d <= end_date)
"""

COVERAGE_SPANS = f"""
WITH {STANDARD_CALENDAR},
covered AS (
    SELECT account_id, d, is_business_day, previous_business_day,
        count_if(d = greatest(start_date, DATE '2000-01-01')) AS beginning
    FROM agreements JOIN calendar ON d BETWEEN start_date AND coalesce(end_date, DATE '2100-12-31')
    WHERE account_id IS NOT NULL GROUP BY ALL
),
marked AS (SELECT *, lag(d) OVER (PARTITION BY account_id ORDER BY d) < previous_business_day AS resumes FROM covered),
numbered AS (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY account_id ORDER BY d) AS span FROM marked)
SELECT account_id, min(d) AS span_start, max(d) AS span_end, sum(beginning)::BIGINT AS agreement_count,
    count_if(is_business_day)::INT AS business_days
FROM numbered GROUP BY account_id, span
"""

# Defines ``resolved``: budgets joined to periods by label. Must follow the standard calendar CTEs.
_RESOLVED_PERIOD_CTES = """
labels AS (
    SELECT grain, lower(label) AS label, min(d) AS period_start, max(d) AS period_end, count(*)::INT AS day_count,
        count_if(is_business_day)::INT AS business_days
    FROM (SELECT *, unnest(['month', 'quarter', 'year', 'year']) AS grain,
              unnest([month_year_label, year_quarter_label, year_label, fiscal_year_label]) AS label
          FROM calendar)
    GROUP BY ALL
),
resolved AS (SELECT * FROM budgets LEFT JOIN labels ON label = lower(trim(period_label, ' ')))"""

PERIOD_LABEL_RESOLVE = f"""
WITH {STANDARD_CALENDAR}, {_RESOLVED_PERIOD_CTES}
SELECT budget_id, grain, period_start, period_end, day_count, business_days FROM resolved
"""

BUDGET_PHASING = f"""
WITH {STANDARD_CALENDAR}, {RULE_MATCH_CTES}, {_RESOLVED_PERIOD_CTES},
working AS (
    SELECT budget_id, amount, d, row_number() OVER (PARTITION BY budget_id ORDER BY d) AS position,
        count(*) OVER (PARTITION BY budget_id) AS all_days
    FROM resolved JOIN calendar ON d BETWEEN period_start AND period_end ANTI JOIN closed USING (calendar_id, d)
    WHERE amount IS NOT NULL AND is_business_day
),
running AS (SELECT *, {rounded_share_expr("amount", "position", "all_days")} AS to_date FROM working)
SELECT budget_id, d AS calendar_date, position::INT AS business_day_number,
    (to_date - lag(to_date, 1, 0) OVER (PARTITION BY budget_id ORDER BY d))::DECIMAL(14, 2) AS day_target,
    to_date AS target_to_date
FROM running
"""

BUDGET_VS_ACTUAL = f"""
WITH {POSTING_CTES}, {_RESOLVED_PERIOD_CTES},
paired AS (
    SELECT budget_id, period_start, period_end, b.amount AS budget, posting_id, d, p.amount,
        coalesce(sum(p.amount) OVER (PARTITION BY budget_id ORDER BY d), 0) AS so_far
    FROM resolved AS b LEFT JOIN posted AS p ON p.account_id = b.account_id AND d BETWEEN period_start AND period_end
    WHERE b.account_id IS NOT NULL AND b.amount IS NOT NULL AND grain IS NOT NULL
)
SELECT budget_id, period_start, period_end, count(posting_id) AS posting_count,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS actual, (actual - max(budget))::DECIMAL(24, 2) AS variance,
    min(d) FILTER (so_far > budget) AS exceeded_on
FROM paired GROUP BY budget_id, period_start, period_end
"""
