"""DuckDB SQL equivalents of the queries in :mod:`daymark.plans.enrichment`."""

from daymark.plans.attributes_sql import build_legacy_standard_query
from daymark.plans.calendars_sql import BUILT_CALENDAR_CTES
from daymark.plans.shared_sql import (
    RULE_MATCH_CTES,
    STANDARD_CALENDAR,
    build_calendar_ctes,
)

_ORDER_YEARS = build_calendar_ctes("FROM range(1995, 2003)")

ENRICH_ORDERS = f"""
WITH {_ORDER_YEARS}
SELECT fiscal_year_label, fiscal_quarter, is_business_day, count(*) AS order_count,
    sum(if(isfinite(o_totalprice), o_totalprice, 0)::VARCHAR::DECIMAL(28, 2))::DECIMAL(28, 2) AS revenue
FROM orders LEFT JOIN days ON o_orderdate::DATE = d GROUP BY ALL
"""

SHIP_LEAD_DAYS = f"""
WITH {_ORDER_YEARS}
SELECT ordered.quarter_start, o_orderpriority, count(*) AS line_count,
    count(*) FILTER (shipped.d < ordered.d) AS early_count,
    avg(shipped.ordinal - ordered.ordinal) FILTER (shipped.d >= ordered.d) AS mean_lead,
    (max(shipped.ordinal - ordered.ordinal) FILTER (shipped.d >= ordered.d))::INT AS max_lead
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
JOIN days AS ordered ON ordered.d = o_orderdate::DATE
JOIN days AS shipped ON shipped.d = l_shipdate::DATE
GROUP BY ALL
"""

PARITY_ENRICH = build_legacy_standard_query(
    """is_current_date, is_current_year, year_quarter_label, is_business_day, previous_business_day,
    next_business_day, is_holiday, is_org_holiday, holiday_name, is_holiday_season"""
)

OWN_CALENDAR_ENRICH = f"""
WITH {BUILT_CALENDAR_CTES}
SELECT posting_id, postings.calendar_id, calendar_date IS NOT NULL AS covered,
    holiday_name, is_org_holiday, is_business_day, next_business_day
FROM postings LEFT JOIN built ON built.calendar_id = postings.calendar_id AND calendar_date = posted_at::DATE
"""

LOCAL_DAY_ENRICH = f"""
WITH {STANDARD_CALENDAR},
zones AS (SELECT calendar_id, time_zone FROM calendars WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
shifted AS (
    SELECT posting_id, posted_at,
        if(year(posted_at) BETWEEN 2000 AND 2100, timezone(time_zone, timezone('UTC', posted_at)), NULL) AS local_ts
    FROM postings LEFT JOIN zones USING (calendar_id)
)
SELECT posting_id, local_ts, d AS local_date, (d - posted_at::DATE)::INT AS day_shift, is_business_day
FROM shifted LEFT JOIN days ON d = local_ts::DATE
"""

JOINT_SETTLEMENT_DATE = f"""
WITH {STANDARD_CALENDAR}, {RULE_MATCH_CTES},
ahead AS (
    SELECT *, posted + unnest(range(1, 367))::INT AS d
    FROM (SELECT DISTINCT posting_id, calendar_id, counter_calendar_id, posted_at::DATE AS posted FROM postings)
    WHERE year(posted) BETWEEN 2000 AND 2100
),
settled AS (
    SELECT posting_id, min(ahead.d, 2)[2] AS settlement_date
    FROM ahead JOIN days ON days.d = ahead.d AND is_business_day
    ANTI JOIN closed AS ours ON ours.calendar_id = ahead.calendar_id AND ours.d = ahead.d
    ANTI JOIN closed AS theirs ON theirs.calendar_id = counter_calendar_id AND theirs.d = ahead.d
    GROUP BY ALL
)
SELECT posting_id, settlement_date, (settlement_date - posted_at::DATE)::INT AS days_to_settle
FROM postings LEFT JOIN settled USING (posting_id)
"""

CALENDAR_COVERAGE_AUDIT = """
SELECT p.calendar_id,
    CASE WHEN d IS NULL THEN 'undated'
         WHEN c.calendar_id IS NULL THEN 'unknown_calendar'
         WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN 'unusable_range'
         WHEN d < start_date THEN 'before_start'
         WHEN d > end_date THEN 'after_end'
         ELSE 'covered' END AS status,
    count(*) AS posting_count, count(DISTINCT d) AS distinct_days, min(d) AS first_date, max(d) AS last_date
FROM (SELECT DISTINCT posting_id, calendar_id, posted_at::DATE AS d FROM postings) AS p
LEFT JOIN calendars AS c ON c.calendar_id = p.calendar_id
GROUP BY ALL
"""
