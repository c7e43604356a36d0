"""DuckDB SQL equivalents of the queries in :mod:`daymark.plans.work`."""

from daymark.plans.shared_sql import (
    RULE_MATCH_CTES,
    STANDARD_CALENDAR,
    build_calendar_ctes,
)

TICKET_DEADLINES = f"""
WITH {STANDARD_CALENDAR}, {RULE_MATCH_CTES},
dated AS (
    SELECT *, opened_at::DATE AS opened, coalesce(closed_at::DATE, DATE '2025-12-31') AS ended
    FROM tickets WHERE allowed_days >= 0 AND (closed_at IS NULL OR closed_at >= opened_at)
),
own AS MATERIALIZED (
    SELECT used.calendar_id, calendar.d, is_business_day AND closed.d IS NULL AS is_open,
        count(*) FILTER (is_open) OVER (PARTITION BY used.calendar_id ORDER BY calendar.d) AS position
    FROM (SELECT calendar_id, min(least(opened, ended)) AS since FROM dated GROUP BY ALL) AS used
    JOIN calendar ON calendar.d >= since
    LEFT JOIN closed ON closed.calendar_id = used.calendar_id AND closed.d = calendar.d
),
placed AS (
    SELECT dated.*, a.position + allowed_days AS due_position, b.position AS end_position
    FROM dated
    JOIN own AS a ON a.calendar_id IS NOT DISTINCT FROM dated.calendar_id AND a.d = opened
    JOIN own AS b ON b.calendar_id IS NOT DISTINCT FROM dated.calendar_id AND b.d = ended
),
timed AS (
    SELECT ticket_id, ended, if(allowed_days = 0, opened, due.d) AS due_date,
        greatest(end_position - due_position, 0)::INT AS days_late
    FROM placed LEFT JOIN (FROM own WHERE is_open) AS due
        ON due.calendar_id IS NOT DISTINCT FROM placed.calendar_id AND due.position = due_position
    WHERE due_date IS NOT NULL
)
SELECT ticket_id, due_date,
    CASE WHEN due_date IS NULL THEN 'invalid'
         WHEN closed_at IS NULL THEN if(ended > due_date, 'overdue', 'pending')
         ELSE if(ended > due_date, 'missed', 'met') END AS status,
    days_late
FROM tickets LEFT JOIN timed USING (ticket_id)
"""

TICKET_BUSINESS_HOURS = f"""
WITH {STANDARD_CALENDAR},
office AS (SELECT d + INTERVAL 9 HOUR AS opens, d + INTERVAL 17 HOUR AS closes FROM days WHERE is_business_day),
opened AS (FROM tickets WHERE year(opened_at) BETWEEN 2000 AND 2100),
starts AS (
    SELECT ticket_id, greatest(opened_at, opens) AS clock_started_at FROM opened ASOF JOIN office ON opened_at < closes
),
worked AS (
    SELECT ticket_id, sum(epoch_us(least(closed_at, closes)) - epoch_us(greatest(opened_at, opens))) AS micros
    FROM opened JOIN office ON opened_at < closes AND opens < closed_at GROUP BY ALL
)
SELECT ticket_id, clock_started_at,
    CASE WHEN clock_started_at IS NOT NULL AND closed_at >= opened_at AND year(closed_at) <= 2100
         THEN coalesce(micros, 0) // 1000000 END::BIGINT AS business_seconds
FROM tickets LEFT JOIN starts USING (ticket_id) LEFT JOIN worked USING (ticket_id)
"""

_VALID_TICKET_CTES = f"""{STANDARD_CALENDAR},
plausible AS (
    SELECT queue_name, opened_at::DATE AS opened, coalesce(closed_at::DATE, DATE '9999-12-31') AS closed
    FROM tickets WHERE year(opened_at) BETWEEN 2000 AND 2100 AND (closed_at IS NULL OR closed_at >= opened_at)
)"""

TICKET_BACKLOG = f"""
WITH {_VALID_TICKET_CTES}
SELECT queue_name, d AS business_date,
    count(*) FILTER (opened > previous_business_day) AS opened_count,
    count(*) FILTER (closed > previous_business_day AND closed <= d) AS closed_count,
    count(*) FILTER (closed > d) AS backlog
FROM plausible JOIN (FROM calendar WHERE is_business_day AND d <= DATE '2025-12-31') ON opened <= d
GROUP BY ALL
"""

TICKET_AGING = f"""
WITH {_VALID_TICKET_CTES},
aged AS (
    SELECT queue_name, report.month_end, report.ordinal - opening.ordinal AS age
    FROM plausible JOIN calendar AS opening ON opening.d = opened
    JOIN (FROM calendar WHERE d = month_end AND y <= 2025) AS report ON opened <= report.d AND closed > report.d
)
SELECT queue_name, month_end, count(*) AS open_count,
    count(*) FILTER (age <= 5) AS age_0_5, count(*) FILTER (age BETWEEN 6 AND 20) AS age_6_20,
    count(*) FILTER (age BETWEEN 21 AND 60) AS age_21_60, count(*) FILTER (age > 60) AS age_over_60,
    max(age)::INT AS oldest_age
FROM aged GROUP BY ALL
"""

APPROX_TURNAROUND_QUANTILES = f"""
WITH {_VALID_TICKET_CTES},
grouped AS (
    SELECT queue_name, b.quarter_start, count(*) AS ticket_count, list_sort(list((b.ordinal - a.ordinal)::INT)) AS taken
    FROM plausible JOIN calendar AS a ON a.d = opened JOIN calendar AS b ON b.d = closed GROUP BY ALL
)
SELECT queue_name, quarter_start, ticket_count, taken[(ticket_count * 50 + 99) // 100] AS p50,
    taken[(ticket_count * 90 + 99) // 100] AS p90, taken[(ticket_count * 99 + 99) // 100] AS p99
FROM grouped
"""

_PLAN_YEARS = """
    SELECT unnest(generate_series(year(min(ready_date)), year(max(ready_date)) + 1 + max(upstream_days) // 240))
    FROM (SELECT ready_date, sum(duration) OVER (PARTITION BY downstream)::BIGINT AS upstream_days
          FROM (SELECT task_id AS downstream, needs_task_id AS task_id FROM waits
                UNION SELECT task_id, task_id FROM tasks)
          JOIN tasks USING (task_id))"""

# ``early`` gives each unblocked task's earliest start and finish as business-day ordinals, computed by
# traversing every dependency chain.
_FORWARD_PASS_CTES = f"""
tasks AS (SELECT *, greatest(coalesce(work_days, 1), 1)::BIGINT AS duration FROM plan_tasks),
links AS (
    SELECT DISTINCT * FROM task_links
    WHERE task_id IN (SELECT task_id FROM tasks) AND needs_task_id IN (SELECT task_id FROM tasks)
),
waits AS (
    FROM links
    UNION SELECT waits.task_id, links.needs_task_id FROM waits JOIN links ON links.task_id = waits.needs_task_id
),
blocked AS (SELECT task_id FROM waits WHERE needs_task_id IN (SELECT task_id FROM waits WHERE task_id = needs_task_id)),
{build_calendar_ctes(_PLAN_YEARS)},
working AS (SELECT d, ordinal FROM days WHERE is_business_day),
free AS (SELECT * FROM tasks ANTI JOIN blocked USING (task_id)),
chains AS (
    SELECT task_id, ordinal + duration - 1 AS finish, 0 AS depth FROM free ASOF JOIN working ON ready_date <= d
    UNION SELECT free.task_id, finish + duration, depth + 1
    FROM chains JOIN links ON needs_task_id = chains.task_id JOIN free ON free.task_id = links.task_id
),
early AS (
    SELECT task_id, plan_id, duration, max(finish) AS finish, max(depth) AS depth
    FROM chains JOIN free USING (task_id) GROUP BY ALL
)"""

PLAN_SCHEDULE = f"""
WITH RECURSIVE {_FORWARD_PASS_CTES}
SELECT task_id, plan_tasks.plan_id, depth IS NULL AS blocked, a.d AS start_date, b.d AS finish_date, depth
FROM plan_tasks LEFT JOIN early USING (task_id)
LEFT JOIN working AS a ON a.ordinal = finish - duration + 1 LEFT JOIN working AS b ON b.ordinal = finish
"""

PLAN_SLACK = f"""
WITH RECURSIVE {_FORWARD_PASS_CTES},
planned AS (SELECT *, max(finish) OVER (PARTITION BY plan_id) AS plan_end FROM early),
limits AS (
    SELECT task_id, duration, plan_end AS deadline FROM planned
    UNION SELECT planned.task_id, planned.duration, deadline - limits.duration
    FROM limits JOIN links USING (task_id) JOIN planned ON planned.task_id = needs_task_id
),
late AS (SELECT task_id, min(deadline) AS deadline FROM limits GROUP BY ALL)
SELECT task_id, plan_id, p.d AS plan_finish, a.d AS latest_start, b.d AS latest_finish,
    (deadline - finish)::INT AS slack_days, deadline = finish AS is_critical
FROM planned JOIN late USING (task_id) JOIN working AS p ON p.ordinal = plan_end
JOIN working AS a ON a.ordinal = deadline - duration + 1 JOIN working AS b ON b.ordinal = deadline
"""
