"""DuckDB reference SQL for the queries in :mod:`daymark.plans.calendars`."""

from daymark.plans.shared_sql import (
    RULE_AUDIT_CTE,
    DIFFERING_COLUMN_EXPR,
    RULE_MATCH_CTES,
    build_calendar_ctes,
    build_legacy_ctes,
)
from daymark.schema import CALENDAR_COLUMNS, COLUMN_NAMES

_YEARS_IN_USE = "SELECT unnest(generate_series(year(min(start_date)) - 2, year(max(end_date)) + 2)) FROM usable"

# ``usable``: calendars with a valid date range. ``days``: dates covering all of those ranges, with padding.
_VALID_CALENDAR_CTES = f"""
usable AS (
    SELECT calendar_id, start_date, end_date, coalesce(as_of, TIMESTAMP '2000-06-15 12:00:00') AS clock
    FROM calendars WHERE start_date <= end_date
),
{build_calendar_ctes(_YEARS_IN_USE)}"""

# ``own``: each valid calendar's dates, padded by 731 days on each side, with its custom holidays applied.
_UNIT_DAY_CTES = f"""{_VALID_CALENDAR_CTES}, {RULE_MATCH_CTES},
added AS (
    SELECT calendar_id, d, count(*) AS rules, bool_or(closes) AS closes, bool_or(is_org) AS is_org,
        last(holiday_name ORDER BY rule_order NULLS FIRST, rule_id) AS name
    FROM matches GROUP BY ALL
),
own AS (
    SELECT calendar_id, start_date, end_date, clock, d, is_weekday, holiday_season_name,
        d BETWEEN start_date AND end_date AS in_range,
        (coalesce(rules, 0) + days.is_holiday::INT)::INT AS rules_matched,
        rules_matched > 0 AS is_holiday,
        days.is_org_holiday OR coalesce(is_org, false) AS is_org_holiday,
        coalesce(name, days.holiday_name) AS holiday_name,
        closing_holiday IS NOT NULL OR coalesce(added.closes, false) AS closes,
        days.is_business_day AND NOT coalesce(added.closes, false) AS is_business_day
    FROM usable JOIN days ON d BETWEEN start_date - 731 AND end_date + 731 LEFT JOIN added USING (calendar_id, d)
)"""

_NEIGHBOR_EXPRS = """
    max(d) FILTER (is_business_day)
        OVER (PARTITION BY calendar_id ORDER BY d ROWS BETWEEN 366 PRECEDING AND 1 PRECEDING) AS previous_business_day,
    min(d) FILTER (is_business_day)
        OVER (PARTITION BY calendar_id ORDER BY d ROWS BETWEEN 1 FOLLOWING AND 366 FOLLOWING) AS next_business_day"""

# Columns that vary by calendar; all other columns depend only on the date.
_PER_CALENDAR_COLUMNS = """
    is_current_date is_current_year is_business_day previous_business_day next_business_day is_holiday
    is_org_holiday holiday_name loaded_at""".split()
_LEGACY_COLUMNS = [
    *_PER_CALENDAR_COLUMNS,
    "year_quarter_label",
    "is_holiday_season",
    "holiday_season_name",
]


def _build_select_list(source: str, source_columns: list[str]) -> str:
    return ", ".join(
        f"{source if name in source_columns else 'days'}.{name}"
        for name in COLUMN_NAMES
    )


# ``built``: the complete daily rows for every valid calendar.
BUILT_CALENDAR_CTES = f"""{_UNIT_DAY_CTES},
linked AS (
    SELECT *, {_NEIGHBOR_EXPRS},
        d = clock::DATE AS is_current_date, year(d) = year(clock) AS is_current_year, clock AS loaded_at
    FROM own
),
built AS (SELECT calendar_id, {_build_select_list("linked", _PER_CALENDAR_COLUMNS)} FROM linked JOIN days USING (d) WHERE in_range)"""

CALENDAR_BATCH_BUILD = f"WITH {BUILT_CALENDAR_CTES} SELECT * FROM built"

CALENDAR_BATCH_BUILD_PARITY = f"""
WITH {_VALID_CALENDAR_CTES}, {build_legacy_ctes("FROM usable")},
may_mondays AS (SELECT calendar_id, max(d) AS d FROM legacy WHERE month(d) = 5 AND isodow(d) = 1 GROUP BY 1, year(d)),
tagged AS (
    FROM legacy ANTI JOIN may_mondays USING (calendar_id, d)
    UNION ALL
    SELECT * REPLACE (
        true AS is_holiday, true AS is_org_holiday, 'Memorial Day' AS holiday_name, false AS is_business_day)
    FROM legacy SEMI JOIN may_mondays USING (calendar_id, d)
)
SELECT calendar_id, {_build_select_list("tagged", _LEGACY_COLUMNS)} FROM tagged JOIN days USING (d)
"""

CALENDAR_EXTEND = f"""
WITH {_UNIT_DAY_CTES}
SELECT calendar_id, count(*) AS rows_stored, max(d) AS last_date,
    count(*) FILTER (d > end_date) AS rows_added,
    count(*) FILTER (d > end_date AND is_holiday) AS holidays_added,
    count(*) FILTER (d > end_date AND is_business_day) AS business_days_added
FROM own WHERE d >= start_date AND year(d) <= year(end_date) + 1 GROUP BY ALL
"""

CALENDAR_FLAG_REFRESH = f"""
WITH {_VALID_CALENDAR_CTES}
SELECT calendar_id, d AS calendar_date,
    d = clock::DATE AS was_current_date, y = year(clock) AS was_current_year,
    d = DATE '2025-09-15' AS is_current_date, y = 2025 AS is_current_year
FROM usable JOIN days ON d BETWEEN start_date AND end_date
WHERE was_current_date <> is_current_date OR was_current_year <> is_current_year
"""


def _build_edit_merge_ctes(end_date_expr: str) -> str:
    """Build the ``accepted`` (valid edits through ``end_date_expr``) and ``merged`` (``own`` with those edits) CTEs."""
    return f"""{_UNIT_DAY_CTES},
accepted AS (
    SELECT DISTINCT edit_id, calendar_id, calendar_date AS d, column_name, new_value, edited_at
    FROM calendar_edits JOIN usable USING (calendar_id)
    WHERE calendar_date BETWEEN start_date AND {end_date_expr}
        AND (column_name IN ('holiday_name', 'holiday_season_name') AND coalesce(length(new_value), 0) <= 50
             OR column_name IN ('is_holiday', 'is_org_holiday', 'is_business_day') AND new_value IN ('true', 'false'))
),
winners AS (
    SELECT calendar_id, d, column_name, last([new_value] ORDER BY edited_at, edit_id) AS boxed, count(*) AS edits
    FROM accepted GROUP BY ALL
),
edited_rows AS (
    SELECT calendar_id, d, map(list(column_name), list(boxed)) AS cell, sum(edits) AS edits FROM winners GROUP BY ALL
),
merged AS (
    SELECT calendar_id, d, in_range,
        coalesce(cell['is_holiday'][1]::BOOLEAN, is_holiday) AS is_holiday,
        coalesce(cell['is_org_holiday'][1]::BOOLEAN, is_org_holiday) AS is_org_holiday,
        coalesce(cell['holiday_name'], [holiday_name])[1] AS holiday_name,
        coalesce(cell['holiday_season_name'], [holiday_season_name])[1] AS holiday_season_name,
        coalesce(cell['is_business_day'][1]::BOOLEAN, is_business_day) AS is_business_day,
        coalesce(edits, 0)::BIGINT AS edits_accepted
    FROM own LEFT JOIN edited_rows USING (calendar_id, d)
)"""


CALENDAR_EDIT_MERGE = f"""
WITH {_build_edit_merge_ctes("end_date")}
SELECT calendar_id, d AS calendar_date, is_holiday, is_org_holiday, holiday_name, holiday_season_name,
    is_business_day, {_NEIGHBOR_EXPRS}, edits_accepted
FROM merged QUALIFY in_range
"""

_EXTENDED_END = "make_date(least(year(end_date) + 1, 9999), 12, 31)"

CALENDAR_NAMED_TABLE = f"""
WITH {_build_edit_merge_ctes(_EXTENDED_END)},
staged AS (
    SELECT stage, calendar_id, d, if(stage = 'refresh', DATE '2025-09-15', clock::DATE) AS today,
        if(stage IN ('edit', 'refresh'), merged.is_business_day, own.is_business_day) AS is_open,
        if(stage IN ('edit', 'refresh'), merged.is_holiday, own.is_holiday) AS is_named
    FROM own JOIN merged USING (calendar_id, d), unnest(['build', 'extend', 'edit', 'refresh', 'reload']) AS jobs(stage)
    WHERE d BETWEEN start_date AND if(stage IN ('build', 'reload'), end_date, {_EXTENDED_END})
)
SELECT stage, calendar_id, count(*) AS rows_stored, max(d) AS last_date, count(*) FILTER (is_open) AS business_days,
    count(*) FILTER (is_named) AS holiday_days, count(*) FILTER (year(d) = year(today)) AS current_year_days,
    max(d) FILTER (d = today) AS flagged_date
FROM staged GROUP BY ALL
"""

_HISTORY_COLUMNS = [
    "is_holiday",
    "is_org_holiday",
    "holiday_name",
    "holiday_season_name",
    "is_business_day",
]


def _point_in_time_expr(name: str) -> str:
    latest_edit_expr = (
        f"last([new_value] ORDER BY edited_at, edit_id) FILTER (column_name = '{name}')"
    )
    sql_type = "BOOLEAN" if name.startswith("is_") else "VARCHAR"
    return (
        f"coalesce({latest_edit_expr}, [max({name})::VARCHAR])[1]::{sql_type} AS {name}"
    )


CALENDAR_HISTORY = f"""
WITH {_build_edit_merge_ctes("end_date")},
moments AS (
    SELECT calendar_id, d, edited_at AS valid_from FROM accepted
    UNION SELECT calendar_id, d, NULL FROM own WHERE in_range
),
states AS (
    SELECT moments.*, {", ".join(map(_point_in_time_expr, _HISTORY_COLUMNS))}
    FROM moments JOIN own USING (calendar_id, d)
    LEFT JOIN accepted ON accepted.calendar_id = own.calendar_id AND accepted.d = own.d AND edited_at <= valid_from
    GROUP BY ALL
),
changes AS (
    SELECT *, [{", ".join(f"{name}::VARCHAR" for name in _HISTORY_COLUMNS)}] AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY calendar_id, d ORDER BY valid_from NULLS FIRST)
)
SELECT calendar_id, d AS calendar_date, (row_number() OVER in_time)::INT AS version, valid_from,
    lead(valid_from) OVER in_time AS valid_to, {", ".join(_HISTORY_COLUMNS)}
FROM changes WINDOW in_time AS (PARTITION BY calendar_id, d ORDER BY valid_from NULLS FIRST)
"""

_ENRICHMENT_COLUMNS = [
    "holiday_name",
    "is_org_holiday",
    "is_business_day",
    "next_business_day",
]

ENRICHED_POSTINGS_REPAIR = f"""
WITH {_build_edit_merge_ctes("end_date")}
SELECT posting_id, calendar_id, d AS calendar_date,
    {", ".join(f"built.{name} AS was_{name.removeprefix('is_')}" for name in _ENRICHMENT_COLUMNS)},
    {", ".join(f"edited.{name}" for name in _ENRICHMENT_COLUMNS)}
FROM (SELECT DISTINCT posting_id, calendar_id, posted_at::DATE AS d FROM postings)
JOIN (SELECT *, {_NEIGHBOR_EXPRS} FROM own) AS built USING (calendar_id, d)
JOIN (SELECT *, {_NEIGHBOR_EXPRS} FROM merged) AS edited USING (calendar_id, d)
WHERE built.in_range AND ({" OR ".join(f"built.{name} IS DISTINCT FROM edited.{name}" for name in _ENRICHMENT_COLUMNS)})
"""


def _edited_value_expr(name: str, column_type: str) -> str:
    raw_value_expr = f"cell['{name}'][1]"
    if column_type == "string":
        value_expr = raw_value_expr
    elif name == "date_key":
        value_expr = f"if(regexp_full_match({raw_value_expr}, '[0-9]{{1,9}}'), try_cast({raw_value_expr} AS INT), {name})"
    else:
        value_expr = name
    return f"CASE WHEN cell['{name}'] IS NULL THEN {name} WHEN {raw_value_expr} IS NOT NULL THEN {value_expr} END AS {name}"


_NOT_NULL_COLUMNS = [
    *"date_key calendar_date date_ts calendar_year fiscal_year_label".split(),
    *COLUMN_NAMES[
        COLUMN_NAMES.index("calendar_quarter") : COLUMN_NAMES.index("year_end") + 1
    ],
]
_COLUMNS_BY_MAX_LENGTH = {
    2: "quarter_label",
    3: "day_abbr month_abbr",
    4: "day_ordinal",
    7: "year_label fiscal_year_label",
    8: "month_year_label year_quarter_label fiscal_month_year_label",
    9: "day_name month_name",
    50: "holiday_name holiday_season_name",
}
_VIOLATION_COUNT_QUERIES = [
    *(
        f"SELECT 'not_null', '{name}', count(*) FROM edited WHERE {name} IS NULL"
        for name in _NOT_NULL_COLUMNS
    ),
    *(
        f"SELECT 'max_length', '{name}', count(*) FROM edited WHERE length({name}) > {max_length}"
        for max_length, names in _COLUMNS_BY_MAX_LENGTH.items()
        for name in names.split()
    ),
]

CALENDAR_CONSTRAINTS = f"""
WITH {BUILT_CALENDAR_CTES},
winners AS (
    SELECT calendar_id, calendar_date, column_name, last([new_value] ORDER BY edited_at, edit_id) AS boxed
    FROM calendar_edits WHERE column_name IS NOT NULL GROUP BY ALL
),
edited_rows AS (
    SELECT calendar_id, calendar_date, map(list(column_name), list(boxed)) AS cell FROM winners GROUP BY ALL
),
edited AS MATERIALIZED (
    SELECT calendar_id, {", ".join(_edited_value_expr(column.name, column.type) for column in CALENDAR_COLUMNS)}
    FROM built LEFT JOIN edited_rows USING (calendar_id, calendar_date)
)
SELECT 'unique' AS check_name, 'date_key' AS column_name, coalesce(sum(copies - 1), 0)::BIGINT AS violations
FROM (SELECT count(*) AS copies FROM edited WHERE date_key IS NOT NULL GROUP BY calendar_id, date_key)
UNION ALL {" UNION ALL ".join(_VIOLATION_COUNT_QUERIES)}
"""

CALENDAR_PARITY_DIFF = f"""
WITH {_VALID_CALENDAR_CTES}, {build_legacy_ctes("FROM usable")}
SELECT calendar_id, column_name, count(*) AS days_differing, min(d) AS first_date, max(d) AS last_date
FROM (SELECT calendar_id, d, {DIFFERING_COLUMN_EXPR} FROM legacy JOIN days USING (d))
WHERE column_name IS NOT NULL GROUP BY ALL
"""

HOLIDAY_RULE_AUDIT = (
    f"WITH {RULE_AUDIT_CTE} SELECT rule_id, calendar_id, status FROM audited"
)

HOLIDAY_RULE_EFFECTS = f"""
WITH {_VALID_CALENDAR_CTES}, {RULE_MATCH_CTES},
weighed AS (
    SELECT rule_id, d,
        row_number() OVER last_first = 1 AS gives_name,
        matches.holiday_name IS DISTINCT FROM coalesce(lead(matches.holiday_name) OVER last_first, days.holiday_name)
            AND gives_name AS renames,
        closes AND is_business_day AND count_if(closes) OVER same_day = 1 AS closes_alone,
        is_org AND NOT is_org_holiday AND count_if(is_org) OVER same_day = 1 AS flags_alone
    FROM matches JOIN usable USING (calendar_id) JOIN days USING (d) WHERE d BETWEEN start_date AND end_date
    WINDOW same_day AS (PARTITION BY calendar_id, d),
        last_first AS (PARTITION BY calendar_id, d ORDER BY rule_order DESC NULLS LAST, rule_id DESC)
)
SELECT rule_id, calendar_id, count(d) AS days_matched, count(*) FILTER (gives_name) AS days_named,
    count(*) FILTER (renames) AS days_renamed,
    count(*) FILTER (closes_alone) AS days_closed_alone, count(*) FILTER (flags_alone) AS days_flagged_alone,
    CASE WHEN bool_or(renames OR closes_alone OR flags_alone) THEN 'effective'
         WHEN days_matched > 0 THEN 'redundant' ELSE 'unused' END AS verdict
FROM audited LEFT JOIN weighed USING (rule_id) WHERE status = 'ok' GROUP BY rule_id, calendar_id
"""

RULE_HOLIDAYS = f"""
WITH {_UNIT_DAY_CTES}
SELECT calendar_id, d AS calendar_date, holiday_name, closes, is_org_holiday, rules_matched
FROM own WHERE in_range AND is_holiday
"""

DATE_SPINE = f"""
WITH {_VALID_CALENDAR_CTES}
SELECT calendar_id, d AS calendar_date, (row_number() OVER (PARTITION BY calendar_id ORDER BY d) - 1)::INT AS day_offset
FROM usable JOIN days ON d BETWEEN start_date AND end_date
"""

SEASON_INTERVALS = f"""
WITH {_VALID_CALENDAR_CTES},
seasons AS (SELECT season_year, min(d) AS season_start, max(d) AS season_end FROM days GROUP BY ALL)
SELECT calendar_id, season_year, season_start, season_end, count(*)::INT AS days_in_range
FROM usable JOIN days ON d BETWEEN start_date AND end_date JOIN seasons USING (season_year) GROUP BY ALL
"""

BUSINESS_MONTH_PROFILE = f"""
WITH {_UNIT_DAY_CTES}
SELECT calendar_id, date_trunc('month', d)::DATE AS month_start,
    count(*)::INT AS day_count,
    count_if(is_weekday)::INT AS weekday_count,
    count_if(is_holiday)::INT AS holiday_count,
    count_if(is_business_day)::INT AS business_days,
    min(d) FILTER (is_business_day) AS first_business_day,
    max(d) FILTER (is_business_day) AS last_business_day
FROM own WHERE in_range GROUP BY ALL
"""

CLOSURE_RUNS = f"""
WITH {_UNIT_DAY_CTES},
runs AS (SELECT *, count_if(is_business_day) OVER (PARTITION BY calendar_id ORDER BY d) AS run FROM own WHERE in_range)
SELECT calendar_id, min(d) AS run_start, max(d) AS run_end, count(*)::INT AS day_count,
    count_if(is_weekday)::INT AS weekdays_lost, arg_min(holiday_name, d) FILTER (is_weekday) AS holiday_name
FROM runs WHERE NOT is_business_day GROUP BY calendar_id, run HAVING count(*) >= 3
"""
