"""Common table expressions (CTEs) shared by the DuckDB equivalents of the built-in queries.

They favour clarity over performance: calendars are generated with one row per day, ordinals are
computed with window functions, and every rule is evaluated against every day.
"""


def build_calendar_ctes(years_sql: str) -> str:
    """Build the CTEs for ``days``: each date ``d`` in the years from ``years_sql``, with its calendar attributes."""
    return f"""
spine AS (
    SELECT d, year(d) AS y, quarter(d) AS q, month(d) AS m, day(d) AS dom, dayofweek(d) + 1 AS dow
    FROM (SELECT unnest(generate_series(make_date(n, 1, 1), make_date(n, 12, 31), INTERVAL 1 DAY))::DATE AS d
          FROM ({years_sql}) AS wanted(n))
),
counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY y, m, dow ORDER BY d) AS nth,
        d = max(d) OVER (PARTITION BY y, m, dow) AS is_last,
        CASE dow WHEN 6 THEN [d, d + 1] WHEN 2 THEN [d, d - 1] WHEN 1 THEN [] WHEN 7 THEN [] ELSE [d] END AS stands_for,
        [strftime(x, '%m-%d') FOR x IN stands_for] AS observes,
        strftime(d, '%m-%d') AS month_day
    FROM spine
),
named AS (
    SELECT *,
        CASE WHEN list_contains(observes, '01-01') THEN 'New Year''s Day'
             WHEN list_contains(observes, '07-04') THEN 'Independence Day (USA)'
             WHEN list_contains(observes, '11-11') THEN 'Veteran''s Day'
             WHEN list_contains(observes, '12-25') THEN 'Christmas'
             WHEN m = 1 AND dow = 2 AND nth = 3 AND y >= 1983 THEN 'Martin Luther King, Jr. Day'
             WHEN m = 2 AND dow = 2 AND nth = 3 THEN 'President''s Day'
             WHEN m = 5 AND dow = 2 AND is_last THEN 'Memorial Day'
             WHEN m = 9 AND dow = 2 AND nth = 1 THEN 'Labor Day'
             WHEN m = 10 AND dow = 2 AND nth = 2 THEN 'Columbus Day'
             WHEN m = 11 AND dow = 5 AND nth = 4 THEN 'Thanksgiving' END AS closing_holiday,
        CASE WHEN month_day = '02-14' THEN 'Valentine''s Day'
             WHEN month_day = '03-17' THEN 'Saint Patrick''s Day'
             WHEN m = 5 AND dow = 1 AND nth = 2 THEN 'Mother''s Day'
             WHEN month_day = '10-31' THEN 'Halloween'
             WHEN m = 11 AND dow = 3 AND dom BETWEEN 2 AND 8 AND y % 2 = 0 THEN 'Election Day (USA)' END AS open_holiday
    FROM counted
),
flagged AS (
    SELECT *,
        dow BETWEEN 2 AND 6 AS is_weekday,
        is_weekday AND closing_holiday IS NULL AS is_business_day,
        coalesce(closing_holiday, open_holiday) AS holiday_name,
        holiday_name IS NOT NULL AS is_holiday,
        coalesce(holiday_name IN ('New Year''s Day', 'Memorial Day', 'Independence Day (USA)', 'Labor Day',
                                  'Thanksgiving', 'Christmas'), false) AS is_org_holiday,
        CASE WHEN month_day = '01-01' THEN y - 1
             WHEN d >= max(d) FILTER (closing_holiday = 'Thanksgiving') OVER (PARTITION BY y) THEN y
        END::INT AS season_year
    FROM named
),
days AS MATERIALIZED (
    SELECT *,
        count(*) FILTER (is_business_day) OVER (ORDER BY d) AS ordinal,
        max(d) FILTER (is_business_day) OVER (ORDER BY d ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
            AS previous_business_day,
        min(d) FILTER (is_business_day) OVER (ORDER BY d ROWS BETWEEN 1 FOLLOWING AND 9 FOLLOWING)
            AS next_business_day,
        (d - DATE '1899-12-30')::INT AS date_key,
        d AS calendar_date,
        d::TIMESTAMP AS date_ts,
        strftime(d, '%Y%m%d')::INT AS date_number,
        y::INT AS calendar_year,
        q::TINYINT AS calendar_quarter,
        m::TINYINT AS calendar_month,
        dom::TINYINT AS day_of_month,
        dow::TINYINT AS day_of_week,
        (row_number() OVER (PARTITION BY y, q ORDER BY d))::TINYINT AS day_of_quarter,
        dayofyear(d)::INT AS day_of_year,
        nth::TINYINT AS weekday_in_month,
        (row_number() OVER (PARTITION BY y, q, dow ORDER BY d))::TINYINT AS weekday_in_quarter,
        (row_number() OVER (PARTITION BY y, dow ORDER BY d))::TINYINT AS weekday_in_year,
        (count(*) FILTER (dow = 1 OR dom = 1) OVER (PARTITION BY y, m ORDER BY d))::TINYINT AS week_of_month,
        weekday_in_quarter AS week_of_quarter,
        (count(*) FILTER (dow = 1 OR month_day = '01-01') OVER (PARTITION BY y ORDER BY d))::TINYINT AS week_of_year,
        week_of_year AS calendar_week,
        date_trunc('week', d + 1)::DATE - 1 AS week_start,
        week_start + 6 AS week_end,
        min(d) OVER (PARTITION BY y, m) AS month_start,
        max(d) OVER (PARTITION BY y, m) AS month_end,
        min(d) OVER (PARTITION BY y, q) AS quarter_start,
        max(d) OVER (PARTITION BY y, q) AS quarter_end,
        min(d) OVER (PARTITION BY y) AS year_start,
        max(d) OVER (PARTITION BY y) AS year_end,
        (count(*) OVER (PARTITION BY y, m))::TINYINT AS days_in_month,
        count(*) OVER (PARTITION BY y) = 366 AS is_leap_year,
        'CY ' || y AS year_label,
        dom || coalesce(if(dom // 10 = 1, NULL, ['st', 'nd', 'rd'][dom % 10]), 'th') AS day_ordinal,
        strftime(d, '%A') AS day_name,
        strftime(d, '%a') AS day_abbr,
        strftime(d, '%B') AS month_name,
        strftime(d, '%b') AS month_abbr,
        strftime(d, '%b-%Y') AS month_year_label,
        'Q' || q AS quarter_label,
        y || ' Q' || q AS year_quarter_label,
        season_year IS NOT NULL AS is_holiday_season,
        if(is_holiday_season, 'Holiday Season', NULL) AS holiday_season_name,
        'FY ' || y AS fiscal_year_label,
        calendar_quarter AS fiscal_quarter,
        calendar_month AS fiscal_month,
        month_year_label AS fiscal_month_year_label,
        month_start AS fiscal_month_start,
        month_end AS fiscal_month_end,
        quarter_start AS fiscal_quarter_start,
        quarter_end AS fiscal_quarter_end,
        year_start AS fiscal_year_start,
        year_end AS fiscal_year_end
    FROM flagged
)"""


# Defines ``days`` (1999 to 2101) and its subset ``calendar`` (2000 to 2100).
STANDARD_CALENDAR = f"""{build_calendar_ctes("FROM range(1999, 2102)")},
calendar AS (SELECT * FROM days WHERE y BETWEEN 2000 AND 2100)"""

# Defines the standard calendar and ``posted``: deduplicated in-range postings with their calendar attributes.
POSTING_CTES = f"""{STANDARD_CALENDAR},
posted AS (SELECT * FROM (SELECT DISTINCT * FROM postings) JOIN calendar ON posted_at::DATE = d)"""

# Defines ``audited``: the holiday rules with their validation status.
RULE_AUDIT_CTE = """
audited AS (
    SELECT *,
        CASE WHEN coalesce(rule_kind, '') NOT IN ('fixed', 'observed', 'weekday_in_range', 'last_weekday')
                 THEN 'bad_kind'
             WHEN holiday_name IS NULL OR length(holiday_name) > 50 THEN 'bad_name'
             WHEN coalesce(rule_month, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
             WHEN rule_kind <> 'last_weekday' AND coalesce(day_from, 0) NOT BETWEEN 1 AND 31 THEN 'bad_day'
             WHEN rule_kind = 'weekday_in_range' AND coalesce(day_to, 0) NOT BETWEEN day_from AND 31 THEN 'bad_day'
             WHEN rule_kind LIKE '%weekday%' AND coalesce(day_of_week, 0) NOT BETWEEN 1 AND 7 THEN 'bad_weekday'
             WHEN year_step < 1 THEN 'bad_step'
             ELSE 'ok' END AS status
    FROM holiday_rules
)"""

# Defines ``matches`` (valid rules with their matching dates) and ``closed`` (closure dates). Must follow ``days``.
RULE_MATCH_CTES = f"""{RULE_AUDIT_CTE},
candidates AS (
    SELECT d, dow, is_last, false AS moves, d AS unmoved FROM days
    UNION ALL SELECT d, dow, is_last, true, unnest(stands_for) FROM days
),
matches AS MATERIALIZED (
    SELECT audited.*, d
    FROM audited JOIN candidates ON rule_month = month(unmoved) AND moves = (rule_kind = 'observed')
    WHERE status = 'ok'
        AND (first_year IS NULL OR year(unmoved) >= first_year)
        AND year(unmoved) % greatest(year_step, 1) = 0
        AND CASE rule_kind WHEN 'last_weekday' THEN dow = day_of_week AND is_last
                           WHEN 'weekday_in_range' THEN dow = day_of_week AND day(d) BETWEEN day_from AND day_to
                           ELSE day(unmoved) = day_from END
),
closed AS (SELECT DISTINCT calendar_id, d FROM matches WHERE closes)"""


def build_legacy_ctes(ranges_sql: str) -> str:
    """Build the ``legacy`` CTE: daily parity-mode values for each range and as-of timestamp. Must follow ``days``."""
    return f"""
legacy AS (
    SELECT calendar_id, d, is_weekday, clock AS loaded_at,
        nullif(d = clock::DATE, false) AS is_current_date,
        nullif(y = year(clock), false) AS is_current_year,
        year(clock) || ' Q' || quarter(clock) AS year_quarter_label,
        missed OR is_business_day AS is_business_day,
        if(is_weekday, max(d) FILTER (is_weekday) OVER earlier, NULL) AS previous_business_day,
        if(is_weekday, min(d) FILTER (is_weekday) OVER later, NULL) AS next_business_day,
        nullif(is_holiday AND NOT missed, false) AS is_holiday,
        nullif(is_org_holiday AND NOT missed, false) AS is_org_holiday,
        if(missed, NULL, holiday_name) AS holiday_name,
        nullif(make_date(season_year, 1, 1) >= start_date, false) AS is_holiday_season,
        NULL::VARCHAR AS holiday_season_name
    FROM (SELECT *, dow = 6 AND month_day IN ('01-01', '07-04', '11-11', '12-25') AS missed FROM days)
    JOIN ({ranges_sql}) AS ranges(calendar_id, start_date, end_date, clock) ON d BETWEEN start_date AND end_date
    WINDOW earlier AS (PARTITION BY calendar_id, month_start ORDER BY d ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY calendar_id, month_start ORDER BY d ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
)"""


def _column_diff_expr(name: str) -> str:
    legacy_expr = (
        f"coalesce(legacy.{name}, false)"
        if name.startswith("is_")
        else f"legacy.{name}"
    )
    return f"if({legacy_expr} IS DISTINCT FROM days.{name}, '{name}', NULL)"


_COMPARED_COLUMNS = """
    year_quarter_label is_business_day previous_business_day next_business_day is_holiday is_org_holiday
    holiday_name is_holiday_season holiday_season_name""".split()

# Explodes the join of ``legacy`` and ``days`` into one row per compared column: its name if it differs, else null.
DIFFERING_COLUMN_EXPR = (
    f"unnest([{', '.join(map(_column_diff_expr, _COMPARED_COLUMNS))}]) AS column_name"
)


def rounded_share_expr(amount: str, numerator: str, denominator: str) -> str:
    """Return SQL for ``amount * numerator / denominator``, rounded to the cent with ties away from zero."""
    tenth_cents = (
        f"((abs({amount}) * 1000)::HUGEINT * ({numerator}) // ({denominator}))"
    )
    return f"((sign({amount}) * (({tenth_cents} + 5) // 10))::DECIMAL(18, 0) * 0.01)::DECIMAL(14, 2)"
