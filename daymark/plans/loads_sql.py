"""DuckDB SQL that reproduces the output tables of the loads in :mod:`daymark.plans.loads`."""

from daymark.plans.shared_sql import POSTING_CTES, STANDARD_CALENDAR

ENRICHED_POSTINGS_LOAD = f"""
WITH {STANDARD_CALENDAR}
SELECT DISTINCT posting_id, account_id, posted_at, amount, date_key, week_start, month_start, fiscal_year_label,
    fiscal_quarter, is_business_day, next_business_day, holiday_name, is_holiday_season
FROM postings LEFT JOIN calendar ON posted_at::DATE = d
"""

FEED_INGEST = r"""
WITH objects AS (
    SELECT *, if(line_format = 'json' AND json_valid(raw_line), raw_line, NULL)::JSON AS doc FROM feed_lines
),
split AS (
    SELECT line_id, raw_line,
        CASE WHEN line_format = 'csv' AND len(string_split(raw_line, ',')) = 3 THEN string_split(raw_line, ',')
             WHEN json_type(doc) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.entry_ref', '$.day', '$.amount']))
                 THEN json_extract_string(doc, ['$.entry_ref', '$.day', '$.amount']) END AS parts,
        trim(parts[1], ' ') AS ref, trim(parts[2], ' ') AS day_text, trim(parts[3], ' ') AS amount_text
    FROM objects
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(day_text, '\d{5}') THEN DATE '1899-12-30' + try_cast(day_text AS INT)
             WHEN day_text LIKE '0000%' THEN NULL
             WHEN regexp_full_match(day_text, '\d{8}|\d{4}-\d\d-\d\d')
                 THEN try_strptime(replace(day_text, '-', ''), '%Y%m%d')::DATE END AS d,
        CASE WHEN raw_line = 'entry_ref,day,amount' THEN 'header'
             WHEN coalesce(ref, '') = '' THEN 'malformed'
             WHEN d IS NULL THEN 'bad_date'
             WHEN year(d) NOT BETWEEN 2000 AND 2100 THEN 'out_of_range'
             WHEN NOT regexp_full_match(coalesce(amount_text, ''), '-?\d{1,12}(\.\d\d?)?') THEN 'bad_amount'
        END AS fault
    FROM split
)
SELECT line_id,
    coalesce(fault, if(line_id < max(line_id) OVER (PARTITION BY ref, fault), 'superseded', 'loaded')) AS status,
    if(fault IS NULL, ref, NULL) AS entry_ref,
    if(fault IS NULL, d, NULL) AS calendar_date,
    (calendar_date - DATE '1899-12-30')::INT AS date_key,
    if(fault IS NULL, amount_text, NULL)::DECIMAL(14, 2) AS amount
FROM checked
"""

DAILY_TOTALS_UPSERT = f"""
WITH {POSTING_CTES}
SELECT account_id, calendar_date, date_key, is_business_day, count(*) AS posting_count,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount,
    min(year(received_at))::INT AS first_batch, max(year(received_at))::INT AS last_batch
FROM posted WHERE account_id IS NOT NULL GROUP BY ALL
"""

ENRICH_EVENTS_STREAM = f"""
WITH {STANDARD_CALENDAR}
SELECT event_id, ts, date_key, day_name, week_of_year, fiscal_year_label, fiscal_quarter, is_business_day,
    next_business_day, holiday_name, is_holiday_season
FROM events LEFT JOIN calendar ON ts::DATE = d
"""

BUSINESS_DATE_TOTALS_STREAM = f"""
WITH {POSTING_CTES}
SELECT category, if(is_business_day, d, next_business_day) AS business_date, count(*) AS posting_count,
    count(*) FILTER (NOT is_business_day) AS rolled_count, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount
FROM posted GROUP BY ALL
"""

CALENDAR_EDITS_STREAM = """
SELECT calendar_id, calendar_date, column_name, new_value, edit_id, edited_at
FROM calendar_edits
WHERE calendar_id IS NOT NULL AND calendar_date IS NOT NULL
    AND (column_name IN ('holiday_name', 'holiday_season_name') AND coalesce(length(new_value), 0) <= 50
         OR column_name IN ('is_holiday', 'is_org_holiday', 'is_business_day') AND new_value IN ('true', 'false'))
WINDOW cell AS (PARTITION BY calendar_id, calendar_date, column_name ORDER BY edited_at DESC, edit_id DESC)
QUALIFY row_number() OVER cell = 1
"""

ACTIVITY_STREAKS_STREAM = f"""
WITH {POSTING_CTES},
active AS (
    SELECT account_id, d, ordinal - dense_rank() OVER (PARTITION BY account_id ORDER BY d) AS streak
    FROM posted WHERE account_id IS NOT NULL AND is_business_day
)
SELECT account_id, min(d) AS streak_start, max(d) AS streak_end, count(DISTINCT d)::INT AS business_days,
    count(*) AS posting_count
FROM active GROUP BY account_id, streak
"""
