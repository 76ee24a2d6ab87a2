"""DuckDB SQL equivalents of the queries in ``tillbook.queries.staff``."""

from tillbook.queries.shared_sql import LINES, build_gaps_cte, trim_whitespace

SHEET_CELLS = rf"""sheet_rows AS (
    SELECT *, {trim_whitespace("day_text")} AS day,
        CASE WHEN regexp_full_match(day, '\d\d?\.\d\d?\.\d{{4}}')
             THEN try_strptime(day, '%d.%m.%Y')::DATE END AS date
    FROM shift_sheets),
titled AS (
    SELECT *, headers[column_no] AS title, strpos(reverse(title), ' - ') AS from_end
    FROM (SELECT *, unnest(cells) AS employee, generate_subscripts(cells, 1)::INT AS column_no
          FROM sheet_rows)),
sheet_cells AS (
    SELECT sheet_id, fetched_on, row_no, column_no, date, title,
        {trim_whitespace("if(from_end > 0, left(title, length(title) - from_end - 2), title)")} AS store,
        CASE WHEN from_end > 0 THEN {trim_whitespace("right(title, from_end - 1)")} END AS shift, employee
    FROM titled WHERE title IS NOT NULL AND {trim_whitespace("employee")} <> '')"""

_LIVE_ASSIGNMENT_CTES = rf"""{SHEET_CELLS},
live AS (
    SELECT * EXCLUDE (title) REPLACE (regexp_replace(shift, '\.\d+$', '') AS shift) FROM sheet_cells
    WHERE date IS NOT NULL AND title NOT LIKE 'Unnamed%' AND title NOT LIKE 'проверка%')"""

LIVE_ASSIGNMENTS = f"WITH {_LIVE_ASSIGNMENT_CTES} SELECT * FROM live"

SCHEDULE_WITH_FALLBACK = f"""
WITH {_LIVE_ASSIGNMENT_CTES},
kept AS (
    SELECT date_trunc('week', date)::DATE AS week_start, 'table' AS source,
        date, store, shift, employee
    FROM shift_snapshots WHERE date IS NOT NULL),
latest AS (SELECT sheet_id, date, max(fetched_on) AS fetched_on FROM sheet_rows GROUP BY 1, 2)
SELECT * FROM kept
UNION ALL
SELECT date_trunc('week', date)::DATE, 'sheet', date, store, shift, employee
FROM live JOIN latest USING (sheet_id, date, fetched_on)
WHERE date_trunc('week', date)::DATE NOT IN (SELECT week_start FROM kept)
"""

_ROTA = f"""rota AS (
    SELECT date, snapshot_year, snapshot_month, snapshot_half, column_no,
        upper({trim_whitespace("store")}) AS name, coalesce({trim_whitespace("shift")}, '') AS shift,
        CASE WHEN lower({trim_whitespace("employee")}) NOT IN ('', 'nan')
             THEN {trim_whitespace("employee")} END AS employee
    FROM shift_snapshots WHERE date IS NOT NULL)"""

SNAPSHOT_CHANGES = f"""
WITH {_ROTA},
months AS (
    SELECT snapshot_year, snapshot_month FROM rota WHERE snapshot_half = 1
    INTERSECT SELECT snapshot_year, snapshot_month FROM rota WHERE snapshot_half = 2),
crews AS (
    SELECT snapshot_year, snapshot_month, date, name AS store, shift,
        list_sort(list_distinct(list(if(snapshot_half = 1, employee, NULL)))) AS earlier,
        list_sort(list_distinct(list(if(snapshot_half = 2, employee, NULL)))) AS later
    FROM rota JOIN months USING (snapshot_year, snapshot_month) GROUP BY ALL)
SELECT * EXCLUDE (earlier, later),
    CASE WHEN earlier = [] THEN 'filled' WHEN later = [] THEN 'dropped'
         ELSE 'reassigned' END AS change,
    [e FOR e IN earlier IF NOT list_contains(later, e)] AS removed,
    [e FOR e IN later IF NOT list_contains(earlier, e)] AS added
FROM crews WHERE earlier <> later
"""

ON_DUTY_STAFF = f"""
WITH {_ROTA},
days AS (SELECT DISTINCT date, {trim_whitespace("store_name")} AS store FROM pos_transactions),
candidates AS (
    SELECT DISTINCT date, d.store, coalesce(alias, upper(d.store)) AS candidate
    FROM days d LEFT JOIN store_aliases a ON a.store = upper(d.store)),
matches AS (
    SELECT date, store, column_no, if(name = candidate, 'exact', 'partial') AS kind,
        employee || if(lower(shift) IN ('', '-', 'nan'), '', ' (' || shift || ')') AS label
    FROM candidates JOIN rota USING (date)
    WHERE name <> '' AND candidate <> ''
        AND (contains(name, candidate) OR contains(candidate, name))
    QUALIFY kind = min(kind) OVER (PARTITION BY date, store)),
labels AS (SELECT date, store, kind, label, min(column_no) AS place FROM matches GROUP BY ALL)
SELECT date, store, coalesce(min(kind), 'none') AS match_kind,
    coalesce(string_agg(label, ', ' ORDER BY place, label), 'Unscheduled') AS staff
FROM days LEFT JOIN labels USING (date, store) GROUP BY date, store
"""

_STAFFED_DAYS = f"""{LINES}, {_ROTA},
staff AS (
    SELECT name AS store, date, employee FROM rota WHERE employee IS NOT NULL
    UNION SELECT store, date, employee FROM rota JOIN store_aliases ON alias = name
    WHERE employee IS NOT NULL),
days AS (
    SELECT store_name AS store, date, week_start, count(*) AS n, sum(revenue) AS r,
        sum(if(transaction_type = 'Cash', revenue, 0)) AS c
    FROM lines WHERE NOT is_return GROUP BY ALL)"""

STAFFED_ANOMALY_DAYS = f"""
WITH {_STAFFED_DAYS}, {build_gaps_cte("store_name", "true")},
flagged AS (
    SELECT d.store, d.date, d.r::DOUBLE AS revenue,
        (d.r > 500 AND 2 * d.r * count(b.r) < sum(b.r)) IS TRUE AS low_sales,
        (d.r > 500 AND sum(b.r) > 0 AND sum(b.c) > 0.10 * sum(b.r)
         AND sum(b.c) * d.r - d.c * sum(b.r) >= 0.30 * sum(b.r) * d.r) IS TRUE AS cash_drop
    FROM days d LEFT JOIN days b
        ON b.store = d.store AND b.date BETWEEN d.week_start - 28 AND d.week_start - 1
    GROUP BY d.store, d.date, d.r, d.c)
SELECT flagged.*, coalesce(pauses, 0) AS gap_count, coalesce(crew, []) AS staff
FROM flagged
LEFT JOIN (SELECT store, date, count(*) AS pauses FROM gaps GROUP BY ALL) USING (store, date)
LEFT JOIN (SELECT store, date, list(employee ORDER BY employee) AS crew FROM staff GROUP BY ALL)
    USING (store, date)
WHERE low_sales OR cash_drop OR pauses > 0
"""

CASH_SHARE_BY_EMPLOYEE = f"""
WITH {_STAFFED_DAYS},
rosters AS (
    SELECT *, list_contains(dates, date) AS worked FROM days
    JOIN (SELECT store, employee, list(date) AS dates FROM staff GROUP BY ALL) USING (store)
    WHERE r > 500)
SELECT store, employee, count(*) FILTER (worked) AS days_worked,
    count(*) FILTER (worked AND c = 0) AS no_cash_days,
    (sum(c) FILTER (worked))::DOUBLE / sum(r) FILTER (worked) AS cash_share,
    (sum(c) FILTER (NOT worked))::DOUBLE / sum(r) FILTER (NOT worked) AS other_cash_share
FROM rosters GROUP BY store, employee HAVING days_worked > 0
"""

SCHEDULE_COVERAGE = f"""
WITH {_STAFFED_DAYS}
SELECT store, date, if(crew IS NULL, 'unstaffed', 'no_sales') AS finding,
    coalesce(crew, 0) AS staff_count, coalesce(n, 0) AS line_count,
    coalesce(r, 0)::DOUBLE AS revenue
FROM days FULL JOIN (SELECT store, date, count(*) AS crew FROM staff GROUP BY ALL)
    USING (store, date)
WHERE (crew IS NULL OR n IS NULL) AND date IN (SELECT date FROM rota)
    AND store IN (SELECT store_name FROM lines) AND NOT starts_with(store, 'UNKNOWN_')
"""
