"""DuckDB SQL equivalents of the queries in ``tillbook.queries.cooking``."""

from tillbook.queries.shared_sql import DEMAND, round_half_even, ceil_quantile

SLOT_DEMAND = f"WITH {DEMAND} SELECT * REPLACE (demand::DOUBLE AS demand) FROM demand"

_PLAN = f"""{DEMAND},
statistics AS (
    SELECT store, slot, day_type, ceil(round(avg(demand), 8))::BIGINT AS avg,
        {ceil_quantile("demand", 0.75)} AS p75, {ceil_quantile("demand", 0.9)} AS p90,
        {ceil_quantile("demand", 0.95)} AS p95, ceil(max(demand))::BIGINT AS max
    FROM demand WHERE date >= (SELECT max(date) - 90 FROM demand) GROUP BY ALL),
recommendations AS (FROM statistics UNPIVOT (portions FOR level IN (avg, p75, p90, p95, max))),
grid AS (
    FROM (SELECT DISTINCT store FROM demand),
        (VALUES ('9:30 AM', 1), ('2:00 PM', 2), ('6:00 PM', 3)) AS s(slot, slot_no),
        (VALUES ('Weekday'), ('Weekend')) AS d(day_type),
        (VALUES ('avg', 1), ('p75', 2), ('p90', 3), ('p95', 4), ('max', 5)) AS l(level, level_no)),
plan AS (
    SELECT *, coalesce(portions, 0) AS recommended
    FROM grid LEFT JOIN recommendations USING (store, slot, day_type, level))"""

COOKING_PLAN = f"""
WITH {_PLAN}
SELECT store, slot, day_type, level, recommended,
    CASE WHEN recommended > 0 THEN 50 * recommended END AS grams
FROM plan
"""

PLAN_BACKTEST = f"""
WITH {_PLAN}
SELECT store, slot, day_type, level, portions AS recommended, count(*) AS total_days,
    count(*) FILTER (demand > portions) AS days_under,
    {round_half_even("1000 * days_under", "total_days")} / 10 AS pct_under,
    coalesce(ceil(round(avg(demand - portions) FILTER (demand > portions), 8)), 0)::BIGINT
        AS avg_shortfall,
    floor(greatest(max(demand - portions), 0))::BIGINT AS max_shortfall,
    CASE WHEN pct_under >= 30 THEN 'high' WHEN pct_under >= 15 THEN 'med'
         WHEN pct_under > 0 THEN 'low' END AS severity
FROM recommendations JOIN demand d USING (store, slot, day_type) GROUP BY 1, 2, 3, 4, 5
"""

WALK_FORWARD = f"""
WITH {DEMAND},
tested AS (
    SELECT store, slot, day_type, d.demand - {ceil_quantile("h.demand", 0.9)} AS excess
    FROM demand d JOIN demand h USING (store, slot, day_type)
    WHERE date_trunc('week', d.date)::DATE - h.date BETWEEN 1 AND 90
    GROUP BY store, slot, day_type, d.date, d.demand)
SELECT store, slot, day_type, count(*) AS tested_days, count(*) FILTER (excess > 0) AS days_under,
    sum(greatest(excess, 0))::DOUBLE AS shortfall, sum(greatest(-excess, 0))::DOUBLE AS surplus
FROM tested GROUP BY ALL
"""


def _json_object(key: str, value: str, order_by: str) -> str:
    return f"""'{{' || string_agg('"' || {key} || '":' || {value}, ',' ORDER BY {order_by}) || '}}'"""


PLAN_DOCUMENTS = f"""
WITH {_PLAN},
levels AS (
    SELECT store, slot, slot_no, day_type, {_json_object("level", "recommended", "level_no")} AS doc
    FROM plan GROUP BY ALL),
day_types AS (
    SELECT store, slot, slot_no, {_json_object("day_type", "doc", "day_type")} AS doc
    FROM levels GROUP BY ALL)
SELECT store, {_json_object("slot", "doc", "slot_no")} AS plan_json FROM day_types GROUP BY store
"""
