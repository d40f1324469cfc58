"""DuckDB reference queries for the jobs in ``profiles``."""

from latewing.plans.common_sql import SCHEDULE, quartiles

PROFILE_FLIGHT_COLUMNS = f"""
WITH numbers AS (
    SELECT COLUMNS('fl_num|airport_id|time|delay|taxi|wheels|distance|cancelled')::DOUBLE
    FROM (SELECT * FROM flights UNION ALL BY NAME SELECT NULL AS id)
)
SELECT column_name, count(x) AS n, (SELECT count(*) FROM flights) - n AS n_null,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    {quartiles("x", "median_value")}, max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*))) GROUP BY column_name
"""

CATEGORY_VALUE_COUNTS = """
SELECT column_name, category, count(*) AS n,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT
        AS frequency_rank
FROM flights UNPIVOT (category FOR column_name IN (
    op_unique_carrier, origin, dest, origin_city_name, dest_city_name, tail_num, cancellation_code
))
GROUP BY column_name, category
"""

INPUT_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, (SELECT count(*) FROM {source}) AS n_rows,
        min(fl_date) AS first_date, max(fl_date) AS last_date,
        count(DISTINCT airport) AS n_airports, count(DISTINCT (city, fl_date)) AS n_city_dates
    FROM (
        SELECT fl_date, unnest([origin, dest]) AS airport,
            unnest([origin_city_name, dest_city_name]) AS city
        FROM {source}
    )""" for name, source in (("flights", "flights"), ("flight_schedule", SCHEDULE)))

# Exact distinct counts that ``approx_distinct_lookups`` estimates.
EXACT_DISTINCT_LOOKUPS = """
SELECT coalesce(month, 'all') AS period, count(DISTINCT id) AS n_flights,
    count(DISTINCT (city, fl_date)) AS n_city_dates, count(DISTINCT (origin, dest)) AS n_routes,
    count(DISTINCT tail_num) AS n_aircraft
FROM (
    SELECT *, strftime(fl_date, '%Y-%m') AS month, unnest([origin_city_name, dest_city_name]) city
    FROM flights
)
GROUP BY ROLLUP (month)
"""
