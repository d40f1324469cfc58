"""DuckDB reference queries for the jobs in ``weather_effects``."""

from latewing.plans.common_sql import COMPLETE_FLIGHTS, quartiles
from latewing.plans.weather_sql import ATTACH_EVENT_WEATHER, FLIGHTS_WITH_DAILY_WEATHER

_DELAYS_BY_CLASS_CTE = f"""
delays AS (
    SELECT * FROM (
        SELECT unnest(['origin', 'dest']) AS side, unnest([dep_delay, arr_delay]) AS delay,
            unnest([weather_origin, weather_dest]) AS weather_class
        FROM ({FLIGHTS_WITH_DAILY_WEATHER})
    ) WHERE weather_class IS NOT NULL
)"""

WEATHER_CLASS_BOX_STATS = f"""
WITH {_DELAYS_BY_CLASS_CTE},
boxes AS (
    SELECT side, weather_class, {quartiles("delay", "median_delay")} FROM delays GROUP BY ALL
),
fenced AS (
    SELECT *, delay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM delays JOIN boxes USING (side, weather_class)
)
SELECT side, weather_class, count(*) AS n_flights, count(delay) AS n_delays, q1, median_delay, q3,
    min(delay) FILTER (inside) AS whisker_low, max(delay) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""

# Omits p-values because DuckDB has no normal CDF.
WEATHER_RANK_SUMS = f"""
WITH {_DELAYS_BY_CLASS_CTE},
pairs AS (
    SELECT unnest(['origin', 'dest']) AS side, class_a, class_b
    FROM (VALUES ('Sunny', 'Cloudy'), ('Sunny', 'Rainy'), ('Sunny', 'Snowy'),
        ('Cloudy', 'Rainy'), ('Cloudy', 'Snowy'), ('Rainy', 'Snowy')) t(class_a, class_b)
),
ranked AS (
    SELECT p.*, weather_class, (rank() OVER pair + count(*) OVER pair) / 2 AS mean_rank
    FROM pairs p LEFT JOIN delays d
        ON d.side = p.side AND weather_class IN (class_a, class_b) AND delay IS NOT NULL
    WINDOW pair AS (PARTITION BY p.side, class_a, class_b ORDER BY delay)
)
SELECT side, class_a, class_b, count(*) FILTER (weather_class = class_a) AS n_a,
    count(*) FILTER (weather_class = class_b) AS n_b,
    if(n_b > 0, sum(mean_rank) FILTER (weather_class = class_a), NULL) AS rank_sum_a,
    (rank_sum_a - n_a * (n_a + n_b + 1) / 2) / sqrt(n_a * n_b * (n_a + n_b + 1) / 12) AS z
FROM ranked GROUP BY side, class_a, class_b
"""

_DELAYS_BY_SEVERITY = f"""(
    SELECT unnest(['origin', 'dest']) AS side, unnest([severity_o, severity_d]) AS severity,
        arr_delay
    FROM {COMPLETE_FLIGHTS} JOIN ({ATTACH_EVENT_WEATHER}) USING (id)
)"""

DELAY_BY_EVENT_SEVERITY = f"""
SELECT side, severity, count(*) AS n, avg(arr_delay) AS mean_delay,
    {quartiles("arr_delay", "median_delay")}
FROM {_DELAYS_BY_SEVERITY} GROUP BY side, severity
"""

DELAY_DENSITY_BY_SEVERITY = f"""
WITH kernels AS (
    SELECT *, stddev_samp(arr_delay) OVER own * pow(count(*) OVER own, -0.2) AS width
    FROM {_DELAYS_BY_SEVERITY} WINDOW own AS (PARTITION BY side, severity)
    QUALIFY min(arr_delay) OVER own < max(arr_delay) OVER own
),
curves AS (
    SELECT side, severity, delay_minutes, max(width) AS bandwidth,
        avg(exp(-pow((delay_minutes - arr_delay) / width, 2) / 2) / width)
            / sqrt(2 * pi()) AS height
    FROM (SELECT *, unnest(range(-60, 61))::INT AS delay_minutes FROM kernels) GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM curves
"""
