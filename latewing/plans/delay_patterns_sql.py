"""DuckDB reference queries for the jobs in ``delay_patterns``."""

from latewing.plans.common_sql import line

MONTHLY_DELAY = """
SELECT month(fl_date)::INT AS month, count(*) AS n, avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay, stddev_samp(arr_delay) AS std_delay
FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1
"""

# Omits the p-value because DuckDB has no F-distribution function.
MONTHLY_VARIANCE_RATIO = f"""
SELECT count(*) AS n, count(DISTINCT m)::INT AS n_months,
    (sum((own - overall) ^ 2) / nullif(n_months - 1, 0))
        / (nullif(sum((arr_delay - own) ^ 2), 0) / (n - n_months)) AS f_statistic,
    if(n_months > 1, regr_slope(arr_delay, m), NULL) AS slope,
    if(n_months > 1, regr_intercept(arr_delay, m), NULL) AS intercept
FROM (
    SELECT arr_delay, month(fl_date) AS m, avg(arr_delay) OVER () AS overall,
        avg(arr_delay) OVER (PARTITION BY month(fl_date)) AS own
    FROM flights WHERE arr_delay IS NOT NULL
)
"""

TAXI_AND_DELAY_BY_HOUR = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, '{time_column}' AS clock, floor({time_column} / 100)::INT AS hour,
        count(*) AS n, avg({measure}) AS mean_minutes
    FROM flights WHERE {measure} + {time_column} IS NOT NULL GROUP BY 3"""
    for measure, time_column in (
        ("taxi_out", "dep_time"),
        ("taxi_in", "arr_time"),
        ("taxi_out", "crs_dep_time"),
        ("arr_delay", "crs_dep_time"),
        ("arr_delay", "crs_arr_time"),
    )
)

TRAFFIC_TRENDS = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, '{direction}' AS traffic, count(*) AS n, {line("x", measure)}
    FROM (SELECT *, count(*) OVER (PARTITION BY {airport_column}) AS x FROM flights)
    WHERE {measure} IS NOT NULL"""
    for measure, direction, airport_column in (
        ("taxi_out", "outbound", "origin"),
        ("taxi_in", "inbound", "dest"),
        ("arr_delay", "outbound", "origin"),
        ("arr_delay", "inbound", "dest"),
    )
)

DELAY_ORIGIN_AND_RECOVERY = """
SELECT count(*) FILTER (arr_delay > 0) AS n_late_arrivals,
    count(*) FILTER (arr_delay > 0 AND dep_delay > 0) AS n_also_left_late,
    count(*) FILTER (arr_delay > 0 AND dep_delay >= arr_delay) AS n_left_as_late,
    n_also_left_late / nullif(n_late_arrivals, 0) AS share_also_left_late,
    n_left_as_late / nullif(n_late_arrivals, 0) AS share_left_as_late,
    count(*) FILTER (dep_delay > 0) AS n_late_departures,
    count(*) FILTER (dep_delay > 0 AND arr_delay <= dep_delay) AS n_made_up_time,
    count(*) FILTER (dep_delay > 0 AND arr_delay <= 0) AS n_arrived_on_time,
    n_made_up_time / nullif(n_late_departures, 0) AS share_made_up_time,
    n_arrived_on_time / nullif(n_late_departures, 0) AS share_arrived_on_time
FROM flights
"""

SPEED_VS_DEPARTURE_DELAY = f"""
SELECT count(*) AS n, (SELECT count(*) FROM flights) - n AS n_left_out, avg(speed) AS mean_speed,
    {line("dep_delay", "speed")}
FROM (SELECT dep_delay, distance / air_time AS speed FROM flights WHERE air_time <> 0)
WHERE dep_delay IS NOT NULL
"""

TAKEOFF_HOURS_BY_HAUL = """
SELECT *, n = max(n) OVER (PARTITION BY haul) AS is_peak
FROM (
    SELECT CASE WHEN crs_elapsed_time < 180 THEN 'Short' WHEN crs_elapsed_time < 360 THEN 'Medium'
            ELSE 'Long' END AS haul,
        round_even(wheels_off / 100, 0)::INT AS takeoff_hour, count(*) AS n
    FROM flights WHERE crs_elapsed_time + wheels_off IS NOT NULL GROUP BY ALL
)
"""
