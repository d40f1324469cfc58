"""DuckDB reference queries for each streaming job's output after all input is processed."""

from latewing.plans.common_sql import COMPLETE_FLIGHTS, SCHEDULE, timestamp_sql
from latewing.plans.weather_sql import (
    PARSED_RESPONSES,
    COMBINED_WEATHER,
    LATEST_CONDITIONS_AGG,
    PREPARE_WEATHER_EVENTS,
)

SCHEDULE_WEATHER = f"""
WITH slots AS (
    SELECT side, airport, local_time, count(*) AS n_flights
    FROM (
        SELECT unnest(['origin', 'dest']) AS side, unnest([origin, dest]) AS airport,
            unnest([{timestamp_sql("crs_dep_time")}, {timestamp_sql("crs_arr_time")}]) AS local_time
        FROM {SCHEDULE}
    )
    GROUP BY ALL
)
SELECT side, airport, local_time, n_flights, {COMBINED_WEATHER}
FROM slots JOIN ({PREPARE_WEATHER_EVENTS})
    ON iata_code = airport AND local_time BETWEEN start_time_local AND end_time_local
GROUP BY side, airport, local_time, n_flights
"""

ROUTE_DELAY_STATS = f"""
SELECT origin, dest, count(*) AS n, avg(arr_delay) AS mean_delay,
    stddev_samp(arr_delay) AS std_delay, min(arr_delay) AS min_delay, max(arr_delay) AS max_delay,
    max(fl_date) AS last_date
FROM {COMPLETE_FLIGHTS} GROUP BY origin, dest
"""

AIRPORT_DAILY_DELAY = """
SELECT origin, fl_date, count(*) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
    count(*) FILTER (dep_delay > 0) AS n_late_departures,
    count(*) FILTER (arr_delay > 0) AS n_late_arrivals,
    avg(taxi_out) AS mean_taxi_out, avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY origin, fl_date
"""

WEATHER_FETCH_STATUS = f"""
SELECT city, obs_date, count(*) AS n_attempts, count(*) - count(answer) AS n_failed,
    max(fetched_at) AS last_fetched_at, {LATEST_CONDITIONS_AGG} AS conditions
FROM {PARSED_RESPONSES} GROUP BY city, obs_date
"""
