"""DuckDB reference queries for the jobs in ``weather``."""

from latewing.plans.common_sql import EVENT_TYPES, SCHEDULE, timestamp_sql, format_each

_WEATHER_COLUMNS = (*EVENT_TYPES, "severity")

SELECT_WEATHER_STATIONS = """
WITH traffic AS (
    SELECT airport, count(*) AS n_endpoints
    FROM (SELECT unnest([origin, dest]) AS airport FROM flights) GROUP BY airport
)
SELECT airport, (row_number() OVER busiest)::INT AS traffic_rank, 'K' || airport AS station_code,
    n_endpoints, (sum(n_endpoints) OVER busiest)::BIGINT AS covered_endpoints,
    (SELECT count(*) FROM weather_events WHERE iata_code = airport) AS n_events
FROM traffic WINDOW busiest AS (ORDER BY n_endpoints DESC, airport) QUALIFY traffic_rank <= 100
"""

PREPARE_WEATHER_EVENTS = f"""
SELECT iata_code, time_zone, start_time_utc, end_time_utc,
    timezone(time_zone, timezone('UTC', start_time_utc)) AS start_time_local,
    timezone(time_zone, timezone('UTC', end_time_utc)) AS end_time_local,
    {format_each("if(lower(event_type) = '{0}', 1, 0) AS {0}", EVENT_TYPES)},
    CASE WHEN severity IN ('Light', 'UNK') THEN 1 WHEN severity = 'Moderate' THEN 2
        WHEN severity IN ('Heavy', 'Severe', 'Other') THEN 3 END AS severity
FROM weather_events
"""

COMBINED_WEATHER = format_each("coalesce(max({0}), 0) AS {0}", _WEATHER_COLUMNS)

AIRPORT_WEATHER_SPELLS = f"""
WITH minutes AS (
    SELECT iata_code, moment, {COMBINED_WEATHER}
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('minute', start_time_local), end_time_local, INTERVAL 1 MINUTE
        )) AS moment
        FROM ({PREPARE_WEATHER_EVENTS})
    )
    WHERE iata_code IS NOT NULL AND moment >= start_time_local GROUP BY iata_code, moment
),
runs AS (
    SELECT *, moment::DATE AS day, (hour(moment) * 60 + minute(moment))::INT AS clock,
        epoch(moment) / 60 - row_number() OVER (
            PARTITION BY iata_code, {", ".join(_WEATHER_COLUMNS)} ORDER BY moment
        ) AS run
    FROM minutes WHERE {" + ".join(_WEATHER_COLUMNS)} > 0
)
SELECT iata_code, day, min(clock) AS start_minute, max(clock) + 1 AS stop_minute,
    {", ".join(_WEATHER_COLUMNS)}
FROM runs GROUP BY iata_code, day, run, {", ".join(_WEATHER_COLUMNS)}
"""


def _event_weather_sql(airport_col: str, time_col: str, suffix: str) -> str:
    return f"""(
        SELECT id, {format_each("coalesce(max({0}), 0) AS {0}_" + suffix, _WEATHER_COLUMNS)}
        FROM flights LEFT JOIN ({PREPARE_WEATHER_EVENTS}) ON iata_code = {airport_col}
            AND {timestamp_sql(time_col)} BETWEEN start_time_local AND end_time_local
        GROUP BY id
    )"""


ATTACH_EVENT_WEATHER = f"""
SELECT * FROM {_event_weather_sql("origin", "crs_dep_time", "o")}
JOIN {_event_weather_sql("dest", "crs_arr_time", "d")} USING (id)
"""

# Omits batch numbers because any balanced assignment is valid.
MISSING_CITY_DAYS = f"""
SELECT city, obs_date,
    split_part(split_part(city, ', ', 1), '/', 1) || regexp_extract(city, ', .*') AS place,
    count(*) AS n_endpoints
FROM (
    SELECT unnest([origin_city_name, dest_city_name]) AS city, fl_date AS obs_date FROM flights
    UNION ALL SELECT unnest([origin_city_name, dest_city_name]), fl_date FROM {SCHEDULE}
) ANTI JOIN (SELECT * FROM daily_weather WHERE conditions IS NOT NULL) USING (city, obs_date)
GROUP BY city, obs_date
"""

PARSED_RESPONSES = """(
    SELECT DISTINCT city, obs_date, response_id, fetched_at,
        CASE WHEN json_type(valid_body, '$.days[0].conditions') = 'VARCHAR'
            THEN nullif(json_extract_string(valid_body, '$.days[0].conditions'), '') END AS answer
    FROM (
        SELECT *, if(status_code = 200 AND json_valid(body), body, NULL) AS valid_body
        FROM weather_responses
    )
)"""

LATEST_CONDITIONS_AGG = (
    "first(answer ORDER BY answer IS NULL, fetched_at DESC, response_id DESC)"
)

EXTRACT_DAILY_WEATHER = f"""
SELECT city, obs_date, {LATEST_CONDITIONS_AGG} AS conditions FROM {PARSED_RESPONSES} GROUP BY city, obs_date
"""

MERGE_DAILY_WEATHER = f"""
SELECT city, obs_date, coalesce(fetched.conditions, kept.conditions) AS conditions,
    CASE WHEN kept.city IS NULL THEN 'inserted'
        WHEN fetched.conditions IS NULL OR fetched.conditions = kept.conditions THEN 'kept'
        ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT * FROM daily_weather) kept
FULL JOIN (SELECT * FROM ({EXTRACT_DAILY_WEATHER}) WHERE conditions IS NOT NULL) fetched
USING (city, obs_date)
"""

_CLASSIFIED_DAYS = """(
    SELECT DISTINCT *, CASE
        WHEN conditions = 'Clear' THEN 'Sunny'
        WHEN conditions IN ('Partially cloudy', 'Overcast') THEN 'Cloudy'
        WHEN conditions IN ('Rain', 'Rain, Partially cloudy', 'Rain, Overcast') THEN 'Rainy'
        WHEN conditions IN ('Snow', 'Snow, Partially cloudy', 'Snow, Overcast') THEN 'Snowy'
    END AS class
    FROM daily_weather
)"""

FLIGHTS_WITH_DAILY_WEATHER = f"""
SELECT id, fl_date, o.conditions AS conditions_origin, d.conditions AS conditions_dest,
    o.class AS weather_origin, d.class AS weather_dest, dep_delay, arr_delay
FROM flights
JOIN {_CLASSIFIED_DAYS} o ON o.city = origin_city_name AND o.obs_date = fl_date
JOIN {_CLASSIFIED_DAYS} d ON d.city = dest_city_name AND d.obs_date = fl_date
"""

DAILY_COLUMNS = (
    "conditions_origin",
    "conditions_dest",
    "weather_origin",
    "weather_dest",
)

ATTACH_DAILY_WEATHER = f"""
SELECT id, {format_each("coalesce({0}, 'Unknown') AS {0}", DAILY_COLUMNS)}
FROM flights LEFT JOIN ({FLIGHTS_WITH_DAILY_WEATHER}) USING (id)
"""
