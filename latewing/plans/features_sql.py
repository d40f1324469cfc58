"""DuckDB reference queries for the jobs in ``features``."""

from latewing.plans.common_sql import (
    COMPLETE_FLIGHTS,
    EVENT_TYPES,
    SCHEDULE,
    TRAINING_FLIGHTS,
    timestamp_sql,
    format_each,
    line,
)
from latewing.plans.weather_sql import (
    ATTACH_DAILY_WEATHER,
    ATTACH_EVENT_WEATHER,
    DAILY_COLUMNS,
)

_CALENDAR = """
    month(fl_date)::INT AS month, day(fl_date)::INT AS day, crs_dep_time // 100 AS hour"""
_HAUL = """
    CASE WHEN crs_elapsed_time / 60 <= -99 THEN NULL WHEN crs_elapsed_time / 60 <= 3 THEN 1
        WHEN crs_elapsed_time / 60 <= 6 THEN 2 WHEN crs_elapsed_time / 60 <= 99 THEN 3 END"""
_CITY_PAIR = "origin_city_name || ' to ' || dest_city_name AS origin_dest_city_name"
_PLACES = ("origin_city_name", "dest_city_name", "origin_airport_id", "dest_airport_id")

SCHEDULE_TIME_FEATURES = f"""
SELECT id, {timestamp_sql("crs_dep_time")} AS fl_date_crs_dep_time,
    {timestamp_sql("crs_arr_time")} AS fl_date_crs_arr_time, {_CALENDAR},
    {format_each("{0} // 100 + {0} % 100 / 60 AS {0}_hours", ["crs_dep_time", "crs_arr_time"])},
    {_HAUL} AS haul, {_CITY_PAIR}
FROM flights
"""

ROUTE_MEAN_ENCODING = f"""
WITH routes AS (
    SELECT origin, dest, avg(arr_delay) AS own,
        row_number() OVER (ORDER BY count(*) DESC, origin, dest) <= 100 AS is_top
    FROM {TRAINING_FLIGHTS} GROUP BY origin, dest
)
SELECT id, id % 5 = 0 AS is_holdout, coalesce(own, overall) AS route_mean,
    (own IS NOT NULL)::INT AS has_route_mean, if(is_top, own, overall) AS top_route_mean,
    if(is_top, 1, 0) AS has_top_route_mean
FROM (SELECT *, (SELECT avg(arr_delay) FROM {TRAINING_FLIGHTS}) AS overall FROM {COMPLETE_FLIGHTS})
LEFT JOIN routes USING (origin, dest)
"""

ROUTE_MEAN_TREND = f"""
SELECT is_holdout, count(*) AS n, {line("top_route_mean", "arr_delay")}
FROM ({ROUTE_MEAN_ENCODING}) JOIN flights USING (id)
WHERE has_top_route_mean = 1 GROUP BY is_holdout
"""

DELAY_BY_ROUTE_MEAN = f"""
SELECT is_holdout, floor(top_route_mean)::INT AS route_mean_from, count(*) AS n,
    avg(arr_delay) AS mean_delay
FROM ({ROUTE_MEAN_ENCODING}) JOIN flights USING (id) WHERE has_top_route_mean = 1 GROUP BY ALL
"""

TRAFFIC_ENCODING = f"""
SELECT fl_date, mkt_carrier, mkt_carrier_fl_num, origin, dest,
    (SELECT count(*) FROM {TRAINING_FLIGHTS} t WHERE t.origin = s.origin) AS outbound_flights,
    (SELECT count(*) FROM {TRAINING_FLIGHTS} t WHERE t.dest = s.dest) AS inbound_flights
FROM {SCHEDULE} s
"""

_GROUP_KEYS = (
    *DAILY_COLUMNS,
    *_PLACES,
    "day",
    "month",
    "op_unique_carrier",
    "haul",
    "tail_num",
)

# Formatted once per grouping key; ``known`` holds the delays available for fitting.
_STATISTICS_TEMPLATE = """
    if({0} IS NULL, NULL, avg(known) OVER (PARTITION BY {0})) AS {0}_delay_mean,
    if({0} IS NULL, NULL, median(known) OVER (PARTITION BY {0})) AS {0}_delay_median,
    if({0} IS NULL, NULL, stddev_samp(known) OVER (PARTITION BY {0})) AS {0}_delay_std,
    if({0} IS NULL, NULL, min(known) OVER (PARTITION BY {0})) AS {0}_delay_min,
    if({0} IS NULL, NULL, max(known) OVER (PARTITION BY {0})) AS {0}_delay_max"""
_FALLBACK_TEMPLATE = """
    coalesce({0}_delay_mean, avg(known) OVER ()) AS {0}_delay_mean,
    coalesce({0}_delay_median, median(known) OVER ()) AS {0}_delay_median,
    coalesce({0}_delay_std, max({0}_delay_std) OVER ()) AS {0}_delay_std,
    coalesce({0}_delay_min, min(known) OVER ()) AS {0}_delay_min,
    coalesce({0}_delay_max, max(known) OVER ()) AS {0}_delay_max"""

GROUP_STATS_FEATURES = f"""
WITH keyed AS (
    SELECT *, {_CALENDAR}, {_HAUL} AS haul, if(id % 5 = 0, NULL, arr_delay) AS known
    FROM {COMPLETE_FLIGHTS} JOIN ({ATTACH_DAILY_WEATHER}) USING (id)
)
SELECT id, id % 5 = 0 AS is_holdout, {format_each(_FALLBACK_TEMPLATE, [*_GROUP_KEYS, "hour"])}
FROM (SELECT id, known, {format_each(_STATISTICS_TEMPLATE, [*_GROUP_KEYS, "hour"])} FROM keyed)
"""

OWN_GROUP_DELAY_STATS = f"""
WITH keyed AS (
    SELECT *, {_CALENDAR}, arr_delay AS known,
        if(crs_elapsed_time > 0 AND crs_elapsed_time <= 720, {_HAUL}, NULL) AS haul
    FROM {COMPLETE_FLIGHTS} JOIN ({ATTACH_DAILY_WEATHER}) USING (id)
)
SELECT * REPLACE ({format_each("coalesce({0}_delay_std, 0) AS {0}_delay_std", [*_PLACES, "tail_num"])})
FROM (SELECT id, {format_each(_STATISTICS_TEMPLATE, [*_GROUP_KEYS, "fl_date"])} FROM keyed)
"""

FEATURE_LABEL_CORRELATIONS = f"""
WITH wide AS (
    SELECT arr_delay, crs_dep_time, crs_arr_time, crs_elapsed_time, distance, {_CALENDAR},
        {_HAUL} AS haul, g.* EXCLUDE (id, is_holdout)
    FROM {TRAINING_FLIGHTS} JOIN ({GROUP_STATS_FEATURES}) g USING (id)
)
SELECT feature, count(x) AS n,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT arr_delay) FILTER (x IS NOT NULL) > 1
        THEN corr(x, arr_delay) END AS r
FROM (SELECT COLUMNS(*)::DOUBLE FROM wide)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (arr_delay))))
GROUP BY feature
"""

_HOUR_COLUMNS = ("crs_dep_time_hours", "crs_arr_time_hours")
_STANDARDIZED_COLUMNS = (
    "crs_elapsed_time",
    "distance",
    *(
        f"{feature}_{suffix}"
        for suffix in "od"
        for feature in (*EVENT_TYPES, "severity")
    ),
    "origin__dest_mean",
)
_IMPUTE_TEMPLATE = "coalesce({0}, avg({0}) FILTER (NOT is_holdout) OVER ()) AS {0}"
_SCALE_TEMPLATE = """
    if(min({0}) FILTER (NOT is_holdout) OVER () < max({0}) FILTER (NOT is_holdout) OVER (),
        ({0} - avg({0}) FILTER (NOT is_holdout) OVER ())
            / stddev_pop({0}) FILTER (NOT is_holdout) OVER (),
        0) AS {0}"""
_POLYNOMIAL_TERMS = ", ".join(
    f"pow({name}, {degree}) AS {name}_{degree}"
    for name in _HOUR_COLUMNS
    for degree in range(1, 7)
)

FINAL_FEATURE_TABLE = f"""
WITH raw AS (
    SELECT *, top_route_mean AS origin__dest_mean
    FROM flights JOIN ({ROUTE_MEAN_ENCODING}) USING (id)
    JOIN ({ATTACH_EVENT_WEATHER}) USING (id) JOIN ({SCHEDULE_TIME_FEATURES}) USING (id)
),
filled AS (SELECT id, is_holdout, arr_delay, {format_each(_IMPUTE_TEMPLATE, _STANDARDIZED_COLUMNS + _HOUR_COLUMNS)} FROM raw),
scaled AS (SELECT id, is_holdout, arr_delay, {format_each(_SCALE_TEMPLATE, _STANDARDIZED_COLUMNS + _HOUR_COLUMNS)} FROM filled)
SELECT * EXCLUDE ({", ".join(_HOUR_COLUMNS)}), {_POLYNOMIAL_TERMS} FROM scaled
"""

_CATEGORICAL_COLUMNS = (*_PLACES, "month", "day", "hour", "op_unique_carrier", "haul")
_ENCODED_COLUMNS = (*_CATEGORICAL_COLUMNS, "origin_dest_city_name")


def _unpivot_sql(source: str, features: tuple[str, ...]) -> str:
    return f"""(
        SELECT *, unnest([{format_each("'{0}'", features)}]) AS feature,
            unnest([{format_each("{0}::VARCHAR", features)}]) AS category,
            unnest(range({len(features)})) AS place
        FROM (SELECT *, {_CALENDAR}, {_HAUL} AS haul, {_CITY_PAIR} FROM {source})
    )"""


ONE_HOT_VOCABULARY = f"""
WITH counted AS (
    SELECT feature, place, category, count(*) AS n,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS popularity
    FROM {_unpivot_sql(TRAINING_FLIGHTS, _ENCODED_COLUMNS)} WHERE category IS NOT NULL GROUP BY feature, place, category
    UNION ALL SELECT 'origin_dest_city_name', 9, 'Other', 0, 501
),
pooled AS (
    SELECT feature, place, if(place = 9 AND popularity > 500, 'Other', category) AS category,
        sum(n)::BIGINT AS n_train
    FROM counted GROUP BY ALL
)
SELECT feature, category,
    (row_number() OVER (
        ORDER BY place, if(place IN (0, 1, 7, 9), NULL, try_cast(category AS BIGINT)), category
    ) - 1)::INT AS slot,
    feature || '_' || category AS indicator_name, n_train
FROM pooled
"""

ONE_HOT_FEATURES = f"""
WITH vocabulary AS ({ONE_HOT_VOCABULARY}),
found AS (
    SELECT id, f.feature, coalesce(own.slot, other.slot) AS slot
    FROM {_unpivot_sql(COMPLETE_FLIGHTS, _ENCODED_COLUMNS)} f
    LEFT JOIN vocabulary own ON own.feature = f.feature AND own.category = f.category
    LEFT JOIN (SELECT * FROM vocabulary WHERE indicator_name = 'origin_dest_city_name_Other') other
        ON other.feature = f.feature
)
SELECT id, id % 5 = 0 AS is_holdout, (SELECT count(*)::INT FROM vocabulary) AS width,
    {format_each("max(slot) FILTER (feature = '{0}') AS {0}_slot", _ENCODED_COLUMNS)}
FROM found GROUP BY id
"""

CATEGORY_GAPS = f"""
SELECT feature, category, min(side) AS gap, count(*) AS n_rows
FROM (
    SELECT feature, category, 'absent' AS side FROM {_unpivot_sql(TRAINING_FLIGHTS, _CATEGORICAL_COLUMNS)}
    UNION ALL SELECT feature, category, 'unseen' FROM {_unpivot_sql(SCHEDULE, _CATEGORICAL_COLUMNS)}
)
WHERE category IS NOT NULL GROUP BY feature, category HAVING min(side) = max(side)
"""


def _prior_stats_sql(prefix: str, *join_keys: str) -> str:
    return f"""(
        SELECT f.id, count(h.id) AS {prefix}_prior_n, avg(h.arr_delay) AS {prefix}_prior_mean,
            stddev_samp(h.arr_delay) AS {prefix}_prior_std
        FROM asked f LEFT JOIN {COMPLETE_FLIGHTS} h
            ON {format_each("f.{0} = h.{0}", join_keys or [prefix], " AND ")} AND h.fl_date <= f.fl_date - 7
        GROUP BY f.id
    )"""


_PRIOR_STATS_JOIN = f"""
{_prior_stats_sql("origin")} JOIN {_prior_stats_sql("dest")} USING (id)
JOIN {_prior_stats_sql("route", "origin", "dest")} USING (id)
JOIN {_prior_stats_sql("op_unique_carrier")} USING (id) JOIN {_prior_stats_sql("tail_num")} USING (id)
"""

PRIOR_DELAY_FEATURES = f"WITH asked AS (FROM flights) FROM {_PRIOR_STATS_JOIN}"

SCHEDULE_PRIOR_DELAYS = f"""
WITH asked AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {SCHEDULE})
SELECT fl_date, mkt_carrier, mkt_carrier_fl_num, origin, dest, priors.* EXCLUDE (id)
FROM asked JOIN (FROM {_PRIOR_STATS_JOIN}) priors USING (id)
"""
