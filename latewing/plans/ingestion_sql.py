"""DuckDB reference queries for the jobs in ``ingestion``."""

from latewing.plans.common_sql import COMPLETE_FLIGHTS, timestamp_sql, format_each

# Splitting on quotes puts the unquoted segments at odd indexes; only their commas are delimiters.
_LINES_CTE = """
lines AS (
    SELECT file_name, line_no, raw_line, count(*) AS n_copies,
        len(string_split(raw_line, '"')) % 2 = 1 AS quotes_close,
        list_transform(
            string_split(array_to_string(list_transform(
                string_split(raw_line, '"'),
                lambda part, i: if(i % 2 = 1, replace(part, ',', chr(31)), part)
            ), '"'), chr(31)),
            lambda field: nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM flight_csv_lines GROUP BY file_name, line_no, raw_line
),
named AS (
    SELECT l.*, coalesce(list_contains(h.fields, 'id'), false) AS has_id,
        CASE WHEN l.quotes_close AND len(l.fields) = list_count(h.fields)
            THEN map(h.fields, l.fields) END AS cell
    FROM lines l LEFT JOIN lines h ON h.file_name = l.file_name AND h.line_no = 1
),
checked AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN raw_line = '' THEN 'blank'
        WHEN cell IS NULL THEN 'bad_shape'
        WHEN NOT coalesce(
            try_cast(left(cell['fl_date'], 10) AS DATE)::VARCHAR = left(cell['fl_date'], 10), false
        ) THEN 'bad_date'
        WHEN len(list_filter(
            [cell['crs_dep_time'], cell['crs_arr_time']],
            lambda t: regexp_full_match(t, '[0-9]{1,4}')
                AND try_cast(t AS INT) <= 2400 AND try_cast(t AS INT) % 100 < 60
        )) < 2 THEN 'bad_time'
        WHEN cell['origin'] IS NULL OR cell['dest'] IS NULL THEN 'no_airport'
        ELSE 'accepted' END AS class
    FROM named
)"""

_TEXT_TEMPLATE = "cell['{0}'] AS {0}"
_DECIMAL_TEMPLATE = (
    "try_cast(regexp_extract(cell['{0}'], '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS {0}"
)
_INTEGER_TEMPLATE = (
    "try_cast(regexp_extract(cell['{0}'], '^(-?[0-9]+)([.]0)?$', 1) AS {1}) AS {0}"
)

ACCEPTED_FLIGHT_LINES = f"""
WITH {_LINES_CTE},
typed AS (
    SELECT file_name, line_no, {_INTEGER_TEMPLATE.format("id", "BIGINT")},
        try_cast(left(cell['fl_date'], 10) AS DATE) AS fl_date,
        {_TEXT_TEMPLATE.format("mkt_carrier")}, {_INTEGER_TEMPLATE.format("mkt_carrier_fl_num", "INT")},
        {format_each(_TEXT_TEMPLATE, ["op_unique_carrier", "tail_num", "origin", "origin_city_name"])},
        {format_each(_TEXT_TEMPLATE, ["dest", "dest_city_name"])},
        {_INTEGER_TEMPLATE.format("crs_dep_time", "INT")}, {_INTEGER_TEMPLATE.format("crs_arr_time", "INT")},
        {format_each(_DECIMAL_TEMPLATE, ["crs_elapsed_time", "distance", "dep_delay", "arr_delay"])}
    FROM checked WHERE class = 'accepted'
)
SELECT *, {timestamp_sql("crs_dep_time")} AS fl_date_crs_dep_time,
    {timestamp_sql("crs_arr_time")} AS fl_date_crs_arr_time
FROM typed
"""

_LINE_STATUSES = (
    "blank",
    "bad_shape",
    "bad_date",
    "bad_time",
    "no_airport",
    "accepted",
)

AUDIT_FLIGHT_FILES = f"""
WITH {_LINES_CTE}
SELECT file_name, has_id, sum(n_copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (line_no <> 1) AS n_lines,
    {format_each("count(*) FILTER (class = '{0}') AS n_{0}", _LINE_STATUSES)}
FROM checked GROUP BY file_name, has_id
"""

CLEAN_TRAINING_FLIGHTS = f"""
SELECT * EXCLUDE (
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
        first_dep_time, total_add_gtime, longest_add_gtime, cancellation_code, no_name
    ),
    arr_delay > 0 AS is_late, greatest(arr_delay, 0) AS delay_early_zero, id % 5 = 0 AS is_holdout
FROM {COMPLETE_FLIGHTS}
"""

LATE_FLIGHT_EXAMPLES = f"""
SELECT id, arr_delay, fl_date, mkt_unique_carrier, branded_code_share, mkt_carrier,
    mkt_carrier_fl_num, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, origin,
    origin_city_name, dest_airport_id, dest, dest_city_name, crs_dep_time, crs_arr_time,
    crs_elapsed_time, distance
FROM {COMPLETE_FLIGHTS} WHERE arr_delay > 0
"""
