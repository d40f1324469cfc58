"""DuckDB reference queries for the jobs in ``traffic``."""

from latewing.plans.common_sql import COMPLETE_FLIGHTS

STATES_COVERING_HALF = """
WITH states AS (
    SELECT substr(origin_city_name, nullif(strpos(origin_city_name, ', '), 0) + 2, 2) AS state,
        count(mkt_carrier_fl_num) AS n_flights, sum(count(*)) OVER () AS total
    FROM flights GROUP BY 1
)
SELECT state, (row_number() OVER busiest)::INT AS traffic_rank, n_flights,
    n_flights / total AS share, sum(n_flights) OVER busiest / total AS cumulative_share,
    sum(n_flights) OVER busiest - n_flights < total / 2 AS in_first_half
FROM states WHERE length(state) = 2 WINDOW busiest AS (ORDER BY n_flights DESC, state)
"""

BUSIEST_AIRPORTS = """
WITH trips AS (
    SELECT 'flights' AS measure, origin, dest, 1 AS amount FROM flights
    UNION ALL SELECT 'passengers', origin, dest, coalesce(p.passengers, 0) FROM passengers p
),
leaving AS (SELECT measure, origin AS airport, sum(amount) AS n FROM trips GROUP BY ALL),
arriving AS (SELECT measure, dest AS airport, sum(amount) AS n FROM trips GROUP BY ALL),
totals AS (
    SELECT measure, airport, leaving.n::BIGINT AS outbound, arriving.n::BIGINT AS inbound,
        outbound + inbound AS total
    FROM leaving FULL JOIN arriving USING (measure, airport)
)
SELECT measure, (row_number() OVER busiest)::INT AS traffic_rank, airport, outbound, inbound, total
FROM totals WINDOW busiest AS (PARTITION BY measure ORDER BY total DESC NULLS LAST, airport)
QUALIFY traffic_rank <= 10
"""

CARRIER_COMPARISON = """
SELECT carrier, avg(delay) AS mean_monthly_delay, avg(miles) AS mean_monthly_distance,
    (SELECT sum(coalesce(p.passengers, 0)) FROM passengers p WHERE unique_carrier = carrier)
        AS total_passengers,
    (SELECT sum(coalesce(f.total_gallons, 0)) FROM fuel_consumption f
        WHERE unique_carrier = carrier) AS total_gallons
FROM (
    SELECT op_unique_carrier AS carrier, avg(arr_delay) AS delay, sum(distance) AS miles
    FROM flights GROUP BY carrier, month(fl_date)
)
GROUP BY carrier
"""

TOP_ROUTES_REPORT = f"""
SELECT origin, dest, (row_number() OVER (ORDER BY n_train DESC, origin, dest))::INT AS route_rank,
    * EXCLUDE (origin, dest)
FROM (
    SELECT origin, dest,
        count(*) FILTER (id % 5 <> 0) AS n_train, avg(arr_delay) FILTER (id % 5 <> 0) AS train_mean,
        count(*) FILTER (id % 5 = 0) AS n_holdout, avg(arr_delay) FILTER (id % 5 = 0) holdout_mean
    FROM {COMPLETE_FLIGHTS} GROUP BY origin, dest
)
WHERE n_train > 0 QUALIFY route_rank <= 100
"""

MOST_FLOWN_ROUTES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, origin, dest))::INT AS route_rank, origin, dest,
    count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin, dest QUALIFY route_rank <= 100
"""

FUEL_EFFICIENCY_VS_DELAY = """
WITH months AS (
    FROM (
        SELECT op_unique_carrier AS unique_carrier, year(fl_date) AS report_year,
            month(fl_date) AS report_month, avg(arr_delay) AS delay, avg(distance) AS miles
        FROM flights WHERE arr_delay IS NOT NULL GROUP BY ALL
    ) NATURAL JOIN (
        SELECT unique_carrier, report_year, report_month, sum(passengers) AS people
        FROM passengers GROUP BY ALL
    ) NATURAL JOIN (
        SELECT unique_carrier, report_year, report_month, sum(total_gallons) AS gallons
        FROM fuel_consumption GROUP BY ALL
    )
    WHERE people > 0 AND gallons > 0
), carriers AS (
    SELECT unique_carrier AS carrier, count(*)::INT AS n_months, sum(gallons) AS total_gallons,
        sum(people * miles * 1.609344) AS passenger_km,
        total_gallons / nullif(passenger_km, 0) AS gallons_per_passenger_km,
        avg(delay) AS mean_monthly_delay
    FROM months GROUP BY unique_carrier
)
SELECT *, nullif(corr(mean_monthly_delay, gallons_per_passenger_km) OVER (), 'NaN') AS delay_fuel_r
FROM carriers
"""
