"""DuckDB reference queries for the jobs in ``delay_shape``."""

from statistics import NormalDist

_POPULATIONS_CTE = """
delays AS (
    SELECT 'all' AS population, arr_delay AS x FROM flights WHERE arr_delay IS NOT NULL
    UNION ALL SELECT 'trimmed', arr_delay FROM flights
    WHERE arr_delay < (SELECT 3 * stddev_samp(arr_delay) FROM flights)
)"""

DELAY_DISTRIBUTION_SUMMARY = f"""
WITH {_POPULATIONS_CTE}
SELECT population, count(x) AS n, (SELECT count(*) FROM flights) - n AS n_left_out,
    avg(x) AS mean_delay, median(x) AS median_delay, stddev_samp(x) AS std_delay,
    mean_delay - 0.9944578832 * std_delay AS interval_low,
    mean_delay + 0.9944578832 * std_delay AS interval_high
FROM (VALUES ('all'), ('trimmed')) t(population) LEFT JOIN delays USING (population)
GROUP BY population
"""

DELAY_HISTOGRAM = f"""
WITH {_POPULATIONS_CTE},
ranges AS (
    SELECT population, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM delays GROUP BY population
),
binned AS (
    SELECT population, x, least(floor(500 * (x - lo) / (hi - lo)), 499)::INT AS bin
    FROM delays JOIN ranges USING (population)
)
SELECT population, bin, lo + bin * (hi - lo) / 500 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 500 AS bin_high, count(x) AS n
FROM (SELECT *, unnest(range(500))::INT AS bin FROM ranges) LEFT JOIN binned USING (population, bin)
GROUP BY ALL
"""

_NORMAL_PERCENTILES = [NormalDist().inv_cdf(percent / 100) for percent in range(1, 100)]

DELAY_QQ_TABLE = f"""
WITH {_POPULATIONS_CTE},
sorted AS (
    SELECT population, list(x ORDER BY x) AS xs, avg(x) AS center, stddev_pop(x) AS spread
    FROM delays GROUP BY population HAVING count(*) > 1
),
placed AS (
    SELECT *, "percent" * (len(xs) - 1) // 100 + 1 AS below,
        "percent" * (len(xs) - 1) % 100 / 100 AS beyond,
        ({_NORMAL_PERCENTILES}::DOUBLE[])["percent"] AS normal_quantile
    FROM (SELECT *, unnest(range(1, 100))::INT AS "percent" FROM sorted)
)
SELECT population, "percent", xs[below] + beyond * (xs[below + 1] - xs[below]) AS delay_quantile,
    normal_quantile, center + normal_quantile * spread AS line_value
FROM placed
"""
