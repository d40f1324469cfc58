"""DuckDB reference queries for the jobs in ``evaluation``."""

from latewing.plans.common_sql import COMPLETE_FLIGHTS, TRAINING_FLIGHTS, scores

SCORE_PREDICTIONS = f"""
SELECT if(op_unique_carrier IS NULL, 'all', 'carrier') AS scope,
    coalesce(op_unique_carrier, '') AS carrier, count(*) AS n,
    count(*) FILTER (arr_delay > 0) AS n_late, {scores("dep_delay")}
FROM flights WHERE arr_delay + dep_delay IS NOT NULL GROUP BY ROLLUP (op_unique_carrier)
"""

MEDIAN_BASELINE = " UNION ALL ".join(f"""
    SELECT '{population}' AS population, count(*) FILTER (id % 5 <> 0) AS n_train,
        count(*) FILTER (id % 5 = 0) AS n_holdout, max(guess) AS train_median,
        median(abs(arr_delay - guess)) FILTER (id % 5 = 0) AS median_abs_error
    FROM (
        SELECT *, (SELECT median(arr_delay) FROM {TRAINING_FLIGHTS} WHERE {condition}) AS guess
        FROM {COMPLETE_FLIGHTS} WHERE {condition}
    )""" for population, condition in (("all", "true"), ("late", "arr_delay > 0")))
