"""DuckDB reference queries for the single-feature jobs in ``linear_models``."""

from latewing.plans.common_sql import COMPLETE_FLIGHTS, TRAINING_FLIGHTS, scores


def _distance_regression_sql(predicate: str) -> str:
    return f"""
    WITH fit AS (
        SELECT count(*) AS n_train,
            if(min(distance) < max(distance), regr_slope(target, distance), 0) AS slope,
            avg(target) - slope * avg(distance) AS intercept
        FROM (SELECT *, greatest(arr_delay, 0) AS target FROM {TRAINING_FLIGHTS} WHERE {predicate})
    )
    SELECT (SELECT n_train FROM fit) AS n_train, count(*) AS n_holdout,
        (SELECT slope FROM fit) AS slope, (SELECT intercept FROM fit) AS intercept,
        {scores("guess")}
    FROM (
        SELECT *, (SELECT intercept FROM fit) + (SELECT slope FROM fit) * distance AS guess
        FROM {COMPLETE_FLIGHTS} WHERE id % 5 = 0 AND {predicate}
    )"""


DISTANCE_BASELINE_MODEL = _distance_regression_sql("true")

LATE_ONLY_DISTANCE_MODEL = _distance_regression_sql("arr_delay > 0")
