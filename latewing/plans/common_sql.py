"""DuckDB SQL fragments shared by the jobs' reference implementations.

The reference queries favour simplicity over speed and share no logic with the library.
"""

COMPLETE_FLIGHTS = """(
    SELECT * FROM flights
    WHERE tail_num IS NOT NULL
      AND dep_time + dep_delay + taxi_out + wheels_off + wheels_on + taxi_in + arr_time
          + arr_delay + actual_elapsed_time + air_time IS NOT NULL
)"""

TRAINING_FLIGHTS = f"(SELECT * FROM {COMPLETE_FLIGHTS} WHERE id % 5 <> 0)"

SCHEDULE = (
    "(SELECT * REPLACE (left(fl_date, 10)::DATE AS fl_date) FROM flight_schedule)"
)

EVENT_TYPES = ("cold", "fog", "hail", "precipitation", "rain", "snow", "storm")


def format_each(template: str, values, separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in the template and join the results."""
    return separator.join(template.format(value) for value in values)


def timestamp_sql(hhmm: str) -> str:
    """Return SQL that combines ``fl_date`` and an HHMM time into a timestamp."""
    return f"(fl_date::TIMESTAMP + to_hours({hhmm} // 100) + to_minutes({hhmm} % 100))"


def quartiles(expr: str, median_alias: str) -> str:
    """Return SQL for the three quartiles, aliased as ``q1``, the given alias and ``q3``."""
    return (
        f"quantile_cont({expr}, 0.25) AS q1, median({expr}) AS {median_alias}, "
        f"quantile_cont({expr}, 0.75) AS q3"
    )


def line(x: str, y: str) -> str:
    """Return SQL for the ``slope``, ``intercept`` and ``r2`` of y on x over non-null pairs."""
    return f"""
        CASE WHEN min({x}) < max({x}) THEN regr_slope({y}, {x}) END AS slope,
        CASE WHEN min({x}) < max({x}) THEN regr_intercept({y}, {x}) END AS intercept,
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({y}, {x}) ^ 2 END AS r2"""


def scores(predicted: str) -> str:
    """Return SQL for the three R-squared metrics. Assumes non-null predictions and ``arr_delay``."""

    def r2_sql(y_true: str, y_pred: str) -> str:
        unexplained_fraction = f"avg(({y_true} - {y_pred}) ^ 2) / var_pop({y_true})"
        return f"CASE WHEN min({y_true}) < max({y_true}) THEN 1 - {unexplained_fraction} END"

    return f"""
        {r2_sql("arr_delay", predicted)} AS r2,
        {r2_sql("greatest(arr_delay, 0)", f"greatest({predicted}, 0)")} AS r2_early_zero,
        {r2_sql("if(arr_delay > 0, arr_delay, NULL)", predicted)} AS r2_late_only"""
