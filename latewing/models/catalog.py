"""Registry of predefined model recipes, keyed by name."""

from __future__ import annotations

from dataclasses import replace

from latewing.features.history import (
    SCHEDULE_KEYS,
    TRAFFIC_COLUMNS,
    GroupMean,
    GroupStats,
    Traffic,
)
from latewing.features.indicators import OneHot, build_flight_encoder
from latewing.features.scaling import Powers
from latewing.features.schedule import (
    CALENDAR_COLUMNS,
    CLOCK_COLUMNS,
    HOUR_COLUMNS,
    NUMERIC_SCHEDULE_COLUMNS,
    Calendar,
    CityPair,
    DecimalHours,
)
from latewing.features.weather import DailyWeather, EventWeather
from latewing.models.labels import Lateness, Normalized, RawDelay
from latewing.models.linear import LeastSquares, Ridge, powers_of_ten
from latewing.models.recipe import Recipe
from latewing.models.trees import Boosting, Forest
from latewing.operators.event_weather import EVENT_WEATHER_COLUMNS

NUM_TOP_ROUTES = 100

_TOP_ROUTE_MEAN = GroupMean(limit=NUM_TOP_ROUTES)
_ROUTE_MEAN, _ON_TOP_ROUTE = _TOP_ROUTE_MEAN.outputs
_HOUR_POWERS = Powers(HOUR_COLUMNS)
_CLOCK_POWERS = Powers(CLOCK_COLUMNS)
_AIRPORT_STATS = GroupStats(("origin_airport_id", "dest_airport_id"), ("mean", "std"))
_SCHEDULE_MEANS = GroupStats(SCHEDULE_KEYS, ("mean",))
_SCHEDULE = (*NUMERIC_SCHEDULE_COLUMNS, *CALENDAR_COLUMNS)

# Hyperparameter search space for the tree models.
_DEPTHS = (2, 3, 5, None)
_LEAVES = (3, 5, 10, None)
_FRACTIONS = (0.1, 0.3, 0.5, 0.7, 0.9)
_LEAF_PENALTIES = (1, 5, 10)
_TUNED_FOREST = Forest(n_trees=10, max_depth=_DEPTHS, max_leaves=_LEAVES)

FINAL = Recipe(
    "final",
    Ridge(),
    steps=(DecimalHours(), _HOUR_POWERS, _TOP_ROUTE_MEAN, EventWeather()),
    features=(
        "crs_elapsed_time",
        "distance",
        *EVENT_WEATHER_COLUMNS,
        _ROUTE_MEAN,
        *_HOUR_POWERS.outputs,
    ),
    unscaled=_HOUR_POWERS.outputs,
)

_DISTANCE = Recipe(
    "distance",
    LeastSquares(),
    features=("distance",),
    standardize=False,
    label=Lateness(),
)

_WEATHER = Recipe(
    "weather",
    Ridge(),
    steps=(EventWeather(),),
    features=(*NUMERIC_SCHEDULE_COLUMNS, *EVENT_WEATHER_COLUMNS),
)

_ONE_HOT_RIDGE = Recipe(
    "one_hot_ridge",
    Ridge(),
    steps=(Calendar(), CityPair(), build_flight_encoder(), EventWeather()),
    features=(*_SCHEDULE, *EVENT_WEATHER_COLUMNS),
    label=Lateness(),
)

_ONE_HOT_FOREST = Recipe(
    "one_hot_forest",
    Forest(n_trees=100),
    steps=(Calendar(), OneHot(), EventWeather()),
    features=(*_SCHEDULE, *EVENT_WEATHER_COLUMNS),
    standardize=False,
    label=Lateness(),
)

_GROUP_STATS = Recipe(
    "group_stats_ridge",
    Ridge(),
    steps=(Calendar(), DailyWeather(), GroupStats()),
    features=(*_SCHEDULE, *GroupStats().outputs),
)

_SELECTIVE = Recipe(
    "selective_forest",
    _TUNED_FOREST,
    steps=(Calendar(), _SCHEDULE_MEANS),
    features=(*NUMERIC_SCHEDULE_COLUMNS, *_SCHEDULE_MEANS.outputs),
    standardize=False,
)


def _late_only(recipe: Recipe, name: str, **overrides) -> Recipe:
    return replace(
        recipe, name=name, population="arr_delay > 0", label=RawDelay(), **overrides
    )


_ALL_RECIPES = (
    FINAL,
    replace(
        FINAL,
        name="final_forest",
        regressor=Forest(
            n_trees=20, max_depth=(2, 3, 4), features_per_split=(2, 5, 10)
        ),
    ),
    _DISTANCE,
    _WEATHER,
    Recipe(
        "route_mean",
        Ridge(),
        steps=(_TOP_ROUTE_MEAN,),
        features=_TOP_ROUTE_MEAN.outputs,
        fit_on=f"{_ON_TOP_ROUTE} = 1",
    ),
    Recipe(
        "airport_size",
        LeastSquares(),
        steps=(Traffic(),),
        features=TRAFFIC_COLUMNS,
        standardize=False,
        label=Normalized(),
    ),
    Recipe(
        "time_of_day",
        Ridge(),
        steps=(DecimalHours(), _HOUR_POWERS),
        features=_HOUR_POWERS.outputs,
        standardize=False,
    ),
    Recipe(
        "time_of_day_normalized",
        Ridge(tune_in_minutes=True),
        steps=(_CLOCK_POWERS,),
        features=_CLOCK_POWERS.outputs,
        standardize=False,
        label=Normalized(),
    ),
    _ONE_HOT_RIDGE,
    _ONE_HOT_FOREST,
    _GROUP_STATS,
    replace(_GROUP_STATS, name="group_stats_least_squares", regressor=LeastSquares()),
    replace(
        _GROUP_STATS,
        name="group_stats_forest",
        regressor=_TUNED_FOREST,
        standardize=False,
        label=Normalized(),
    ),
    Recipe(
        "airport_stats",
        Ridge(),
        steps=(_AIRPORT_STATS,),
        features=_AIRPORT_STATS.outputs,
    ),
    Recipe(
        "plain_forest",
        _TUNED_FOREST,
        steps=(Calendar(),),
        features=_SCHEDULE,
        standardize=False,
        label=Normalized(),
    ),
    _SELECTIVE,
    replace(
        _SELECTIVE,
        name="boosted_trees",
        regressor=Boosting(n_trees=10, max_depth=_DEPTHS, max_leaves=_LEAVES),
    ),
    replace(
        _SELECTIVE,
        name="subsampled_boosting",
        regressor=Boosting(
            n_trees=10,
            max_depth=_DEPTHS,
            learning_rate=_FRACTIONS,
            feature_share=_FRACTIONS,
            leaf_penalty=_LEAF_PENALTIES,
        ),
    ),
    _late_only(_DISTANCE, "late_only_distance"),
    _late_only(_WEATHER, "late_only_weather"),
    _late_only(
        _ONE_HOT_RIDGE, "late_only_one_hot_ridge", regressor=Ridge(powers_of_ten(4))
    ),
    _late_only(_ONE_HOT_FOREST, "late_only_forest"),
)

RECIPES = {recipe.name: recipe for recipe in _ALL_RECIPES}
