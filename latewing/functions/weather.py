"""The vocabulary of weather events, daily conditions and weather-service answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event types that get a flag of their own.
EVENT_TYPES = ("cold", "fog", "hail", "precipitation", "rain", "snow", "storm")

# The severities of each level, as the event feed spells them.
SEVERITY_LEVELS = {
    1: ("Light", "UNK"),
    2: ("Moderate",),
    3: ("Heavy", "Severe", "Other"),
}

# The daily conditions of each weather class, as the weather service spells them.
WEATHER_CLASSES = {
    "Sunny": ("Clear",),
    "Cloudy": ("Partially cloudy", "Overcast"),
    "Rainy": ("Rain", "Rain, Partially cloudy", "Rain, Overcast"),
    "Snowy": ("Snow", "Snow, Partially cloudy", "Snow, Overcast"),
}

_HTTP_OK = 200
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def event_flag(event_type: Column, name: str) -> Column:
    """1 if the event is of the named type in any case, else 0."""
    # The names are ASCII, and ``lower`` would make each executor load the Unicode case tables.
    return (
        F.translate(event_type, ascii_uppercase, ascii_lowercase)
        .eqNullSafe(name)
        .cast("int")
    )


def severity_level(severity: Column) -> Column:
    """1 to 3, or null for an unlisted severity."""
    return _classify(severity, SEVERITY_LEVELS)


def weather_class(conditions: Column) -> Column:
    """Sunny, Cloudy, Rainy or Snowy, or null for unlisted conditions."""
    return _classify(conditions, WEATHER_CLASSES)


def response_conditions(status_code: Column, body: Column) -> Column:
    """The conditions of the day asked for, or null unless the answer is usable.

    A usable answer succeeded, is valid JSON from its first character to its last, and gives its
    first day a non-empty ``conditions`` string.
    """
    text = F.get_json_object(body, "$.days[0].conditions")
    first_day = F.from_json(F.get_json_object(body, "$.days[0]"), "conditions variant")
    is_text = F.schema_of_variant(first_day["conditions"]) == "STRING"
    return F.when(
        (status_code == _HTTP_OK) & _is_json(body) & is_text, F.nullif(text, F.lit(""))
    )


def _is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The reader ignores whatever follows a first value. So the text is read as the first of two items
    of a list, and the second is its own digest, which no text can bring along to close the list.
    """
    seal = F.sha2(text, 256)
    sealed = F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]'))
    return F.slice(F.from_json(sealed, "array<string>", _STRICT_JSON), 2, 2) == F.array(
        seal
    )


def _classify(value: Column, classes: Mapping[int | str, Sequence[str]]) -> Column:
    return F.coalesce(
        *(F.when(value.isin(*members), name) for name, members in classes.items())
    )
