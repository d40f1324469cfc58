"""One-hot encoding of categorical columns.

Models use a sparse representation with one slot index per column, so row size is independent of
cardinality. ``NamedIndicators`` produces dense, named columns for inspection and external tools.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from latewing.features.base import FeatureEstimator, FeatureTransformer
from latewing.features.history import PLACE_KEYS
from latewing.features.schedule import CITY_PAIR
from latewing.functions.sql_text import quoted
from latewing.operators.lookup import join_lookup_per_column
from latewing.operators.profiling import count_categories
from latewing.operators.ranking import with_rank
from latewing.operators.reshape import name_at_position
from latewing.sources.staging import StagedTable, stage

OTHER = "Other"

CATEGORY_COLUMNS = (*PLACE_KEYS, "month", "day", "hour", "op_unique_carrier", "haul")
MAX_CITY_PAIRS = 500


@dataclass
class OneHot(FeatureEstimator):
    """Indexes the training categories of each column and adds the index as ``<column>_slot``.

    Slots are zero-based and ordered by column, then by ascending category. Null or unseen values
    get a null slot. A column in ``limits`` instead keeps that many of its most frequent categories
    and maps all remaining values to 'Other'.
    """

    columns: tuple[str, ...] = CATEGORY_COLUMNS
    limits: dict[str, int] = field(default_factory=dict)

    def _fit(self, train_df: DataFrame) -> OneHotModel:
        counts_df = count_categories(train_df, self.columns)
        for column, limit in self.limits.items():
            counts_df = _group_rare_categories(
                stage(counts_df).rows, self.columns.index(column), limit
            )

        dtypes = [train_df.schema[name].dataType for name in self.columns]
        numeric_positions = [
            i for i, dtype in enumerate(dtypes) if isinstance(dtype, NumericType)
        ]
        numeric_sort_key = F.when(
            F.col("position").isin(numeric_positions),
            F.col("category").try_cast("double"),
        )
        ranked_df = with_rank(
            counts_df, ["position", numeric_sort_key, "category"], "rank"
        )
        table = stage(
            ranked_df.selectExpr("position", "category", "int(rank - 1) AS slot", "n")
        )

        has_limit = F.col("position").isin(
            [self.columns.index(name) for name in self.limits]
        )
        other_rows = table.rows.filter(
            has_limit & (F.col("category") == OTHER)
        ).collect()
        return OneHotModel(
            self.columns, table, {self.columns[r.position]: r.slot for r in other_rows}
        )


def _group_rare_categories(
    counts_df: DataFrame, position: int, limit: int
) -> DataFrame:
    """Group all but the ``limit`` most frequent categories of one column into 'Other'."""
    is_target_col = F.col("position") == position
    candidates_df = counts_df.filter(is_target_col & (F.col("category") != OTHER))
    top_df = candidates_df.orderBy(F.desc("n"), "category").limit(limit)
    remainder_df = (
        counts_df.filter(is_target_col).select("n").union(top_df.select(-F.col("n")))
    )
    other_df = remainder_df.select(
        F.lit(position), F.lit(OTHER), F.zeroifnull(F.sum("n"))
    )
    return counts_df.filter(~is_target_col).union(top_df).union(other_df)


def build_flight_encoder() -> OneHot:
    """Build a one-hot encoder for location, calendar, carrier, haul and the top city pairs."""
    return OneHot((*CATEGORY_COLUMNS, CITY_PAIR), {CITY_PAIR: MAX_CITY_PAIRS})


@dataclass
class OneHotModel(FeatureTransformer):
    """Model fitted by ``OneHot``."""

    columns: tuple[str, ...]
    table: StagedTable
    other_slots: dict[str, int]

    @property
    def width(self) -> int:
        """The number of indicators."""
        return self.table.n_rows

    @property
    def outputs(self) -> tuple[str, ...]:
        """The output column names."""
        return tuple(f"{name}_slot" for name in self.columns)

    def vocabulary(self) -> DataFrame:
        """Return one row per indicator, with its name and training row count."""
        feature = name_at_position(self.columns)
        return self.table.rows.select(
            feature.alias("feature"),
            "category",
            "slot",
            F.concat_ws("_", feature, "category").alias("indicator_name"),
            F.col("n").alias("n_train"),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        slot_cols = dict(zip(self.columns, self.outputs, strict=True))
        column_maps = {column: {output: "slot"} for column, output in slot_cols.items()}
        defaults = {
            slot_cols[column]: slot for column, slot in self.other_slots.items()
        }
        return join_lookup_per_column(df, self.table, column_maps, defaults)


@dataclass
class NamedIndicators(FeatureEstimator):
    """Adds one 0/1 indicator column per distinct training value, in ascending value order.

    Indicators are named ``<column>_<value>``. With ``replace``, they are named ``<value>`` and the
    input column is dropped. Fitting raises ``ValueError`` if there are more than ``max_columns``
    distinct values; use ``OneHot`` for high-cardinality columns.
    """

    column: str
    replace: bool = False
    max_columns: int = 1000

    def _fit(self, train_df: DataFrame) -> NamedIndicatorsModel:
        distinct_df = (
            train_df.select(F.col(quoted(self.column)).alias("value"))
            .dropna()
            .distinct()
        )
        limited_df = distinct_df.orderBy("value").limit(self.max_columns + 1)
        categories = [
            row[0] for row in limited_df.selectExpr("string(value)").collect()
        ]
        if len(categories) > self.max_columns:
            raise ValueError(f"{self.column} has more than {self.max_columns} values.")

        # Spark column names are case-insensitive, so 'aa' and 'AA' would collide without a suffix.
        used_names = {name.lower() for name in train_df.columns} | {""}
        output_cols = []
        for category in categories:
            base_name = name = category if self.replace else f"{self.column}_{category}"
            suffixes = count(2)
            while name.lower() in used_names:
                name = f"{base_name}_{next(suffixes)}"
            used_names.add(name.lower())
            output_cols.append(name)
        return NamedIndicatorsModel(
            self.column, self.replace, tuple(categories), tuple(output_cols)
        )


@dataclass
class NamedIndicatorsModel(FeatureTransformer):
    """Model fitted by ``NamedIndicators``. Null or unseen values are encoded as all zeros."""

    column: str
    replace: bool
    categories: tuple[str, ...]
    outputs: tuple[str, ...]

    def _transform(self, df: DataFrame) -> DataFrame:
        string_col = F.col(quoted(self.column)).cast("string")
        indicators = [
            string_col.eqNullSafe(category).cast("int") for category in self.categories
        ]
        encoded_df = df.withColumns(dict(zip(self.outputs, indicators, strict=True)))
        return encoded_df.drop(self.column) if self.replace else encoded_df
