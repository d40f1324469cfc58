"""Jobs that compare states, airports, routes and carriers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.functions.places import state_of
from latewing.operators.cleaning import complete_flights
from latewing.operators.ranking import with_running_totals, get_top_n
from latewing.operators.reshape import explode_rows
from latewing.operators.sampling import is_holdout
from latewing.operators.trends import has_multiple_values
from latewing.sources.schemas import LABEL
from latewing.sources.staging import stage
from latewing.sources.tables import read_flights, read_table

_ROUTE_KEY = ("origin", "dest")
_KILOMETERS_PER_MILE = 1.609344


def states_covering_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by departures and flag those needed to cover half of all flights.

    Only departures with a non-null flight number count toward a state's total.
    """
    flights = read_flights(spark, data_dir)
    # Pre-aggregate by city so each city name is parsed once rather than once per flight.
    state_counts = (
        flights.groupBy("origin_city_name")
        .agg(F.count("mkt_carrier_fl_num").alias("n_flights"))
        .groupBy(state_of(F.col("origin_city_name")).alias("state"))
        .agg(F.sum("n_flights").alias("n_flights"))
    )
    n_flights = F.col("n_flights")
    running_total = F.col("covered")
    total = F.col("total")
    order_by = [F.col("state").isNull(), n_flights.desc(), "state"]
    return (
        with_running_totals(state_counts, order_by, rank=F.lit(1), covered=n_flights)
        .filter(F.col("state").isNotNull())
        .withColumn("total", flights.agg(F.count("*")).scalar())
        .select(
            "state",
            F.col("rank").cast("int").alias("traffic_rank"),
            n_flights,
            (n_flights / total).alias("share"),
            (running_total / total).alias("cumulative_share"),
            (2 * (running_total - n_flights) < total).alias("in_first_half"),
        )
    )


def busiest_airports(
    spark: SparkSession, data_dir: str, n_airports: int = 10
) -> DataFrame:
    """List the busiest airports by flights and by passengers.

    An airport with only inbound or only outbound records has a null total and ranks last.
    """

    def rank_airports(measure: str, traffic: DataFrame, volume: Column) -> DataFrame:
        endpoints = [(F.col("origin"), volume, None), (F.col("dest"), None, volume)]
        totals = (
            traffic.select(explode_rows(["airport", "outbound", "inbound"], endpoints))
            .groupBy("airport")
            .agg(
                *(
                    F.sum(direction).cast("bigint").alias(direction)
                    for direction in ("outbound", "inbound")
                )
            )
            .withColumn("total", F.col("outbound") + F.col("inbound"))
        )
        order_by = [F.desc_nulls_last("total"), "airport"]
        ranked = get_top_n(totals, order_by, n_airports, "traffic_rank")
        return ranked.select(
            F.lit(measure).alias("measure"), "traffic_rank", *totals.columns
        )

    flights = read_flights(spark, data_dir)
    passenger_reports = read_table(spark, data_dir, "passengers")
    by_passengers = rank_airports(
        "passengers", passenger_reports, F.zeroifnull("passengers")
    )
    return rank_airports("flights", flights, F.lit(1)).unionByName(by_passengers)


def carrier_comparison(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Compare operating carriers on monthly delay and distance, passengers and fuel consumption.

    Calendar months are pooled across years and weighted equally. The passenger and fuel tables are
    read from ``reports_dir`` if given, otherwise from ``data_dir``.
    """

    def sum_by_carrier(
        table_name: str, value_column: str, output_column: str
    ) -> DataFrame:
        reports = read_table(spark, reports_dir or data_dir, table_name)
        by_carrier = reports.groupBy(F.col("unique_carrier").alias("carrier"))
        return by_carrier.agg(F.sum(F.zeroifnull(value_column)).alias(output_column))

    return (
        read_flights(spark, data_dir)
        .groupBy(F.col("op_unique_carrier").alias("carrier"), F.month("fl_date"))
        .agg(F.avg(LABEL).alias("delay"), F.sum("distance").alias("distance"))
        .groupBy("carrier")
        .agg(
            F.avg("delay").alias("mean_monthly_delay"),
            F.avg("distance").alias("mean_monthly_distance"),
        )
        .join(
            sum_by_carrier("passengers", "passengers", "total_passengers"),
            "carrier",
            "left",
        )
        .join(
            sum_by_carrier("fuel_consumption", "total_gallons", "total_gallons"),
            "carrier",
            "left",
        )
    )


def fuel_efficiency_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel per passenger-kilometer by carrier, and its correlation with mean delay.

    Only months with arrivals, passengers and fuel consumption are included. Passengers are assumed
    to fly the carrier's mean flight distance for that month.
    """
    join_keys = ["carrier", "year", "month"]

    def sum_by_carrier_month(table_name: str, value_column: str) -> DataFrame:
        reports = read_table(spark, data_dir, table_name)
        totals = reports.groupBy("unique_carrier", "report_year", "report_month").sum(
            value_column
        )
        return totals.toDF(*join_keys, value_column).filter(F.col(value_column) > 0)

    gallons = F.sum("total_gallons")
    passenger_km = F.sum(F.col("passengers") * F.col("miles") * _KILOMETERS_PER_MILE)
    carrier_stats = stage(
        read_flights(spark, data_dir)
        .filter(F.col(LABEL).isNotNull())
        .groupBy("op_unique_carrier", F.year("fl_date"), F.month("fl_date"))
        .agg(F.avg(LABEL), F.avg("distance"))
        .toDF(*join_keys, "delay", "miles")
        .join(sum_by_carrier_month("passengers", "passengers"), join_keys)
        .join(sum_by_carrier_month("fuel_consumption", "total_gallons"), join_keys)
        .groupBy("carrier")
        .agg(
            F.count("*").cast("int").alias("n_months"),
            gallons.alias("total_gallons"),
            passenger_km.alias("passenger_km"),
            F.try_divide(gallons, passenger_km).alias("gallons_per_passenger_km"),
            F.avg("delay").alias("mean_monthly_delay"),
        )
    ).rows

    x = "mean_monthly_delay"
    y = "gallons_per_passenger_km"
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlation = (
        carrier_stats.dropna(subset=[y])
        .agg(F.when(has_multiple_values(x) & has_multiple_values(y), pearson_r))
        .first()[0]
    )
    return carrier_stats.withColumn("delay_fuel_r", F.lit(correlation).cast("double"))


def top_routes_report(
    spark: SparkSession, data_dir: str, n_routes: int = 100
) -> DataFrame:
    """Compare training and holdout mean delays for the busiest routes in the training set."""
    train_delay = F.when(~is_holdout(), F.col(LABEL))
    holdout_delay = F.when(is_holdout(), F.col(LABEL))
    aggregations = {
        "n_train": F.count(train_delay),
        "train_mean": F.avg(train_delay),
        "n_holdout": F.count(holdout_delay),
        "holdout_mean": F.avg(holdout_delay),
    }
    route_stats = (
        complete_flights(read_flights(spark, data_dir))
        .groupBy(*_ROUTE_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter("n_train > 0")
    )
    ranked = get_top_n(
        route_stats, [F.desc("n_train"), *_ROUTE_KEY], n_routes, "route_rank"
    )
    return ranked.select(*_ROUTE_KEY, "route_rank", *aggregations)


def approx_top_routes(
    spark: SparkSession, data_dir: str, n_routes: int = 100
) -> DataFrame:
    """Return the most frequent routes as candidates for route features.

    Approximate counts would suffice, but these are exact: partial aggregation before the shuffle
    costs no more than a sketch and avoids merging the results in a single task.
    """
    arrived_flights = read_flights(spark, data_dir).filter(F.col(LABEL).isNotNull())
    route_counts = arrived_flights.groupBy(*_ROUTE_KEY).agg(
        F.count("*").alias("n_estimate")
    )
    ranked = get_top_n(
        route_counts, [F.desc("n_estimate"), *_ROUTE_KEY], n_routes, "route_rank"
    )
    n_total = route_counts.agg(F.sum("n_estimate")).scalar()
    return ranked.select(
        "route_rank", *_ROUTE_KEY, "n_estimate", n_total.alias("n_total")
    )
