"""Fare estimates before a trip starts, learned from the fares of past trips.

A general line (a base fare and a fare per mile) comes first. Rate codes, then hours of the week, then routes correct what the
steps before them leave open. Every step takes medians, so single mistyped fares or distances change nothing, and groups
with few trips correct less. The model is a few small tables in a folder: one row for the line, one per rate code, hour and route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.trips import PICKUP, clean_trips
from tollgate.tables import write_once

STEPS = {
    "rate": {"code": "RatecodeID"},
    "time": {"weekday": f"dayofweek({PICKUP})", "hour": f"hour({PICKUP})"},
    "route": {"from_zone": "PULocationID", "to_zone": "DOLocationID"},
}
KNOWN_BEFORE = [PICKUP, "trip_distance", "RatecodeID", "PULocationID", "DOLocationID"]
ENDLESS = float("inf")


def learn_fares(trips: DataFrame, folder: str, few: int = 20) -> None:
    """Learns from cleaned trips and stores the model in ``folder``, which must not exist yet.

    A group of ``few`` trips applies half of its correction. Fares and distances that are not finite teach nothing. Medians are exact:
    they are taken over counts of distinct cents and hundredths of a mile, so memory does not grow with the number of trips.
    """
    usable = clean_trips(trips).where((F.col("fare_amount") < ENDLESS) & (F.col("trip_distance") < ENDLESS))
    past = write_once(usable.select("fare_amount", *KNOWN_BEFORE), "past-fares")
    miles = F.round("trip_distance", 2)
    short, usual, long = past.agg(F.percentile(miles, [1 / 3, 1 / 2, 2 / 3])).first()[0] or (0.0, 0.0, 0.0)
    general = past.agg(*_line(F.round("fare_amount", 2), miles, short, long))
    general.withColumn("usual_miles", F.lit(usual)).write.parquet(f"{folder}/general")
    done = []
    for step, keys in STEPS.items():
        left = F.round(F.col("fare_amount") - F.col("estimate"), 2)
        groups = _with_estimate(past, folder, done, "estimate").groupBy(*(F.expr(key).alias(name) for name, key in keys.items()))
        found = groups.agg(F.count("*").alias("trips"), *_line(left, miles, short, long, sloped=step == "rate"))
        weight = F.col("trips") / (F.col("trips") + few)
        (found.dropna(subset=list(keys)).withColumns({c: F.col(c) * weight for c in ("base", "per_mile")})
         .write.parquet(f"{folder}/{step}"))
        done.append(step)


def estimate_fares(trips: DataFrame, folder: str) -> DataFrame:
    """``trips`` with ``estimated_fare``, from the model that ``learn_fares`` stored in ``folder``.

    The estimate is never null or negative. Null or unknown rate codes, times and zones correct nothing; a missing or endless
    distance counts as the usual one. A model of no trips estimates zero.
    """
    return _with_estimate(trips, folder, list(STEPS), "estimated_fare", least=0.0)


def _line(fare: Column, miles: Column, short: float, long: float, sloped: bool = True) -> list[Column]:
    """``base`` and ``per_mile`` of the line through the median short trip and the median long trip, or a level line."""
    level = F.median(fare)
    if not sloped:
        return [level.alias("base"), F.lit(0.0).alias("per_mile")]
    (x1, y1), (x2, y2) = [[F.median(F.when(third, value)) for value in (miles, fare)] for third in (miles <= short, miles >= long)]
    slope = F.when(x2 > x1, (y2 - y1) / (x2 - x1))
    return [F.coalesce(y1 - slope * x1, level).alias("base"), F.coalesce(slope, F.lit(0.0)).alias("per_mile")]


def _with_estimate(trips: DataFrame, folder: str, steps: list[str], name: str, least: float = -ENDLESS) -> DataFrame:
    """``trips`` with a column ``name``: the general line and the corrections of ``steps``, ``least`` or more."""
    read = trips.sparkSession.read
    general = read.parquet(f"{folder}/general").first()
    distance = trips["trip_distance"]
    miles = F.when((distance >= 0) & (distance < ENDLESS), distance).otherwise(general.usual_miles)
    estimate = F.lit(general.base or 0.0) + miles * general.per_mile
    found = trips.select("*", *(F.expr(key).alias(f"{name} {key}") for step in steps for key in STEPS[step].values()))
    for step in steps:
        table = read.parquet(f"{folder}/{step}")
        same = [found[f"`{name} {key}`"] == table[column] for column, key in STEPS[step].items()]
        found = found.join(table, same, "left")
        estimate += F.coalesce(table["base"] + miles * table["per_mile"], F.lit(0.0))
    return found.select(*(trips[c] for c in trips.columns), F.greatest(estimate, F.lit(least)).alias(name))
