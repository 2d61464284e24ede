"""Fleet planning from trips: how many are under way at once, and where taxis must stand ready.

Both reports sweep over the moments at which trips begin or end. Marks of one moment are summed first, so repeated times
shrink before the shuffle. The running totals are taken over short time ranges side by side, each of which starts from the
total that the ranges before it carry over: neither a busy zone nor a whole month fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.ordering import running_sum, time_slice
from tollgate.operators.trips import PICKUP, clean_trips

DROPOFF = "tpep_dropoff_datetime"


def driven_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips that end later than they begin."""
    return clean_trips(trips).where(F.col(DROPOFF) > F.col(PICKUP))


def peak_trips_under_way(trips: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Per date of pickup, the most trips under way at the same time and the first pickup at which they were.

    A trip is under way from its pickup until just before its dropoff, also past midnight. Repeated rows count each time.
    """
    begin = F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended"))
    end = F.struct(F.col(DROPOFF).alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended"))
    moments = driven_trips(trips).select(F.inline(F.array(begin, end))).groupBy("at").agg(
        F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    counted = running_sum(moments, [], ["at"], time_slice(moments, "at", range_seconds), F.col("begun") - F.col("ended"),
                          "under_way").where("begun > 0")
    peak = F.min(F.struct((-F.col("under_way")).alias("fewer"), F.col("at")))
    return (counted.groupBy(F.date_format("at", "yyyy-MM-dd").alias("pickup_date")).agg(peak.alias("peak"))
            .select("pickup_date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_time")))


def taxis_needed_by_zone(trips: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Per zone, the fewest taxis that must stand there at first so that every trip finds one.

    A trip takes a taxi from its pickup zone and leaves it in its dropoff zone, where it can set off again at that moment;
    taxis never change zone empty. Returns ``zone``, ``pickups``, ``dropoffs``, ``taxis_needed``, ``needed_at`` (the first pickup
    that leaves the zone empty, null if none is needed) and ``taxis_left`` after the last trip.
    """
    away = F.struct(F.col("PULocationID").alias("zone"), F.col(PICKUP).alias("at"), F.lit(1).alias("left"), F.lit(0).alias("came"))
    back = F.struct(F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("at"), F.lit(0).alias("left"), F.lit(1).alias("came"))
    known = driven_trips(trips).where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    moments = known.select(F.inline(F.array(away, back))).groupBy("zone", "at").agg(
        F.sum("left").alias("left"), F.sum("came").alias("came"))
    standing = running_sum(moments, ["zone"], ["at"], time_slice(moments, "at", range_seconds), F.col("came") - F.col("left"),
                           "standing")
    zones = standing.groupBy("zone").agg(
        F.sum("left").alias("pickups"), F.sum("came").alias("dropoffs"),
        F.min(F.struct("standing", "at")).alias("lowest"))
    needed = F.greatest(-F.col("lowest.standing"), F.lit(0))
    return zones.select(
        "zone", "pickups", "dropoffs", needed.alias("taxis_needed"), F.when(needed > 0, F.col("lowest.at")).alias("needed_at"),
        (needed + F.col("dropoffs") - F.col("pickups")).alias("taxis_left"))
