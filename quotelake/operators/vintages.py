"""Whether the vintages of an observation cover every day exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OVERLAP, GAP = "overlap", "gap"


def vintage_conflicts(observations: DataFrame) -> DataFrame:
    """Stretches of days on which more than one vintage of an observation is current, or none between its first and last.

    ``observations`` are valid entries; one vintage fetched several times counts once. Read as known on a day of an overlap,
    an observation has several values; on a day of a gap it vanishes. Returns series_id, observation_date, conflict,
    first_day, last_day and the number of vintages on these days, which is the same throughout a stretch.

    No vintages are compared in pairs: starts add one and ends take one away, and a running sum over the days on which
    anything changes gives the number that is current. Changes of one day are summed before the shuffle.
    """
    observation = ["series_id", "observation_date"]
    vintages = observations.select(*observation, "realtime_start", "realtime_end").distinct()
    changes = vintages.select(*observation, F.inline(F.array(
        F.struct(F.col("realtime_start").alias("first_day"), F.lit(1).alias("change")),
        F.struct(F.date_add("realtime_end", 1).alias("first_day"), F.lit(-1).alias("change")))))
    by_day = Window.partitionBy(*observation).orderBy("first_day")
    stretches = (changes.groupBy(*observation, "first_day").agg(F.sum("change").alias("change")).filter("change <> 0")
                 .withColumn("vintages", F.sum("change").over(by_day))
                 .withColumn("last_day", F.date_sub(F.lead("first_day").over(by_day), 1)))
    # nothing follows the last end, so the days after it are no gap
    return stretches.filter((F.col("vintages") != 1) & F.col("last_day").isNotNull()).select(
        *observation, F.when(F.col("vintages") > 1, OVERLAP).otherwise(GAP).alias("conflict"), "first_day", "last_day", "vintages")
