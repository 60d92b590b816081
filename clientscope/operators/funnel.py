"""How far users get through an ordered series of steps within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientscope.functions.expressions import col


def funnel(events: DataFrame, user: str, time: str, step: str, steps: Sequence[str], within: str = "24 hours") -> DataFrame:
    """(user, n_steps, completed_at) for every user that isn't NULL.

    A user completes k steps with one event of each of the first k ``steps``, each strictly
    later than the one before and the last at most ``within`` after the first.  ``n_steps``
    is the largest k, and ``completed_at`` when such a series first ends.

    Each event carries the latest possible start of a series that reaches it, taken from the
    latest event of the step before.  A series can't be longer than the limit, so time is cut
    into buckets of that length: an event is also listed in the next bucket, as history, and a
    busy user is spread over the buckets.
    """
    number = F.coalesce(*(F.when(col(step) == name, F.lit(i)) for i, name in enumerate(steps, start=1)))
    limit = F.expr(f"INTERVAL {within}")
    taken = events.select(col(user).alias(user), col(time).alias("_at"), number.alias("_step")).dropna()
    own = F.window("_at", within)["start"]
    rows = taken.withColumn("_own", own).withColumn("_bucket", F.explode(F.array(F.col("_own"), F.col("_own") + limit)))
    # At one time later steps come first, so that none sees an event of its own time.
    before = Window.partitionBy(user, "_bucket").orderBy("_at", F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_start", F.when(F.col("_step") == 1, F.col("_at")))
    for k in range(2, len(steps) + 1):
        reached = F.last(F.when(F.col("_step") == k - 1, F.col("_start")), ignorenulls=True).over(before)
        rows = rows.withColumn("_start", F.when(F.col("_step") == k, reached).otherwise(F.col("_start")))
    ends = rows.where((F.col("_own") == F.col("_bucket")) & (F.col("_at") <= F.col("_start") + limit)).select(user, "_step", "_at")
    everyone = events.where(col(user).isNotNull()).select(col(user).alias(user), F.lit(0).alias("_step"))
    best = everyone.unionByName(ends, allowMissingColumns=True).groupBy(user).agg(F.min(F.struct((-F.col("_step")).alias("k"), F.col("_at").alias("at"))).alias("best"))
    return best.select(user, (-F.col("best.k")).cast("int").alias("n_steps"), F.col("best.at").alias("completed_at"))
