"""Web case: visits, the way to a purchase, and the properties that events carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.operators.funnel import funnel
from clientscope.operators.json_profile import json_profile
from clientscope.plans.tables import read_table, stream_table
from clientscope.session import run_folder
from clientscope.streaming.gaps import sessions_from_arrivals

#: The way from a first contact to a sale.
PURCHASE_STEPS = ("signup", "view", "click", "purchase")
#: A user who does nothing for this long has left.
VISIT_GAP = "30 minutes"


def visits_from_arrivals(events: DataFrame, summary_dir: str, checkpoint_dir: str) -> DataFrame:
    """Each user's visits so far, from a stream of events; go on with the same folders later."""
    totals = {"n_events": F.lit(1).cast("long"), "n_purchases": F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("long")}
    return sessions_from_arrivals(events, "user_id", "ts", VISIT_GAP, totals, summary_dir, checkpoint_dir)


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of all users, from events read as a stream."""
    folder = run_folder(spark, "user_sessions")
    return visits_from_arrivals(stream_table(spark, data_dir, "events"), f"{folder}/summaries", f"{folder}/checkpoint")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many steps from signup to purchase each user completes within a day."""
    return funnel(read_table(spark, data_dir, "events"), "user_id", "ts", "event_type", PURCHASE_STEPS)


def event_props_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields inside the JSON properties of events, with their types and ranges."""
    return json_profile(read_table(spark, data_dir, "events").select("props"), "props")
