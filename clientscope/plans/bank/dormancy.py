"""Bank accounts that fall silent, reported while transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.plans.bank.history import booking_date
from clientscope.plans.tables import stream_table
from clientscope.session import run_folder
from clientscope.streaming.gaps import silences_from_arrivals

#: An account is dormant after this many days without a booking.
DORMANT_DAYS = 365


def dormancy_from_arrivals(trans: DataFrame, summary_dir: str, checkpoint_dir: str) -> DataFrame:
    """The silences of all accounts so far, from a stream of transactions; go on with the same folders later."""
    return silences_from_arrivals(trans, "account_id", booking_date(F.col("date")), DORMANT_DAYS, summary_dir, checkpoint_dir)


def dormant_accounts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that were or are silent for more than a year, from transactions read as a stream."""
    folder = run_folder(spark, "dormant_accounts")
    return dormancy_from_arrivals(stream_table(spark, data_dir, "bank_trans"), f"{folder}/summaries", f"{folder}/checkpoint")
