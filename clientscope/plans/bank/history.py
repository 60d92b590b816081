"""Jobs that follow bank accounts over time: before a loan, after every booking, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_money, parse_number
from clientscope.operators.intervals import interval_join
from clientscope.operators.timeline import as_of, running
from clientscope.plans.bank.summary import current_transactions
from clientscope.plans.tables import read_table

#: Purpose of the bookings that pay a loan back.
LOAN_PAYMENT = "LOAN PAYMENT"


def booking_date(text: Column) -> Column:
    """The date of a ``yymmdd`` text of this century; NULL if there is no such day."""
    return F.when(text.rlike(r"^\d{6}$"), F.try_to_date(F.concat(F.lit("20"), text), "yyyyMMdd"))


def loans_at_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan with its account's last balance, transactions and turnover before the loan's date.

    Nothing that was booked on that day or later counts, so the columns can serve as inputs
    of a model that decides on loans.  Loans without earlier transactions stay.
    """
    trans = current_transactions(read_table(spark, data_dir, "bank_trans").select("trans_id", "account_id", "date", "amount", "balance", "loaded_at"))
    loans = read_table(spark, data_dir, "loans").select("loan_id", "account_id", F.col("date").alias("granted"))
    standing = F.struct("date", parse_number("balance", "double").alias("balance"))
    known = as_of(
        loans, trans, ["account_id"], "granted", "date", ["trans_id"],
        sums={"n": F.lit(1).cast("long"), "turnover": parse_money("amount")}, lasts={"standing": standing},
    )
    return known.select(
        "loan_id", "account_id", F.col("standing.date").alias("last_date"), F.col("standing.balance").alias("last_balance"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_transactions"), F.col("turnover").cast("double").alias("total_amount"),
    )


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and turnover of an account's transactions up to each of them, by date and id."""
    trans = current_transactions(read_table(spark, data_dir, "bank_trans").select("trans_id", "account_id", "date", "amount", "loaded_at"))
    rows = trans.select("trans_id", "account_id", "date", parse_money("amount").alias("amount"))
    totals = running(rows, ["account_id"], ["date", "trans_id"], {"n_so_far": F.lit(1).cast("long"), "total_so_far": F.col("amount")})
    return totals.select("trans_id", "account_id", "date", "n_so_far", F.col("total_so_far").cast("double").alias("total_so_far"))


def instalments(loans: DataFrame) -> DataFrame:
    """Each loan's monthly instalments with the period in which they should be paid.

    An instalment is due on the loan's day of the month, or the last day of a shorter month.
    Its period starts after the due date before it.  A loan without a real date, or whose
    duration is no positive whole number, has none.
    """
    months, start = parse_number("duration", "double"), booking_date(F.col("date"))
    whole = F.when((months >= 1) & (months == F.floor(months)), months.cast("int"))
    due = lambda n: F.add_months(F.col("start"), n)
    each = loans.select("loan_id", "account_id", parse_number("payments", "double").alias("amount_due"), start.alias("start"), whole.alias("months"))
    each = each.where(F.col("start").isNotNull()).withColumn("instalment", F.explode(F.sequence(F.lit(1), F.col("months"))))
    return each.select(
        "loan_id", "instalment", "account_id", F.date_add(due(F.col("instalment") - 1), 1).alias("from_date"), due(F.col("instalment")).alias("due_date"), "amount_due"
    )


def loan_repayment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's instalments beside what was booked on the account in each one's period.

    Transactions are first summed by account and day, which leaves a busy account one row a day.
    """
    trans = current_transactions(read_table(spark, data_dir, "bank_trans").select("trans_id", "account_id", "date", "amount", "k_symbol", "loaded_at"))
    pays = F.coalesce(F.col("k_symbol") == LOAN_PAYMENT, F.lit(False))
    days = trans.groupBy("account_id", booking_date(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("booked"), F.count_if(pays).alias("paid"), F.sum(F.when(pays, parse_money("amount"))).alias("amount"))
    due = instalments(read_table(spark, data_dir, "loans"))
    matched = interval_join(due.select("loan_id", "instalment", "account_id", "from_date", "due_date"), days, ["account_id"], "from_date", "due_date", "day")
    booked = matched.select("loan_id", "instalment", "booked", "paid", "amount")
    # Instalments without a booking are added as rows that change no sum.
    every = due.select("loan_id", "instalment", "due_date", "amount_due").unionByName(booked, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return every.groupBy("loan_id", "instalment").agg(
        F.max("due_date").alias("due_date"), F.max("amount_due").alias("amount_due"), count("booked").alias("n_transactions"),
        count("paid").alias("n_payments"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount_paid"))
