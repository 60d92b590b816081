"""Jobs about the bank's clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_money
from clientscope.operators.components import components
from clientscope.operators.lookups import frequent_keys, lookup_join
from clientscope.plans.bank.summary import account_activity
from clientscope.plans.tables import read_table
from clientscope.session import materialize


def client_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's region, accounts, cards, and the loans and activity of the accounts they own.

    A client owns an account if one of their rights to it is that of an owner, and else
    only uses it.  Facts are counted per account before they meet the clients.
    """
    read = lambda name: read_table(spark, data_dir, name)
    rights, accounts = read("disp"), read("bank_accounts").select("account_id")
    held = rights.join(accounts, "account_id").groupBy("client_id", "account_id").agg(
        F.coalesce(F.max(F.lower(F.trim("type")) == "owner"), F.lit(False)).alias("owns"))
    facts = read("loans").groupBy("account_id").agg(F.count(F.lit(1)).alias("loans")).join(
        account_activity(read("bank_trans")), "account_id", "full")
    owned = lambda c: F.sum(F.when(F.col("owns"), F.col(c)))
    per_client = held.join(facts, "account_id", "left").groupBy("client_id").agg(
        F.count_if("owns").alias("n_owned"), F.count_if(~F.col("owns")).alias("n_used"), owned("loans").alias("n_loans"),
        owned("n_transactions").alias("n_transactions"), owned("turnover").cast("double").alias("total_amount"))
    cards = read("card").join(rights.select("disp_id", "client_id"), "disp_id").groupBy("client_id").agg(F.count(F.lit(1)).alias("n_cards"))
    regions = read("districts").select(F.col("A1").alias("district_id"), F.col("A3").alias("region"))
    clients = read("client").join(regions, "district_id", "left").join(per_client, "client_id", "left").join(cards, "client_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return clients.select("client_id", "region", *map(count, ("n_owned", "n_used", "n_cards", "n_loans", "n_transactions")), "total_amount")


def connected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's group of clients connected through shared accounts, and what the group has borrowed.

    Clients who share an account, directly or through a chain of others, are one risk.  A
    group is named after its smallest client id; a client who shares nothing is a group alone.
    """
    read = lambda name: read_table(spark, data_dir, name)
    clients, accounts = read("client").select("client_id"), read("bank_accounts").select("account_id")
    held = materialize(read("disp").select("client_id", "account_id").join(clients, "client_id").join(accounts, "account_id").distinct(), "held")
    holders = held.groupBy("account_id").agg(F.min("client_id").alias("holder"))
    groups = materialize(components(held.join(holders, "account_id").select(F.col("client_id").alias("a"), F.col("holder").alias("b"))), "client_groups")
    loans = read("loans").groupBy("account_id").agg(F.count(F.lit(1)).alias("loans"), F.sum(parse_money("amount")).alias("borrowed"))
    of_accounts = holders.join(loans, "account_id", "left").join(groups, F.col("holder") == F.col("node")).groupBy(F.col("root").alias("group_id")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("loans").alias("n_loans"), F.sum("borrowed").alias("borrowed"))
    members = materialize(clients.join(groups, F.col("client_id") == F.col("node"), "left").select("client_id", F.coalesce("root", "client_id").alias("group_id")), "group_members")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_clients"))
    # A group may hold a large share of all clients.
    known = lookup_join(members, sizes.join(of_accounts, "group_id", "left"), "group_id", hot_keys=frequent_keys(members, "group_id"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return known.select("client_id", "group_id", "n_clients", count("n_accounts"), count("n_loans"), F.coalesce(F.col("borrowed").cast("double"), F.lit(0.0)).alias("total_loans"))
