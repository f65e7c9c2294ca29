"""Checks of the roster and the stored addresses before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.operators.activity import filter_period, roster_address_rows, roster_keys
from deskpulse.operators.graph import connected_components
from deskpulse.sources.readers import load_roster

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _account_keys(users: DataFrame, user_emails: DataFrame) -> DataFrame:
    """Distinct (account, lower-cased address) of accounts with a users row."""
    return (
        user_emails.where(F.col("email").isNotNull())
        .join(users.select("user_id"), "user_id")
        .select("user_id", F.lower("email").alias("key"))
        .distinct()
    )


def roster_check(roster: DataFrame, user_emails: DataFrame, users: DataFrame) -> DataFrame:
    """Per distinct roster address: the accounts it reaches, the address rows
    that multiply their counters, and the names the roster gives it. An
    address that reaches no account has an empty ``user_ids``."""
    entries = (
        roster.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.array_sort(F.collect_set("roster_name")).alias("roster_names"))
    )
    rows = (
        user_emails.where(F.col("email").isNotNull())
        .join(users.select("user_id"), "user_id")
        .select("user_id", F.lower("email").alias("key"))
    )
    per_key = rows.groupBy("key").agg(
        F.array_sort(F.collect_set("user_id")).alias("user_ids"), F.count(F.lit(1)).alias("address_rows")
    )
    joined = entries.join(per_key, F.lower(entries["email"]) == per_key["key"], "left")
    return joined.select(
        "email",
        F.coalesce("user_ids", F.array().cast("array<bigint>")).alias("user_ids"),
        F.coalesce("address_rows", F.lit(0)).cast("long").alias("address_rows"),
        "roster_names",
    )


def shared_addresses(user_emails: DataFrame, roster: DataFrame) -> DataFrame:
    """Stored addresses held by two or more accounts, and whether the roster lists them."""
    pairs = user_emails.where(F.col("email").isNotNull()).select("email", "user_id").distinct()
    shared = (
        pairs.groupBy("email")
        .agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.size("user_ids") >= 2)
    )
    keys = roster_keys(roster)
    return shared.join(keys, F.lower(shared["email"]) == keys["roster_key"], "left").select(
        "email", "user_ids", F.col("roster_key").isNotNull().alias("on_roster")
    )


def unrostered_technicians(
    tickets: DataFrame, users: DataFrame, user_emails: DataFrame, roster: DataFrame, period: P.Period
) -> DataFrame:
    """Accounts credited with tickets in the period that no roster address reaches."""
    credited = (
        filter_period(tickets, period)
        .groupBy(F.col("last_updater_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    reached = roster_address_rows(users, user_emails, roster).select("user_id").distinct()
    return (
        credited.join(users.select("user_id", "first_name", "last_name"), "user_id")
        .join(reached, "user_id", "left_anti")
        .select("user_id", "first_name", "last_name", "tickets")
    )


def inactive_roster_members(
    tickets: DataFrame, users: DataFrame, user_emails: DataFrame, roster: DataFrame, period: P.Period
) -> DataFrame:
    """Roster addresses with no ranked activity in the period, and whether any
    account has the address at all."""
    entries = load_roster(roster).select("email", F.lower("email").alias("key"))
    accounts = _account_keys(users, user_emails)
    active_users = filter_period(tickets, period).select(F.col("last_updater_id").alias("user_id")).distinct()
    active_keys = accounts.join(active_users, "user_id").select("key").distinct()
    reachable = accounts.select("key").distinct().withColumn("reaches_account", F.lit(True))
    return (
        entries.join(active_keys, "key", "left_anti")
        .join(reachable, "key", "left")
        .select("email", F.coalesce("reaches_account", F.lit(False)).alias("reaches_account"))
    )


def address_cleanup(user_emails: DataFrame, users: DataFrame) -> DataFrame:
    """One row per account and trimmed, lower-cased address, with the number of
    stored spellings and rows behind it and whether the account exists."""
    norm = F.lower(F.regexp_replace("email", _EDGE_SPACE, ""))
    cleaned = (
        user_emails.where(F.col("email").isNotNull())
        .withColumn("email_norm", norm)
        .where(F.col("email_norm") != "")
        .groupBy("user_id", "email_norm")
        .agg(F.count_distinct("email").alias("variants"), F.count(F.lit(1)).alias("rows"))
    )
    known = users.select("user_id").withColumn("known_user", F.lit(True))
    return cleaned.join(known, "user_id", "left").select(
        "user_id", "email_norm", "variants", "rows", F.coalesce("known_user", F.lit(False)).alias("known_user")
    )


def account_groups(user_emails: DataFrame, users: DataFrame) -> DataFrame:
    """Every account with the group it belongs to through shared addresses.

    Accounts that store the same address, ignoring case, belong together,
    directly or in a chain; blank addresses link nobody. ``group_id`` is the
    smallest account of the group, ``accounts`` their number. Each address
    links its accounts to the smallest of them, not to one another, so a
    widely shared one costs a row for each account.
    """
    keys = _account_keys(users, user_emails).where(~F.col("key").rlike(r"(?U)^\s*$"))
    first = keys.groupBy("key").agg(F.min("user_id").alias("first"))
    links = keys.join(first, "key").where("user_id <> first").select("user_id", "first")
    found = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    placed = users.select("user_id").join(found, "user_id", "left").select("user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    sizes = placed.distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return placed.join(sizes, "group_id").select("user_id", "group_id", "accounts")
