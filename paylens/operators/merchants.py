"""Merchant dimension operators: eligibility, profile, outlets, owners, links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.labels import region_name


def network_merchants(merchant: DataFrame, exclude_chains: bool = True) -> DataFrame:
    """Merchants in the network; optionally without chain stores (NULL type is excluded too)."""
    cond = F.col("merchant_source") == rules.NETWORK_SOURCE
    if exclude_chains:
        cond = cond & (F.col("m_type") != rules.CHAIN_STORE_TYPE)
    return merchant.filter(cond)


def owners(merchant_user: DataFrame) -> DataFrame:
    return (merchant_user.filter(F.col("role") == rules.OWNER_ROLE)
            .select("uid", "merchant_id", F.col("phone").alias("merchant_phone")))


def assignments(t) -> DataFrame:
    """Merchant to agent assignments with agent name and region name."""
    agent = t.agent.select(F.col("id").alias("agent_id"), F.col("name").alias("agent_name"), "region")
    return (t.merchant_agent.select("merchant_id", "agent_id")
            .join(agent, "agent_id", "left")
            .select("merchant_id", "agent_id", "agent_name", region_name("region").alias("region_name")))


def merchant_profile(t, exclude_chains: bool = True, with_agent: bool = False) -> DataFrame:
    """Owner profile of every network merchant, with contact and sales region.

    One row per merchant, owner and assignment (or one row with region South
    when the merchant has no assignment).  Callers pick columns and take
    DISTINCT, which collapses repeated assignments.
    """
    m = network_merchants(t.merchant, exclude_chains).select(
        F.col("id").alias("merchant_id"), F.col("m_name").alias("merchant_name"),
        F.col("address").alias("merchant_address"), F.col("city").alias("merchant_city"),
        F.col("contact").alias("merchant_contact"), "create_time", "m_type")
    prof = m.join(owners(t.merchant_user), "merchant_id")
    prof = prof.join(assignments(t), "merchant_id", "left")
    prof = prof.withColumn("region_name", F.coalesce("region_name", F.lit(rules.DEFAULT_REGION)))
    return prof


PROFILE_COLUMNS = ["merchant_id", "uid", "merchant_name", "merchant_phone",
                   "merchant_address", "merchant_city"]


def latest_outlet_category(outlet: DataFrame) -> DataFrame:
    """Category of each merchant's newest outlet; ties go to the larger category."""
    newest = F.max(F.struct("create_time", "category"))
    return (outlet.filter(F.col("create_time").isNotNull())
            .groupBy("merchant_id").agg(newest.alias("n"))
            .select("merchant_id", F.col("n.category").alias("category"),
                    F.col("n.create_time").alias("latest_create_time")))


def owner_name(staff: DataFrame) -> DataFrame:
    """Name on each merchant's lowest staff id, unchanged (NULL stays NULL)."""
    return (staff.groupBy("merchant_id")
            .agg(F.min(F.struct("staff_id", "real_name")).alias("s"))
            .select("merchant_id", F.col("s.real_name").alias("owner_name")))


def bank_link_state(bank_account: DataFrame) -> DataFrame:
    """Current link state per user and the first successful link time.

    latest_status comes from the newest row that is not status 1 or 5 (NULL
    times oldest, ties to the larger account_id).
    """
    considered = ~F.col("status").isin(*rules.IGNORED_LINK_STATUSES)
    newest = F.max(F.when(considered, F.struct("create_time", "account_id", "status")))
    return (bank_account.groupBy("user_id")
            .agg(newest.alias("n"),
                 F.min(F.when(F.col("status") == rules.LINKED_STATUS, F.col("create_time"))).alias("first_link_time"),
                 F.count(F.lit(1)).alias("links"))
            .select("user_id", F.col("n.status").alias("latest_status"),
                    F.coalesce(F.col("n.status") == rules.LINKED_STATUS, F.lit(False)).alias("is_linked"),
                    "first_link_time", "links"))


def linked_owner_merchants(t) -> DataFrame:
    """Merchant ids having a role-1 user with any status-2 bank link row."""
    linked_users = (t.bank_account.filter(F.col("status") == rules.LINKED_STATUS)
                    .select(F.col("user_id").alias("uid")).distinct())
    return (owners(t.merchant_user).join(linked_users, "uid", "left_semi")
            .select("merchant_id").distinct())
