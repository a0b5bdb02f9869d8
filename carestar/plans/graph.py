"""Billing accounts and encounters linked through shared transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.components import connected_components
from carestar.plans.transactions import current_transactions


def account_encounter_components(transactions: DataFrame) -> DataFrame:
    """Group accounts and encounters that current transactions link, for joint reconciliation.

    Nodes are positive account keys and positive encounter keys found on
    current transactions (any type); a transaction carrying both links them.
    Account ``a`` is node ``2a`` and encounter ``e`` node ``2e + 1``, so one
    id space holds both kinds.  One row per account: the smallest account key
    of its component and the component's account and encounter counts.
    """
    links = current_transactions(transactions).select("billing_account_key", "encounter_key")
    account = F.col("billing_account_key")
    encounter = F.col("encounter_key")
    nodes = links.where(account > 0).select((account * 2).alias("node")).unionByName(
        links.where(encounter > 0).select((encounter * 2 + 1).alias("node"))
    )
    edges = links.where((account > 0) & (encounter > 0)).select(
        (account * 2).alias("src"), (encounter * 2 + 1).alias("dst")
    )
    labelled = connected_components(nodes, edges)
    is_account = (F.col("node") % 2) == 0
    sizes = labelled.groupBy("component").agg(
        F.min(F.when(is_account, F.expr("node div 2"))).alias("ComponentId"),
        F.count_if(is_account).alias("Accounts"),
        F.count_if(~is_account).alias("Encounters"),
    )
    return (
        labelled.where(is_account)
        .join(sizes, "component")
        .select(
            F.expr("node div 2").alias("billing_account_key"),
            "ComponentId",
            F.col("Accounts").cast("bigint").alias("Accounts"),
            F.col("Encounters").cast("bigint").alias("Encounters"),
        )
    )
