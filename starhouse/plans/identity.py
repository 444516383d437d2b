"""Customer identity: records that are likely the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.graph import connected_components
from starhouse.plans.reports import email_key
from starhouse.plans.warehouse import Warehouse


def customer_identity_clusters(wh: Warehouse) -> DataFrame:
    """Clusters of customers connected through a shared address or normalised
    e-mail (chains included); the cluster id is its smallest customer id."""
    c = wh.silver("stg_customer").select("customer_id", "address_id", email_key("email").alias("email_key"))
    by_address = c.where(F.col("address_id").isNotNull()).select(
        "customer_id", F.concat(F.lit("address:"), F.col("address_id").cast("string")).alias("grp"))
    by_email = c.where(F.col("email_key").isNotNull() & (F.col("email_key") != "")).select(
        "customer_id", F.concat(F.lit("email:"), F.col("email_key")).alias("grp"))
    comp = connected_components(c.select("customer_id"), by_address.unionByName(by_email), "customer_id", "grp")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select("customer_id", F.col("component").alias("cluster_id"),
                                                  "cluster_size")
