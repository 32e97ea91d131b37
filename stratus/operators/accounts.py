"""Customer accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.graph import components


def linked_accounts(customers: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """customer_id, group_id (least id of the group) and group_size of every account.

    Accounts are linked if their emails are equal but for letter case, or if one paid for a
    rental of the other.  Every account of an address is linked to the address's first one,
    never all pairs.  Missing or empty emails and payments without a known rental link nothing.
    """
    ids = customers.select("customer_id")
    address = customers.where("email != ''").select("customer_id", F.lower("email").alias("email"))
    shared = (address.join(address.groupBy("email").agg(F.min("customer_id").alias("b")), "email")
              .select(F.col("customer_id").alias("a"), "b"))
    paid = (payment.select("rental_id", F.col("customer_id").alias("a"))
            .join(rental.select("rental_id", F.col("customer_id").alias("b")), "rental_id")
            .where("a != b").select("a", "b").distinct())
    paid = (paid.join(ids.withColumnRenamed("customer_id", "a"), "a", "left_semi")
            .join(ids.withColumnRenamed("customer_id", "b"), "b", "left_semi").select("a", "b"))
    groups = (ids.join(components(shared.union(paid)).withColumnRenamed("id", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("group_id")))
    return (groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id")
            .select("customer_id", "group_id", "group_size"))
