"""Entity resolution for customers who registered more than once."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null, null_if_empty
from salesmart.functions.measures import measures, money_total
from salesmart.operators.graph import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import read_star_schema


def contact_links(customers: DataFrame, max_customers_per_contact: int) -> DataFrame:
    """Link each customer to the lowest id with the same email or phone, avoiding all-pairs edges.

    Emails are trimmed and ASCII-lowercased, and phone numbers are reduced to digits. Contacts shared
    by more than ``max_customers_per_contact`` customers are treated as placeholders and ignored.
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contact_keys = F.array(
        F.concat(F.lit("email:"), null_if_empty(email)),
        F.concat(F.lit("phone:"), null_if_empty(phone)),
    )
    contacts = customers.select("customer_id", F.explode(contact_keys).alias("contact"))
    contacts = contacts.filter(all_not_null("contact"))
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("low"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_customers_per_contact))
    )
    matches = lookup_join(
        contacts, shared_contacts, "contact", "inner", spread_by="customer_id"
    )
    return matches.select(F.col("customer_id").alias("high"), "low").filter(
        "high > low"
    )


def duplicate_customers(
    customers: DataFrame, sales: DataFrame, max_customers_per_contact: int = 10
) -> DataFrame:
    """Return each customer's master id, group size and group revenue.

    Groups are connected components over shared contacts. The master id is the group's lowest id.
    """
    components = connected_components(
        contact_links(customers, max_customers_per_contact)
    ).toDF("customer_id", "root")
    revenue = sales.groupBy("customer_id").agg(*measures("total_revenue"))
    resolved_customers = materialize(
        customers.join(components, "customer_id", "left")
        .join(revenue, "customer_id", "left")
        .selectExpr(
            "customer_id", "coalesce(root, customer_id) AS master_id", "total_revenue"
        )
    )
    group_totals = resolved_customers.groupBy("master_id").agg(
        F.count("*").alias("group_size"),
        money_total("total_revenue").alias("group_revenue"),
    )
    return lookup_join(
        resolved_customers.drop("total_revenue"),
        group_totals,
        "master_id",
        spread_by="customer_id",
    )


def query_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's master id, with the size and revenue of their duplicate group."""
    star = read_star_schema(spark, data_dir)
    return duplicate_customers(star.customers, star.sales)
