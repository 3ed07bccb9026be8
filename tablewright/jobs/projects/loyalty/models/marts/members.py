"""Loyalty points from completed orders and tier per customer. Those with no account are guests."""

from pyspark.sql import functions as F

from tablewright.operators.joins import lookup


def model(raw_customers, raw_users, current_orders, order_points, gold_points):
    completed_orders = current_orders.filter("status = 'completed'")
    customer_points = (
        lookup(completed_orders, order_points, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("points").alias("points"))
    )
    customers = raw_customers.selectExpr("id AS customer_id").dropna().distinct()
    accounts = raw_users.selectExpr("id AS customer_id", "true AS has_account")
    tier = (
        F.when(F.isnull("has_account"), "guest")
        .when(F.col("points") >= gold_points, "gold")
        .otherwise("basic")
    )
    return lookup(
        lookup(customers, customer_points, "customer_id"), accounts, "customer_id"
    ).select("customer_id", F.zeroifnull("points").alias("points"), tier.alias("tier"))
