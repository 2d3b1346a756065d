"""Audits for data quality issues that affect the sync jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.functions.costs import Range, Tolerance, line_cost, to_money, sum_money
from martsync.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from martsync.functions.times import to_year_month
from martsync.operators.components import connected_components
from martsync.operators.conform import conform
from martsync.operators.skew import lookup_join
from martsync.schema import KEY, SALES
from martsync.workspace import materialize


def find_duplicate_keys(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Find duplicate keys on each side. One distinct row means exact duplicates; more mean a conflict."""

    def fingerprint_rows(df: DataFrame, side: str) -> DataFrame:
        content_columns = [name for name in SALES.content.names if name in df.columns]
        return conform(df.withColumns(fingerprint(content_columns)), KEY).select(
            F.lit(side).alias("side"),
            *KEY,
            *FINGERPRINT_COLUMNS,
            to_year_month("sold_at").alias("month"),
        )

    fingerprints = fingerprint_rows(lines, "source").unionByName(
        fingerprint_rows(target, "target")
    )
    duplicate_keys = materialize(
        fingerprints.groupBy("side", *KEY).count().filter("count > 1"), "repeated_keys"
    )
    return (
        lookup_join(fingerprints, duplicate_keys, ["side", *KEY])
        .groupBy("side", *KEY, "month", *FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("side", *KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.size(F.collect_set("month")).cast("long").alias("month_count"),
        )
    )


def find_conflicting_source_keys(
    source: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Find keys whose source rows have conflicting costs, causing every upsert to rewrite them."""
    cost_range = Range(F.col("min_cost"), F.col("max_cost"))
    return (
        source.groupBy(*KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min(line_cost()).alias("min_cost"),
            F.max(line_cost()).alias("max_cost"),
        )
        .filter(tolerance.exceeded_by_any(cost_range, cost_range))
    )


def _normalize_account_id(column_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return F.translate(
        F.trim(column_name), string.ascii_uppercase, string.ascii_lowercase
    )


def find_orphan_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize sales for ids missing from ``accounts``, suggesting a match on the normalized id if there is one."""
    sales = lines.groupBy("account_id").agg(
        F.count("*").alias("row_count"),
        F.sum("price_total").alias("revenue"),
        F.max("sold_at").alias("last_sold_at"),
    )
    normalized_accounts = accounts.groupBy(
        _normalize_account_id("account_id").alias("loose_id")
    ).agg(F.min("account_id").alias("similar_account"))
    return (
        sales.join(accounts, "account_id", "left_anti")
        .fillna({"account_id": ""})
        .groupBy("account_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_money(to_money("revenue")).alias("revenue"),
            F.max("last_sold_at").alias("last_sold_at"),
        )
        .withColumn("loose_id", _normalize_account_id("account_id"))
        .join(normalized_accounts, "loose_id", "left")
        .drop("loose_id")
    )


def group_item_aliases(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Group item codes that are transitively connected by shared titles.

    Each code gets an edge to the smallest code for each of its titles, which yields the same
    connected components as linking all pairs.
    """
    columns = ["item_code", "item_title"]
    code_title_pairs = materialize(
        lines.select(*columns)
        .union(target.select(*columns))
        .filter("item_code != ''")
        .distinct(),
        "items",
    )
    shared_titles = (
        code_title_pairs.filter("item_title != ''")
        .groupBy("item_title")
        .agg(F.min("item_code").alias("first_code"), F.count("*").alias("codes"))
        .filter("codes > 1")
    )
    edges = lookup_join(code_title_pairs, shared_titles, ["item_title"]).select(
        "item_code", "first_code"
    )
    components = connected_components(edges).toDF("item_code", "group_code")
    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes = (
        code_title_pairs.select("item_code")
        .distinct()
        .join(components, "item_code", "left")
    )
    grouped_codes = codes.withColumn(
        "group_code", F.coalesce("group_code", "item_code")
    )
    return lookup_join(grouped_codes, group_sizes, ["group_code"], "left").selectExpr(
        "item_code", "group_code", "coalesce(group_size, 1) AS group_size"
    )
