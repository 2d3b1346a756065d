"""Reports on drift between source and target that incremental runs do not correct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.costs import to_money, sum_money
from martsync.functions.keys import FINGERPRINT_COLUMNS
from martsync.functions.times import to_year_month
from martsync.operators.compare import (
    IN_SOURCE,
    KEYS_ONLY_RULE,
    SAME,
    SOURCE_ONLY,
    TARGET_ONLY,
    compare_keys,
    compute_checksum_diffs,
    outcome_is,
    side_counts,
    union_sides,
    has_checksum_mismatch,
)
from martsync.operators.conform import conform
from martsync.operators.keys import filter_by_keys
from martsync.operators.skew import lookup_join
from martsync.schema import DOCUMENT, KEY, SALES
from martsync.workspace import materialize


def reconcile_control_totals(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile row counts, revenue and cost between source and target per account and month.

    A total that overflows is null, and its row is not marked as balanced.
    """

    def select_amounts(df: DataFrame) -> DataFrame:
        return (
            conform(df, ["account_id"])
            .filter(F.col("sold_at").isNotNull())
            .select(
                "account_id",
                to_year_month("sold_at").alias("sale_month"),
                to_money("price_total").alias("revenue"),
                to_money("cost_total").alias("cost"),
            )
        )

    totals = [
        sum_money(F.col(name), side_filter).alias(f"{side}_{name}")
        for name in ("revenue", "cost")
        for side, side_filter in (
            ("source", F.col(IN_SOURCE)),
            ("target", ~F.col(IN_SOURCE)),
        )
    ]
    balanced_condition = " AND ".join(
        f"source_{name} = target_{name}" for name in ("rows", "revenue", "cost")
    )
    return (
        union_sides(select_amounts(lines), select_amounts(target))
        .groupBy("account_id", "sale_month")
        .agg(*side_counts(), *totals)
        .withColumn("balanced", F.expr(f"({balanced_condition}) IS TRUE"))
    )


def find_undetected_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find keys with one row on each side whose cost is unchanged but whose column values differ.

    Each column's hash is XORed across the key's two rows, which gives 0 where they match. The
    single shuffle therefore carries eight bytes per column instead of long strings.
    """
    columns = sorted(name for name in SALES.content.names if name not in KEY)
    mismatch_flags = (
        F.expr(f"bit_xor(xxhash64({name})) != 0 AS {name}") for name in columns
    )
    drifted_columns = F.concat_ws(
        ",", *(F.expr(f"if({name}, '{name}', NULL)") for name in columns)
    )
    return (
        compare_keys(source, target, *mismatch_flags)
        .filter(outcome_is(SAME) & F.expr("source_rows = 1 AND target_rows = 1"))
        .filter(" OR ".join(columns))
        .select(*KEY, drifted_columns.alias("drifted_columns"))
    )


def find_mismatched_buckets(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find checksum mismatches at the month, day, day/account and day/account/document levels.

    Each side is read once, because document-level checksum differences roll up to the coarser buckets.
    """
    document_diffs = compute_checksum_diffs(
        source, target, [F.col("sold_at").cast("date").alias("day"), *DOCUMENT]
    )
    day = F.col("day").cast("string")
    levels = [F.substring_index(day, "-", 2), day, F.concat_ws("/", day, "account_id")]
    sum_columns = ["source_rows", "target_rows", *FINGERPRINT_COLUMNS]
    rollup_buckets = (
        document_diffs.select(
            F.posexplode(F.array(*levels)).alias("level", "bucket"), *sum_columns
        )
        .groupBy((F.col("level") + 1).alias("depth"), "bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    document_buckets = document_diffs.select(
        F.lit(len(levels) + 1).alias("depth"),
        F.concat_ws("/", day, *DOCUMENT).alias("bucket"),
        *sum_columns,
    )
    return (
        rollup_buckets.unionByName(document_buckets)
        .filter(has_checksum_mismatch())
        .drop(*FINGERPRINT_COLUMNS)
    )


def _compare_document_lines(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Count the distinct source-only, target-only and shared lines per document."""
    return (
        compare_keys(conform(lines, KEY), target, rule=KEYS_ONLY_RULE)
        .groupBy(*DOCUMENT)
        .agg(
            F.count_if(outcome_is(SOURCE_ONLY)).alias("missing_lines"),
            F.count_if(outcome_is(TARGET_ONLY)).alias("extra_lines"),
            F.count_if(outcome_is(SAME)).alias("shared_lines"),
        )
    )


def find_incomplete_documents(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Find documents that exist in both source and target but with different sets of lines."""
    return _compare_document_lines(lines, target).filter(
        "missing_lines + shared_lines > 0 AND extra_lines + shared_lines > 0"
        " AND missing_lines + extra_lines > 0"
    )


def find_source_deletes(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Find target rows whose key is missing from the source; ``document_gone`` flags fully deleted documents."""
    counts = (
        union_sides(conform(lines, KEY), target)
        .groupingSets([KEY, DOCUMENT], *KEY)
        .agg(*side_counts())
    )
    deleted_keys = materialize(counts.filter("source_rows = 0").select(*KEY), "gone")
    deleted_documents = deleted_keys.filter(F.isnull("line_id")).select(
        *DOCUMENT, F.lit(True).alias("document_gone")
    )
    return (
        lookup_join(
            filter_by_keys(target, deleted_keys), deleted_documents, DOCUMENT, "left"
        )
        .fillna(False)
        .select(*SALES.stored.names, "document_gone")
    )


def find_reissued_documents(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Find target documents that were deleted from the source and reissued with the same number but another id."""
    doc_number_key = ["account_id", "doc_number"]
    document_totals = materialize(
        union_sides(
            conform(lines, [*DOCUMENT, "doc_number"]).select(*DOCUMENT, "doc_number"),
            target,
        )
        .groupBy(*DOCUMENT, "doc_number")
        .agg(
            *side_counts(),
            sum_money(to_money("price_total"), ~F.col(IN_SOURCE)).alias(
                "stale_revenue"
            ),
        ),
        "numbered",
    )
    unmatched_documents = materialize(
        document_totals.groupBy(*DOCUMENT)
        .agg(
            F.expr("sum(source_rows) = 0 AS gone"),
            F.expr("sum(target_rows) = 0 AS unloaded"),
        )
        .filter("gone OR unloaded"),
        "one_sided",
    )
    replacement_ids = (
        document_totals.filter("source_rows > 0 AND doc_number != ''")
        .groupBy(*doc_number_key)
        .agg(F.max("document_id").alias("new_document_id"))
    )
    source_only_documents = unmatched_documents.filter("unloaded").withColumnRenamed(
        "document_id", "new_document_id"
    )
    deleted_documents = lookup_join(
        document_totals.filter("source_rows = 0"),
        unmatched_documents.filter("gone"),
        DOCUMENT,
        "left_semi",
    )
    reissued_documents = lookup_join(deleted_documents, replacement_ids, doc_number_key)
    return lookup_join(
        reissued_documents,
        source_only_documents,
        ["account_id", "new_document_id"],
        "left",
    ).selectExpr(
        *DOCUMENT,
        "doc_number",
        "new_document_id",
        "unloaded IS NULL AS new_loaded",
        "target_rows AS stale_rows",
        "stale_revenue",
    )
