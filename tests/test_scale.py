"""Tests for the query plan properties that determine scalability on a cluster."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from martsync.operators import key_filter
from martsync.operators.compare import find_changed_costs
from martsync.operators.components import connected_components
from martsync.operators.keys import (
    join_on_keys,
    select_distinct_keys,
    lookup_source_rows,
    filter_raw_by_keys,
    filter_by_keys,
    exclude_keys,
)
from martsync.operators.skew import (
    fits_broadcast,
    hot_keys,
    lookup_join,
    repeat_rows,
    with_lag,
)
from martsync.plans.repair import remove_copies, repair_keys
from martsync.queries import audits, estimates, keys, previews, repairs, syncs
from martsync.queries.catalogue import QUERIES
from martsync.schema import ACCOUNTS, FEED, ID, KEY_LIST, SALES, struct
from martsync.sources import monthly_table
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source
from martsync.streaming import monitors, sync
from martsync.streaming.inbox import Inbox, Stream
from martsync.workspace import materialize
from tests.support import (
    ACCOUNT,
    FEBRUARY,
    JANUARY,
    MARCH,
    NOW,
    assert_same_table,
    get_executed_plan,
    executions,
    create_df,
    line,
    run_sql,
    stored,
    values,
    write_tables,
)

ROW_COUNT = 60_000
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in {module.__name__ for module in (audits, estimates, keys, previews)}
]


@pytest.fixture
def large_data(configure):
    """Disable auto-broadcast and lower the AQE thresholds to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def create_skewed_df(spark, **columns: str) -> DataFrame:
    """Create one month of target rows, skewed so that every third row has line_id 0."""
    column_exprs = {
        "line_id": "if(id % 3 = 0, 0, id)",
        "doc_url": "md5(string(id))",
        **columns,
    }
    defaults = stored()
    typed_columns = [
        (
            F.expr(column_exprs[field.name])
            if field.name in column_exprs
            else F.lit(str(defaults[field.name]))
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in SALES.stored
    ]
    return spark.range(ROW_COUNT, numPartitions=12).select(typed_columns)


def max_partition_fraction(df: DataFrame) -> float:
    sizes = Counter(
        partition_id
        for partition_id, _ in df.select(F.spark_partition_id(), F.hash("*")).collect()
    )
    return max(sizes.values()) / sizes.total()


def find_salted_join_types(plans: str) -> set[str]:
    return set(re.findall(r"Right keys.*__lookup_salt.*\nJoin type: (\w+)", plans))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_execution(spark, samples, name):
    with executions(spark) as metrics:
        plan = (
            QUERIES[name](spark, str(samples / "sf0.001"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|ExistingRDD", plan + metrics.plans
    )


def test_reconcile_keys_prunes_columns_and_shuffles_once(spark, samples):
    plan = get_executed_plan(keys.reconcile_keys(spark, str(samples / "sf0.001")))
    (target_columns,) = re.findall(r"mart_lines.*ReadSchema: struct<(.*)>", plan)
    assert sorted(re.findall(r"(\w+):", target_columns)) == sorted(
        [*SALES.key, "unit_cost", "cost_total"]
    )
    assert "item_title" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_sketches_read_only_keys_and_dates(spark, samples):
    plan = get_executed_plan(
        estimates.approx_key_overlap(spark, str(samples / "sf0.001"))
    )
    assert not re.search("unit_cost|item_title", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, samples):
    plan = get_executed_plan(previews.top_cost_changes(spark, str(samples / "sf0.001")))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize("count", [10, 10_000])
def test_lookup_and_repair_scale_with_key_count(spark, target, count):
    lines_df = materialize(
        create_skewed_df(spark, document_id="id", line_id="1"), "lines"
    )
    keys_df = materialize(
        lines_df.where(f"document_id % {ROW_COUNT // count} = 0").select(*SALES.key),
        "requests",
    )
    target.write(lines_df)

    with executions(spark) as lookup_metrics:
        assert lookup_source_rows(lines_df, keys_df).count() == count
    with executions(spark) as repair_metrics:
        report = repair_keys(Source(lines_df), target, keys_df, NOW)

    assert (report.extracted_rows, report.deleted_rows, target.count()) == (
        count,
        count,
        ROW_COUNT,
    )
    for metrics in (lookup_metrics, repair_metrics):
        assert re.search(
            r"lines.parquet\]\nPushedFilters: .*LessThanOrEqual\(document_id",
            metrics.plans,
        )
    assert (
        lookup_metrics.shuffled_rows < 4 * count + 2_000
        and repair_metrics.shuffled_rows < 20 * count + 3_000
    )


@pytest.mark.parametrize(
    ("documents", "ranges"),
    [
        (range(1, 9_000, 3), [(1, 8_998)]),
        ([*range(1, 33), *range(8_001, 8_033)], [(1, 32), (8_001, 8_032)]),
        ([5, 5, 6, 700, 2**63 - 1], [(5, 6), (700, 700), (2**63 - 1, 2**63 - 1)]),
        ([None, 1, 3], [(0, 1), (3, 3)]),
        ([], []),
    ],
    ids=["long", "two clusters", "short", "null id", "empty"],
)
def test_range_pushdown_skips_only_significant_gaps(spark, documents, ranges):
    all_ids = [None, None, 5, *range(9_000)]
    lines_df = materialize(
        create_df(spark, [line(document_id=doc_id) for doc_id in all_ids], KEY_LIST),
        "lines",
    )
    keys_df = create_df(
        spark, [line(document_id=doc_id) for doc_id in documents], KEY_LIST
    )
    filtered_df = filter_raw_by_keys(
        lines_df, materialize(select_distinct_keys(keys_df), "requests")
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    pushed_ranges = re.findall(
        r"document_id#\d+L >= (\d+)\) AND \(document_id#\d+L <= (\d+)", plan
    )
    assert sorted({(int(low), int(high)) for low, high in pushed_ranges}) == ranges
    requested_ids = {doc_id or 0 for doc_id in documents}
    assert Counter(values(filtered_df, "document_id")) == Counter(
        doc_id for doc_id in all_ids if (doc_id or 0) in requested_ids
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_change_log",
        "upsert_month_plan",
        "margin_restatement",
        "filter_outside_tolerance",
    ],
)
def test_preview_shuffles_unchanged_rows_only_for_comparison(
    spark, configure, tmp_path, name
):
    # The accounts table fits under this broadcast threshold, but the changed keys do not.
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    changed_ids = range(10, 210)
    unchanged_ids = range(210, 10_000)
    edge_cases = [
        line(None, cost_total=95),
        line(1),
        line(1, cost_total=95, sold_at=MARCH),
        line(2),
        line(2),
        line(-1),
    ]
    data_dir = write_tables(
        tmp_path,
        source_lines=[
            *edge_cases,
            *(line(n, cost_total=95) for n in changed_ids),
            *map(line, unchanged_ids),
        ],
        mart_lines=map(stored, [0, 1, 1, 3, *changed_ids, *unchanged_ids]),
        shop_accounts=[ACCOUNT],
    )
    with executions(spark) as baseline_metrics:
        QUERIES["detect_changed"](spark, data_dir).collect()
    with executions(spark) as preview_metrics:
        result = QUERIES[name](spark, data_dir).toArrow()
    assert_same_table(
        result, run_sql(getattr(previews, f"{name.upper()}_SQL"), data_dir)
    )
    assert preview_metrics.shuffled_rows < 1.1 * baseline_metrics.shuffled_rows


@pytest.mark.usefixtures("large_data")
def test_filter_by_keys_avoids_shuffling_unmatched_rows(spark):
    with executions(spark) as metrics:
        line_ids = values(
            filter_by_keys(
                create_skewed_df(spark), create_df(spark, [line(1), line(2)], KEY_LIST)
            ),
            "line_id",
        )
    assert line_ids == [1, 2]
    assert metrics.shuffled_rows < ROW_COUNT / 50


@pytest.mark.usefixtures("large_data")
def test_join_on_keys_is_exact_and_balanced_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "BLOOM_BLOCKS", 1)
    df = create_skewed_df(spark)
    requested_df = df.where("line_id % 2 = 0")
    joined_df = join_on_keys(df, select_distinct_keys(requested_df))
    assert values(joined_df, "doc_url") == values(requested_df, "doc_url")
    assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.usefixtures("large_data")
def test_upsert_avoids_shuffling_unchanged_rows(spark, target):
    target.write(create_skewed_df(spark))
    month_bounds = dict.fromkeys(
        ["target_first_month", "target_last_month"], F.lit(202501)
    )
    keys_df = create_df(spark, [line(1), line(2)], KEY_LIST).withColumns(month_bounds)
    with executions(spark) as metrics:
        target.replace_keys(keys_df, [202501], create_df(spark, []))
    assert target.count() == ROW_COUNT - 2
    assert metrics.shuffled_rows < ROW_COUNT / 50


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize("job", ["upserts", "appends", "counters"])
def test_micro_batch_shuffle_does_not_grow_with_target_size(
    spark, tmp_path, table_name, job
):
    accounts_df = create_df(spark, [ACCOUNT], ACCOUNTS)
    shuffle_counts = []
    poll_df = create_df(
        spark,
        [line(n, feed_id=n, polled_at=NOW, cost_total=95) for n in range(1_000)],
        FEED,
    )
    for size in (ROW_COUNT // 10, ROW_COUNT):
        name = f"{table_name}_{size}"
        folder = tmp_path / str(size)
        target = MonthlyTable(spark, name, str(folder / "target"))
        target.write(
            create_skewed_df(spark, line_id="id + 100").where(f"line_id < {size}")
        )
        stream = Stream(
            Inbox(spark, str(folder / "inbox"), FEED), name, str(folder / "stream")
        )
        stream.inbox.deliver(poll_df)
        start_query = {
            "upserts": partial(sync.start_upserts, stream, accounts_df, target),
            "appends": partial(sync.start_appends, stream, accounts_df, target),
            "counters": partial(monitors.start_poll_counters, stream, target.read()),
        }[job]
        with executions(spark) as metrics:
            start_query().awaitTermination()
        shuffle_counts.append(metrics.shuffled_rows)
    assert 1_000 < shuffle_counts[1] < 1.2 * shuffle_counts[0]


def test_target_scan_prunes_columns(spark, samples):
    plan = get_executed_plan(keys.scan_target_columns(spark, str(samples / "sf0.001")))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(re.findall(r"(\w+):", columns)) == sorted(
        [*SALES.key, "unit_cost", "cost_total"]
    )


def test_long_strings_are_not_broadcast_despite_compression(spark):
    titles_df = materialize(
        spark.range(12_000).selectExpr("id", "repeat('tea ', 2500) AS title"), "titles"
    )
    assert not fits_broadcast(titles_df) and fits_broadcast(titles_df.select("id"))


def test_hot_keys_detects_all_keys_exceeding_half_a_partition(spark, configure):
    configure({"spark.sql.shuffle.partitions": "400"})
    assert (
        len(hot_keys(spark.range(4_500_000).selectExpr("id % 300 AS key"), ["key"]))
        == 300
    )


def test_lookup_is_broadcast_only_below_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    for size, expect_broadcast in ((1000, True), (100_000, False)):
        lookup_df = materialize(
            spark.range(size).selectExpr("xxhash64(id) AS id"), "lookup"
        )
        assert (
            "Broadcast"
            in get_executed_plan(
                lookup_join(spark.range(ROW_COUNT), lookup_df, ["id"], "left")
            )
        ) == expect_broadcast


def test_read_by_month_prunes_partitions(spark, target):
    target.write(create_df(spark, [stored()]))
    assert re.search(
        r"PartitionFilters: \[[^\]]*202501", get_executed_plan(target.read([202501]))
    )


@pytest.mark.usefixtures("large_data")
class TestHotKeyHandling:
    def test_cost_comparison_avoids_join_explosion(self, spark):
        changed_df = find_changed_costs(
            create_skewed_df(spark, cost_total="if(id = 300, 95, 90)"),
            create_skewed_df(spark),
        )
        assert values(
            changed_df, "line_id", "source_rows", "target_rows", "max_gap"
        ) == [(0, ROW_COUNT / 3, ROW_COUNT / 3, 5)]

    def test_exclude_keys_balances_partitions(self, spark):
        remaining_df = exclude_keys(
            create_skewed_df(spark),
            select_distinct_keys(create_df(spark, [line(1), line(1)], KEY_LIST)),
        )
        assert max_partition_fraction(remaining_df) < 0.15

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_join_salts_duplicate_rows(self, spark, configure, how):
        configure({"spark.sql.adaptive.enabled": "false"})
        # Key 0 has a match and key 1 does not, so every join type returns a hot key.
        df = spark.range(ROW_COUNT, numPartitions=24).selectExpr(
            "nullif(if(id % 4 < 2, id % 4, id), 6) AS key"
        )
        lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr(
            "int(id) AS key", "explode(array('x', 'y')) AS value"
        )
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        assert Counter(joined_df.collect()) == Counter(
            df.join(lookup_df, "key", how).collect()
        )
        assert max_partition_fraction(joined_df) < 0.15

    def test_deduplication_preserves_source_duplicate_count(self, spark, target):
        target.write(create_skewed_df(spark, doc_url="''"))
        source_df = create_skewed_df(spark, doc_url="if(id % 6 = 0, 'edited', '')")
        assert remove_copies(Source(source_df), target).deleted_rows == ROW_COUNT / 6
        assert target.read().where("line_id = 0").count() == ROW_COUNT / 6

    def test_with_lag_matches_window_lag_and_balances_partitions(self, spark):
        df = spark.range(ROW_COUNT).selectExpr(
            "id", "if(id % 3 = 0, -1, id % 5000) AS key", "nullif(id % 7, 0) AS value"
        )
        actual_df = with_lag(
            df,
            "before",
            F.col("value"),
            key=["key"],
            order=["id"],
            bucket=F.expr("id div 500"),
        )
        expected_df = df.withColumn(
            "before", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
        assert max_partition_fraction(actual_df) < 0.15

    def test_cost_alerts_balance_partitions_with_sparse_ids(self, spark):
        feed_df = create_skewed_df(spark, client_id="id").selectExpr(
            *SALES.key,
            "client_id << 40 AS feed_id",
            "created_at AS polled_at",
            "double(client_id) AS new_cost",
        )
        alerts_df = monitors.detect_cost_changes(feed_df, feed_df.limit(0))
        assert values(alerts_df.selectExpr("new_cost - old_cost AS step"), "step") == [
            3
        ] * (ROW_COUNT // 3 - 1)
        assert max_partition_fraction(alerts_df) < 0.15

    def test_poll_counters_use_salting(self, spark, tmp_path, table_name):
        feed_columns = {
            "feed_id": F.expr("client_id << 40"),
            "polled_at": F.col("sold_at"),
            "updated_at": F.col("sold_at"),
        }
        stream = Stream(
            Inbox(spark, str(tmp_path / "inbox"), FEED),
            table_name,
            str(tmp_path / "stream"),
        )
        stream.inbox.deliver(
            create_skewed_df(spark, client_id="id").withColumns(feed_columns)
        )
        with executions(spark) as metrics:
            monitors.start_poll_counters(
                stream, create_df(spark, [])
            ).awaitTermination()
        assert values(
            monitors.get_counters_table(stream).read(), "versions", "new_keys"
        ) == [(ROW_COUNT, ROW_COUNT * 2 / 3 + 1)]
        assert re.search(r"hashpartitioning\(.*polled_at.*salt", metrics.plans)

    def test_repeat_rows_balances_partitions(self, spark):
        counts = [
            {"id": times, "times": times} for times in (0, 1, 100, 101, ROW_COUNT)
        ]
        repeated_df = repeat_rows(
            create_df(spark, counts, struct(id=ID, times=ID)), "times", chunk=100
        )
        assert values(repeated_df.groupBy("id").count(), "id", "count") == [
            (1, 1),
            (100, 100),
            (101, 101),
            (ROW_COUNT, ROW_COUNT),
        ]
        assert max_partition_fraction(repeated_df) < 0.15


@pytest.mark.usefixtures("large_data")
def test_replace_keys_does_not_rescan_keys_per_month(spark, target):
    target.write(
        create_skewed_df(
            spark, line_id="id", sold_at="add_months('2024-01-01', int(id % 12))"
        )
    )
    month_bounds = dict.fromkeys(
        ["target_first_month", "target_last_month"], F.col("sale_month")
    )
    delete_keys_df = materialize(
        target.read().where("line_id < 1200").withColumns(month_bounds), "leaving"
    )
    with executions(spark) as metrics:
        target.replace_keys(
            delete_keys_df, target.live.partitions(), create_df(spark, [])
        )
    assert values(target.read(), "line_id") == list(range(1200, ROW_COUNT))
    assert 0 < metrics.rows_read("leaving.parquet") <= 3 * 1200


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize(
    "blocks", [1, key_filter.BLOOM_BLOCKS], ids=["crowded", "roomy"]
)
@pytest.mark.parametrize(
    "query", ["sync_upsert_watched", "repair_by_keys", "refresh_then_upsert"]
)
def test_edge_case_rows_sync_correctly_with_bloom_filters(
    spark, tmp_path, monkeypatch, query, blocks
):
    monkeypatch.setattr(key_filter, "BLOOM_BLOCKS", blocks)
    monkeypatch.setattr(monthly_table, "KEYS_PER_BLOCK", 50)
    months = [JANUARY, FEBRUARY, MARCH]
    fields_by_id = {n: {"sold_at": months[n % 3]} for n in range(10, 310)}
    edge_cases = [
        line(None, cost_total=95),
        line(4, account_id=None),
        line(2),
        line(2),
        line(-1),
        line(5, sold_at=None),
    ]
    conflicts = [line(n, cost_total=95, sold_at=MARCH) for n in (1, *range(10, 310, 5))]
    data_dir = write_tables(
        tmp_path,
        source_lines=[
            *edge_cases,
            *conflicts,
            *(line(n, **fields) for n, fields in fields_by_id.items()),
        ],
        mart_lines=[
            *(stored(n, sold_at=month) for n in (0, 1, 1, 3, 5, 6) for month in months),
            *(stored(n, **fields) for n, fields in fields_by_id.items()),
        ],
        shop_accounts=[ACCOUNT],
        key_requests=[*edge_cases, *conflicts, line(3), line(999)],
    )
    reference_sql = getattr(
        repairs if query == "repair_by_keys" else syncs, f"{query.upper()}_SQL"
    )
    assert_same_table(
        QUERIES[query](spark, data_dir).toArrow(), run_sql(reference_sql, data_dir)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    actual_df = connected_components(
        create_df(spark, [{"a": a, "b": b} for a, b in edges], struct(a=ID, b=ID))
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert values(actual_df, "node", "root") == expected
