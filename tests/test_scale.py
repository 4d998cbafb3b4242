"""Scalability tests for join skew handling, distributed row numbering and query plan efficiency."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, row_number, spark_partition_id

from reachbook.catalog import find_queries
from reachbook.operators import skew
from reachbook.operators.calls import read_queue_and_calls
from reachbook.operators.components import connected_components
from reachbook.operators.numbering import (
    iter_id_range_filters,
    number_subset_by_position,
    number_by_position,
    number_sorted,
)
from reachbook.operators.reports import (
    agent_summary,
    build_all_reports,
    bucket_summary,
    queue_summary,
    get_report_layouts,
)
from reachbook.operators.skew import lookup_join, many_to_many_join
from reachbook.quality.reconciliation import reconcile_calls
from tests.compare import assert_rows, collect_sorted_rows
from tests.settings import override_spark_conf

QUERIES = find_queries()
NATIVE_QUERIES = [
    name
    for name in QUERIES
    if re.search("operators|analytics|quality", QUERIES[name].__module__)
]


@pytest.fixture
def many_tasks(spark, no_broadcast):
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, conf):
        yield


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1]
        for row in collect_sorted_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_keyed_df(frame, id_column, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return frame(f"{id_column} bigint, key string", list(enumerate(keys)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_and_distributes_hot_keys(
    frame, many_tasks, how
):
    cold_key_counts = {str(number): 2 for number in range(200)}
    df = make_keyed_df(
        frame, "id", {"hot": 1000, "hot and unknown": 800, None: 800, **cold_key_counts}
    )
    lookup_df = make_keyed_df(
        frame,
        "label",
        {"hot": 2, None: 1, **dict.fromkeys(list(cold_key_counts)[:100], 1)},
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "id", how)
    assert_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 0.12


@pytest.mark.parametrize("how", ["inner", "full"])
def test_many_to_many_join_matches_standard_join_and_distributes_hot_keys(
    frame, many_tasks, how
):
    left = make_keyed_df(
        frame,
        "a",
        {"left": 400, "right": 2, "both": 40, "only a": 200, None: 99, "x": 1},
    )
    right = make_keyed_df(
        frame, "b", {"left": 3, "right": 90, "both": 9, "only b": 50, None: 40, "y": 1}
    )
    joined_df = many_to_many_join(left, right, ["key"], "a", "b", how)
    assert_rows(joined_df, left.join(right, "key", how))
    assert max_partition_share(joined_df) < 0.15


def test_full_join_with_fewer_hot_rows_than_partitions_adds_no_spurious_rows(
    frame, many_tasks
):
    left = make_keyed_df(frame, "a", {"p": 3, "q": 1, "r": 1})
    right = make_keyed_df(frame, "b", {"p": 1, "q": 2})
    assert_rows(
        many_to_many_join(left, right, ["key"], "a", "b", "full"),
        left.join(right, "key", "full"),
    )


def test_high_partition_count_lowers_hot_key_threshold(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 3000 = 1 THEN 'few' ELSE string(id) END AS key"
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "6000"}):
        (hot_key_loads,) = skew._find_hot_keys(["key"], df)
    assert hot_key_loads == pytest.approx({"third": 2000, "few": 2}, rel=0.2)


def test_reports_count_join_pairs_without_materializing_them(spark):
    df = spark.range(1_000_000).selectExpr(
        "1L AS batch_id", "string(id % 1) AS account"
    )
    queue = df.selectExpr(
        "*",
        "account AS acct_num",
        "'b' AS bucket",
        "DATE'2024' AS queue_date",
        "'' AS associate",
    )
    calls = df.selectExpr(
        "*",
        "account AS acct_id",
        "'HD' AS team",
        "'OB' AS direction",
        "true AS is_promise",
    )
    assert collect_sorted_rows(
        bucket_summary(queue, calls), "Total_PTP", "Unique_PTP"
    ) == [(10**12, 1)]


@pytest.mark.parametrize("size, tasks", [(4_000, 14), (12_000, 42)])
def test_reconciliation_partition_count_scales_with_input(
    spark, monkeypatch, capsys, size, tasks
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 500, raising=False)
    df = spark.range(size).selectExpr("id", "if(id % 8 = 7, NULL, 1L) AS batch_id")
    account_expr = "if(id % 8 < 2, 'busy', string(id))"
    queue = df.selectExpr(
        "batch_id",
        f"if(id % 8 = 2, '', {account_expr}) AS acct_num",
        "if(id % 8 = 3, NULL, DATE'2024') AS queue_date",
        "'' AS associate",
    )
    calls = df.selectExpr("batch_id", f"if(id % 8 = 4, '', {account_expr}) AS acct_id")
    result = reconcile_calls(queue, calls)
    n = size // 8
    fanout_rows = 2 * n * (2 * n - 1)
    assert_rows(
        result, [(1, 7 * n, n, n, n, 4 * n, fanout_rows), (None, n, 0, n, 0, 0, 0)]
    )
    result.explain()
    plan = capsys.readouterr().out
    assert f"{tasks}), REPARTITION_BY_NUM" in plan and "Join" not in plan


def test_number_by_position_matches_row_number_window(frame, many_tasks):
    rng = random.Random(3)
    positions = {
        rng.getrandbits(bits) - 2 ** (bits - 1) for bits in (9, 18, 42, 64) * 300
    }
    df = frame(
        "g int, part int, pos bigint", [(rng.randrange(2), p % 3, p) for p in positions]
    )
    expected = row_number().over(Window.partitionBy("g").orderBy("part", "pos")) - 1
    numbered_df = number_by_position(df, ["part", "pos"], "n", ["g"])
    assert_rows(numbered_df.select("pos", "n"), df.select("pos", expected))
    subset_df = number_subset_by_position(
        df.filter("pos % 5 != 0"), df, ["part", "pos"], "n", ["g"]
    )
    assert_rows(subset_df, df.select("*", expected).filter("pos % 5 != 0"))


@pytest.mark.parametrize("size, groups", [(1, 4), (2, 2), (3, 2), (9, 1)])
def test_id_ranges_cover_each_row_exactly_once(frame, size, groups):
    df = frame("id long", [(-(2**63),), (0,), (0,), (7,), (2**63 - 1,)])
    chunks = [
        collect_sorted_rows(df.filter(range_filter))
        for range_filter in iter_id_range_filters(df, "id", size)
    ]
    assert len(chunks) == groups
    assert_rows(df, [row for chunk in chunks for row in chunk])


def test_number_sorted_matches_row_number_window(frame, many_tasks):
    rng = random.Random(4)
    groups = [None, None, None, "a", "b", ""]
    rows = [
        (rng.choice(groups), rng.choice([None, 1, 2]), f"id {n}") for n in range(900)
    ]
    df = frame("g string, v int, id string", rows)
    order_by = [desc_nulls_last("v"), "id"]
    expected = row_number().over(Window.partitionBy("g").orderBy(*order_by)) - 1
    assert_rows(number_sorted(df, order_by, "n", ["g"]), df.select("*", expected))


def test_connected_components_on_long_chain_star_and_cycle(frame):
    chain = random.Random(5).sample(range(100, 400), 300)
    star = [(50, leaf) for leaf in range(10, 40)]
    cycle = [(1, 2), (2, 3), (3, 1)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (7, 7)]
    components = [chain, [50, *range(10, 40)], [1, 2, 3]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows(connected_components(frame("a bigint, b bigint", edges)), expected)


@pytest.mark.parametrize("name", ["bucket_summary", "queue_summary", "agent_summary"])
def test_reports_prune_columns_and_push_down_filters(plan_of, name):
    plan = plan_of(name)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("src_pos|delinq|call_ts", read_schemas)
    assert all(
        "Not(EqualTo(acct_" in filters
        for filters in re.findall("PushedFilters: .*", plan)
    )
    assert "Expand" not in plan and "SinglePartition" not in plan


def test_combined_reports_reuse_exchanges(spark, small_dir, no_broadcast, capsys):
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_all_reports(*read_queue_and_calls(spark, small_dir)).explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_combined_reports_shuffle_accounts_only_by_join_key(
    spark, small_dir, no_broadcast, capsys
):
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_all_reports(*read_queue_and_calls(spark, small_dir)).explain()
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((acct_num.*?)\)", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", keys) for keys in shuffle_keys] == [
        ["acct_num", "batch_id"]
    ] * 4


def test_combined_reports_match_individual_reports(spark, awkward_dir, no_broadcast):
    tables = read_queue_and_calls(spark, awkward_dir)
    rows = build_all_reports(*tables).collect()
    individual_reports = [
        report(*tables) for report in (bucket_summary, queue_summary, agent_summary)
    ]
    for (name, layout), expected in zip(
        get_report_layouts().items(), individual_reports
    ):
        columns = ["batch_id", *layout.values()]
        report_rows = [row for row in rows if row.report == name]
        assert_rows(
            [tuple(row[column] for column in columns) for row in report_rows], expected
        )


@pytest.mark.parametrize("size, hot_rows", [(0, 0), (900, 0), (900, 300)])
def test_copartitioned_aggregator_preaggregates_only_hot_keys(
    frame, capsys, size, hot_rows
):
    keys = ["hot"] * hot_rows + [
        [None, "", *map(str, range(98))][n % 100] for n in range(size)
    ]
    rows = [(key, [None, "a", "b"][n % 3], n % 7 or None) for n, key in enumerate(keys)]
    df = frame("key string, part string, n int", rows)
    agg_args = df, ["part", "key"], {"copies": "true", "large": "n > 3"}
    counts_df = skew.make_copartitioned_aggregator(["key"], df)(*agg_args)
    counts_df.explain()
    assert ("HashAggregate" in capsys.readouterr().out) == bool(hot_rows)
    assert_rows(counts_df, skew.count_by_keys(*agg_args))


def test_file_filter_prunes_content_column(plan_of):
    assert "content" not in plan_of("workbook_file_filter")


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_plans_have_no_python_udfs_or_nested_loop_joins(plan_of, name):
    assert not re.search(
        "EvalPython|MapIn|CartesianProduct|NestedLoopJoin", plan_of(name)
    )
