"""Tests for the physical plan properties that let queries scale to much larger tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.operators.claims import prefilter_posts
from tallyhouse.operators.hourly import join_event_authors
from tallyhouse.operators.joins import repeated_join
from tallyhouse.plans import engagement, topic


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_operator_tree(df: DataFrame) -> str:
    """Return only the operator tree of the physical plan, root operator first."""
    return get_physical_plan(df).split("\n\n")[0]


def test_most_engaged_users_pushes_down_hour_filter_and_prunes_columns(
    spark, small_snapshot
):
    plan = get_physical_plan(
        engagement.most_engaged_users(
            spark, small_snapshot, datetime(2024, 3, 1, 10, 30)
        )
    )
    assert (
        plan.count(
            "GreaterThanOrEqual(created_at,2024-03-01T10:00), LessThan(created_at,2024-03-01T11:00)"
        )
        == 3
    )
    assert "event_id" not in plan


def test_topic_peek_pushes_down_offset_filter(spark, small_snapshot):
    assert "LessThanOrEqual(msg_offset" in get_physical_plan(
        topic.topic_peek(spark, small_snapshot)
    )


def test_active_hours_scans_events_once_per_role(spark, small_snapshot):
    assert (
        get_physical_plan(engagement.active_hours(spark, small_snapshot)).count(
            "raw_events.parquet"
        )
        == 2
    )


def test_stored_posts_are_prefiltered_by_batch_before_any_shuffle(
    spark_without_broadcasts,
):
    posts_df = spark_without_broadcasts.range(100_000).selectExpr(
        "string(id) AS post_id"
    )
    filtered_df = prefilter_posts(posts_df, posts_df.filter("post_id LIKE '%00'"))
    assert (
        "Exchange"
        not in get_operator_tree(filtered_df).partition("BroadcastExchange")[0]
    )
    assert 999 <= filtered_df.count() < 1010


def test_routed_payload_is_parsed_once_and_not_shuffled(spark, small_snapshot):
    plan = get_physical_plan(topic.route_reactions(spark, small_snapshot))
    assert plan.count("from_json(") == plan.count("regexp_extract(") == 1
    assert "Exchange" not in plan


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, small_snapshot):
    _, _, before_last_shuffle = get_operator_tree(
        engagement.hourly_leaderboard(spark, small_snapshot)
    ).partition("Exchange")
    assert "WindowGroupLimit" in before_last_shuffle


def test_hot_post_triggers_aqe_skew_join(spark_without_broadcasts):
    spark = spark_without_broadcasts
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    events_df = spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id))", "if(id % 3 = 0, 0, id) AS post_id"
    )
    posts_df = spark.range(30_000).selectExpr(
        "id AS post_id", "id AS author_id", "id AS created_at"
    )
    joined_df = join_event_authors(events_df.toDF("user_id", "post_id"), posts_df)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_operator_tree(joined_df)


def test_repeated_join_shuffles_only_uncached_side(spark):
    with repeated_join(
        spark.range(100).selectExpr("id % 10 AS key", "id AS other"), "key", "other"
    ) as join:
        tree = get_operator_tree(
            join(spark.range(10).selectExpr("id AS key", "-id AS value"))
        )
    above_cache_scan = tree.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in above_cache_scan
    assert "Exchange" not in above_cache_scan and "Sort " not in above_cache_scan
