"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, sample_data_dir
from toposift.operators import joins
from toposift.operators.division_search import search_divisions
from toposift.operators.edit_join import edit_distance_join
from toposift.operators.ranking import HOT_GROUP_SETTING, top_n_per_group
from toposift.plans.division_report import read_for_lookup, write_lookup_table
from toposift.queries import reports
from toposift.queries.inputs import QueryInputs

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def data(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": 2_000})
    return QueryInputs(spark, sample_data_dir("sf0.001"))


def test_master_build_uses_one_shuffle_and_one_broadcast(data):
    plan = get_executed_plan(data.master)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("BroadcastHashJoin") == 1
    )
    assert "partial_min_by" in plan and "Python" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(desig_cd,ADM1\)", plan)


def test_summary_prunes_unused_columns(spark, data):
    plan = get_executed_plan(reports.top_countries(spark, data.folder))
    (read_schema,) = re.findall(r"ReadSchema: struct<line_no[^>]*>", plan)
    assert (
        "full_name" not in read_schema
        and "generic" not in read_schema
        and "TakeOrderedAndProject" in plan
    )


def test_large_code_table_is_not_broadcast(data, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(data.master)


def test_exploded_rows_are_not_broadcast(data):
    names_df = data.stored_names.select("full_name")
    assert "Broadcast" not in get_executed_plan(
        edit_distance_join(names_df.toDF("typed"), names_df, 2)
    )


def test_with_group_size_splits_skewed_key_unlike_plain_join(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(60_000, numPartitions=8).select(
        F.expr("IF(id % 3 = 0, 0, id)").alias("key"), F.sha1(F.col("id").cast("string"))
    )
    plain_join_df = df.join(df.groupBy("key").count(), "key")
    skew_join_df = joins.with_group_size(df, ["key"], "count")
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in get_executed_plan(
        skew_join_df
    ) and "skew=true" not in get_executed_plan(plain_join_df)


def test_top_n_per_group_applies_limit_before_shuffle(data):
    plan = get_executed_plan(
        top_n_per_group(data.stored_names, ["cc_ft"], ["line_no"], 20)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_single_country_lookup_reads_one_partition(spark, data):
    root = data.store_master()
    plan = get_executed_plan(
        search_divisions(read_for_lookup(spark, root, "xva"), "xva", "adm1")
    )
    assert re.search(
        r"PushedFilters: .*In\(country_code.*In\(administrative_level", plan
    )
    write_lookup_table(spark, root)
    hits = search_divisions(read_for_lookup(spark, root, "xva"), "xva")
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(key_bucket#\d+ = \d+\)", get_executed_plan(hits)
    )
    assert_same_rows(hits, data.master.filter("upper(country_code) = 'XVA'"))


def test_top_n_per_group_applies_large_limit_in_slices(spark, configure):
    configure({HOT_GROUP_SETTING: 100})
    df = spark.range(3000).withColumn("key", F.lit(1))
    top_df = top_n_per_group(df, ["key"], ["id"], 2000)
    assert top_df.filter("rank_no = id + 1").count() == top_df.count() == 2000
    assert any("slices" in file for file in top_df.inputFiles())
