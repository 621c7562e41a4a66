"""Physical plans have the intended shape."""

import contextlib
import io
import re

import pytest

from staylens.plans.catalog import all_queries
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


QUERIES = all_queries()


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_pair_joins(spark, name):
    text = plan_text(QUERIES[name](spark, sf_dir("sf0.01")))
    for node in PAIR_NODES:
        assert node not in text, name
    if name != "custom_price_cleaner":
        for node in PYTHON_NODES:
            assert node not in text, name


def test_top_k_is_limited_before_the_shuffle(spark):
    from staylens.plans.hosts import top_hosts_by_city
    from staylens.plans.guests import top_reviewers_by_city
    for fn in (top_hosts_by_city, top_reviewers_by_city):
        text = plan_text(fn(spark, sf_dir("sf0.01")), "simple")
        assert re.search(r"WindowGroupLimit .*Partial", text), fn.__name__


def test_booked_filter_reaches_the_scan(spark):
    from staylens.plans.calendar import booked_nights_per_listing
    text = plan_text(booked_nights_per_listing(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(available), EqualTo(available,f)]" in text
    assert "ReadSchema: struct<listing_id:bigint,available:string>" in text


def test_market_reads_only_needed_columns(spark):
    from staylens.plans.market import avg_price_by_city
    text = plan_text(avg_price_by_city(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<city:string,price:string>" in text


def test_calendar_is_aggregated_before_the_join(spark):
    from staylens.plans.hosts import host_income_by_city
    text = plan_text(host_income_by_city(spark, sf_dir("sf0.01")))
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:], "calendar counts should sit below the join"


def test_global_position_avoids_single_partition(spark):
    from staylens.plans.hosts import hosts_by_income
    text = plan_text(hosts_by_income(spark, sf_dir("sf0.01")))
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]


SKEW_TEST_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextlib.contextmanager
def session_conf(spark, conf):
    saved = {k: spark.conf.get(k, None) for k in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_hot_listing_partition_is_split_in_the_review_join(spark):
    """With listings too large to broadcast, the reviews of a hot listing are
    split over several join tasks, and the counts do not change."""
    from staylens.operators.guests import review_counts_by_city
    from staylens.sources.tables import LISTINGS, REVIEWS, load
    base = sf_dir("sf0.1")
    listings = load(spark, base, LISTINGS)
    expected = review_counts_by_city(load(spark, base, REVIEWS), listings).collect()
    with session_conf(spark, SKEW_TEST_CONF):
        reviews = load(spark, base, REVIEWS).repartition(16)  # several map tasks, as in a real table
        df = review_counts_by_city(reviews, listings)
        rows = df.collect()
        text = plan_text(df, "simple")
    assert "SortMergeJoin(skew=true)" in text
    from tests.compare import assert_same_rows
    assert_same_rows(rows, expected)
