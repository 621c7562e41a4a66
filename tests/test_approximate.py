"""Approximate queries stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from staylens.functions.money import parse_currency
from staylens.operators import guests, profile
from staylens.plans.guests import approx_distinct_reviewers_by_city
from staylens.plans.market import price_quantiles_by_city
from staylens.plans.profile import approx_distinct_counts, distinct_counts
from staylens.sources.raw_export import RawExport
from staylens.sources.tables import LISTINGS, REVIEWS, load
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, folder):
    exact = {r.position: r.distinct_values for r in distinct_counts(spark, sf_dir(folder)).collect()}
    approx = {r.position: r.distinct_values
              for r in approx_distinct_counts(spark, sf_dir(folder)).collect()}
    assert set(exact) == set(approx)
    for position, count in exact.items():
        assert abs(approx[position] - count) <= 0.05 * count, position


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_reviewers_within_five_percent(spark, folder):
    base = sf_dir(folder)
    reviews, listings = load(spark, base, REVIEWS), load(spark, base, LISTINGS)
    joined = reviews.join(listings.select("id", "city"), reviews["listing_id"] == listings["id"])
    exact = {r.city: r.n for r in joined.groupBy("city")
             .agg(F.countDistinct("reviewer_id").alias("n")).collect()}
    approx = {r.city: r.reviewers for r in approx_distinct_reviewers_by_city(spark, base).collect()}
    assert set(exact) == set(approx)
    for city, count in exact.items():
        assert abs(approx[city] - count) <= 0.05 * count, city


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_price_quartiles_rank_within_one_percent(spark, folder):
    base = sf_dir(folder)
    listings = load(spark, base, LISTINGS)
    prices = {}
    for r in listings.select("city", parse_currency("price").alias("p")).collect():
        if r.p is not None:
            prices.setdefault(r.city, []).append(r.p)
    got = {r.city: r for r in price_quantiles_by_city(spark, base).collect()}
    assert set(got) == set(prices)
    for city, values in prices.items():
        values.sort()
        n = len(values)
        for q, column in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            value = getattr(got[city], column)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (city, column)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9, (city, column)


def test_estimates_hold_for_thousands_of_small_groups(spark):
    # Group g has 5 + g % 36 values, one of them an empty text where texts are counted.
    groups = spark.range(4000).withColumn("n", F.expr("5 + id % 36"))
    reviews = groups.select(
        F.monotonically_increasing_id().alias("id"), F.col("id").alias("listing_id"),
        F.lit("x").alias("reviewer_name"),
        F.explode(F.expr("transform(sequence(1, n), i -> id * 1000 + i)")).alias("reviewer_id"))
    listings = groups.select("id", F.col("id").cast("string").alias("city"), F.lit("1").alias("price"))
    for r in guests.approx_distinct_reviewers_by_city(reviews, listings).collect():
        exact = 5 + int(r.city) % 36
        assert abs(r.reviewers - exact) <= 0.05 * exact, r
    width = 40
    lines = [(0, "a", 1, "\t".join(f"c{k}" for k in range(width)))]
    lines += [(n, "a", n + 1, "\t".join("" if n == 1 else f"{k}-{n % (k + 2)}" for k in range(width)))
              for n in range(1, 200)]
    export = RawExport(spark.createDataFrame(
        lines, "line_id long, file_name string, line_no int, value string"))
    exact = {r.position: r.distinct_values for r in profile.distinct_counts(export).collect()}
    for r in profile.approx_distinct_counts(export).collect():
        assert abs(r.distinct_values - exact[r.position]) <= 0.05 * exact[r.position], r
