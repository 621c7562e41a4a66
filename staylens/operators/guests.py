"""Guest reports over reviews joined to listings.

Each review joins every listings row with its listing id (inner), so repeated
rows on either side multiply and reviews of absent listings drop out.  A guest
is the pair (reviewer_id, reviewer_name) exactly as stored.  The join is a
plain equi-join: Spark broadcasts the projected listings when its size
estimate is small, and otherwise shuffles both sides, with adaptive execution
splitting the partition of a listing that carries a large share of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.money import parse_currency
from staylens.operators.market import NIGHTS_PER_STAY
from staylens.operators.ranking import top_k_per_group, with_global_position

GUEST = ["reviewer_id", "reviewer_name"]


def reviews_with_listing(reviews: DataFrame, listings: DataFrame,
                         review_columns: tuple[str, ...] = ()) -> DataFrame:
    """review_id, listing_id, guest, the listing's city and parsed price per joined pair."""
    left = reviews.select(F.col("id").alias("review_id"), "listing_id", *GUEST, *review_columns)
    right = listings.select(F.col("id").alias("_listing"), "city",
                            parse_currency("price").alias("price"))
    joined = left.join(right, left["listing_id"] == right["_listing"], "inner")
    return joined.select("review_id", "listing_id", *GUEST, *review_columns, "city", "price")


def review_counts_by_city(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Joined rows per (city, reviewer_id, reviewer_name)."""
    joined = reviews_with_listing(reviews, listings)
    return joined.groupBy("city", *GUEST).agg(F.count(F.lit(1)).alias("num_reviews"))


def top_reviewers_by_city(reviews: DataFrame, listings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` guests with most reviews per city; ties by id, then name (NULL first)."""
    counts = review_counts_by_city(reviews, listings)
    order = [F.col("num_reviews").desc(), F.col("reviewer_id").asc(),
             F.col("reviewer_name").asc_nulls_first()]
    ranked = top_k_per_group(counts, ["city"], order, k)
    return ranked.select("city", "rank", *GUEST, "num_reviews")


def reviewers_by_city(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """All per-city guest counts numbered in display order."""
    counts = review_counts_by_city(reviews, listings)
    order = [F.col("city").asc_nulls_first(), F.col("num_reviews").desc(),
             F.col("reviewer_id").asc(), F.col("reviewer_name").asc_nulls_first()]
    positioned = with_global_position(counts, order, "position")
    return positioned.select("position", "city", *GUEST, "num_reviews")


def guest_spend(reviews: DataFrame, listings: DataFrame,
                nights_per_stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """Per guest: sum over joined rows of nights_per_stay x parsed price."""
    joined = reviews_with_listing(reviews, listings)
    return joined.groupBy(*GUEST).agg(
        F.sum(F.lit(nights_per_stay) * F.col("price")).alias("amount_spent"))


def top_guest(reviews: DataFrame, listings: DataFrame,
              nights_per_stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """The single guest with the largest spend; ties by id, then name (NULL first)."""
    spend = guest_spend(reviews, listings, nights_per_stay).where("amount_spent IS NOT NULL")
    return spend.orderBy(F.col("amount_spent").desc(), F.col("reviewer_id").asc(),
                         F.col("reviewer_name").asc_nulls_first()).limit(1)


def approx_distinct_reviewers_by_city(reviews: DataFrame, listings: DataFrame,
                                      log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reviewer ids per city, also close for small cities."""
    joined = reviews_with_listing(reviews, listings)
    return joined.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", log2_buckets)).alias("reviewers"))


def daily_reviews_by_city(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews and distinct reviewer ids per (city, review date)."""
    joined = reviews_with_listing(reviews, listings, review_columns=("date",))
    return joined.groupBy("city", "date").agg(F.count(F.lit(1)).alias("reviews"),
                                              F.countDistinct("reviewer_id").alias("guests"))


def guest_cohorts(reviews: DataFrame) -> DataFrame:
    """Guests by the year of their first review, and how many of them review in each later year.

    A guest is a reviewer id.  Each guest's years are gathered in one small set, so reviews
    are shuffled once and repeated rows change nothing.
    """
    years = reviews.groupBy("reviewer_id").agg(F.collect_set(F.year("date")).alias("years"))
    counts = (years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
              .groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("guests")))
    # All guests of a cohort have a review in its own year.
    cohort = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("guests"))).over(
        Window.partitionBy("cohort_year"))
    return counts.withColumn("share", F.col("guests") / cohort)
