"""Host reports: portfolio sizes and calendar-based income.

Income of a listings row = its id's booked-night rows x its parsed price.  The
calendar is aggregated to one count per listing *before* it meets listings
(Catalyst does not push an aggregate below a join by itself), so the join
moves listing-sized data, not calendar-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.money import parse_currency
from staylens.functions.sampling import keyed_sample_predicate
from staylens.operators.calendar import booked_nights, booked_nights_per_listing
from staylens.operators.ranking import top_k_per_group, with_global_position


def listing_income(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per listings row whose id has booked nights: count, parsed price and income."""
    nights = booked_nights_per_listing(calendar)
    rows = listings.select("id", "host_id", "city", parse_currency("price").alias("price"))
    joined = rows.join(nights, rows["id"] == nights["listing_id"], "inner")
    return joined.select("id", "host_id", "city", "booked_nights", "price",
                         (F.col("booked_nights") * F.col("price")).alias("income"))


def host_income_by_city(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum of non-NULL incomes per (city, host_id) with at least one income row."""
    return (listing_income(listings, calendar).groupBy("city", "host_id")
            .agg(F.sum("income").alias("income")))


def top_hosts_by_city(listings: DataFrame, calendar: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-income hosts per city; ties go to the smaller host_id."""
    incomes = host_income_by_city(listings, calendar)
    ranked = top_k_per_group(incomes, ["city"],
                             [F.col("income").desc_nulls_last(), F.col("host_id").asc()], k)
    return ranked.select("city", "host_id", "income", "rank")


def hosts_by_income(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """All (city, host) incomes with a global descending position."""
    incomes = host_income_by_city(listings, calendar)
    order = [F.col("income").desc_nulls_last(), F.col("host_id").asc(),
             F.col("city").asc_nulls_first()]
    return with_global_position(incomes, order, "position")


def _listings_per_host(listings: DataFrame) -> DataFrame:
    return listings.groupBy("host_id").agg(F.count(F.lit(1)).alias("listings"))


def avg_listings_per_host(listings: DataFrame) -> DataFrame:
    """hosts = distinct host ids; avg_listings = listings rows / hosts."""
    per_host = _listings_per_host(listings)
    return per_host.agg(F.count(F.lit(1)).alias("hosts"),
                        F.try_divide(F.sum("listings").cast("double"),
                                     F.count(F.lit(1))).alias("avg_listings"))


def multi_listing_host_pct(listings: DataFrame, min_listings: int = 2) -> DataFrame:
    """hosts, hosts with at least ``min_listings`` rows, and their percentage."""
    per_host = _listings_per_host(listings)
    hosts = F.count(F.lit(1))
    multi = F.count_if(F.col("listings") >= min_listings)
    return per_host.agg(hosts.alias("hosts"), multi.alias("multi_hosts"),
                        (F.try_divide(multi.cast("double"), hosts) * 100).alias("pct"))


def multi_listing_hosts(listings: DataFrame, min_listings: int = 2) -> DataFrame:
    """Hosts carrying at least ``min_listings`` listings rows, with the count."""
    return _listings_per_host(listings).where(F.col("listings") >= min_listings)


def reviews_per_host_by_year(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews and distinct guest ids per host and year.

    Rows with equal ids are copies, of reviews and of listings alike, and count once.
    """
    owners = listings.select(F.col("id").alias("listing_id"), "host_id").distinct()
    rows = (reviews.select("id", "listing_id", "reviewer_id", F.year("date").alias("year"))
            .distinct())
    # Counted per guest before the join, so a listing with many reviews shrinks first.
    per_guest = rows.groupBy("listing_id", "reviewer_id", "year").agg(
        F.count(F.lit(1)).alias("reviews"))
    return per_guest.join(owners, "listing_id").groupBy("host_id", "year").agg(
        F.sum("reviews").alias("reviews"), F.countDistinct("reviewer_id").alias("guests"))


def host_portfolio(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per host, over listings taken once per id: listings, cities, booked nights, income."""
    # Rows sharing an id are exact copies, so distinct rows are the listings
    # taken once per id (a hash aggregate, no sort).
    unique = listings.select("id", "host_id", "city", parse_currency("price").alias("price")).distinct()
    nights = booked_nights_per_listing(calendar)
    joined = unique.join(nights, unique["id"] == nights["listing_id"], "left")
    return joined.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("city").alias("cities"),
        F.coalesce(F.sum("booked_nights"), F.lit(0)).cast("bigint").alias("booked_nights"),
        F.sum(F.col("booked_nights") * F.col("price")).alias("income"),
    )


def top_hosts_by_city_scaled(listings: DataFrame, calendar: DataFrame, k: int = 3, seed: int = 7,
                             fraction: float = 0.01) -> DataFrame:
    """Top hosts by income scaled up from a calendar sample, beside their full income and rank.

    The calendar is read once: each listing's booked nights are counted with and without the
    sample.  A host is listed if either rank is at most ``k``.
    """
    sampled = keyed_sample_predicate([F.col("listing_id"), F.col("date").cast("string")],
                                     seed=seed, fraction=fraction)
    nights = booked_nights(calendar).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("full"), F.count_if(sampled).alias("sampled"))
    rows = listings.select("id", "host_id", "city", parse_currency("price").alias("price"))
    earned = F.when(F.col("sampled") > 0, F.col("sampled") * F.col("price"))
    hosts = (rows.join(nights, rows["id"] == nights["listing_id"]).groupBy("city", "host_id")
             .agg((F.sum(earned) / fraction).alias("scaled_income"),
                  F.sum(F.col("full") * F.col("price")).alias("full_income"),
                  F.max(F.col("sampled") > 0).alias("seen")))

    def rank(income: str) -> Column:
        return F.row_number().over(Window.partitionBy("city").orderBy(
            *([F.col("seen").desc()] if income == "scaled_income" else []),
            F.col(income).desc_nulls_last(), "host_id"))

    return (hosts.withColumn("full_rank", rank("full_income"))
            .withColumn("scaled_rank", F.when(F.col("seen"), rank("scaled_income")))
            .where((F.col("full_rank") <= k) | (F.col("scaled_rank") <= k))
            .select("city", "host_id", "scaled_income", "scaled_rank", "full_income", "full_rank"))
