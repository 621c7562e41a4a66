"""Market reports over listings: prices, review rates, estimated nights and spend.

Every listings row counts, repeated rows included, and ``city`` is used as
stored (case and spaces matter, NULL is its own group).  Means and sums skip
NULL inputs.  Aggregations run as partial aggregates before the shuffle, so a
city holding most listings sends one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.money import parse_currency, parse_digits, strip_space
from staylens.operators.calendar import month_day_masks

NIGHTS_PER_STAY = 3
REVIEWED_SHARE = 0.7  # share of stays that leave a review
MONTHS = 12


def estimated_nights(reviews_per_month: Column, nights_per_stay: int = NIGHTS_PER_STAY,
                     reviewed_share: float = REVIEWED_SHARE) -> Column:
    """Yearly booked nights implied by a monthly review rate: rate x 12 x 3 / 0.7, uncapped."""
    return reviews_per_month * F.lit(MONTHS) * F.lit(nights_per_stay) / F.lit(reviewed_share)


def clean_prices(listings: DataFrame) -> DataFrame:
    """id, the original text as price_text, and price parsed."""
    return listings.select("id", F.col("price").alias("price_text"),
                           parse_currency("price").alias("price"))


def _price_stats(parsed: Column) -> list[Column]:
    return [F.count(parsed).alias("priced_listings"), F.avg(parsed).alias("avg_price")]


def avg_price(listings: DataFrame) -> DataFrame:
    """One row: priced_listings and the mean parsed price."""
    return listings.agg(*_price_stats(parse_currency("price")))


def avg_price_by_city(listings: DataFrame) -> DataFrame:
    """Mean parsed price per city value, cities without a price included."""
    return listings.groupBy("city").agg(*_price_stats(parse_currency("price")))


def avg_price_by_city_room(listings: DataFrame) -> DataFrame:
    """Mean parsed price per (city, room_type)."""
    return listings.groupBy("city", "room_type").agg(*_price_stats(parse_currency("price")))


def review_rate_by_city(listings: DataFrame) -> DataFrame:
    """Mean reported reviews_per_month per city (a mean, not a total)."""
    rate = F.col("reviews_per_month")
    return listings.groupBy("city").agg(F.count(rate).alias("rated_listings"),
                                        F.avg(rate).alias("avg_reviews_per_month"))


def listing_estimates(listings: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY,
                      reviewed_share: float = REVIEWED_SHARE) -> DataFrame:
    """Per listings row: estimated yearly nights and revenue = nights x parsed price."""
    nights = estimated_nights(F.col("reviews_per_month"), nights_per_stay, reviewed_share)
    return listings.select("id", "city", nights.alias("nights"),
                           (nights * parse_currency("price")).alias("revenue"))


def nights_booked_by_city(listings: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY,
                          reviewed_share: float = REVIEWED_SHARE) -> DataFrame:
    """Sum of estimated nights per city, rounded half up to two decimals."""
    estimates = listing_estimates(listings, nights_per_stay, reviewed_share)
    return estimates.groupBy("city").agg(F.round(F.sum("nights"), 2).alias("nights_booked"))


NIGHTS_BOOKED_BY_CITY_SQL = """
SELECT city,
       round(sum(reviews_per_month * 12 * {nights_per_stay} / {reviewed_share}), 2) AS nights_booked
FROM {view}
GROUP BY city
"""


def nights_booked_sql(listings: DataFrame, view: str = "listings",
                      nights_per_stay: int = NIGHTS_PER_STAY,
                      reviewed_share: float = REVIEWED_SHARE) -> DataFrame:
    """The per-city nights estimate as one SQL statement over a registered view."""
    listings.createOrReplaceTempView(view)
    return listings.sparkSession.sql(NIGHTS_BOOKED_BY_CITY_SQL.format(
        view=view, nights_per_stay=int(nights_per_stay), reviewed_share=float(reviewed_share)))


def spend_by_city(listings: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY,
                  reviewed_share: float = REVIEWED_SHARE) -> DataFrame:
    """Sum of estimated revenue per city, unrounded."""
    estimates = listing_estimates(listings, nights_per_stay, reviewed_share)
    return estimates.groupBy("city").agg(F.sum("revenue").alias("spend"))


def city_market_summary(listings: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY,
                        reviewed_share: float = REVIEWED_SHARE) -> DataFrame:
    """One report row per city: listings, hosts, prices, review rate, nights and spend."""
    price = parse_currency("price")
    nights = estimated_nights(F.col("reviews_per_month"), nights_per_stay, reviewed_share)
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("host_id").alias("hosts"),
        F.avg(price).alias("avg_price"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.sum(nights).alias("nights_booked"),
        F.sum(nights * price).alias("spend"),
    )


def price_quantiles_by_city(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the parsed price per city; rank error at most n / accuracy."""
    priced = listings.select("city", parse_currency("price").alias("price")).where("price IS NOT NULL")
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy("city").agg(quartiles.alias("q"))
            .select("city", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def cast_review_rate(listings: DataFrame) -> DataFrame:
    """The reported review rate next to its nearest 32-bit float."""
    return listings.select("id", "reviews_per_month",
                           F.col("reviews_per_month").cast("float").alias("rate_float"))


def normalize_city_labels(listings: DataFrame) -> DataFrame:
    """Every distinct city text with its lower-cased, trimmed and combined forms."""
    cities = listings.select("city").where("city IS NOT NULL").distinct()
    return cities.select("city", F.lower("city").alias("folded"),
                         strip_space("city").alias("label"),
                         strip_space(F.lower("city")).alias("folded_label"))


def preview_rows(listings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by id (a distributed top-n, not a full sort)."""
    return listings.select("id", "name", "city", "price").orderBy("id").limit(n)


def dedup_listings(listings: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns compared, NULL equal to NULL)."""
    return listings.distinct()


def money_texts(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct non-NULL text among the listing and calendar money columns."""
    listed = listings.select(F.explode(F.array("price", "weekly_price", "cleaning_fee")).alias("text"))
    nightly = calendar.select(F.col("price").alias("text"))
    return listed.unionByName(nightly).where("text IS NOT NULL").distinct()


def parsed_money_texts(listings: DataFrame, calendar: DataFrame, digits_only: bool = False) -> DataFrame:
    """(text, value) for each distinct money text, by the currency or the digit-keeping rule."""
    parse = parse_digits if digits_only else parse_currency
    return money_texts(listings, calendar).select("text", parse("text").alias("value"))


def booking_estimate_check(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Booked nights estimated from review rates against those of the calendar, per city.

    Listings count once per id, and only with a review rate and at least one calendar row.
    """
    nights = (month_day_masks(calendar).groupBy("listing_id")
              .agg(F.sum(F.bit_count("booked_days")).cast("bigint").alias("booked")))
    rated = (listings.select("id", "city", "reviews_per_month").distinct()
             .where("reviews_per_month IS NOT NULL"))
    estimate = estimated_nights(F.col("reviews_per_month"), NIGHTS_PER_STAY, REVIEWED_SHARE)
    return (rated.join(nights, rated["id"] == nights["listing_id"]).groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"), F.sum(estimate).alias("estimated_nights"),
                 F.sum("booked").alias("calendar_nights"))
            .withColumn("ratio", F.try_divide("estimated_nights", "calendar_nights")))
