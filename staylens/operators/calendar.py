"""Calendar operators: booked nights, keyed sampling and monthly occupancy.

A booked night is a calendar row whose ``available`` is exactly 'f' (case
matters).  The filter is pushed into the Parquet scan.  Counts are aggregated
per listing before any join, so a listing that is re-sent many times (a tenth
of all rows) collapses to one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.money import parse_currency
from staylens.functions.sampling import keyed_sample_predicate

BOOKED = "f"


def is_booked(available: Column | None = None) -> Column:
    return (F.col("available") if available is None else available) == F.lit(BOOKED)


def booked_nights(calendar: DataFrame) -> DataFrame:
    """Every booked-night row with all its columns, repeats kept."""
    return calendar.where(is_booked())


def booked_nights_per_listing(calendar: DataFrame) -> DataFrame:
    """Booked-night rows per listing id; conflicting rows for one night are not reconciled."""
    return (calendar.where(is_booked()).groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("booked_nights")))


def sample_calendar(calendar: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Rows kept by the keyed rule on (listing_id, date); independent of partitioning."""
    # A date cast to text is its ISO form, YYYY-MM-DD.
    keep = keyed_sample_predicate([F.col("listing_id"), F.col("date").cast("string")],
                                  seed=seed, fraction=fraction)
    return calendar.where(keep)


def _day_bit() -> Column:
    """The date's day of month as one bit of a 64-bit mask (days 1..31)."""
    return F.expr("shiftleft(CAST(1 AS BIGINT), dayofmonth(date) - 1)")


def month_day_masks(calendar: DataFrame) -> DataFrame:
    """Per (listing_id, month): bit masks of the days with any row and with a booked row.

    Distinct nights of a month are the set bits of an OR of day bits, so one
    aggregation with map-side combining replaces a distinct over (listing,
    date) followed by a count: each map task sends at most one row per listing
    and month, however often a night is repeated.
    """
    bit = _day_bit()
    return calendar.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.bit_or(bit).alias("known_days"),
        F.bit_or(F.when(is_booked(), bit).otherwise(F.lit(0).cast("bigint"))).alias("booked_days"))


def distinct_booked_nights(calendar: DataFrame) -> DataFrame:
    """Booked nights per listing counted once per date despite repeated or conflicting rows."""
    booked = calendar.where(is_booked())
    masks = booked.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.bit_or(_day_bit()).alias("days"))
    return masks.groupBy("listing_id").agg(
        F.sum(F.bit_count("days")).cast("bigint").alias("booked_nights"))


def monthly_occupancy(calendar: DataFrame) -> DataFrame:
    """Known and booked nights and their ratio per listing and calendar month."""
    masks = month_day_masks(calendar)
    known = F.bit_count("known_days").cast("bigint")
    booked = F.bit_count("booked_days").cast("bigint")
    return masks.select("listing_id", "month", known.alias("known_nights"),
                        booked.alias("booked_nights"),
                        (booked / known).alias("occupancy"))


def occupancy_by_city_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Known nights, booked nights and occupancy per city and calendar month.

    Nights are distinct (listing, date) pairs as in ``monthly_occupancy``; each
    listing counts once in its city (listings are taken once per id).  The
    calendar is reduced to one row per listing and month before it meets
    listings, so the join moves listing-month rows, not calendar rows.
    """
    per_listing = monthly_occupancy(calendar).select("listing_id", "month", "known_nights",
                                                     "booked_nights")
    # Rows sharing an id are exact copies: distinct rows are one per listing.
    cities = listings.select(F.col("id").alias("listing_id"), "city").distinct()
    joined = per_listing.join(cities, "listing_id")
    return (joined.groupBy("city", "month")
            .agg(F.countDistinct("listing_id").alias("listings"),
                 F.sum("known_nights").alias("known_nights"),
                 F.sum("booked_nights").alias("booked_nights"))
            .withColumn("occupancy", F.col("booked_nights") / F.col("known_nights")))


def calendar_price_gap_by_listing(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean asking price of each listing's free nights against its list price.

    A ``price_ratio`` far from 1 points to a stale list price.  Listings count once per id and
    keep their row without a priced free night.  Each distinct price text of a listing is
    parsed once, however many nights ask it.
    """
    texts = (calendar.where("available = 't' AND price IS NOT NULL").groupBy("listing_id", "price")
             .agg(F.count(F.lit(1)).alias("nights")))
    asked = (texts.withColumn("asked", parse_currency("price")).where("asked IS NOT NULL")
             .groupBy("listing_id").agg(F.sum("nights").alias("priced_nights"),
                                        F.sum(F.col("asked") * F.col("nights")).alias("total")))
    prices = listings.select("id", parse_currency("price").alias("list_price")).distinct()
    average = F.col("total") / F.col("priced_nights")
    return prices.join(asked, prices["id"] == asked["listing_id"], "left").select(
        "id", "list_price", F.coalesce("priced_nights", F.lit(0)).cast("bigint").alias("priced_nights"),
        average.alias("avg_asking_price"),
        F.try_divide(average, F.col("list_price")).alias("price_ratio"))


def booked_stretches(calendar: DataFrame) -> DataFrame:
    """Runs of consecutive booked nights of each listing, as long as they go.

    A month's booked days are the bits of one number.  The bits where runs start and end give
    the runs within the month, so at most 16 rows per listing and month are sorted to join
    runs that go on over the end of a month.
    """
    masks = (calendar.where(is_booked())
             .groupBy("listing_id", F.trunc("date", "month").alias("month"))
             .agg(F.bit_or(_day_bit()).alias("days")))
    days = F.col("days")

    def marked(mask: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.lit(30)),
                        lambda day: F.getbit(mask, day) == 1)

    starts = days.bitwiseAND(F.bitwise_not(F.shiftleft(days, 1)))
    ends = days.bitwiseAND(F.bitwise_not(F.shiftright(days, 1)))
    runs = (masks.select("listing_id", "month", F.explode(F.arrays_zip(
                marked(starts).alias("first"), marked(ends).alias("last"))).alias("run"))
            .select("listing_id", F.date_add("month", F.col("run.first")).alias("first_night"),
                    F.date_add("month", F.col("run.last")).alias("last_night")))
    by_date = Window.partitionBy("listing_id").orderBy("first_night")
    goes_on = F.date_add(F.lag("last_night").over(by_date), 1).eqNullSafe(F.col("first_night"))
    stretch = F.sum((~F.col("goes_on")).cast("int")).over(by_date)
    return (runs.withColumn("goes_on", goes_on).withColumn("stretch", stretch)
            .groupBy("listing_id", "stretch")
            .agg(F.min("first_night").alias("first_night"), F.max("last_night").alias("last_night"))
            .select("listing_id", "first_night", "last_night",
                    (F.datediff("last_night", "first_night") + 1).cast("bigint").alias("nights")))
