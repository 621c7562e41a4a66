"""File round trips keep every value; checked appends refuse other columns."""

import os

import pytest

from staylens.operators.exports import append_twice, csv_roundtrip, parquet_roundtrip
from staylens.operators.market import avg_price_by_city
from staylens.sources.files import ColumnMismatchError, append_csv_checked
from staylens.sources.tables import LISTINGS, load
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

# Made-up rows with the characters that break naive CSV handling.
AWKWARD = [
    (1, 'comma, "quotes" and \\ backslash', "tab\there"),
    (2, "line\nbreak and \r carriage", "  leading and trailing  "),
    (3, "", None),
    (4, None, ""),
    (5, "naïve façade 東京 🙂", '"'),
    (6, '""', "#not a comment"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_round_trips(spark, scratch, folder):
    listings = load(spark, sf_dir(folder), LISTINGS)
    expected = listings.collect()
    comma, tab = csv_roundtrip(listings, os.path.join(scratch, f"rt-{folder}"))
    assert comma.schema == listings.schema
    assert_same_rows(comma.collect(), expected)
    assert_same_rows(tab.collect(), expected)
    back = parquet_roundtrip(listings, os.path.join(scratch, f"pq-{folder}"))
    assert back.schema == listings.schema
    assert_same_rows(back.collect(), expected)


def test_awkward_text_round_trips(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "id bigint, a string, b string")
    comma, tab = csv_roundtrip(df, os.path.join(scratch, "awkward"))
    assert sorted(map(tuple, comma.collect())) == sorted(AWKWARD, key=lambda r: r[0])
    assert sorted(map(tuple, tab.collect())) == sorted(AWKWARD, key=lambda r: r[0])


def test_checked_append(spark, scratch):
    result = avg_price_by_city(load(spark, sf_dir("odd"), LISTINGS))
    folder = os.path.join(scratch, "appended")
    back = append_twice(result, folder)
    assert_same_rows(back.collect(), result.collect() + result.collect())
    before = sorted(os.listdir(folder))
    with pytest.raises(ColumnMismatchError):
        append_csv_checked(result.select("city", "avg_price"), folder)
    assert sorted(os.listdir(folder)) == before
