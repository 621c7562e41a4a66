"""Polygon placement against a brute-force ray-casting check."""

import json
import math
import random

import pytest

from staylens.operators.neighbourhoods import (neighbourhood_label_check, neighbourhood_match,
                                               neighbourhood_price_summary)
from staylens.operators.polygon_index import index_polygons
from staylens.sources.geojson import parse_shapes
from staylens.sources.tables import LISTINGS, NEIGHBOURHOOD_SHAPES, NEIGHBOURHOODS, load
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _polygons(geometry_text):
    geometry = json.loads(geometry_text)
    if geometry["type"] == "Polygon":
        return [geometry["coordinates"]]
    return geometry["coordinates"]


def _inside(polygon, x, y):
    crossings = 0
    for ring in polygon:
        for (x1, y1, *_), (x2, y2, *_) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                crossings += 1
    return crossings % 2 == 1


def _contains(geometry_text, x, y):
    if x is None or y is None:
        return False
    return any(_inside(p, x, y) for p in _polygons(geometry_text))


def _shape_rows(spark, rows):
    return spark.createDataFrame(rows, "neighbourhood string, neighbourhood_group string, geometry string")


SQUARE_WITH_HOLE = json.dumps({"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
    [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]})
TWO_ISLANDS = json.dumps({"type": "MultiPolygon", "coordinates": [
    [[[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]],
    [[[7, 7], [8, 7], [8, 8], [7, 8], [7, 7]]]]})


def test_hand_made_shapes(spark):
    shapes = parse_shapes(_shape_rows(spark, [("holed", "g", SQUARE_WITH_HOLE),
                                              ("islands", None, TWO_ISLANDS)]))
    points = [(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 9.0, 9.0), (4, 0.0, 3.0), (5, 3.0, 0.0),
              (6, 4.0, 3.0), (7, 3.0, 4.0), (8, 7.5, 7.5), (9, None, 1.0)]
    listings = spark.createDataFrame(points, "id bigint, longitude double, latitude double")
    got = {r.id: r.neighbourhood for r in neighbourhood_match(listings, shapes, 1.0).collect()}
    assert got == {1: "holed", 2: None, 3: None, 4: "holed", 5: "holed", 6: None, 7: None,
                   8: "islands", 9: None}


def test_rejects_other_geometry(spark):
    bad = _shape_rows(spark, [("p", None, json.dumps({"type": "Point", "coordinates": [1, 2]}))])
    with pytest.raises(Exception, match="not a Polygon or MultiPolygon"):
        parse_shapes(bad).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shapes_parse_like_json(spark, folder):
    raw = load(spark, sf_dir(folder), NEIGHBOURHOOD_SHAPES)
    expected = [(r.neighbourhood, r.neighbourhood_group, i, p)
                for r in raw.collect() for i, p in enumerate(_polygons(r.geometry))]
    assert_same_rows(parse_shapes(raw).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("cell_size", [0.1, 0.013])
def test_match_against_brute_force(spark, folder, cell_size):
    base = sf_dir(folder)
    raw = load(spark, base, NEIGHBOURHOOD_SHAPES).collect()
    listings = load(spark, base, LISTINGS)
    expected = []
    for r in listings.select("id", "longitude", "latitude").collect():
        names = [s.neighbourhood for s in raw if _contains(s.geometry, r.longitude, r.latitude)]
        expected += [(r.id, r.longitude, r.latitude, n) for n in names] or \
                    [(r.id, r.longitude, r.latitude, None)]
    shapes = parse_shapes(load(spark, base, NEIGHBOURHOOD_SHAPES))
    got = neighbourhood_match(listings, shapes, cell_size).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_summary_and_label_check(spark, folder):
    base = sf_dir(folder)
    raw = load(spark, base, NEIGHBOURHOOD_SHAPES).collect()
    listings = load(spark, base, LISTINGS)
    shapes = parse_shapes(load(spark, base, NEIGHBOURHOOD_SHAPES))
    from staylens.functions.money import parse_currency
    rows = listings.select("id", "longitude", "latitude",
                           parse_currency("price").alias("p")).collect()
    groups = {s.neighbourhood: [] for s in raw}
    groups[None] = []
    for r in rows:
        names = [s.neighbourhood for s in raw if _contains(s.geometry, r.longitude, r.latitude)]
        for n in names or [None]:
            groups[n].append(r.p)
    expected = []
    for n, prices in groups.items():
        priced = [p for p in prices if p is not None]
        expected.append((n, len(prices), sum(priced) / len(priced) if priced else None))
    assert_same_rows(neighbourhood_price_summary(listings, shapes).collect(), expected)

    geometry = {s.neighbourhood: s.geometry for s in raw}
    position = {r.id: (r.longitude, r.latitude) for r in rows}
    labels = load(spark, base, NEIGHBOURHOODS).collect()
    pairs = {(r.id, r.neighbourhood) for r in labels if r.id in position}
    expected = []
    for i, label in pairs:
        x, y = position[i]
        if x is None or y is None or label is None:
            expected.append((i, label, None))
        else:
            expected.append((i, label, label in geometry and _contains(geometry[label], x, y)))
    got = neighbourhood_label_check(listings, load(spark, base, NEIGHBOURHOODS), shapes).collect()
    assert_same_rows(got, expected)


def _amenity_items(text):
    if text is None:
        return []
    inner = text[1:] if text.startswith("{") else text
    inner = inner[:-1] if inner.endswith("}") else inner
    items, current, quoted = [], "", False
    for ch in inner:
        if ch == '"' and (quoted or current == ""):
            quoted = not quoted
            current += ch
        elif ch == "," and not quoted:
            items.append(current)
            current = ""
        else:
            current += ch
    items.append(current)
    out = []
    for item in items:
        item = item[1:] if item.startswith('"') else item
        item = item[:-1] if item.endswith('"') else item
        item = item.strip()
        if item and not item.startswith("missing label: "):
            out.append(item)
    return out


def test_amenity_items_on_made_up_lists(spark):
    from staylens.operators.neighbourhoods import amenity_items
    # Made-up amenity lists for the test.
    lists = ['{TV,"Cable TV",Wifi}', "{}", None, '{"missing label: amenity_07",Kitchen}',
             '{" Pool ",Gym,Gym}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "i int, amenities string")
    got = [r.items for r in df.orderBy("i").select(amenity_items().alias("items")).collect()]
    assert got == [["TV", "Cable TV", "Wifi"], [], None, ["Kitchen"], ["Pool", "Gym", "Gym"]]
    assert [_amenity_items(t) for t in lists[:2]] == got[:2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amenity_variety_against_brute_force(spark, folder):
    from staylens.operators.neighbourhoods import amenity_variety_by_neighbourhood
    base = sf_dir(folder)
    listings = load(spark, base, LISTINGS)
    labels = load(spark, base, NEIGHBOURHOODS)
    amenities = {}
    for r in listings.select("id", "amenities").collect():
        amenities.setdefault(r.id, []).append(r.amenities)
    groups = {}
    for r in labels.collect():
        for text in amenities.get(r.id, []):
            rows, items = groups.setdefault(r.neighbourhood, [0, set()])
            groups[r.neighbourhood][0] += 1
            items.update(_amenity_items(text))
    expected = [(n, rows, len(items)) for n, (rows, items) in groups.items()]
    assert_same_rows(amenity_variety_by_neighbourhood(listings, labels).collect(), expected)


def test_match_without_broadcast(spark, monkeypatch):
    """Past the broadcast bound the cell table is shuffled; results do not change."""
    from staylens.operators import neighbourhoods as ops
    monkeypatch.setattr(ops, "MAX_BROADCAST_POSITIONS", 0)
    base = sf_dir("odd")
    listings = load(spark, base, LISTINGS)
    shapes = parse_shapes(load(spark, base, NEIGHBOURHOOD_SHAPES))
    monkeypatch.setattr(ops, "MAX_BROADCAST_POSITIONS", 0)
    shuffled = ops.neighbourhood_match(listings, shapes)
    monkeypatch.setattr(ops, "MAX_BROADCAST_POSITIONS", 4_000_000)
    broadcast = ops.neighbourhood_match(listings, shapes)
    assert_same_rows(shuffled.collect(), broadcast.collect())


def _jagged(rng, points, radius, centre=(0.0, 0.0)):
    """A star-shaped ring with random radii, so that edges turn back and forth."""
    ring = []
    for k in range(points):
        angle, r = 2 * math.pi * k / points, radius * rng.uniform(0.6, 1.0)
        ring.append([centre[0] + r * math.cos(angle), centre[1] + r * math.sin(angle)])
    return ring + ring[:1]


def test_detailed_polygons_against_brute_force(spark):
    """Crowded cells, holes, repeated rows, and points on corners and cell borders."""
    rng = random.Random(5)
    comb = [[x / 50, 2.9 if x % 2 else 0.05] for x in range(200)] + [[3.98, 0.0], [0.0, 0.0], [0.0, 0.05]]
    texts = {
        "coast": [_jagged(rng, 3000, 3.0), _jagged(rng, 400, 1.0, (0.1, -0.2))],
        "comb": [comb],
        "slanted": [[[-2, -2], [2, -2.5], [2.5, 2], [-1, 1.5], [-2, -2]]],
        "boxes": [[[-1, -1], [1, -1], [1, 1], [-1, 1], [-1, -1]]],
    }
    rows = [(name, None, json.dumps({"type": "Polygon", "coordinates": rings}))
            for name, rings in texts.items()]
    corners = [p for rings in texts.values() for ring in rings for p in rng.sample(ring, min(len(ring), 40))]
    borders = [(x / 2, y / 2) for x in range(-7, 8) for y in range(-7, 8)]
    spots = [(rng.uniform(-3.2, 4.2), rng.uniform(-3.2, 3.2)) for _ in range(1500)]
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate([*corners, *borders, *spots])]
    expected = []
    for i, x, y in points:
        names = [name for name, _, text in rows if _contains(text, x, y)]
        expected += [(i, x, y, name) for name in names or [None]]
    listings = spark.createDataFrame(points, "id bigint, longitude double, latitude double")
    shapes = parse_shapes(_shape_rows(spark, rows + rows[:1]))
    for cell_size in (0.5, 5.0):
        assert_same_rows(neighbourhood_match(listings, shapes, cell_size).collect(), expected)


def test_large_polygon_is_not_copied_to_each_cell(spark):
    """Ten thousand edges over ten thousand cells: cells hold a few edges each, not all."""
    ring = _jagged(random.Random(6), 10_000, 5.0)
    shapes = parse_shapes(_shape_rows(spark, [
        ("country", None, json.dumps({"type": "Polygon", "coordinates": [ring]}))]))
    cells = index_polygons(shapes, 0.1)
    size = cells.selectExpr("count(*) AS cells", "sum(edges) AS edges").first()
    assert 4_000 < size.cells <= 10_201
    assert size.edges < 20 * (size.cells + len(ring))


def test_neighbourhood_without_polygons_keeps_its_row(spark):
    stored = spark.createDataFrame(
        [("Empty", None, '{"type": "MultiPolygon", "coordinates": []}')],
        "neighbourhood string, neighbourhood_group string, geometry string")
    listings = spark.createDataFrame([(1, 0.5, 0.5, "$3")],
                                     "id bigint, longitude double, latitude double, price string")
    rows = neighbourhood_price_summary(listings, parse_shapes(stored), names=stored).collect()
    assert {(r.neighbourhood, r.listings, r.avg_price) for r in rows} == {("Empty", 0, None), (None, 1, 3.0)}
