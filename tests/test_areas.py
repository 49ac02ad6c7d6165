"""Jam areas and the components they are made of, against plain versions."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.operators.components import components
from roadcount.plans.areas import congestion_areas_of

HOURS = [dt.datetime(2026, 3, 1, h) for h in range(3)]


def least_reachable(nodes, links):
    """Each node's least reachable node, by following links until nothing changes."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def test_components_of_several_graphs(spark):
    r = random.Random(3)
    graphs = {
        "chain": [(n, n + 1) for n in range(60)],
        "shuffled chain": list(zip(*(lambda p: (p, p[1:]))(r.sample(range(50), 50)))),
        "star": [(99, n) for n in range(40)] + [(7, 7)],
        "random": [(r.randrange(80), r.randrange(80)) for _ in range(60)],
    }
    rows = [(g, a, b) for g, links in graphs.items() for a, b in links + links[:3]]
    found = {(c.graph, c.node): c.component for c in components(spark.createDataFrame(rows, "graph string, a long, b long"), "graph").collect()}
    for graph, links in graphs.items():
        for node, least in least_reachable({n for link in links for n in link}, links).items():
            assert found.pop((graph, node), node) == least
    assert not found
    assert components(spark.createDataFrame([], "graph string, a long, b long"), "graph").count() == 0


def km(a, b):
    """Great-circle distance by the haversine formula."""
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_areas_equal_those_of_all_pairs(spark):
    r = random.Random(5)
    places = {}
    # a town, the date line and a pole; the coordinates are made up for the test
    for name, lat, lon, spread in (("T", 10.8, 106.6, 0.25), ("D", 0.0, 180.0, 0.1), ("P", 89.9, 0.0, 0.1)):
        for n in range(60):
            east = lon + r.uniform(-spread, spread) * (900 if name == "P" else 1)
            places[f"{name}{n:02d}"] = (lat + r.uniform(-spread, spread), (east + 180) % 360 - 180)
    places["T00"] = places["T01"]
    unplaced = {"U1": (None, 106.6), "U2": (10.8, float("nan")), "U3": (95.0, 106.6)}
    registry = [(c, "street", *p, HOURS[0], 1) for c, p in (places | unplaced).items()]
    registry = spark.createDataFrame(registry, schemas.DIM_CAMERAS)
    places = {c.camera_id: (c.latitude, c.longitude) for c in registry.collect() if c.camera_id in places}  # as stored
    hourly = [(h, c, r.randrange(3), r.randrange(100)) for h in HOURS for c in [*places, *unplaced, "unknown"]]
    found = congestion_areas_of(spark.createDataFrame(hourly, "hour_start timestamp_ntz, camera_id string, high_frames long, vehicles long"), registry)
    found = {(a.hour_start, a.camera_id): (a.area_id, a.area_cameras, a.area_vehicles) for a in found.collect()}
    sizes = set()
    for hour in HOURS:
        cars = {c: v for h, c, high, v in hourly if h == hour and high}
        near = [(a, b) for a in cars for b in cars if a < b and a in places and b in places and km(places[a], places[b]) <= 5]
        areas = least_reachable(cars, near)
        for camera, area in areas.items():
            members = [c for c in cars if areas[c] == area]
            assert found.pop((hour, camera)) == (area, len(members), sum(cars[c] for c in members))
            sizes.add(len(members))
    assert not found and 1 in sizes and max(sizes) > 10
