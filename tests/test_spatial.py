"""Test the spatial operators against brute-force, all-pairs reference implementations."""

import re
from itertools import combinations
from random import Random

import pytest

from tests.support import make_df, haversine_m, sample_data_dir, collect_tuples
from toposift.functions.geo import has_valid_position
from toposift.operators import components, neighbours
from toposift.operators.maps import compute_country_extents
from toposift.operators.nearest import find_k_nearest
from toposift.operators.outlines import build_subdivision_outlines
from toposift.queries.inputs import QueryInputs
from toposift.sources.scratch import materialize

POINTS_SCHEMA = "id bigint, zone string, latitude double, longitude double"


def random_clustered_points(seed: int, count: int) -> list[tuple]:
    """Generate clusters of varying density, covering the antimeridian, a pole and duplicate positions."""
    rng = Random(seed)
    clusters = [(10, 20, spread) for spread in (0, 1e-5, 0.05)]
    clusters += [(-5, 180, 0.08), (90, 0, 0.05), (0, 0, 70)]
    points = []
    for point_id in rng.sample(range(-count, count), count):
        latitude, longitude, spread = rng.choice(clusters)
        lon_offset = rng.gauss(0, 99 if latitude == 90 else spread)
        latitude = max(-90.0, min(90.0, rng.gauss(latitude, spread)))
        zone = rng.choices(["wide", "other", "rare"], [20, 5, 0.1])[0]
        points.append(
            (point_id, zone, latitude, (longitude + lon_offset + 180) % 360 - 180)
        )
    return points


def reference_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_pairs_within(points, radius_m) -> list[tuple]:
    pairs = [(a, b) for a, b in combinations(sorted(points), 2) if a[1] == b[1]]
    pair_distances = [(a[0], b[0], haversine_m(a[2:], b[2:])) for a, b in pairs]
    return [pair for pair in pair_distances if pair[2] <= radius_m]


@pytest.mark.parametrize(
    "k, by, within_m",
    [(1, ["zone"], None), (3, [], 5_000), (5, ["zone"], None), (20, [], None)],
)
def test_k_nearest_matches_brute_force(spark, k, by, within_m):
    probes = random_clustered_points(1, 200)
    targets = random_clustered_points(2, 2_000)
    expected = []
    for probe, zone, *position in probes:
        eligible = [target for target in targets if not by or target[1] == zone]
        ranked = sorted(
            (haversine_m(position, target[2:]), target[0]) for target in eligible
        )
        in_range = [pair for pair in ranked if within_m is None or pair[0] <= within_m]
        expected += [(probe, rank, *pair) for rank, pair in enumerate(in_range[:k], 1)]

    invalid_points = [
        (9001, "wide", 0.0, 0.0),
        (9002, "wide", None, 1.0),
        (9003, "wide", 91.0, 0.0),
    ]
    input_dfs = [
        make_df(spark, POINTS_SCHEMA, points + invalid_points)
        for points in (probes, targets)
    ]
    result = find_k_nearest(*input_dfs, k, by, within_m)
    assert collect_tuples(result, "probe", "rank_no", "distance_m", "target") == sorted(
        expected
    )


def test_pairs_within_radius_match_brute_force_in_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 10)
    points = random_clustered_points(3, 300)
    pairs = neighbours.find_pairs_within_radius(
        make_df(spark, POINTS_SCHEMA, points), 3_000, ["zone"]
    )
    assert collect_tuples(pairs, "a", "b", "distance_m") == brute_force_pairs_within(
        points, 3_000
    )


def test_clusters_match_connected_components_of_pairs_within_radius(spark):
    points = random_clustered_points(4, 700)
    edges = [pair[:2] for pair in brute_force_pairs_within(points, 2_000)]
    clusters = neighbours.cluster_by_distance(
        make_df(spark, POINTS_SCHEMA, points), 2_000, ["zone"]
    )
    assert dict(collect_tuples(clusters)) == reference_components(
        [point[0] for point in points], edges
    )


@pytest.mark.parametrize("edges_at_once", [1, 7, 10_000])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, configure, monkeypatch, edges_at_once
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once})
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    chain = Random(6).sample(range(-300, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(900, 990)],
        (2000, 2000),
    ]
    labels = components.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert dict(collect_tuples(labels)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_extents_use_shortest_longitude_arc(spark):
    longitudes = {
        "across": [170, 180, -175],
        "one": [5, 5],
        "thirds": [-120, 0, 120],
        "tie": [-170, 0, 170],
    }
    rows = [
        (code, 1.0, lon)
        for code, country_lons in longitudes.items()
        for lon in country_lons
    ]
    extents = compute_country_extents(
        make_df(spark, "cc_ft string, latitude double, longitude double", rows)
    )
    assert collect_tuples(extents, "cc_ft", "west", "east") == [
        ("across", 170, -175),
        ("one", 5, 5),
        ("thirds", -120, 120),
        ("tie", 0, -170),
    ]


def parse_rings(wkt: str) -> list[list[tuple]]:
    rings = re.findall(r"\(\(([^()]+)\)\)", wkt)
    return [
        [tuple(map(float, vertex.split())) for vertex in ring.split(", ")]
        for ring in rings
    ]


def contains_point(rings, latitude: float, longitude: float) -> bool:
    crossings = [
        x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
        for ring in rings
        for (x1, y1), (x2, y2) in zip(ring, ring[1:])
        if (y1 > latitude) != (y2 > latitude)
    ]
    return sum(x > longitude for x in crossings) % 2 == 1


def test_outlines_contain_input_and_holdout_points_and_exclude_outliers(spark):
    rng = Random(7)

    def sample_unit_square(
        latitude: float, longitude: float, count: int
    ) -> list[tuple]:
        return [
            (latitude + rng.random(), (longitude + rng.random() + 180) % 360 - 180)
            for _ in range(count)
        ]

    def get_country_code(ufi: int) -> str | None:
        return {1: "A", 2: None, 3: "AAA,BBB"}.get(ufi, "AAA")

    corners = {"A-1": (0, 10), "A-2": (59.5, 179.5)}
    places = {
        code: sample_unit_square(*corner, 300) for code, corner in corners.items()
    }
    places["A-3"] = [(5.0, 5.0)]
    ignored_rows = [
        ("A-1", 10.5, 0.5),
        ("A-1", 0.0, 0.0),
        ("A-000", 1.0, 1.0),
        ("A-1,B-1", 1.0, 1.0),
    ]
    rows = [
        (code, *place) for code, points in places.items() for place in points
    ] + ignored_rows
    schema = "ufi bigint, cc_ft string, adm1 string, latitude double, longitude double"
    gazetteer = make_df(
        spark,
        schema,
        [(ufi, get_country_code(ufi), *row) for ufi, row in enumerate(rows)],
    )

    outlines = {
        row.adm1: row for row in build_subdivision_outlines(gazetteer).collect()
    }
    assert {code: (row.places, row.strays) for code, row in outlines.items()} == {
        "A-1": (300, 1),
        "A-2": (300, 0),
        "A-3": (1, 0),
    }
    assert {row.cc_ft for row in outlines.values()} == {"AAA"}
    assert outlines["A-2"].outline.startswith("MULTIPOLYGON (((")
    for code, points in places.items():
        assert all(
            contains_point(parse_rings(outlines[code].outline), *place)
            for place in points
        )
    for code, corner in corners.items():
        rings = parse_rings(outlines[code].outline)
        assert (
            sum(
                contains_point(rings, *place)
                for place in sample_unit_square(*corner, 200)
            )
            >= 185
        )
    assert outlines["A-1"].area_km2 == pytest.approx(111.2**2, rel=0.08)
    assert outlines["A-2"].area_km2 == pytest.approx(111.2**2 / 2, rel=0.08)


def test_sample_data_outlines_are_unique_valid_and_contain_most_holdout_points(spark):
    places = materialize(
        QueryInputs(spark, sample_data_dir("sf0.1")).gazetteer.filter(
            has_valid_position()
        )
    )
    outline_rows = build_subdivision_outlines(places.filter("ufi % 10 != 0")).collect()
    outlines = {row.adm1: parse_rings(row.outline) for row in outline_rows}
    assert len(outlines) == len(outline_rows) and all(outlines.values())
    for ring in (ring for rings in outlines.values() for ring in rings):
        assert ring[0] == ring[-1] and all(
            abs(x) <= 180 and abs(y) <= 90 for x, y in ring
        )
    holdout = collect_tuples(
        places.filter("ufi % 10 = 0"), "adm1", "latitude", "longitude"
    )
    is_inside = [
        contains_point(outlines[code], *place)
        for code, *place in holdout
        if code in outlines
    ]
    assert sum(is_inside) / len(is_inside) > 0.7
    assert sum(row.area_km2 > 10**6 for row in outline_rows) < len(outline_rows) / 200
