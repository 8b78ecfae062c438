"""Exact neighbour searches on the sphere with an equi-join grid.

Points and candidates are placed on the unit sphere as 3-D vectors and bucketed in
cubic cells. A point looks only at the 27 cells around its own. Any candidate
outside those cells is more than one cell side away in straight-line (chord)
distance, so when the best candidate found is within one side the answer is
exact. Points that are not settled retry with cells twice as large, until one
cell holds the whole sphere. Each round is an equality join on cell indexes, never
a cross join, and most points settle in the first round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.geo import EARTH_RADIUS_KM, haversine_km

def _unit_vector(lat: str, lon: str):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _cells(xyz, side: float):
    return [F.floor(c / side).cast("long") for c in xyz]


def nearest_neighbour(points: DataFrame, candidates: DataFrame, point_id: str,
                      point_latlon: tuple[str, str], cand_id: str,
                      cand_latlon: tuple[str, str], cell_degrees: float = 2.0,
                      radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every point: ``point_id``, the nearest ``cand_id`` and ``distance_km``
    (haversine). Ties go to the smallest ``cand_id``."""
    side = 2 * math.sin(math.radians(cell_degrees) / 2)
    plat, plon = point_latlon
    clat, clon = cand_latlon
    pts = points.select(point_id, plat, plon)
    cands = candidates.select(cand_id, F.col(clat).alias("_clat"), F.col(clon).alias("_clon"))
    pxyz = _unit_vector(plat, plon)
    cxyz = _unit_vector("_clat", "_clon")
    results = []
    pending = pts.cache()
    while True:
        last = side >= 2.0
        ccells = _cells(cxyz, side)
        index = cands.select("*", *[c.alias(f"_c{i}") for i, c in enumerate(ccells)])
        pcells = _cells(pxyz, side)
        # The 27 cells around the point: three small explodes keep the generated code compact.
        probe = pending
        for i, pc in enumerate(pcells):
            probe = probe.withColumn(f"_c{i}", F.explode(F.sequence(pc - 1, pc + 1)))
        pairs = probe.join(index, ["_c0", "_c1", "_c2"])
        d = haversine_km(F.col(plat), F.col(plon), F.col("_clat"), F.col("_clon"), radius_km)
        best = pairs.groupBy(point_id).agg(F.min(F.struct(d.alias("distance_km"), F.col(cand_id))).alias("_b"))
        best = best.select(point_id, F.col("_b")[cand_id].alias(cand_id), F.col("_b.distance_km").alias("distance_km"))
        chord = 2 * F.sin(F.col("distance_km") / (2 * radius_km))
        settled = (best if last else best.where(chord <= side * (1 - 1e-9))).cache()
        results.append(settled)
        if last:
            break
        # Each round is materialised, so the next one starts from the few unsettled points
        # instead of re-deriving them from every earlier round.
        pending = pending.join(settled.select(point_id), point_id, "left_anti").cache()
        if pending.isEmpty():
            break
        side *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def neighbours_within(places: DataFrame, place_id: str, latlon: tuple[str, str], max_km: float,
                      radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every ordered pair of different places at most ``max_km`` apart: ``place_id``,
    ``neighbour`` and ``distance_km`` (haversine). Places without a position have none."""
    # A little wider than the chord of ``max_km``, so rounding never puts a pair two cells apart.
    side = 2 * math.sin(min(max_km / radius_km, math.pi) / 2) * (1 + 1e-9)
    lat, lon = latlon
    known = places.select(place_id, lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    cells = [c.alias(f"_c{i}") for i, c in enumerate(_cells(_unit_vector(lat, lon), side))]
    index = known.select(F.col(place_id).alias("neighbour"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), *cells)
    probe = known.select("*", *cells)
    for c in ("_c0", "_c1", "_c2"):
        probe = probe.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    distance = haversine_km(F.col(lat), F.col(lon), F.col("_lat"), F.col("_lon"), radius_km)
    return (probe.join(index, ["_c0", "_c1", "_c2"]).where(F.col(place_id) != F.col("neighbour"))
            .select(place_id, "neighbour", distance.alias("distance_km")).where(F.col("distance_km") <= max_km))
