"""Distances between contacts and health facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.geo import haversine_distance

# Levels of the cell index. Cells of level 0 hold the whole globe, and each level
# halves their edge, down to some 400 m.
LEVELS = 16


def facility_distance(contacts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Kilometres from each contact to its registered facility (equi-join on the id)."""
    fac = facilities.select("facility_id", F.col("lat").alias("_f_lat"), F.col("lon").alias("_f_lon"))
    joined = contacts.select("contact_id", "facility_id", "lat", "lon").join(fac, on="facility_id", how="inner")
    dist = haversine_distance(F.col("lat"), F.col("lon"), F.col("_f_lat"), F.col("_f_lon"), unit="km")
    return joined.select("contact_id", "facility_id", dist.alias("distance_km"))


def _in_cells(points: DataFrame, levels: range) -> DataFrame:
    """One row per point and level, with the cube of space ``x, y, z`` that holds the point on the unit globe.

    Cubes have no seams at the poles or the date line.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    edge = F.lit(4.0) / F.pow(F.lit(2.0), F.col("level"))
    leveled = points.withColumn("level", F.explode(F.array(*[F.lit(k) for k in levels])))
    return leveled.withColumns({name: F.floor((value + 1) / edge) for name, value in axes.items()})


def _with_neighbours(cells: DataFrame) -> DataFrame:
    """Each cell, and the 26 around it."""
    for axis in "xyz":
        cells = cells.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    return cells


def nearest_facility(contacts: DataFrame, facilities: DataFrame) -> DataFrame:
    """For each contact with coordinates, the nearest facility with coordinates
    (ties by smaller id) and its distance in km.

    The finest level on which a facility lies in a cell next to the contact's
    bounds the distance: it is less than the edge of a cell two levels up. So
    only facilities in the cells around the contact on that level are compared.
    Contacts in one place are looked up once, and of facilities in one place
    only the one with the smallest id counts.
    """
    located = contacts.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)").select(
        "contact_id", F.col("lat").cast("double"), F.col("lon").cast("double")
    )
    places = (
        facilities.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
        .groupBy(F.col("lat").cast("double"), F.col("lon").cast("double"))
        .agg(F.min("facility_id").alias("facility_id"))
        .toDF("lat", "lon", "facility_id")
    )
    cell = ["level", "x", "y", "z"]
    spots = located.select("lat", "lon").distinct()
    occupied = _with_neighbours(_in_cells(places, range(LEVELS)).select(cell).distinct()).distinct()
    finest = _in_cells(spots, range(LEVELS)).join(occupied, cell, "left_semi").groupBy("lat", "lon").agg(F.max("level").alias("finest"))
    around = _in_cells(finest, range(LEVELS)).where("level = greatest(finest - 2, 0)").select("lat", "lon", *cell)
    near = _with_neighbours(_in_cells(places, range(LEVELS)).withColumnsRenamed({"lat": "f_lat", "lon": "f_lon"}))
    distance = haversine_distance(F.col("lat"), F.col("lon"), F.col("f_lat"), F.col("f_lon"), unit="km")
    best = around.join(near, cell).groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance_km"), "facility_id")).alias("best"))
    return located.join(best, ["lat", "lon"]).select("contact_id", "best.facility_id", "best.distance_km")
