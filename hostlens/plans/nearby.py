"""Each listing's price beside those of similar listings around it.

Places are put into cubes of the sphere's inner space whose side is the search
radius, so neighbours always lie in the same or an adjoining cube, at any latitude
and across the date line. Cubes are joined by equality and pairs tested for their
exact distance. Pairs are counted per listing and price at once, so a crowded cube
costs distance tests but no rows; its listings are spread over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators.joins import skew_join
from hostlens.plans.listings import current_listings
from hostlens.sources.tables import table, written

EARTH_RADIUS_KM = 6371.0
#: Listings of one cube that a task compares with those around them.
LISTINGS_PER_TASK = 2_000


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(x) for x in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(side_km: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # A little wider than the radius, so rounding never puts a neighbour two cubes away.
    scale = EARTH_RADIUS_KM / (side_km * (1 + 1e-6))
    return [F.floor(x * scale) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearby_price_comparison(listings: DataFrame, radius_km: float = 2.0, listings_per_task: int = LISTINGS_PER_TASK) -> DataFrame:
    """Each listing with a price, and the median price of others of its room type within ``radius_km``.

    ``listings`` has one row per id with city, room_type, price, latitude and longitude.
    Listings without comparable ones count 0 and have no median.
    """
    if not 0 < radius_km < math.pi * EARTH_RADIUS_KM:
        raise ValueError("the radius has to be positive and below half the earth's circumference")
    priced = listings.where("price > 0").select("id", "city", "price", "room_type", "latitude", "longitude")
    x, y, z = _cube(radius_km)
    here = priced.select("id", "latitude", "longitude", F.struct("room_type", x.alias("x"), y.alias("y"), z.alias("z")).alias("cube"))
    steps = F.array([F.struct(*(F.lit(step).alias(axis) for axis, step in zip("xyz", (a, b, c))))
                     for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    around = priced.select(
        F.col("id").alias("other_id"), F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
        F.col("price").alias("other_price"), "room_type", x.alias("x"), y.alias("y"), z.alias("z"), F.explode(steps).alias("step"),
    ).select("other_id", "other_latitude", "other_longitude", "other_price", F.struct(
        "room_type", *((F.col(axis) + F.col(f"step.{axis}")).alias(axis) for axis in "xyz")).alias("near_cube"))
    near = distance_km(*(F.col(c) for c in ("latitude", "longitude", "other_latitude", "other_longitude"))) <= radius_km
    # Both sides grow with the listings, and one holds each of them 27 times: too much to send whole to every task.
    pairs = skew_join(here, around, "cube", "near_cube", salt_from=["id"], rows_per_task=listings_per_task, hint="merge").where(
        (F.col("id") != F.col("other_id")) & near)
    by_price = pairs.groupBy("id", "other_price").agg(F.count(F.lit(1)).alias("n"))
    stats = by_price.groupBy("id").agg(
        F.sum("n").alias("comparables"), F.percentile(F.col("other_price").cast("double"), 0.5, F.col("n")).alias("median_price"))
    return priced.join(stats, "id", "left").select(
        "id", "city", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "median_price",
        (F.col("price").cast("double") / F.col("median_price")).alias("price_ratio"))


def nearby_price_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which current listings are dear or cheap beside similar ones within two kilometres?"""
    current = current_listings(table(spark, data_dir, "raw_listings"), table(spark, data_dir, "cities"))
    places = current.select("id", "city", "price", "room_type", "latitude", "longitude")
    return nearby_price_comparison(written(places, "current_places"))
