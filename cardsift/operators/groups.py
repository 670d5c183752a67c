"""Groups of linked things, and cards whose frauds are linked by place and time."""

import math

from pyspark.sql import DataFrame, functions as F

from cardsift.functions.geo import EARTH_RADIUS_KM, haversine_km
from cardsift.sources.workspace import saved


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    links: columns a and b, of any type with an order. Returns (node, component) for every
    node with a link; component is the smallest node reachable. Alternates two steps
    that hang each node's neighbours under its smallest neighbour, until the
    links are stars around the smallest nodes; a few rounds suffice even for
    long chains. Rows with nulls and self-links are ignored.
    """
    links = saved(links.where("a != b")
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before = mark
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = saved(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.union(least).distinct(), "links")


def linked_fraud_cards(labeled: DataFrame, km: float = 50, hours: int = 24) -> DataFrame:
    """Groups of at least two cards that had frauds within ``km`` and ``hours`` of each other.

    Space and time are cut into cells so small that all frauds of a cell are linked; a cell
    then needs one link per card, however many frauds it holds. Only frauds of neighbouring
    cells are compared one by one. Cells are cubes around the globe's surface, so that the
    poles and the date line need no care. Frauds without valid coordinates are left out."""
    side, seconds = 0.56 * km, 3600 * hours
    lat, lon = F.radians("lat"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    frauds = saved(
        labeled.where((F.col("is_fraud") == 1) & (F.abs("lat") <= 90) & (F.abs("longitude") <= 180))
        .dropDuplicates(["txn_id"])
        .select(F.col("cc_num").alias("cc_number"), "amt", "lat", "longitude", "unix_time",
                F.struct(*[F.floor(axis * EARTH_RADIUS_KM / side).alias(c) for c, axis in axes.items()],
                         F.floor(F.col("unix_time") / seconds).alias("t")).alias("cell")), "frauds")
    cells = frauds.groupBy("cell").agg(F.min("cc_number").alias("first_card"))
    inside = frauds.join(cells, "cell").select(F.col("first_card").alias("a"), F.col("cc_number").alias("b"))

    # Each pair of neighbouring cells once: the later one in the order of x, y, z and t.
    reach = math.ceil(km / side)
    steps = [(x, y, z, t) for x in range(reach + 1) for y in range(-reach, reach + 1)
             for z in range(-reach, reach + 1) for t in (-1, 0, 1) if (x, y, z, t) > (0, 0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(n).alias(c) for c, n in zip("xyzt", s)]) for s in steps]))
    near = cells.select("cell", "first_card", step.alias("s")).select(
        "cell", F.col("first_card").alias("a"), F.struct(*[(F.col(f"cell.{c}") + F.col(f"s.{c}")).alias(c) for c in "xyzt"]).alias("other"))
    pairs = near.join(cells.select(F.col("cell").alias("other"), F.col("first_card").alias("b")), "other").where("a != b")
    spots = frauds.select("cell", "lat", "longitude", "unix_time").distinct()
    close = (pairs.join(spots, "cell")
             .join(spots.select(F.col("cell").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("lat", "longitude", "unix_time")]), "other")
             .where(F.abs(F.col("unix_time") - F.col("other_unix_time")) <= seconds)
             .where(haversine_km(F.col("lat"), F.col("longitude"), F.col("other_lat"), F.col("other_longitude")) <= km)
             .select("a", "b"))
    groups = components(inside.union(close)).select(F.col("node").alias("cc_number"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_cards"))
    cards = frauds.groupBy("cc_number").agg(F.count(F.lit(1)).alias("frauds"), F.sum("amt").alias("fraud_amount"))
    return cards.join(groups, "cc_number").join(sizes, "group_id").select(
        "cc_number", "group_id", "group_cards", "frauds", "fraud_amount")
