"""Nearest other point by great-circle distance, without comparing every pair.

Points are placed on a 3-D grid over their unit vectors. A point's nearest neighbour found
among the 27 cells around it is final when it lies within one cell width, because every point
outside those cells is farther than that. Points not settled at one width are retried with
twice the width; the loop ends once no point is left (the width only grows to the sphere's
diameter). The starting width is small enough that no cell holds many locations, so a dense
cluster is searched in small cells. Points sharing exact coordinates are settled first with
two aggregates, so a crowded location never produces all its pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuline.functions.math import haversine_distance
from skuline.session import work_root


def _unit(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def nearest_neighbors(df: DataFrame, id_col: str, lat: str, lon: str, max_per_cell: int = 64) -> DataFrame:
    """For each point, the closest other point: ``<id>, nearest_<id>, distance_mi``.

    Ties go to the smaller id. Points without any other point are absent. The first round's
    cells hold at most ``max_per_cell`` distinct locations, so a dense cluster is searched in
    small cells rather than compared pair by pair.
    """
    work_root(df.sparkSession)  # rounds are checkpointed under the shared work folder
    near_col = f"nearest_{id_col}"
    pts = df.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))

    # points sharing a location: the nearest is the smallest other id there, at distance 0
    firsts = pts.groupBy("lat", "lon").agg(F.min("id").alias("m1"), F.count(F.lit(1)).alias("n"))
    tagged = pts.join(firsts, ["lat", "lon"])
    seconds = tagged.where(F.col("id") != F.col("m1")).groupBy("lat", "lon").agg(F.min("id").alias("m2"))
    shared = tagged.where(F.col("n") > 1).join(seconds, ["lat", "lon"]).select(
        F.col("id").alias(id_col),
        F.when(F.col("id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias(near_col),
        F.lit(0.0).alias("distance_mi"),
    )

    # one representative (smallest id) per location for the grid search
    x, y, z = _unit(F.col("lat"), F.col("lon"))
    reps = firsts.select(F.col("m1").alias("id"), "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    n_locations = reps.count()
    if n_locations < 2:
        return shared
    width = min(2.0, 2.0 * math.sqrt(4 * math.pi / n_locations))
    # a crowded cell would compare all its members: shrink the starting width until no cell
    # holds more than max_per_cell locations (sparse points then widen round by round)
    for _ in range(40):
        crowded = reps.groupBy(*[F.floor(F.col(c) / F.lit(width)) for c in ("x", "y", "z")]).count().agg(F.max("count")).first()[0]
        if crowded <= max_per_cell:
            break
        width /= 2
    settled: list[DataFrame] = []
    pending = reps
    # the 27 neighbour offsets of a cell, as a literal array (not data)
    cube = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    ])
    while True:
        def cell(c: str) -> Column:
            return F.floor(F.col(c) / F.lit(width)).cast("long")

        targets = reps.select("id", "lat", "lon", cell("x").alias("cx"), cell("y").alias("cy"), cell("z").alias("cz"))
        queries = pending.select(
            F.col("id").alias("qid"), F.col("lat").alias("qlat"), F.col("lon").alias("qlon"),
            cell("x").alias("qx"), cell("y").alias("qy"), cell("z").alias("qz"), F.inline(cube),
        ).select(
            "qid", "qlat", "qlon",
            (F.col("qx") + F.col("dx")).alias("cx"), (F.col("qy") + F.col("dy")).alias("cy"),
            (F.col("qz") + F.col("dz")).alias("cz"),
        )
        cand = queries.join(targets, ["cx", "cy", "cz"]).where(F.col("qid") != F.col("id"))
        cand = cand.select(
            "qid", "id",
            haversine_distance("qlat", "qlon", "lat", "lon").alias("dist"),
            _chord("qlat", "qlon", "lat", "lon").alias("chord"),
        )
        best = cand.groupBy("qid").agg(F.min(F.struct("dist", "id", "chord")).alias("b")).select(
            "qid", F.col("b.dist").alias("dist"), F.col("b.id").alias("nid"), F.col("b.chord").alias("chord")
        )
        done = best.where((F.col("chord") <= F.lit(width)) | F.lit(width >= 2.0)).checkpoint()
        settled.append(done)
        pending = pending.join(done, pending["id"] == done["qid"], "left_anti").checkpoint()
        if width >= 2.0 or pending.isEmpty():
            break
        width = min(2.0, width * 2)
    found = settled[0]
    for d in settled[1:]:
        found = found.unionByName(d)
    # every point of a location takes that location's nearest other location
    singles = tagged.where(F.col("n") == 1).join(found, F.col("id") == F.col("qid")).select(
        F.col("id").alias(id_col), F.col("nid").alias(near_col), F.col("dist").alias("distance_mi")
    )
    return singles.unionByName(shared)


def _chord(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    x1, y1, z1 = _unit(F.col(lat1), F.col(lon1))
    x2, y2, z2 = _unit(F.col(lat2), F.col(lon2))
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))
