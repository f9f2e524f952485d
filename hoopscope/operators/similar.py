"""The players closest in style to every player, without comparing everybody with everybody.

Different players can have the same figures, so the search works on distinct
styles (rows of the z table).  Styles are dealt into cells, each around one
of them, its pivot.  By the triangle inequality a cell of radius ``r`` whose
pivot is ``d`` away holds nothing nearer than ``d - r``; nor can it hold
anything nearer than the boundary between the two pivots.  Every style first
looks into the two cells nearest to it and then only into those that may hold
something closer than what it found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopscope.operators.models import FEATURES
from hoopscope.operators.players import PLAYER_KEY
from hoopscope.sources.tables import written_once

BLOCK = 4096       # styles of a cell that one task compares at a time
VISITORS = 65536   # styles that look into a cell within one task
_CHUNK = 256


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of z values as the rows of a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate([np.zeros(0), *parts]).reshape(-1, len(FEATURES))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def _compare(k: int):
    """Group body: the ``k`` members of a part of a cell nearest to each of its visitors."""
    def run(table: pa.Table) -> pa.Table:
        visits = table["visits"].to_numpy()
        points, ids = _rows(table["z"]), table["style"].to_numpy()
        guests, members = np.nonzero(visits)[0], np.nonzero(~visits)[0]
        found = []
        for at in range(0, len(guests) if len(members) else 0, _CHUNK):
            part = guests[at:at + _CHUNK]
            far = _distances(points[part], points[members])
            far[ids[part][:, None] == ids[members]] = np.inf
            near = np.argpartition(far, min(k, len(members)) - 1, axis=1)[:, :k]
            guest, other = np.repeat(part, near.shape[1]), members[near.ravel()]
            real = ids[guest] != ids[other]
            guest, other = guest[real], other[real]
            # The quick distances choose; the ones returned are computed without cancellation.
            found.append((ids[guest], ids[other], np.sqrt(((points[guest] - points[other]) ** 2).sum(1))))
        columns = [np.concatenate([f[n] for f in found]) if found else np.zeros(0) for n in range(3)]
        return pa.table({"style": pa.array(columns[0].astype(np.int64)), "other": pa.array(columns[1].astype(np.int64)),
                         "distance": pa.array(columns[2].astype(float))})
    return run


def nearest_styles(styles: DataFrame, work: str, k: int, cells: int, reach: float) -> DataFrame:
    """The ``k`` nearest other styles of each: ``style``, ``other``, ``distance``.

    ``styles`` holds distinct ``z`` under unique numbers ``style``.  The pivots
    (at most ``cells``) are those with the smallest hashes.
    """
    spark = styles.sparkSession
    total = styles.count()
    pivots = np.array([r["z"] for r in styles.orderBy(F.xxhash64("z")).limit(min(cells, math.isqrt(total) + 1))
                       .select("z").collect()]).reshape(-1, len(FEATURES))
    if not total:
        return spark.createDataFrame([], "style bigint, other bigint, distance double")

    @F.pandas_udf("first int, second int, distance double")
    def place(z: pd.Series) -> pd.DataFrame:
        far = _distances(np.stack(z.to_numpy()), pivots)
        order = np.argsort(far, axis=1, kind="stable")[:, :2]
        return pd.DataFrame({"first": order[:, 0], "second": order[:, -1], "distance": far.min(axis=1)})

    placed = written_once(styles.select("style", "z", place("z").alias("at")).select("style", "z", "at.*"), f"{work}/cells")
    # One row per cell.
    held = placed.groupBy("first").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    radius, parts = np.full(len(pivots), -np.inf), np.ones(len(pivots), int)
    for row in held:
        radius[row["first"]], parts[row["first"]] = row["radius"], -(-row["n"] // BLOCK)
    groups = -(-total // VISITORS)
    parts_of = F.array(*[F.lit(int(n)) for n in parts])
    guests = F.pmod(F.hash("style"), F.lit(groups))
    members = placed.select(
        F.col("first").alias("cell"), F.pmod(F.xxhash64("style"), F.get(parts_of, F.col("first"))).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("guests"), "style", "z", F.lit(False).alias("visits"))

    def look(visits: DataFrame) -> DataFrame:
        """What the styles of ``visits`` (``cell``, ``style``, ``z``) find in the cells they look into."""
        spread = visits.select("cell", F.explode(F.sequence(F.lit(0), F.get(parts_of, F.col("cell")) - 1)).alias("part"),
                               guests.alias("guests"), "style", "z", F.lit(True).alias("visits"))
        return (members.unionByName(spread).groupBy("cell", "part", "guests")
                .applyInArrow(_compare(k), "style bigint, other bigint, distance double"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("style").orderBy("distance", "other")
        return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")

    own = F.explode(F.array_distinct(F.array("first", "second"))).alias("cell")
    first = written_once(best(look(placed.select(own, "style", "z"))), f"{work}/first")
    bound = first.groupBy("style").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("bound"))

    @F.pandas_udf("array<int>")
    def promising(z: pd.Series, home: pd.Series, second: pd.Series, bound: pd.Series) -> pd.Series:
        far, home = _distances(np.stack(z.to_numpy()), pivots), home.to_numpy()
        apart = np.maximum(_distances(pivots, pivots)[home], 1e-9)
        nearest = far[np.arange(len(far)), home][:, None]
        least = np.maximum(far - radius, (far ** 2 - nearest ** 2) / (2 * apart))
        wanted = (least <= reach * bound.fillna(np.inf).to_numpy()[:, None]) & np.isfinite(radius)
        wanted[np.arange(len(far)), home] = wanted[np.arange(len(far)), second.to_numpy()] = False
        return pd.Series([np.nonzero(row)[0] for row in wanted])

    more = (placed.join(bound, "style", "left")
            .select(F.explode(promising("z", "first", "second", "bound")).alias("cell"), "style", "z"))
    return best(first.unionByName(look(more)))


def similar_players(scaled: DataFrame, work: str, k: int = 5, cells: int = 1024, reach: float = 0.6) -> DataFrame:
    """For every player of the z table, the ``k`` others of smallest Euclidean distance.

    ``reach`` trades time for certainty: a cell is left out when its nearest
    possible place is farther than ``reach`` times the k-th distance found so
    far.  With 1 the result is exact; with the default about one neighbour in
    two hundred is replaced by a slightly farther one.  Distances are always
    those of the listed pair.  ``work`` is a shared folder for intermediate
    tables.  Fewer than ``k`` rows appear only where there are fewer other
    players.
    """
    players = scaled.select(*PLAYER_KEY, F.array(*[F.col(f) + F.lit(0.0) for f in FEATURES]).alias("z"))
    styles = written_once(players.select("z").distinct().withColumn("style", F.monotonically_increasing_id()), f"{work}/styles")
    players = written_once(players.join(styles, "z").select("style", *PLAYER_KEY), f"{work}/players")
    near = nearest_styles(styles, work, k, cells, reach)
    # However many players share a style, k + 1 of them suffice for everybody's list.
    place = Window.partitionBy("style").orderBy(*PLAYER_KEY)
    names = (players.withColumn("n", F.row_number().over(place)).where(F.col("n") <= k + 1)
             .groupBy("style").agg(F.collect_list(F.struct(*PLAYER_KEY)).alias("names")))
    listed = near.unionByName(styles.select("style", F.col("style").alias("other"), F.lit(0.0).alias("distance")))
    found = (listed.join(names.withColumnRenamed("style", "other"), "other")
             .groupBy("style").agg(F.flatten(F.collect_list(
                 F.transform("names", lambda who: F.struct("distance", who.alias("who"))))).alias("found")))
    oneself = F.struct(*PLAYER_KEY)
    others = F.slice(F.filter(F.array_sort("found"), lambda f: f["who"] != oneself), 1, k)
    return (players.join(found, "style").select(*PLAYER_KEY, F.posexplode(others).alias("rank", "it"))
            .select(*PLAYER_KEY, (F.col("rank") + 1).alias("rank"),
                    *[F.col(f"it.who.{c}").alias(f"similar_{c}") for c in PLAYER_KEY], "it.distance"))
