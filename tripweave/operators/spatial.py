"""Point-in-polygon join on a grid index.

Catalyst has no spatial index: a join on a containment test alone plans as a
nested loop. Here each polygon is listed under every grid cell its box
touches, which turns the join into an equi-join on ``(keys, cell)``. The
index is a dimension (one row per cell with the polygons that touch it) and
is broadcast when its row count is small, so the large point table streams
through without a shuffle; a larger index is shuffled and adaptive execution
splits hot cells. The exact test (box, then the even-odd rule with edges
included) runs only against the few candidates of the point's cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.geo import edges_contain, has_no_geometry, ring_edges, rings_box
from tripweave.sources.sinks import small_side

# Side of an index cell in degrees (about 5 km at the equator).
DEFAULT_CELL_DEG = 0.05


def polygon_index(polygons: DataFrame, key_cols: list[str], cell_deg: float = DEFAULT_CELL_DEG,
                  carry: list[str] | None = None) -> DataFrame:
    """Grid index of polygons: ``key_cols, _cx, _cy, candidates``.

    ``polygons`` needs ``region_id``, ``rings`` and the ``key_cols`` and
    ``carry`` columns; polygons without geometry are left out.
    """
    carry = carry or []
    box = rings_box(F.col("rings"))
    cell = F.lit(cell_deg)
    cols = list(dict.fromkeys(["region_id", *carry]))
    base = polygons.where(~has_no_geometry(F.col("rings"))).select(
        *key_cols, *[c for c in cols if c not in key_cols],
        *[box[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")],
        ring_edges(F.col("rings")).alias("edges"),
    )
    cells = base.withColumn(
        "_cx", F.explode(F.sequence(F.floor(F.col("xmin") / cell), F.floor(F.col("xmax") / cell)))
    ).withColumn(
        "_cy", F.explode(F.sequence(F.floor(F.col("ymin") / cell), F.floor(F.col("ymax") / cell)))
    )
    candidate = F.struct(*cols, "xmin", "ymin", "xmax", "ymax", "edges")
    return cells.groupBy(*key_cols, "_cx", "_cy").agg(F.collect_list(candidate).alias("candidates"))


def with_matches(points: DataFrame, index: DataFrame, x: str, y: str, key_cols: list[str],
                 cell_deg: float = DEFAULT_CELL_DEG, carry: list[str] | None = None) -> DataFrame:
    """``points`` plus ``matches``: the polygons containing each point (possibly empty).

    Every point row is kept exactly once; ``matches`` is an array of
    ``struct<region_id, *carry>``.
    """
    carry = carry or []
    cell = F.lit(cell_deg)
    px, py = F.col(x), F.col(y)
    keyed = points.withColumn("_cx", F.floor(px / cell)).withColumn("_cy", F.floor(py / cell))
    joined = keyed.join(small_side(index), [*key_cols, "_cx", "_cy"], "left")

    def inside(c: Column) -> Column:
        in_box = (px >= c["xmin"]) & (px <= c["xmax"]) & (py >= c["ymin"]) & (py <= c["ymax"])
        return in_box & edges_contain(c["edges"], px, py)

    fields = list(dict.fromkeys(["region_id", *carry]))
    found = F.filter(F.coalesce(F.col("candidates"), F.array()), inside)
    matches = F.transform(found, lambda c: F.struct(*[c[f].alias(f) for f in fields]))
    return joined.select(*points.columns, matches.alias("matches"))


def explode_matches(matched: DataFrame, fields: list[str]) -> DataFrame:
    """One row per (point row, matching polygon), polygon fields flattened."""
    rest = [c for c in matched.columns if c != "matches"]
    return matched.select(*rest, F.explode("matches").alias("_m")).select(
        *[c for c in rest if c not in fields], *[F.col("_m")[f].alias(f) for f in fields]
    )
