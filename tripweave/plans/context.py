"""Shared inputs of the jobs, built lazily from one folder of raw tables.

Each property is a DataFrame built on first use, so a job that needs only
the district feed never reads the population grid. Small tables shared by
many later plans (catalogued polygons and their grid index, district
populations, expansion factors) are computed once and checkpointed; the
large inputs (population points, feeds) stay plain plans that Catalyst
prunes and pushes filters into.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import expansion, population as pop
from tripweave.operators.spatial import DEFAULT_CELL_DEG, polygon_index
from tripweave.session import materialize
from tripweave.sources import feeds, tables
from tripweave.sources.population import normalise_population
from tripweave.sources.shapes import catalogued_shapes

MAIN_SLOT = "0800"
SLOTS = ("0000", "0800", "1600")


_SHARED: dict[tuple, "MobilityData"] = {}


def _stamp(root: str) -> tuple:
    stamps = []
    for name in sorted(tables.schemas.RAW_TABLES):
        path = tables.table_path(root, name)
        stamps.append(os.stat(path).st_mtime_ns if os.path.exists(path) else None)
    return tuple(stamps)


class MobilityData:
    """Lazily built DataFrames over the raw tables in ``root``."""

    @classmethod
    def shared(cls, spark: SparkSession, root: str, cell_deg: float = DEFAULT_CELL_DEG) -> "MobilityData":
        """One context per session, folder and version of the table files.

        Jobs run in the same session over the same unchanged tables reuse
        the checkpointed polygons, populations and factors; a changed file
        (new modification time) gives a fresh context.
        """
        key = (spark.sparkContext.applicationId, os.path.abspath(root), cell_deg, _stamp(root))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, root, cell_deg)
        return _SHARED[key]

    def __init__(self, spark: SparkSession, root: str, cell_deg: float = DEFAULT_CELL_DEG):
        self.spark = spark
        self.root = root
        self.cell_deg = cell_deg

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.read_city_catalog(self.spark, self.root)

    @cached_property
    def shapes(self) -> DataFrame:
        return self.raw("district_shapes")

    @cached_property
    def shapes_cat(self) -> DataFrame:
        return materialize(catalogued_shapes(self.shapes, self.catalog))

    @cached_property
    def city_index(self) -> DataFrame:
        return materialize(polygon_index(self.shapes_cat, ["city"], self.cell_deg,
                                         carry=["start_polygon_name"]))

    @cached_property
    def population(self) -> DataFrame:
        return normalise_population(self.raw("population_points"))

    @cached_property
    def admin_clean(self) -> DataFrame:
        return feeds.clean_feed(self.raw("admin_moves"), self.catalog, "adm")

    @cached_property
    def tiles_clean(self) -> DataFrame:
        return feeds.clean_feed(self.raw("tile_moves"), self.catalog, "tiles")

    def admin(self, slot: str | None = MAIN_SLOT) -> DataFrame:
        return feeds.slot_rows(self.admin_clean, slot)

    def tiles(self, slot: str | None = MAIN_SLOT) -> DataFrame:
        return feeds.slot_rows(self.tiles_clean, slot)

    @cached_property
    def clipped(self) -> DataFrame:
        return pop.clip_to_city_bbox(self.population, self.shapes_cat)

    @cached_property
    def assigned(self) -> DataFrame:
        return pop.assign_districts(self.clipped, self.shapes_cat, self.cell_deg, self.city_index)

    @cached_property
    def matched(self) -> DataFrame:
        return pop.points_in_districts(self.assigned)

    @cached_property
    def zonal_detail(self) -> DataFrame:
        return materialize(pop.zonal_detail(self.matched, self.shapes_cat))

    @cached_property
    def zonal(self) -> DataFrame:
        return self.zonal_detail.select(*pop.DISTRICT, "layer", "population")

    @cached_property
    def mobile(self) -> DataFrame:
        return materialize(pop.district_population(pop.population_layers_wide(self.zonal)))

    def f1(self, slot: str = MAIN_SLOT) -> DataFrame:
        return self._factor("f1", slot)

    def f2(self, slot: str = MAIN_SLOT) -> DataFrame:
        return self._factor("f2", slot)

    def _factor(self, which: str, slot: str) -> DataFrame:
        key = (which, slot)
        cache = self.__dict__.setdefault("_factors", {})
        if key not in cache:
            if which == "f1":
                df = expansion.population_factor(self.mobile, self.admin(slot))
            else:
                df = expansion.coverage_factor(expansion.intra_district_totals(self.admin(slot), self.tiles(slot)))
            cache[key] = materialize(df)
        return cache[key]

    def flows(self, slot: str = MAIN_SLOT) -> DataFrame:
        short = expansion.short_trips(expansion.short_trip_summary(self.tiles(slot)), self.f2(slot), self.f1(slot))
        return expansion.unfiltered_flows(expansion.inter_district_trips(self.admin(slot), self.f1(slot)), short)

    def trips(self, slot: str = MAIN_SLOT) -> DataFrame:
        return expansion.expanded_trips(self.flows(slot))

    def distances(self, slot: str = MAIN_SLOT) -> DataFrame:
        return expansion.mean_trip_distance(self.flows(slot))
