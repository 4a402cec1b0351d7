"""District polygons from delivered shapefiles.

A delivery holds sets of files that share a name: ``.shp`` with the polygons, ``.dbf`` with their attributes and ``.prj`` with the coordinate
system. The files of a set meet by name, and each set is decoded where it lies, so any number of sets are read at once.
Only sets in plain WGS 84 degrees are used, and only complete ones: a file cut off on its way would lose districts without a sign.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.sources.sinks import small_side

# Ship this module's functions to Python workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_FILE, OTHER_SYSTEM = "missing_file", "other_coordinate_system"
WRONG_LENGTH, UNEQUAL_RECORDS, MISSING_FIELDS, DAMAGED = "wrong_length", "unequal_records", "missing_fields", "damaged_records"

NAME = r"^(.*)\.([^.]*)$"
# How the two dialects of well-known text name unprojected WGS 84.
WGS_84 = r'^\s*GEOG(CS|CRS|RAPHICCRS)\s*\[\s*"(GCS_WGS_1984|WGS 84|WGS_1984)"'
# Polygons, also with heights or measures; those follow the points and are not needed.
POLYGONS = (5, 15, 25)
FIELDS = ("city", "start_poly")

POINT = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
DECODED = "stem string, reason string, record int, city string, start_polygon_name string, rings array<array<struct<lon: double, lat: double>>>"


def polygon_records(data: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """The points (n x 2) of each record of a .shp file, and where its rings start. A record without geometry has neither."""
    found, at = [], 100
    while at < len(data):
        size = 2 * struct.unpack_from(">i", data, at + 4)[0]
        kind = struct.unpack_from("<i", data, at + 8)[0]
        if size < 4 or at + 8 + size > len(data) or kind not in (0, *POLYGONS):
            raise ValueError(f"no polygon record at byte {at}")
        if kind:
            parts, points = struct.unpack_from("<2i", data, at + 44)
            found.append((np.frombuffer(data, "<f8", 2 * points, at + 52 + 4 * parts).reshape(-1, 2), np.frombuffer(data, "<i4", parts, at + 52)))
        else:
            found.append((np.empty((0, 2)), np.empty(0, np.int32)))
        at += 8 + size
    return found


def attribute_records(data: bytes, names: tuple[str, ...]) -> list[tuple[str, ...]] | None:
    """The named text fields of each record of a .dbf file, without the spaces that pad them; None if one is missing."""
    count, start, size = struct.unpack_from("<IHH", data, 4)
    fields, at, offset = {}, 32, 1
    while at + 32 <= start and data[at] != 0x0D:
        fields[data[at : at + 11].split(b"\0")[0].decode("utf-8", "replace")] = slice(offset, offset + data[at + 16])
        at, offset = at + 32, offset + data[at + 16]
    if any(n not in fields for n in names):
        return None
    rows = (data[start + i * size : start + (i + 1) * size] for i in range(count))
    return [tuple(row[fields[n]].decode("utf-8", "replace").rstrip(" ") for n in names) for row in rows]


def _whole(shp: bytes, dbf: bytes) -> bool:
    """Whether both files are as long as their headers state. A .dbf file may have one more byte to mark its end."""
    if len(shp) < 100 or len(dbf) < 32:
        return False
    count, start, size = struct.unpack_from("<IHH", dbf, 4)
    return len(shp) == 2 * struct.unpack_from(">i", shp, 24)[0] and 0 <= len(dbf) - start - count * size <= 1


def decode_set(stem: str, shp: bytes, dbf: bytes) -> pa.RecordBatch:
    """The records of one set, or one row with the reason why it can't be used."""
    reason, shapes, names = None, [], []
    if not _whole(shp, dbf):
        reason = WRONG_LENGTH
    else:
        try:
            shapes, names = polygon_records(shp), attribute_records(dbf, FIELDS)
            reason = MISSING_FIELDS if names is None else UNEQUAL_RECORDS if len(shapes) != len(names) else None
        except (ValueError, struct.error):
            reason = DAMAGED
    if reason:
        shapes, names = [(np.empty((0, 2)), np.empty(0, np.int32))], [(None, None)]
    points = np.concatenate([np.empty((0, 2)), *(p for p, _ in shapes)])
    before = np.cumsum([0, *(len(p) for p, _ in shapes)])
    ring_starts = np.concatenate([*(starts + b for (_, starts), b in zip(shapes, before[:-1], strict=True)), [len(points)]]).astype(np.int32)
    ends = np.cumsum([0, *(len(starts) for _, starts in shapes)]).astype(np.int32)
    rings = pa.ListArray.from_arrays(pa.array(ring_starts), pa.StructArray.from_arrays([pa.array(points[:, i]) for i in (0, 1)], fields=list(POINT)))
    n = len(shapes)
    return pa.RecordBatch.from_arrays(
        [pa.array([stem] * n, pa.string()), pa.array([reason] * n, pa.string()), pa.array(range(1, n + 1), pa.int32()), *(pa.array([r[i] for r in names], pa.string()) for i in (0, 1)),
         pa.ListArray.from_arrays(pa.array(ends), rings)], ["stem", "reason", "record", "city", "start_polygon_name", "rings"])


def boundary_records(files: DataFrame) -> DataFrame:
    """Every polygon record of the delivered sets (``path, content``), and one row with a ``reason`` for each unusable set.

    ``record`` counts from 1 in its file. ``rings`` holds all rings in stored order, and is empty for a record without geometry.
    """
    kind = F.lower(F.regexp_extract("path", NAME, 2))
    named = files.select(F.when(F.col("path").rlike(NAME), F.regexp_extract("path", NAME, 1)).otherwise(F.col("path")).alias("stem"), kind.alias("kind"), "content")
    sets = named.groupBy("stem").agg(*[F.max(F.when(F.col("kind") == k, F.col("content"))).alias(k) for k in ("shp", "dbf", "prj")])
    reason = F.when(F.col("shp").isNull() | F.col("dbf").isNull() | F.col("prj").isNull(), MISSING_FILE).when(~F.col("prj").cast("string").rlike(WGS_84), OTHER_SYSTEM)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield decode_set(*(batch.column(c)[row].as_py() for c in ("stem", "shp", "dbf")))

    checked = sets.withColumn("reason", reason)
    decoded = checked.where("reason is null").select("stem", "shp", "dbf").mapInArrow(decode, DECODED)
    return decoded.unionByName(checked.where("reason is not null").select("stem", "reason"), allowMissingColumns=True)


def catalogued_boundaries(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``stem, record, city, start_polygon_name, rings`` of the usable records whose city is in the catalogue (exact text)."""
    usable = records.where("reason is null").select("stem", "record", "city", "start_polygon_name", "rings")
    return usable.join(small_side(catalog.select("city").distinct()), "city", "left_semi").select("stem", "record", "city", "start_polygon_name", "rings")


def rejected_sets(records: DataFrame) -> DataFrame:
    """``stem, reason`` of the sets that can't be used."""
    return records.where("reason is not null").select("stem", "reason")
