"""Indicators derived from the two outputs: matrices, totals, rankings, maps.

All take the expanded trips (output 1) or the mean distances (output 2) as
DataFrames. Window functions are partitioned by (city, date[, origin]), so
each window holds at most one city-date's districts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.geo import haversine_km, ring_area_moments
from tripweave.session import materialize
from tripweave.sources.sinks import small_side

START, END = "start_polygon_name", "end_polygon_name"

# Trip-length bands in km: (label, lower bound inclusive, upper bound exclusive).
LENGTH_BANDS = [
    ("0-2", 0.0, 2.0), ("2-5", 2.0, 5.0), ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0), ("20-50", 20.0, 50.0), ("50+", 50.0, None),
]


def od_matrix(trips: DataFrame) -> DataFrame:
    """Total trips per city, date, origin and destination (short trips on the diagonal)."""
    return trips.groupBy("city", "date", START, END).agg(F.sum("trips").alias("trips"))


def od_matrix_wide(od: DataFrame, destinations: list[str]) -> DataFrame:
    """One row per (city, date, origin) with one column per listed destination."""
    return od.groupBy("city", "date", START).pivot(END, destinations).agg(F.sum("trips"))


def district_trip_totals(trips: DataFrame) -> DataFrame:
    """Trips made from each origin per date, and how many destinations they reach."""
    return trips.groupBy("city", "date", START).agg(
        F.sum("trips").alias("trips"), F.countDistinct(END).alias("destinations")
    )


def district_flow_balance(od: DataFrame) -> DataFrame:
    """Outflow, inflow and net flow of each district per date, between districts only."""
    between = od.where(F.col(START) != F.col(END))
    zero = F.lit(0.0)
    out_rows = between.select("city", "date", F.col(START).alias("district"),
                              F.col("trips").alias("outflow"), zero.alias("inflow"))
    in_rows = between.select("city", "date", F.col(END).alias("district"),
                             zero.alias("outflow"), F.col("trips").alias("inflow"))
    totals = out_rows.unionByName(in_rows).groupBy("city", "date", "district").agg(
        F.sum("outflow").alias("outflow"), F.sum("inflow").alias("inflow")
    )
    return totals.withColumn("net", F.col("inflow") - F.col("outflow"))


def top_destinations(od: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` destinations receiving most trips from each origin per date."""
    w = Window.partitionBy("city", "date", START).orderBy(F.desc("trips"), F.asc(END))
    ranked = od.where(F.col(START) != F.col(END)).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("city", "date", START, "rank", END, "trips")


def city_daily_trips(trips: DataFrame) -> DataFrame:
    """Per city and date: total trips, share of short trips, trip-weighted mean length."""
    known = F.col("length_km").isNotNull()
    daily = trips.groupBy("city", "date").agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(F.col("geometry").isNull(), F.col("trips")).otherwise(0.0)).alias("_short"),
        F.sum(F.when(known, F.col("length_km") * F.col("trips"))).alias("_num"),
        F.sum(F.when(known, F.col("trips"))).alias("_den"),
    )
    return daily.select(
        "city", "date", "trips",
        F.try_divide(F.col("_short"), F.col("trips")).alias("short_share"),
        F.try_divide(F.col("_num"), F.col("_den")).alias("mean_km"),
    )


def first_date(df: DataFrame) -> Column:
    """Earliest date of ``df`` as a scalar subquery (used when no date is given)."""
    return df.select(F.min("date")).scalar()


def trip_scatter(trips: DataFrame, date: str | None = None, min_km: float = 0.5,
                 max_trips: float = 10000.0) -> DataFrame:
    """Rows behind the distance-versus-trips plot for one date (earliest date by default)."""
    day = F.lit(date).cast("date") if date else first_date(trips)
    return trips.where(
        (F.col("date") == day) & (F.col("length_km") > min_km) & (F.col("trips") < max_trips)
    ).select("city", START, "length_km", "trips")


def trips_preview(trips: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` trip rows in a fixed order, numbered from 1."""
    order = [F.asc_nulls_first(c) for c in ("city", "date", START, END, "trips", "length_km")]
    head = trips.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn("rank", F.row_number().over(w)).select(
        "rank", START, END, "trips", "length_km", "date", "city"
    )


def distances_preview(distances: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` mean-distance rows in a fixed order, numbered from 1."""
    order = [F.asc_nulls_first(c) for c in ("city", "date", START, "avg_dist")]
    head = distances.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", F.col(START).alias("adm_region"), "avg_dist", "date", "city"
    )


def _band(km: Column) -> Column:
    expr = None
    for label, lo, hi in LENGTH_BANDS:
        test = (km >= lo) if hi is None else ((km >= lo) & (km < hi))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def trip_length_histogram(trips: DataFrame) -> DataFrame:
    """Trips per length band, with each band's share of its city-date."""
    banded = trips.where(F.col("length_km").isNotNull() & (F.col("length_km") >= 0)).withColumn(
        "band", _band(F.col("length_km"))
    )
    bands = banded.groupBy("city", "date", "band").agg(F.sum("trips").alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("city", "date"))
    return bands.withColumn("share", F.try_divide(F.col("trips"), total))


def weekday_weekend_distance(trips: DataFrame) -> DataFrame:
    """Trip-weighted mean length per district on weekdays and on weekends."""
    weekend = F.dayofweek("date").isin(1, 7)
    day_type = F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday"))
    rows = trips.where(F.col("length_km").isNotNull()).withColumn("day_type", day_type)
    return rows.groupBy("city", START, "day_type").agg(
        F.try_divide(F.sum(F.col("length_km") * F.col("trips")), F.sum("trips")).alias("mean_km"),
        F.countDistinct("date").alias("days"),
    )


def district_distance_ranking(distances: DataFrame) -> DataFrame:
    """Dense rank by mean distance (longest first) and percentile within each city-date."""
    group = Window.partitionBy("city", "date")
    desc = group.orderBy(F.desc("avg_dist"))
    asc = group.orderBy(F.asc("avg_dist"))
    n = F.count(F.lit(1)).over(group)
    below = F.rank().over(asc) - 1
    percentile = F.when(n <= 1, F.lit(0.0)).otherwise(below / (n - 1))
    return distances.select(
        "city", "date", START, "avg_dist",
        F.dense_rank().over(desc).cast("int").alias("rank"), percentile.alias("percentile"),
    )


def trip_change_vs_baseline(totals: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips of each district against its mean over the first ``days`` dates of the span."""
    start = first_date(totals)
    in_window = (F.col("date") >= start) & (F.col("date") < F.date_add(start, days))
    baseline = totals.where(in_window).groupBy("city", START).agg(F.avg("trips").alias("baseline"))
    after = totals.where(F.col("date") >= F.date_add(start, days))
    joined = after.join(baseline, ["city", START], "inner")
    change = F.when(F.col("baseline") == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("trips"), F.col("baseline")) - 1
    )
    return joined.select("city", "date", START, "trips", "baseline", change.alias("change"))


def common_dates(trips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dates on which every catalogued city has trip rows."""
    n_cities = catalog.select(F.countDistinct("city")).scalar()
    per_date = trips.groupBy("date").agg(F.countDistinct("city").alias("_n"))
    return per_date.where(F.col("_n") == n_cities).select("date", n_cities.cast("long").alias("n_cities"))


def district_centroids(shapes_cat: DataFrame) -> DataFrame:
    """Area-weighted planar centroid of each district name: ``city, start_polygon_name, lon, lat``."""
    m = shapes_cat.select("city", START, ring_area_moments(F.col("rings")).alias("m"))
    sums = m.groupBy("city", START).agg(
        F.sum("m.area").alias("area"), F.sum("m.mx").alias("mx"), F.sum("m.my").alias("my")
    )
    return sums.where(F.col("area") > 0).select(
        "city", START, (F.col("mx") / F.col("area")).alias("lon"), (F.col("my") / F.col("area")).alias("lat")
    )


def distance_map_layer(distances: DataFrame, shapes_cat: DataFrame, date: str | None = None) -> DataFrame:
    """Every catalogued polygon with its district's mean distance on one date."""
    day = F.lit(date).cast("date") if date else first_date(distances)
    on_day = distances.where(F.col("date") == day).select("city", START, "avg_dist")
    return shapes_cat.join(on_day, ["city", START], "left").select(
        "region_id", "city", START, "avg_dist", "rings"
    )


def distance_to_center(distances: DataFrame, shapes_cat: DataFrame, centres: DataFrame) -> DataFrame:
    """Mean distance of each district against the km from its centroid to the city centre."""
    cent = district_centroids(shapes_cat)
    centre = centres.select("city", F.col("longitude").alias("c_lon"), F.col("latitude").alias("c_lat"))
    geo = cent.join(small_side(centre), "city", "inner").select(
        "city", START, haversine_km(F.col("lon"), F.col("lat"), F.col("c_lon"), F.col("c_lat")).alias("center_km")
    )
    joined = distances.join(small_side(geo), ["city", START], "inner")
    ratio = F.when(F.col("center_km") == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("avg_dist"), F.col("center_km"))
    )
    return joined.select("city", "date", START, "avg_dist", "center_km", ratio.alias("ratio"))


def trip_length_quantiles(trips: DataFrame, probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                          buckets: int = 1024) -> DataFrame:
    """Trip-weighted quantiles of length per city and date.

    The quantile for ``p`` is the smallest length whose cumulative trip
    share reaches ``p``. It is found by refinement rather than by sorting a
    city-date's rows in one task: each pass splits every open value range
    into ``buckets`` equal buckets, sums trips per bucket (partial
    aggregation before the shuffle, so a hot city-date is spread over many
    tasks), and keeps the bucket in which the running share reaches ``p``,
    narrowed to its smallest and largest length. A range holding a single
    length is the answer. Windows run only over bucket sums, at most
    ``buckets`` rows per city-date and quantile. A range's smallest and largest
    length always fall into different buckets, so every pass narrows it.
    """
    rows = materialize(trips.where(F.col("length_km").isNotNull()).select(
        "city", "date", F.col("length_km").alias("x"), F.col("trips").alias("w")
    ))
    span = rows.groupBy("city", "date").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("w").alias("total")
    )
    ranges = span.select(
        "city", "date", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        "lo", "hi", F.lit(0.0).alias("below"), "total",
    )
    settled = []
    while True:
        ranges = materialize(ranges)
        settled.append(ranges.where(F.col("lo") == F.col("hi")).select("city", "date", "p", F.col("lo").alias("q")))
        ranges = ranges.where(F.col("lo") < F.col("hi"))
        if ranges.limit(1).count() == 0:
            break
        ranges = _narrow(rows, ranges, buckets)
    answers = settled[0]
    for more in settled[1:]:
        answers = answers.unionByName(more)
    names = [f"q{int(round(p * 100))}" for p in probs]
    return answers.groupBy("city", "date").agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(nm) for p, nm in zip(probs, names)]
    )


def _narrow(rows: DataFrame, ranges: DataFrame, buckets: int) -> DataFrame:
    """One refinement pass: the bucket of each open range where the share reaches ``p``."""
    keys = ["city", "date", "p", "below", "total"]
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    inside = rows.join(small_side(ranges), ["city", "date"]).where((x >= lo) & (x <= hi))
    k = F.least(F.floor((x - lo) / (hi - lo) * buckets), F.lit(buckets - 1)).cast("int")
    per_bucket = inside.groupBy(*keys, k.alias("k")).agg(
        F.sum("w").alias("bw"), F.min("x").alias("bmin"), F.max("x").alias("bmax")
    )
    running = Window.partitionBy("city", "date", "p").orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_bucket.withColumn("cum", F.col("below") + F.sum("bw").over(running))
    reached = F.col("cum") / F.col("total") >= F.col("p")
    # The first bucket that reaches p; if rounding leaves none, the last one.
    order = F.when(reached, F.col("k")).otherwise(F.lit(2 * buckets) - F.col("k"))
    pick = F.min_by(F.struct("bmin", "bmax", (F.col("cum") - F.col("bw")).alias("before")), order)
    chosen = cum.groupBy("city", "date", "p", "total").agg(pick.alias("b"))
    return chosen.select(
        "city", "date", "p", F.col("b.bmin").alias("lo"), F.col("b.bmax").alias("hi"),
        F.col("b.before").alias("below"), "total",
    )


def approx_distinct_origin_tiles(tiles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct origin tiles per city and date (HyperLogLog++)."""
    return tiles.groupBy("city", "date").agg(
        F.approx_count_distinct("start_quadkey", rsd).cast("long").alias("tiles")
    )


def tile_indicators(tiles: DataFrame, f1: DataFrame, f2: DataFrame) -> DataFrame:
    """Expanded trips and mean length per origin tile and date (tile changes only)."""
    k = ["city", "snapshot", START]
    moved = tiles.where(F.col("start_quadkey") != F.col("end_quadkey"))
    # Both factors are joined first, so the large feed is looked up once and not dealt by district.
    factors = f1.select(*k, "population_factor").join(f2.select(*k, "coverage_factor"), k, "left")
    joined = moved.join(small_side(factors), k, "left")
    same = F.coalesce(F.col(START) == F.col(END), F.lit(False))
    w = F.coalesce(F.col("n_crisis"), F.lit(0.0)) * F.col("population_factor") * F.when(
        same, F.col("coverage_factor")
    ).otherwise(F.lit(1.0))
    weighted = joined.withColumn("w", w)
    both = F.col("w").isNotNull() & F.col("length_km").isNotNull()
    per_tile = weighted.groupBy("city", "date", "start_quadkey").agg(
        F.sum("w").alias("trips"),
        F.sum(F.when(both, F.col("length_km") * F.col("w"))).alias("_num"),
        F.sum(F.when(both, F.col("w"))).alias("_den"),
    )
    avg = F.when(F.col("_den") != 0, F.try_divide(F.col("_num"), F.col("_den")))
    return per_tile.where(F.col("trips").isNotNull() & (F.col("trips") != 0)).select(
        "city", "date", "start_quadkey", "trips", avg.alias("avg_km")
    )


def slot_trip_profile(trips_all_slots: DataFrame) -> DataFrame:
    """Trips per city, date and daily slot, with each slot's share of the city-date.

    ``mean_km`` is the trip-weighted mean length over rows with a known
    length. The share window holds one city-date's slots (three rows) after
    the aggregation, never its trip rows.
    """
    known = F.col("length_km").isNotNull()
    per_slot = trips_all_slots.groupBy("city", "date", "slot").agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.sum("trips").alias("trips"),
        F.try_divide(F.sum(F.when(known, F.col("length_km") * F.col("trips"))),
                     F.sum(F.when(known, F.col("trips")))).alias("mean_km"),
    )
    day = Window.partitionBy("city", "date")
    return per_slot.select(
        "city", "date", "slot", "trip_rows", "trips", "mean_km",
        F.try_divide(F.col("trips"), F.sum("trips").over(day)).alias("day_share"),
    )
