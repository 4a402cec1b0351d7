"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each constant states one job's result as plain SQL over views named after
the raw tables (``admin_moves``, ``tile_moves``, ``population_points``,
``district_shapes``, ``city_catalog``, ``city_centres``, ``pings``). The
tests run both the Spark job and this SQL and compare the rows; the SQL
is an independent restatement of the method, not how the jobs run.

``BASE`` holds the shared steps: cleaned feeds, normalised population,
point-in-polygon by explicit edge tests, district population, factors and
flows.
"""

from __future__ import annotations

_TS = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{4}}') THEN try_strptime({c}, '%Y-%m-%d %H%M')
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ')
END"""


def _clean(table: str, extra: str) -> str:
    ts = _TS.format(c="r.date_time")
    return f"""SELECT c.city, c.abrev, c.country,
    nullif(regexp_extract(r.file_path, '(\\d{{4}})\\.csv$', 1), '') AS slot,
    {ts} AS snapshot, CAST({ts} AS DATE) AS date,
    CASE WHEN r.start_polygon_name = 'NA' THEN NULL ELSE r.start_polygon_name END AS start_polygon_name,
    CASE WHEN r.end_polygon_name = 'NA' THEN NULL ELSE r.end_polygon_name END AS end_polygon_name,
    CASE WHEN isnan(r.length_km) THEN NULL ELSE r.length_km END AS length_km,
    CASE WHEN isnan(r.n_crisis) THEN NULL ELSE r.n_crisis END AS n_crisis,
    timezone('UTC', r.loaded_at) AS loaded_at, r.file_path, {extra}
  FROM {table} r JOIN cat c ON split_part(r.file_path, '/', 1) = c.abrev
  WHERE {ts} IS NOT NULL"""


BASE = f"""WITH
cat AS (SELECT DISTINCT ON (abrev) country, abrev, city FROM city_catalog),
admin_c AS ({_clean("admin_moves", "r.geometry")}),
tiles_c AS ({_clean("tile_moves", "r.start_quadkey, r.end_quadkey")}),
adm8 AS (SELECT * FROM admin_c WHERE slot = '0800'),
til8 AS (SELECT * FROM tiles_c WHERE slot = '0800'),
pop_keyed AS (
  SELECT file_name,
    nullif(regexp_extract(file_name, '^(.*)_[^_]*$', 1), '') AS country,
    CASE WHEN suffix(file_name, '_pop.csv') THEN 'total' WHEN suffix(file_name, '_5.csv') THEN 'under5'
         WHEN suffix(file_name, '_60.csv') THEN 'over60' END AS layer,
    longitude, latitude, population, population_2020
  FROM population_points),
two_value_files AS (
  SELECT DISTINCT file_name FROM pop_keyed WHERE layer = 'total' AND population_2020 IS NOT NULL),
pop_n AS (
  SELECT p.country, p.layer, p.longitude, p.latitude,
    CASE WHEN t.file_name IS NOT NULL THEN p.population_2020 ELSE p.population END AS value
  FROM pop_keyed p LEFT JOIN two_value_files t ON p.file_name = t.file_name
  WHERE p.layer IS NOT NULL AND p.country IS NOT NULL),
shp AS (
  SELECT s.region_id, s.city, c.country, s.start_polygon_name, s.rings
  FROM district_shapes s JOIN (SELECT DISTINCT ON (city) city, country FROM cat) c ON s.city = c.city),
pts AS (
  SELECT region_id, city, start_polygon_name, ri, pj, rings[ri][pj].lon AS x, rings[ri][pj].lat AS y
  FROM (SELECT region_id, city, start_polygon_name, rings, ri, generate_subscripts(rings[ri], 1) AS pj
        FROM (SELECT *, generate_subscripts(rings, 1) AS ri FROM shp))),
poly_box AS (
  SELECT region_id, city, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM pts GROUP BY ALL),
boxes AS (
  SELECT b.city, c.country, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
  FROM poly_box b JOIN (SELECT DISTINCT city, country FROM shp) c ON b.city = c.city GROUP BY ALL),
edges AS (
  SELECT a.region_id, a.city, a.start_polygon_name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM pts a JOIN pts b ON a.region_id = b.region_id AND a.ri = b.ri AND b.pj = a.pj + 1),
clipped AS MATERIALIZED (
  SELECT row_number() OVER () AS pid, b.city, p.country, p.layer, p.longitude, p.latitude, p.value
  FROM pop_n p JOIN boxes b ON p.country = b.country
   AND p.longitude > b.xmin AND p.longitude < b.xmax AND p.latitude > b.ymin AND p.latitude < b.ymax),
edge_tests AS (
  SELECT c.pid, e.region_id, e.start_polygon_name,
    sum(CASE WHEN ((e.y1 > c.latitude) <> (e.y2 > c.latitude))
              AND c.longitude < e.x1 + ((e.x2 - e.x1) * (c.latitude - e.y1)) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (c.latitude - e.y1) - (e.y2 - e.y1) * (c.longitude - e.x1) = 0
            AND c.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM clipped c JOIN edges e ON c.city = e.city GROUP BY ALL),
matched AS (
  SELECT c.pid, c.city, t.region_id, t.start_polygon_name, c.layer, c.longitude, c.latitude, c.value
  FROM edge_tests t JOIN clipped c ON t.pid = c.pid WHERE t.on_edge OR t.crossings % 2 = 1),
names AS (
  SELECT city, start_polygon_name, bool_or(len(flatten(rings)) = 0) AS no_geometry FROM shp GROUP BY ALL),
grid AS (
  SELECT n.city, n.start_polygon_name, n.no_geometry, l.layer
  FROM names n, (VALUES ('total'), ('under5'), ('over60')) l(layer)),
layer_sums AS (
  SELECT city, start_polygon_name, layer, count(*) AS n, count(value) AS nv, sum(value) AS s
  FROM matched GROUP BY ALL),
zonal AS (
  SELECT g.city, g.start_polygon_name, g.layer, g.no_geometry, s.n,
    CASE WHEN g.no_geometry THEN NULL WHEN s.n IS NULL THEN NULL WHEN s.n = s.nv THEN s.s END AS population
  FROM grid g LEFT JOIN layer_sums s
    ON g.city = s.city AND g.start_polygon_name = s.start_polygon_name AND g.layer = s.layer),
wide AS (
  SELECT city, start_polygon_name,
    max(CASE WHEN layer = 'total' THEN population END) AS pop_total,
    max(CASE WHEN layer = 'under5' THEN population END) AS pop_under5,
    max(CASE WHEN layer = 'over60' THEN population END) AS pop_over60
  FROM zonal GROUP BY ALL),
mobile AS (SELECT *, pop_total - pop_under5 - pop_over60 AS mobile_population FROM wide),
origin_tot AS (
  SELECT city, snapshot, start_polygon_name, coalesce(sum(n_crisis), 0) AS observed
  FROM adm8 WHERE start_polygon_name IS NOT NULL GROUP BY ALL),
f1 AS (
  SELECT m.city, s.snapshot, m.start_polygon_name, m.mobile_population, o.observed,
    CASE WHEN m.mobile_population IS NULL OR o.observed IS NULL OR o.observed = 0 THEN NULL
         ELSE m.mobile_population / o.observed END AS population_factor
  FROM mobile m JOIN (SELECT DISTINCT city, snapshot FROM adm8) s ON m.city = s.city
  LEFT JOIN origin_tot o ON o.city = m.city AND o.snapshot = s.snapshot AND o.start_polygon_name = m.start_polygon_name),
intra AS (
  SELECT t.city, t.snapshot, t.start_polygon_name, t.tile_intra, a.admin_intra
  FROM (SELECT city, snapshot, start_polygon_name, coalesce(sum(n_crisis), 0) AS tile_intra FROM til8
        WHERE start_polygon_name = end_polygon_name GROUP BY ALL) t
  LEFT JOIN (SELECT city, snapshot, start_polygon_name, coalesce(sum(n_crisis), 0) AS admin_intra FROM adm8
        WHERE start_polygon_name = end_polygon_name GROUP BY ALL) a
    ON a.city = t.city AND a.snapshot = t.snapshot AND a.start_polygon_name = t.start_polygon_name),
f2 AS (
  SELECT city, snapshot, start_polygon_name,
    CASE WHEN admin_intra IS NULL THEN NULL WHEN tile_intra = 0 THEN 1.0 ELSE admin_intra / tile_intra END AS coverage_factor
  FROM intra),
short_sum AS (
  SELECT city, snapshot, date, start_polygon_name, sum(coalesce(n_crisis, 0)) AS short_observed,
    sum(length_km * coalesce(n_crisis, 0)) / nullif(sum(CASE WHEN length_km IS NOT NULL THEN coalesce(n_crisis, 0) END), 0) AS length_km
  FROM til8 WHERE start_polygon_name = end_polygon_name AND start_quadkey <> end_quadkey GROUP BY ALL),
short AS (
  SELECT s.city, s.snapshot, s.date, s.start_polygon_name, f1.population_factor,
    s.short_observed * f2.coverage_factor * f1.population_factor AS trips, s.length_km
  FROM short_sum s
  LEFT JOIN f2 ON f2.city = s.city AND f2.snapshot = s.snapshot AND f2.start_polygon_name = s.start_polygon_name
  LEFT JOIN f1 ON f1.city = s.city AND f1.snapshot = s.snapshot AND f1.start_polygon_name = s.start_polygon_name),
inter AS (
  SELECT a.city, a.snapshot, a.date, a.geometry, a.start_polygon_name, a.end_polygon_name, a.length_km, a.n_crisis,
    f1.population_factor, a.n_crisis * f1.population_factor AS trips
  FROM adm8 a LEFT JOIN f1 ON f1.city = a.city AND f1.snapshot = a.snapshot AND f1.start_polygon_name = a.start_polygon_name
  WHERE a.start_polygon_name <> a.end_polygon_name),
flows AS (
  SELECT city, date, geometry, start_polygon_name, end_polygon_name, population_factor, trips, length_km FROM inter
  UNION ALL
  SELECT city, date, NULL, start_polygon_name, start_polygon_name, population_factor, trips, length_km FROM short),
trips AS (
  SELECT geometry, start_polygon_name, end_polygon_name, population_factor, trips, length_km, date, city
  FROM flows WHERE trips > 0),
distances AS (
  SELECT start_polygon_name, date, avg_dist, city FROM (
    SELECT city, date, start_polygon_name,
      CASE WHEN bool_or(coalesce(trips, 0) <> 0 AND length_km IS NULL) THEN NULL
           WHEN sum(coalesce(trips, 0)) = 0 THEN NULL
           ELSE sum(CASE WHEN coalesce(trips, 0) <> 0 THEN length_km * coalesce(trips, 0) END) / sum(coalesce(trips, 0)) END AS avg_dist
    FROM flows GROUP BY ALL)
  WHERE avg_dist IS NOT NULL AND avg_dist >= 0),
od AS (
  SELECT city, date, start_polygon_name, end_polygon_name, sum(trips) AS trips FROM trips GROUP BY ALL)
"""

INGEST_ADMIN_MOVES = BASE + "SELECT * FROM admin_c"
INGEST_TILE_MOVES = BASE + "SELECT * FROM tiles_c"
INGEST_POPULATION_GRID = BASE + "SELECT * FROM pop_n"
CITY_BBOX = BASE + "SELECT city, xmin, ymin, xmax, ymax FROM boxes"
CLIP_TO_CITY_BBOX = BASE + "SELECT city, country, layer, longitude, latitude, value FROM clipped"
POINTS_IN_DISTRICTS = BASE + (
    "SELECT city, region_id, start_polygon_name, layer, longitude, latitude, value FROM matched")
ZONAL_POPULATION = BASE + "SELECT city, start_polygon_name, layer, population FROM zonal"
POPULATION_LAYERS_WIDE = BASE + "SELECT * FROM wide"
DISTRICT_POPULATION = BASE + "SELECT * FROM mobile"
DISTRICTS_WITHOUT_POPULATION = BASE + """
SELECT m.city, m.start_polygon_name, m.mobile_population,
  CASE WHEN bool_or(z.no_geometry) THEN 'no_geometry' WHEN bool_or(z.n IS NULL) THEN 'missing_layer'
       WHEN bool_or(z.population IS NULL) THEN 'null_value' ELSE 'negative' END AS reason
FROM mobile m JOIN zonal z ON z.city = m.city AND z.start_polygon_name = m.start_polygon_name
WHERE m.mobile_population IS NULL OR m.mobile_population < 0
GROUP BY m.city, m.start_polygon_name, m.mobile_population"""
UNASSIGNED_POPULATION_POINTS = BASE + """
SELECT c.city, c.layer, count(*) AS points_in_box,
  count(*) FILTER (WHERE m.pid IS NULL) AS unassigned,
  coalesce(sum(c.value) FILTER (WHERE m.pid IS NULL), 0) AS unassigned_value
FROM clipped c LEFT JOIN (SELECT DISTINCT pid FROM matched) m ON c.pid = m.pid GROUP BY ALL"""
LOAD_DISTRICT_SHAPES = BASE + """
SELECT s.region_id, s.city, s.country, s.start_polygon_name, CAST(len(s.rings) AS INTEGER) AS n_rings,
  coalesce(len(s.rings) > 0
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(s.rings) AS r) WHERE len(r) < 4 OR r[1] <> r[len(r)])
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(flatten(s.rings)) AS p)
                    WHERE p.lon < -180 OR p.lon > 180 OR p.lat < -90 OR p.lat > 90), false) AS valid,
  b.xmin, b.ymin, b.xmax, b.ymax
FROM shp s LEFT JOIN poly_box b ON b.region_id = s.region_id"""
ORIGIN_TOTALS = BASE + "SELECT * FROM origin_tot"
INTRA_DISTRICT_TOTALS = BASE + "SELECT * FROM intra"
COVERAGE_FACTOR = BASE + "SELECT * FROM f2"
POPULATION_FACTOR = BASE + "SELECT * FROM f1"
CROSS_TILE_MOVES = BASE + """
SELECT city, slot, snapshot, start_polygon_name, start_quadkey, end_quadkey, length_km, n_crisis
FROM tiles_c WHERE start_polygon_name = end_polygon_name AND start_quadkey <> end_quadkey"""
SHORT_TRIP_SUMMARY = BASE + "SELECT city, snapshot, start_polygon_name, short_observed, length_km FROM short_sum"
SHORT_TRIPS = BASE + "SELECT city, snapshot, start_polygon_name, trips, length_km FROM short"
INTER_DISTRICT_TRIPS = BASE + """
SELECT city, snapshot, geometry, start_polygon_name, end_polygon_name, length_km, n_crisis, population_factor, trips
FROM inter"""
UNFILTERED_FLOWS = BASE + "SELECT * FROM flows"
EXPANDED_TRIPS = BASE + "SELECT * FROM trips"
MEAN_TRIP_DISTANCE = BASE + "SELECT * FROM distances"
PUBLISH_DASHBOARD_TABLES = BASE + (
    "SELECT start_polygon_name, end_polygon_name, trips, length_km, date, city FROM trips")
MOBILITY_BATCH_RUN = BASE + """
SELECT coalesce(t.city, d.city) AS city, coalesce(t.date, d.date) AS date,
  coalesce(t.trip_rows, 0) AS trip_rows, coalesce(t.total_trips, 0) AS total_trips,
  coalesce(d.distance_rows, 0) AS distance_rows
FROM (SELECT city, date, count(*) AS trip_rows, sum(trips) AS total_trips FROM trips GROUP BY ALL) t
FULL OUTER JOIN (SELECT city, date, count(*) AS distance_rows FROM distances GROUP BY ALL) d
  ON t.city = d.city AND t.date = d.date"""
OD_MATRIX = BASE + "SELECT * FROM od"
DISTRICT_TRIP_TOTALS = BASE + """
SELECT city, date, start_polygon_name, sum(trips) AS trips, count(DISTINCT end_polygon_name) AS destinations
FROM trips GROUP BY ALL"""
DISTRICT_FLOW_BALANCE = BASE + """
SELECT city, date, district, sum(outflow) AS outflow, sum(inflow) AS inflow, sum(inflow) - sum(outflow) AS net
FROM (SELECT city, date, start_polygon_name AS district, trips AS outflow, 0.0 AS inflow FROM od
      WHERE start_polygon_name <> end_polygon_name
      UNION ALL
      SELECT city, date, end_polygon_name, 0.0, trips FROM od WHERE start_polygon_name <> end_polygon_name)
GROUP BY ALL"""
TOP_DESTINATIONS = BASE + """
SELECT city, date, start_polygon_name, CAST(rank AS INTEGER) AS rank, end_polygon_name, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date, start_polygon_name
                               ORDER BY trips DESC, end_polygon_name ASC) AS rank
  FROM od WHERE start_polygon_name <> end_polygon_name)
WHERE rank <= 3"""
CITY_DAILY_TRIPS = BASE + """
SELECT city, date, sum(trips) AS trips,
  sum(CASE WHEN geometry IS NULL THEN trips ELSE 0 END) / sum(trips) AS short_share,
  sum(length_km * trips) FILTER (WHERE length_km IS NOT NULL) / sum(trips) FILTER (WHERE length_km IS NOT NULL) AS mean_km
FROM trips GROUP BY ALL"""
TRIP_SCATTER = BASE + """
SELECT city, start_polygon_name, length_km, trips FROM trips
WHERE date = (SELECT min(date) FROM trips) AND length_km > 0.5 AND trips < 10000"""
TRIPS_PREVIEW = BASE + """
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST, date NULLS FIRST,
         start_polygon_name NULLS FIRST, end_polygon_name NULLS FIRST,
         trips NULLS FIRST, length_km NULLS FIRST) AS INTEGER) AS rank,
  start_polygon_name, end_polygon_name, trips, length_km, date, city
FROM trips
ORDER BY rank LIMIT 6"""
TRIP_LENGTH_HISTOGRAM = BASE + """
SELECT city, date, band, trips, trips / sum(trips) OVER (PARTITION BY city, date) AS share FROM (
  SELECT city, date, band, sum(trips) AS trips
  FROM (SELECT *, CASE WHEN length_km < 2 THEN '0-2' WHEN length_km < 5 THEN '2-5' WHEN length_km < 10 THEN '5-10'
                       WHEN length_km < 20 THEN '10-20' WHEN length_km < 50 THEN '20-50' ELSE '50+' END AS band
        FROM trips WHERE length_km IS NOT NULL AND length_km >= 0)
  GROUP BY ALL)"""
WEEKDAY_WEEKEND_DISTANCE = BASE + """
SELECT city, start_polygon_name, day_type, sum(length_km * trips) / sum(trips) AS mean_km, count(DISTINCT date) AS days
FROM (SELECT *, CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
      FROM trips WHERE length_km IS NOT NULL)
GROUP BY ALL"""
DISTRICT_DISTANCE_RANKING = BASE + """
SELECT city, date, start_polygon_name, avg_dist,
  CAST(dense_rank() OVER (PARTITION BY city, date ORDER BY avg_dist DESC) AS INTEGER) AS rank,
  CASE WHEN count(*) OVER (PARTITION BY city, date) <= 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY city, date ORDER BY avg_dist ASC) - 1)
            / (count(*) OVER (PARTITION BY city, date) - 1) END AS percentile
FROM distances"""
TRIP_CHANGE_VS_BASELINE = BASE + """,
totals AS (SELECT city, date, start_polygon_name, sum(trips) AS trips FROM trips GROUP BY ALL),
first_day AS (SELECT min(date) AS d0 FROM totals),
base AS (SELECT city, start_polygon_name, avg(trips) AS baseline FROM totals, first_day
         WHERE date >= d0 AND date < d0 + 7 GROUP BY ALL)
SELECT t.city, t.date, t.start_polygon_name, t.trips, b.baseline,
  CASE WHEN b.baseline = 0 THEN NULL ELSE t.trips / b.baseline - 1 END AS change
FROM totals t JOIN base b ON b.city = t.city AND b.start_polygon_name = t.start_polygon_name, first_day
WHERE t.date >= d0 + 7"""
COMMON_DATES = BASE + """
SELECT date, (SELECT count(DISTINCT city) FROM city_catalog) AS n_cities FROM trips GROUP BY date
HAVING count(DISTINCT city) = (SELECT count(DISTINCT city) FROM city_catalog)"""
SNAPSHOT_PAIRING = BASE + """
SELECT city, snapshot, count(*) FILTER (WHERE feed = 'adm') AS admin_rows, count(*) FILTER (WHERE feed = 'tiles') AS tile_rows,
  CASE WHEN count(*) FILTER (WHERE feed = 'adm') > 0 AND count(*) FILTER (WHERE feed = 'tiles') > 0 THEN 'paired'
       WHEN count(*) FILTER (WHERE feed = 'adm') > 0 THEN 'admin_only' ELSE 'tiles_only' END AS status
FROM (SELECT city, snapshot, 'adm' AS feed FROM adm8 UNION ALL SELECT city, snapshot, 'tiles' FROM til8)
GROUP BY ALL"""
FEED_RECONCILIATION = BASE + """
SELECT city, snapshot,
  coalesce(sum(n_crisis) FILTER (WHERE feed = 'adm'), 0) AS admin_total,
  coalesce(sum(n_crisis) FILTER (WHERE feed = 'tiles'), 0) AS tile_total,
  (count(*) FILTER (WHERE feed = 'adm' AND n_crisis IS NULL)) / nullif(count(*) FILTER (WHERE feed = 'adm'), 0) AS admin_null_share,
  (count(*) FILTER (WHERE feed = 'tiles' AND n_crisis IS NULL)) / nullif(count(*) FILTER (WHERE feed = 'tiles'), 0) AS tile_null_share,
  coalesce(sum(n_crisis) FILTER (WHERE feed = 'adm'), 0) / nullif(coalesce(sum(n_crisis) FILTER (WHERE feed = 'tiles'), 0), 0) AS ratio
FROM (SELECT city, snapshot, n_crisis, 'adm' AS feed FROM admin_c UNION ALL SELECT city, snapshot, n_crisis, 'tiles' FROM tiles_c)
GROUP BY ALL"""
LATE_ROW_REPORT = BASE + """
SELECT feed, city, date, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('microsecond', snapshot, loaded_at) > 86400000000) AS late_rows,
  max(date_diff('microsecond', snapshot, loaded_at)) / 3600000000.0 AS max_lag_hours
FROM (SELECT 'adm' AS feed, city, date, snapshot, loaded_at FROM admin_c
      UNION ALL SELECT 'tiles', city, date, snapshot, loaded_at FROM tiles_c)
GROUP BY ALL"""
SNAPSHOT_COMPLETENESS = BASE + """,
rows_ AS (SELECT city, date, slot, 1 AS a, 0 AS t FROM admin_c UNION ALL SELECT city, date, slot, 0, 1 FROM tiles_c),
counts AS (SELECT city, date, slot, sum(a) AS admin_rows, sum(t) AS tile_rows FROM rows_ GROUP BY ALL),
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM rows_),
g AS (SELECT c.city, s.date, l.slot FROM (SELECT DISTINCT city FROM city_catalog) c, span s,
      (VALUES ('0000'), ('0800'), ('1600')) l(slot))
SELECT g.city, g.date, g.slot, coalesce(admin_rows, 0) > 0 AS has_admin, coalesce(tile_rows, 0) > 0 AS has_tiles,
  coalesce(admin_rows, 0) AS admin_rows, coalesce(tile_rows, 0) AS tile_rows
FROM g LEFT JOIN counts c ON c.city = g.city AND c.date = g.date AND c.slot = g.slot"""
NAME_MISMATCH_REPORT = BASE + """
SELECT feed, city, role, name, count(*) AS rows, coalesce(sum(n_crisis), 0) AS observed FROM (
  SELECT 'adm' AS feed, city, 'start' AS role, start_polygon_name AS name, n_crisis FROM admin_c
  UNION ALL SELECT 'adm', city, 'end', end_polygon_name, n_crisis FROM admin_c
  UNION ALL SELECT 'tiles', city, 'start', start_polygon_name, n_crisis FROM tiles_c
  UNION ALL SELECT 'tiles', city, 'end', end_polygon_name, n_crisis FROM tiles_c) r
WHERE name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM district_shapes s WHERE s.city = r.city AND s.start_polygon_name = r.name)
GROUP BY ALL"""
FEED_FILE_INVENTORY = BASE + """
SELECT f.file_path, split_part(f.file_path, '/', 1) AS abrev,
  nullif(regexp_extract(f.file_path, '^[^/]*/([^/]*)/', 1), '') AS feed, c.city,
  try_strptime(regexp_extract(f.file_path, '(\\d{4}_\\d{2}_\\d{2})_\\d{4}\\.csv$', 1), '%Y_%m_%d')::DATE AS file_date,
  nullif(regexp_extract(f.file_path, '(\\d{4})\\.csv$', 1), '') AS slot,
  count(*) AS rows, min(timezone('UTC', f.loaded_at)) AS first_loaded, max(timezone('UTC', f.loaded_at)) AS last_loaded
FROM (SELECT file_path, loaded_at FROM admin_moves UNION ALL SELECT file_path, loaded_at FROM tile_moves) f
LEFT JOIN cat c ON c.abrev = split_part(f.file_path, '/', 1)
GROUP BY f.file_path, c.city"""
DUPLICATE_FEED_ROWS = """
SELECT feed, file_path, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS extra FROM (
  SELECT 'adm' AS feed, file_path, count(*) AS copies FROM admin_moves
  GROUP BY geometry, date_time, start_polygon_name, end_polygon_name, length_km, n_crisis, file_path, loaded_at
  UNION ALL
  SELECT 'tiles', file_path, count(*) FROM tile_moves
  GROUP BY date_time, start_polygon_name, end_polygon_name, start_quadkey, end_quadkey, length_km, n_crisis, file_path, loaded_at)
GROUP BY ALL HAVING sum(copies) > count(*)"""
PING_QUALITY_REPORT = """
SELECT date, sum(copies) AS pings, coalesce(sum(copies) FILTER (WHERE longitude IS NULL OR latitude IS NULL), 0) AS no_fix,
  sum(copies) - count(*) AS repeats, coalesce(sum(copies) FILTER (WHERE accuracy_m > 100), 0) AS poor_accuracy,
  count(DISTINCT person_id) AS people
FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS date, person_id, ts, longitude, latitude, accuracy_m, count(*) AS copies
      FROM pings GROUP BY ALL)
GROUP BY date"""

# Zoom-14 quadkey of (longitude, latitude), digit = x bit + 2 * y bit.
_QUADKEY = """array_to_string(list_transform(range(13, -1, -1), lambda b:
    CAST(((tx >> b) & 1) + 2 * ((ty >> b) & 1) AS VARCHAR)), '')"""
PINGS_WITH_TILES = f"""
WITH located AS (
  SELECT person_id, timezone('UTC', ts) AS ts,
    CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 16384), 0), 16383) AS BIGINT) AS tx,
    CAST(least(greatest(floor((0.5 - ln((1 + sin(radians(least(greatest(latitude, -85.05112878), 85.05112878))))
         / (1 - sin(radians(least(greatest(latitude, -85.05112878), 85.05112878))))) / (4 * pi())) * 16384), 0), 16383) AS BIGINT) AS ty
  FROM pings WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
pq AS (SELECT person_id, ts, {_QUADKEY} AS quadkey FROM located),
win AS (
  SELECT *, time_bucket(INTERVAL 8 HOUR, ts, TIMESTAMP '1970-01-01') AS window_start FROM pq),
dw AS (
  SELECT person_id, window_start, quadkey,
    date_diff('microsecond', ts, coalesce(lead(ts) OVER (PARTITION BY person_id, window_start ORDER BY ts, quadkey),
                                          window_start + INTERVAL 8 HOUR)) AS dwell
  FROM win),
per_tile AS (SELECT person_id, window_start, quadkey, sum(dwell) AS dwell FROM dw GROUP BY ALL),
dominant AS (
  SELECT person_id, window_start, arg_min(quadkey, (-dwell, quadkey)) AS quadkey, max(dwell) / 1e6 AS dwell_seconds
  FROM per_tile GROUP BY ALL)
"""
PING_QUADKEYS = PINGS_WITH_TILES + "SELECT person_id, ts, quadkey FROM pq"
DOMINANT_TILE = PINGS_WITH_TILES + "SELECT * FROM dominant"
TILE_TRANSITIONS = PINGS_WITH_TILES + """
SELECT a.person_id, b.window_start AS snapshot, a.quadkey AS start_quadkey, b.quadkey AS end_quadkey
FROM dominant a JOIN dominant b ON a.person_id = b.person_id AND b.window_start = a.window_start + INTERVAL 8 HOUR"""



# Tile centre of a quadkey column as lon and lat (Web Mercator), null unless it is 1 to 23 digits 0-3.
_TILE_X = "list_sum(list_transform(range(1, length({q}) + 1), lambda i: (CAST(substr({q}, i, 1) AS INTEGER) % 2) * pow(2, length({q}) - i)))"
_TILE_Y = "list_sum(list_transform(range(1, length({q}) + 1), lambda i: (CAST(substr({q}, i, 1) AS INTEGER) // 2) * pow(2, length({q}) - i)))"


def _tile_centre(q: str, name: str) -> str:
    ok = f"regexp_full_match({q}, '[0-3]{{1,23}}')"
    t = f"(pi() * (1 - 2 * ({_TILE_Y.format(q=q)} + 0.5) / pow(2, length({q}))))"
    return (f"CASE WHEN {ok} THEN ({_TILE_X.format(q=q)} + 0.5) / pow(2, length({q})) * 360.0 - 180.0 END AS {name}_lon, "
            f"CASE WHEN {ok} THEN degrees(atan((exp({t}) - exp(-{t})) / 2)) END AS {name}_lat")


DELIVERED_LENGTH_CHECK = BASE + f""",
centres AS (
  SELECT city, date, length_km, start_quadkey, end_quadkey,
    {_tile_centre("start_quadkey", "a")}, {_tile_centre("end_quadkey", "b")}
  FROM tiles_c),
dist AS (
  SELECT city, date, length_km,
    CASE WHEN a_lon IS NULL OR b_lon IS NULL OR length(start_quadkey) <> length(end_quadkey) THEN NULL
         WHEN start_quadkey = end_quadkey THEN 0.0
         ELSE 2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(b_lat - a_lat) / 2), 2)
           + cos(radians(a_lat)) * cos(radians(b_lat)) * pow(sin(radians(b_lon - a_lon) / 2), 2))) END AS km
  FROM centres)
SELECT city, date, count(*) AS rows, count(*) FILTER (WHERE length_km IS NULL) AS missing_length,
  count(*) FILTER (WHERE km IS NULL) AS bad_quadkey,
  count(*) FILTER (WHERE abs(length_km - km) > 0.001) AS off_rows,
  max(abs(length_km - km)) AS max_gap_km
FROM dist GROUP BY ALL"""


def _base_for_slot(slot: str) -> str:
    """BASE with both feeds restricted to another daily slot."""
    return BASE.replace("slot = '0800'", f"slot = '{slot}'")


_SLOTS = ("0000", "0800", "1600")

EXPANDED_TRIPS_ALL_SLOTS = "\nUNION ALL\n".join(
    f"SELECT '{slot}' AS slot, * FROM ({_base_for_slot(slot)} SELECT * FROM trips)" for slot in _SLOTS
)

SLOT_TRIP_PROFILE = "WITH per_slot AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{slot}' AS slot, * FROM ({_base_for_slot(slot)}
  SELECT city, date, count(*) AS trip_rows, sum(trips) AS trips,
    sum(CASE WHEN length_km IS NOT NULL THEN length_km * trips END)
      / sum(CASE WHEN length_km IS NOT NULL THEN trips END) AS mean_km
  FROM trips GROUP BY ALL)""" for slot in _SLOTS
) + """)
SELECT city, date, slot, trip_rows, trips, mean_km, trips / sum(trips) OVER (PARTITION BY city, date) AS day_share
FROM per_slot"""

POPULATION_COVERAGE = BASE + """,
box AS (
  SELECT c.city, sum(c.value) AS box_population,
    sum(CASE WHEN c.pid IN (SELECT pid FROM matched) THEN c.value END) AS population_in_districts
  FROM clipped c WHERE c.layer = 'total' GROUP BY ALL),
dist AS (
  SELECT city, count(*) AS districts, count(*) FILTER (WHERE mobile_population >= 0) AS usable_districts
  FROM mobile GROUP BY ALL)
SELECT d.city, d.districts, d.usable_districts, d.usable_districts / d.districts AS usable_share,
  coalesce(b.box_population, 0.0) AS box_population,
  coalesce(b.population_in_districts, 0.0) AS population_in_districts,
  CASE WHEN coalesce(b.box_population, 0.0) = 0 THEN NULL
       ELSE coalesce(b.population_in_districts, 0.0) / b.box_population END AS coverage_share
FROM dist d LEFT JOIN box b ON d.city = b.city"""

ALL = {
    "ingest_admin_moves": INGEST_ADMIN_MOVES,
    "ingest_tile_moves": INGEST_TILE_MOVES,
    "ingest_population_grid": INGEST_POPULATION_GRID,
    "load_district_shapes": LOAD_DISTRICT_SHAPES,
    "city_bbox": CITY_BBOX,
    "clip_to_city_bbox": CLIP_TO_CITY_BBOX,
    "points_in_districts": POINTS_IN_DISTRICTS,
    "zonal_population": ZONAL_POPULATION,
    "population_layers_wide": POPULATION_LAYERS_WIDE,
    "district_population": DISTRICT_POPULATION,
    "districts_without_population": DISTRICTS_WITHOUT_POPULATION,
    "unassigned_population_points": UNASSIGNED_POPULATION_POINTS,
    "origin_totals": ORIGIN_TOTALS,
    "intra_district_totals": INTRA_DISTRICT_TOTALS,
    "coverage_factor": COVERAGE_FACTOR,
    "population_factor": POPULATION_FACTOR,
    "cross_tile_moves": CROSS_TILE_MOVES,
    "short_trip_summary": SHORT_TRIP_SUMMARY,
    "short_trips": SHORT_TRIPS,
    "inter_district_trips": INTER_DISTRICT_TRIPS,
    "unfiltered_flows": UNFILTERED_FLOWS,
    "expanded_trips": EXPANDED_TRIPS,
    "mean_trip_distance": MEAN_TRIP_DISTANCE,
    "publish_dashboard_tables": PUBLISH_DASHBOARD_TABLES,
    "merge_trip_partitions": EXPANDED_TRIPS,
    "mobility_batch_run": MOBILITY_BATCH_RUN,
    "mobility_incremental_refresh": MOBILITY_BATCH_RUN,
    "od_matrix": OD_MATRIX,
    "district_trip_totals": DISTRICT_TRIP_TOTALS,
    "district_flow_balance": DISTRICT_FLOW_BALANCE,
    "top_destinations": TOP_DESTINATIONS,
    "city_daily_trips": CITY_DAILY_TRIPS,
    "trip_scatter": TRIP_SCATTER,
    "trips_preview": TRIPS_PREVIEW,
    "trip_length_histogram": TRIP_LENGTH_HISTOGRAM,
    "weekday_weekend_distance": WEEKDAY_WEEKEND_DISTANCE,
    "district_distance_ranking": DISTRICT_DISTANCE_RANKING,
    "trip_change_vs_baseline": TRIP_CHANGE_VS_BASELINE,
    "common_dates": COMMON_DATES,
    "snapshot_pairing": SNAPSHOT_PAIRING,
    "feed_reconciliation": FEED_RECONCILIATION,
    "late_row_report": LATE_ROW_REPORT,
    "snapshot_completeness": SNAPSHOT_COMPLETENESS,
    "name_mismatch_report": NAME_MISMATCH_REPORT,
    "feed_file_inventory": FEED_FILE_INVENTORY,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS,
    "ping_quality_report": PING_QUALITY_REPORT,
    "ping_quadkeys": PING_QUADKEYS,
    "dominant_tile": DOMINANT_TILE,
    "tile_transitions": TILE_TRANSITIONS,
    "expanded_trips_all_slots": EXPANDED_TRIPS_ALL_SLOTS,
    "slot_trip_profile": SLOT_TRIP_PROFILE,
    "population_coverage": POPULATION_COVERAGE,
    "delivered_length_check": DELIVERED_LENGTH_CHECK,
}
