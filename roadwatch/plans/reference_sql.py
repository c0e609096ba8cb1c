"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is a standalone statement over views named like the input
tables (``passages``, ``location_file``, ``name_file``, ``prior_state``). The
test suite runs them with DuckDB and compares the Spark results with them; they
are a specification, never an execution path.
"""

from __future__ import annotations

# Shared building blocks: normalised passages, valid sightings, decoded state,
# the camera dimension, and the end of the last ingest minute (run time).
_CTES = r"""
clean AS (
  SELECT passage_id, plate,
         CASE WHEN length(substr(passed_at, 1, 19)) = 19 AND substr(passed_at, 1, 4) <> '0000'
              THEN try_strptime(substr(passed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS passed_at,
         direction, device_id, lane, speed_raw,
         CASE WHEN regexp_full_match(trim(speed_raw), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(speed_raw) AS DOUBLE) END AS speed,
         ingested_at
  FROM passages
),
valid AS (SELECT * FROM clean WHERE passed_at IS NOT NULL),
sightings AS (
  SELECT * FROM valid WHERE plate IS NOT NULL AND plate NOT IN ('00000000', 'null')
),
state AS (
  SELECT row_key AS plate,
         CASE WHEN len(string_split(value, '|')) >= 3
               AND length(substr(string_split(value, '|')[2], 1, 19)) = 19
              THEN try_strptime(substr(string_split(value, '|')[2], 1, 19), '%Y-%m-%d %H:%M:%S') END AS passed_at,
         string_split(value, '|')[3] AS device_id
  FROM prior_state
),
good_state AS (SELECT * FROM state WHERE passed_at IS NOT NULL),
loc AS (
  SELECT string_split(line, chr(9))[1] AS device_id,
         arg_max(try_cast(trim(string_split(line, chr(9))[2], ' ' || chr(13)) AS DOUBLE), line_no) AS x,
         arg_max(try_cast(trim(string_split(line, chr(9))[3], ' ' || chr(13)) AS DOUBLE), line_no) AS y
  FROM location_file GROUP BY 1
),
names AS (
  SELECT string_split(line, chr(9))[1] AS device_id,
         arg_max(string_split(line, chr(9))[2], line_no) AS device_name
  FROM name_file GROUP BY 1
),
run_time AS (
  SELECT make_timestamp(CAST((floor(epoch_us(max(ingested_at)) / 60000000) + 1) * 60000000 AS BIGINT)) AS detected_at
  FROM passages
)
"""

_SEQUENCE = r"""
seq AS (
  SELECT plate, passed_at, device_id, 1 AS src FROM sightings
  UNION ALL
  SELECT plate, passed_at, device_id, 0 AS src FROM good_state
),
legs AS (
  SELECT plate,
         lag(passed_at) OVER w AS prev_passed_at,
         lag(device_id) OVER w AS prev_device_id,
         lag(src) OVER w AS prev_src,
         passed_at, device_id, src
  FROM seq
  WINDOW w AS (PARTITION BY plate ORDER BY src, passed_at, device_id)
),
"""

_SCORE = r"""
scored AS (
  SELECT l.plate, l.prev_passed_at, l.prev_device_id, l.passed_at, l.device_id,
         coalesce((abs(a.x - b.x) + abs(a.y - b.y)) * pi() * 6371 / 180, 0.0) AS distance_km,
         CAST(CASE WHEN epoch(l.passed_at) = epoch(l.prev_passed_at) THEN 10000000
              ELSE abs(epoch(l.passed_at) - epoch(l.prev_passed_at)) + 20 END AS BIGINT) AS gap_s,
         l.prev_src = 0 AS from_state
         {extra}
  FROM legs l
  LEFT JOIN loc a ON a.device_id = l.prev_device_id
  LEFT JOIN loc b ON b.device_id = l.device_id
  WHERE l.src = 1 AND l.prev_passed_at IS NOT NULL
),
scored2 AS (
  SELECT *, distance_km * 1000 / CAST(gap_s AS DOUBLE) AS speed_mps FROM scored
),
"""

_ALERTS = r"""
SELECT s.plate, s.prev_passed_at, s.prev_device_id, na.device_name AS prev_device_name,
       s.passed_at, s.device_id, nb.device_name AS device_name, s.speed_mps, {detected} AS detected_at
FROM scored2 s
LEFT JOIN names na ON na.device_id = s.prev_device_id
LEFT JOIN names nb ON nb.device_id = s.device_id
WHERE s.speed_mps > 30 AND s.distance_km > 3.0
"""

CLONE_ALERTS_SQL = (
    "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + "x AS (SELECT 1)\n"
    + _ALERTS.format(detected="(SELECT detected_at FROM run_time)")
)

CLONE_ALERTS_NO_STATE_SQL = CLONE_ALERTS_SQL.replace(
    "SELECT plate, passed_at, device_id, 0 AS src FROM good_state",
    "SELECT plate, passed_at, device_id, 0 AS src FROM good_state WHERE false",
)

# The one-minute replay: the ingest minute sorts first, the stored sighting before all.
CLONE_ALERTS_BY_MINUTE_SQL = (
    "WITH " + _CTES + "," + r"""
seq AS (
  SELECT plate, passed_at, device_id, 1 AS src,
         CAST(floor(epoch_us(ingested_at) / 60000000) AS BIGINT) AS ivl FROM sightings
  UNION ALL
  SELECT plate, passed_at, device_id, 0 AS src, NULL AS ivl FROM good_state
),
legs AS (
  SELECT plate,
         lag(passed_at) OVER w AS prev_passed_at,
         lag(device_id) OVER w AS prev_device_id,
         lag(src) OVER w AS prev_src,
         passed_at, device_id, src, ivl
  FROM seq
  WINDOW w AS (PARTITION BY plate ORDER BY ivl NULLS FIRST, passed_at, device_id)
),
""" + _SCORE.format(extra=", l.ivl") + "x AS (SELECT 1)\n"
    + _ALERTS.format(detected="make_timestamp((s.ivl + 1) * 60000000)")
)

# The batch result after each ingest minute that holds the plate, compared with those before and after.
ALERT_CHANGELOG_SQL = (
    "WITH " + _CTES + "," + r"""
stored AS (
  SELECT plate, passed_at, device_id, 1 AS src,
         min(CAST(floor(epoch_us(ingested_at) / 60000000) AS BIGINT)) AS minute
  FROM sightings GROUP BY plate, passed_at, device_id
  UNION ALL
  SELECT plate, passed_at, device_id, 0 AS src, -1 AS minute FROM good_state
),
steps AS (
  SELECT plate, minute AS step, lag(minute) OVER w AS step_before, lead(minute) OVER w AS step_after
  FROM (SELECT DISTINCT plate, minute FROM stored WHERE src = 1)
  WINDOW w AS (PARTITION BY plate ORDER BY minute)
),
legs AS (
  SELECT plate, step, step_before, step_after,
         lag(passed_at) OVER w AS prev_passed_at,
         lag(device_id) OVER w AS prev_device_id,
         lag(src) OVER w AS prev_src,
         passed_at, device_id, src
  FROM steps JOIN stored USING (plate)
  WHERE minute <= step
  WINDOW w AS (PARTITION BY plate, step ORDER BY src, passed_at, device_id)
),
""" + _SCORE.format(extra=", l.step, l.step_before, l.step_after") + r"""
alerts AS (
  SELECT DISTINCT plate, prev_passed_at, prev_device_id, passed_at, device_id, step, step_before, step_after, speed_mps
  FROM scored2 WHERE speed_mps > 30 AND distance_km > 3.0
),
changes AS (
  SELECT a.*, 'added' AS change, a.step AS changed FROM alerts a
  WHERE NOT EXISTS (FROM alerts b WHERE b.step = a.step_before AND b.plate = a.plate AND b.passed_at = a.passed_at
    AND b.device_id = a.device_id AND b.prev_passed_at = a.prev_passed_at AND b.prev_device_id = a.prev_device_id)
  UNION ALL
  SELECT a.*, 'withdrawn' AS change, a.step_after AS changed FROM alerts a
  WHERE a.step_after IS NOT NULL
    AND NOT EXISTS (FROM alerts b WHERE b.step = a.step_after AND b.plate = a.plate AND b.passed_at = a.passed_at
    AND b.device_id = a.device_id AND b.prev_passed_at = a.prev_passed_at AND b.prev_device_id = a.prev_device_id)
)
SELECT plate, prev_passed_at, prev_device_id, passed_at, device_id, change,
       make_timestamp((changed + 1) * 60000000) AS changed_at, speed_mps
FROM changes
"""
)

SCORED_LEGS_SQL = (
    "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + "x AS (SELECT 1)\n"
    + r"""
SELECT plate, prev_passed_at, prev_device_id, passed_at, device_id, distance_km, gap_s, speed_mps,
       (speed_mps > 30 AND distance_km > 3.0) AS is_alert, from_state
FROM scored2
"""
)

CLEAN_PASSAGES_SQL = "WITH " + _CTES + r"""
SELECT passage_id, plate, passed_at, direction, device_id, lane, speed_raw, speed, ingested_at FROM valid
"""

QUARANTINE_PASSAGES_SQL = "WITH " + _CTES + r"""
SELECT p.passage_id, p.plate, p.passed_at, p.direction, p.device_id, p.lane, p.speed_raw, p.ingested_at,
       CASE WHEN p.passed_at IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason
FROM passages p
WHERE NOT (length(substr(p.passed_at, 1, 19)) = 19
           AND try_strptime(substr(p.passed_at, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
   OR p.passed_at IS NULL
"""

SCAN_LAST_SEEN_SQL = "WITH " + _CTES + "SELECT plate, passed_at, device_id FROM good_state"

DEVICE_DIMENSION_SQL = "WITH " + _CTES + r"""
SELECT coalesce(l.device_id, n.device_id) AS device_id, l.x, l.y, n.device_name
FROM loc l FULL OUTER JOIN names n ON l.device_id = n.device_id
"""

DEVICE_DISTANCE_MATRIX_SQL = "WITH " + _CTES + r"""
SELECT a.device_id AS from_device_id, b.device_id AS to_device_id,
       (abs(a.x - b.x) + abs(a.y - b.y)) * pi() * 6371 / 180 AS distance_km
FROM loc a, loc b
"""

TRAFFIC_FLOW_SQL = "WITH " + _CTES + r"""
SELECT device_id, time_bucket(INTERVAL 1 minute, passed_at) AS minute,
       avg(speed) AS avg_speed, count(plate) AS vehicle_count
FROM valid
WHERE speed_raw IS DISTINCT FROM '0'
GROUP BY 1, 2
"""

COMPANION_INDEX_SQL = "WITH " + _CTES + r"""
SELECT device_id, direction, time_bucket(INTERVAL 1 minute, passed_at) AS minute,
       list_sort(list_distinct(list(plate))) AS plates
FROM sightings
GROUP BY 1, 2, 3
"""

LAST_SEEN_SQL = "WITH " + _CTES + r"""
, latest AS (
  SELECT plate, arg_max(passed_at, (passed_at, device_id)) AS passed_at,
         arg_max(device_id, (passed_at, device_id)) AS device_id
  FROM sightings GROUP BY plate
)
SELECT * FROM latest
UNION ALL
SELECT s.plate, s.passed_at, s.device_id FROM good_state s
WHERE s.plate NOT IN (SELECT plate FROM latest)
"""

RUN_COUNTS_SQL = "WITH " + _CTES + r"""
SELECT (SELECT count(*) FROM passages WHERE plate IS NOT NULL AND plate NOT IN ('00000000', 'null')) AS valid_passages,
       (SELECT count(DISTINCT device_id) * count(DISTINCT device_id) FROM loc WHERE x IS NOT NULL) AS device_pairs
"""

# Plate state stored per ingest day: the latest day holding the plate wins, even
# against a later event time stored on an earlier day; else the prior state.
SINK_LAST_SEEN_DAILY_SQL = "WITH " + _CTES + r"""
, per_day AS (
  SELECT plate, CAST(floor(epoch_us(ingested_at) / 86400000000) AS BIGINT) AS day_no,
         arg_max(passed_at, (passed_at, device_id)) AS passed_at,
         arg_max(device_id, (passed_at, device_id)) AS device_id
  FROM sightings GROUP BY plate, day_no
),
latest AS (
  SELECT plate, arg_max(passed_at, day_no) AS passed_at, arg_max(device_id, day_no) AS device_id
  FROM per_day GROUP BY plate
)
SELECT * FROM latest
UNION ALL
SELECT s.plate, s.passed_at, s.device_id FROM good_state s
WHERE s.plate NOT IN (SELECT plate FROM latest)
"""

# ---- reports ------------------------------------------------------------------------

_FLOW_ROWS = "valid WHERE speed_raw IS DISTINCT FROM '0'"
_ALERT_SET = "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + r"""
alerts AS (SELECT * FROM scored2 WHERE speed_mps > 30 AND distance_km > 3.0),
"""

FLOW_HOURLY_SQL = "WITH " + _CTES + f"""
SELECT device_id, time_bucket(INTERVAL 1 hour, passed_at) AS hour, avg(speed) AS avg_speed,
       count(plate) AS vehicle_count
FROM {_FLOW_ROWS} GROUP BY 1, 2
"""

DEVICE_DAILY_SQL = "WITH " + _CTES + r"""
SELECT device_id, CAST(passed_at AS DATE) AS day,
       count(CASE WHEN speed_raw IS DISTINCT FROM '0' THEN plate END) AS vehicle_count,
       avg(CASE WHEN speed_raw IS DISTINCT FROM '0' THEN speed END) AS avg_speed,
       count(DISTINCT CASE WHEN plate IS NOT NULL AND plate NOT IN ('00000000', 'null') THEN plate END) AS distinct_plates
FROM valid GROUP BY 1, 2
"""

_FLOW_CTE = f""",
flow AS (
  SELECT device_id, time_bucket(INTERVAL 1 minute, passed_at) AS minute, avg(speed) AS avg_speed,
         count(plate) AS vehicle_count
  FROM {_FLOW_ROWS} GROUP BY 1, 2
)
"""

FLOW_PEAK_MINUTES_SQL = "WITH " + _CTES + _FLOW_CTE + r"""
SELECT device_id, CAST(rank AS INTEGER) AS rank, minute, vehicle_count FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY vehicle_count DESC, minute) AS rank FROM flow
) WHERE rank <= 3
"""

FLOW_HOUR_OF_DAY_SQL = "WITH " + _CTES + f""",
hourly AS (
  SELECT device_id, time_bucket(INTERVAL 1 hour, passed_at) AS hour, count(plate) AS vehicle_count
  FROM {_FLOW_ROWS} GROUP BY 1, 2
)
SELECT device_id, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(DISTINCT CAST(hour AS DATE)) AS days,
       avg(vehicle_count) AS mean_vehicle_count, max(vehicle_count) AS max_vehicle_count
FROM hourly GROUP BY 1, 2
"""

_INDEX_CTE = r""",
cells AS (
  SELECT device_id, direction, time_bucket(INTERVAL 1 minute, passed_at) AS minute, plate
  FROM sightings GROUP BY ALL
),
pairs AS (
  SELECT a.plate AS plate_a, b.plate AS plate_b, count(*) AS shared_cells,
         min(a.minute) AS first_minute, max(a.minute) AS last_minute
  FROM cells a JOIN cells b
    ON a.device_id = b.device_id AND a.direction IS NOT DISTINCT FROM b.direction AND a.minute = b.minute
   AND a.plate < b.plate
  GROUP BY 1, 2 HAVING count(*) >= 3
)
"""

COMPANION_CELL_SIZES_SQL = "WITH " + _CTES + _INDEX_CTE + r"""
SELECT CAST(n AS INTEGER) AS plates_in_cell, count(*) AS cells
FROM (SELECT count(*) AS n FROM cells GROUP BY device_id, direction, minute) GROUP BY 1
"""

COMPANION_PAIRS_SQL = "WITH " + _CTES + _INDEX_CTE + "SELECT * FROM pairs"

TOP_COMPANIONS_SQL = "WITH " + _CTES + _INDEX_CTE + r"""
, both_ways AS (
  SELECT plate_a AS plate, plate_b AS companion, shared_cells FROM pairs
  UNION ALL SELECT plate_b, plate_a, shared_cells FROM pairs
)
SELECT plate, CAST(rank AS INTEGER) AS rank, companion, shared_cells FROM (
  SELECT *, row_number() OVER (PARTITION BY plate ORDER BY shared_cells DESC, companion) AS rank FROM both_ways
) WHERE rank <= 5
"""

CLONE_SUSPECTS_SQL = _ALERT_SET + r"""
ends AS (SELECT plate, prev_device_id AS d FROM alerts UNION ALL SELECT plate, device_id FROM alerts),
devs AS (SELECT plate, count(DISTINCT d) AS devices FROM ends GROUP BY 1)
SELECT a.plate, count(*) AS alerts, min(passed_at) AS first_alert_at, max(passed_at) AS last_alert_at,
       any_value(devs.devices) AS devices, max(speed_mps) AS max_speed_mps
FROM alerts a JOIN devs USING (plate) GROUP BY a.plate
"""

ALERT_DEVICE_PAIRS_SQL = _ALERT_SET + r"""
x AS (SELECT 1)
SELECT prev_device_id, device_id, count(*) AS alerts, count(DISTINCT plate) AS plates FROM alerts GROUP BY 1, 2
"""

TOP_ALERT_PLATES_SQL = _ALERT_SET + r"""
counts AS (SELECT plate, count(*) AS alerts FROM alerts GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, plate, alerts FROM (
  SELECT *, row_number() OVER (ORDER BY alerts DESC, plate) AS rank FROM counts
) WHERE rank <= 20
"""

ALERTS_HOURLY_SQL = _ALERT_SET + r"""
x AS (SELECT 1)
SELECT time_bucket(INTERVAL 1 hour, passed_at) AS hour, count(*) AS alerts, count(DISTINCT plate) AS plates
FROM alerts GROUP BY 1
"""

SAME_SECOND_CONFLICTS_SQL = _ALERT_SET + r"""
x AS (SELECT 1)
SELECT plate, passed_at, prev_device_id, device_id, distance_km FROM scored2
WHERE passed_at = prev_passed_at AND distance_km > 3.0
"""

ALERT_THRESHOLD_SWEEP_SQL = _ALERT_SET + r"""
grid AS (
  SELECT CAST(s AS DOUBLE) AS speed_threshold, CAST(d AS DOUBLE) AS distance_threshold
  FROM (VALUES (20), (25), (30), (35), (40)) v(s), (VALUES (1), (2), (3), (5)) w(d)
)
SELECT g.speed_threshold, g.distance_threshold,
       count(l.plate) AS alerts, count(DISTINCT l.plate) AS plates
FROM grid g LEFT JOIN scored2 l ON l.speed_mps > g.speed_threshold AND l.distance_km > g.distance_threshold
GROUP BY 1, 2
"""

HIDDEN_JUMPS_SQL = "WITH " + _CTES + r""",
seq AS (
  SELECT plate, passed_at, device_id, 1 AS src FROM sightings
  UNION ALL SELECT plate, passed_at, device_id, 0 AS src FROM good_state
),
w AS (
  SELECT plate, passed_at AS c_passed_at, device_id AS c_device_id, src,
         lag(device_id, 1) OVER o AS z_device_id,
         lag(passed_at, 2) OVER o AS a_passed_at, lag(device_id, 2) OVER o AS a_device_id
  FROM seq WINDOW o AS (PARTITION BY plate ORDER BY src, passed_at, device_id)
),
t AS (
  SELECT w.*, (abs(a.x - c.x) + abs(a.y - c.y)) * pi() * 6371 / 180 AS distance_km,
         CASE WHEN epoch(c_passed_at) = epoch(a_passed_at) THEN 10000000
              ELSE abs(epoch(c_passed_at) - epoch(a_passed_at)) + 20 END AS gap_s
  FROM w
  JOIN loc a ON a.device_id = w.a_device_id
  JOIN loc c ON c.device_id = w.c_device_id
  WHERE w.a_passed_at IS NOT NULL AND w.z_device_id NOT IN (SELECT device_id FROM loc)
)
SELECT plate, a_passed_at, a_device_id, z_device_id, c_passed_at, c_device_id, distance_km,
       distance_km * 1000 / gap_s AS speed_mps
FROM t WHERE distance_km * 1000 / gap_s > 30 AND distance_km > 3.0
"""

PLATE_ACTIVITY_SQL = "WITH " + _CTES + r"""
SELECT plate, count(*) AS sightings, count(DISTINCT CAST(passed_at AS DATE)) AS active_days,
       count(DISTINCT device_id) AS devices, min(passed_at) AS first_passed_at, max(passed_at) AS last_passed_at
FROM sightings GROUP BY 1
"""

PLATE_TRIPS_SQL = "WITH " + _CTES + r""",
o AS (
  SELECT plate, passed_at, device_id,
         lag(passed_at) OVER w AS prev_at
  FROM sightings WINDOW w AS (PARTITION BY plate ORDER BY passed_at, device_id)
),
s AS (
  SELECT *, CASE WHEN prev_at IS NULL OR epoch(passed_at) - epoch(prev_at) > 1800 THEN 1 ELSE 0 END AS st FROM o
),
n AS (
  SELECT *, sum(st) OVER (PARTITION BY plate ORDER BY passed_at, device_id
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no FROM s
)
SELECT plate, CAST(trip_no AS INTEGER) AS trip_no,
       min({'t': passed_at, 'd': device_id}).t AS start_at,
       min({'t': passed_at, 'd': device_id}).d AS start_device_id,
       max({'t': passed_at, 'd': device_id}).t AS end_at,
       max({'t': passed_at, 'd': device_id}).d AS end_device_id,
       count(*) AS sightings
FROM n GROUP BY 1, 2
"""

ORIGIN_DESTINATION_HOURLY_SQL = "WITH trips AS (" + PLATE_TRIPS_SQL + r""")
SELECT start_device_id, end_device_id, date_trunc('hour', start_at) AS hour,
       count(*) AS trips, count(DISTINCT plate) AS plates, avg(epoch(end_at) - epoch(start_at)) AS mean_duration_s
FROM trips WHERE end_at > start_at GROUP BY 1, 2, 3
"""

PASSAGE_FACTS_SQL = "WITH " + _CTES + r""",
first AS (
  SELECT *, row_number() OVER (PARTITION BY passage_id ORDER BY ingested_at, plate NULLS FIRST, passed_at,
           direction NULLS FIRST, device_id, lane NULLS FIRST, speed_raw NULLS FIRST) AS copy,
         upper(regexp_replace(plate, '^\s+|\s+$', '', 'g')) AS norm
  FROM valid
)
SELECT passage_id, CASE WHEN norm NOT IN ('', '00000000', 'NULL') THEN norm END AS plate, passed_at, direction,
       f.device_id, device_name, x, y, lane, speed, ingested_at
FROM first f LEFT JOIN loc ON f.device_id = loc.device_id LEFT JOIN names ON f.device_id = names.device_id
WHERE copy = 1
"""

DEVICE_PAIR_TRANSIT_SQL = _ALERT_SET + r"""
t AS (
  SELECT *, CAST(epoch(passed_at) - epoch(prev_passed_at) AS BIGINT) AS travel_s FROM scored2
  WHERE NOT from_state AND prev_device_id <> device_id
    AND prev_device_id IN (SELECT device_id FROM loc) AND device_id IN (SELECT device_id FROM loc)
)
SELECT prev_device_id, device_id, count(*) AS legs, avg(travel_s) AS mean_travel_s,
       min(travel_s) AS min_travel_s, any_value(distance_km) AS distance_km
FROM t WHERE travel_s BETWEEN 1 AND 1800 GROUP BY 1, 2
"""

PASSAGE_QUALITY_SQL = "WITH " + _CTES + r""",
r AS (
  SELECT p.*, row_number() OVER (PARTITION BY passage_id ORDER BY ingested_at) AS copy_no FROM passages p
)
SELECT device_id, CAST(ingested_at AS DATE) AS day, count(*) AS stored_rows,
       count(*) FILTER (WHERE NOT coalesce(length(substr(passed_at, 1, 19)) = 19
            AND try_strptime(substr(passed_at, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_time_rows,
       count(*) FILTER (WHERE plate = '00000000') AS placeholder_rows,
       count(*) FILTER (WHERE plate = 'null') AS null_text_rows,
       count(*) FILTER (WHERE plate IS NULL) AS missing_plate_rows,
       count(*) FILTER (WHERE speed_raw = '0') AS zero_speed_rows,
       count(*) FILTER (WHERE try_cast(trim(speed_raw) AS DOUBLE) IS NULL) AS unreadable_speed_rows,
       count(*) FILTER (WHERE copy_no > 1) AS repeat_rows
FROM r GROUP BY 1, 2
"""

DUPLICATE_PASSAGES_SQL = r"""
SELECT passage_id, count(*) AS copies,
       count(DISTINCT (plate, passed_at, direction, device_id, lane, speed_raw, ingested_at)) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM passages GROUP BY 1 HAVING count(*) > 1
"""

LATE_PASSAGES_SQL = "WITH " + _CTES + r"""
SELECT device_id, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at::TIMESTAMP >= time_bucket(INTERVAL 1 minute, passed_at) + INTERVAL 1 minute) AS late_rows,
       count(*) FILTER (WHERE ingested_at::TIMESTAMP < passed_at) AS early_rows,
       max(CAST(epoch(ingested_at::TIMESTAMP) - epoch(passed_at) AS BIGINT)) AS max_delay_s
FROM valid GROUP BY 1
"""

DEVICE_COVERAGE_SQL = "WITH " + _CTES + r"""
, dim AS (
  SELECT coalesce(l.device_id, n.device_id) AS device_id, l.x IS NOT NULL AS has_location,
         n.device_name IS NOT NULL AS has_name
  FROM loc l FULL OUTER JOIN names n ON l.device_id = n.device_id
),
per AS (
  SELECT device_id, count(*) AS stored_rows,
         count(*) FILTER (WHERE plate IS NOT NULL AND plate NOT IN ('00000000', 'null')) AS valid_rows
  FROM passages GROUP BY 1
)
SELECT per.device_id, coalesce(dim.has_location, false) AS has_location, coalesce(dim.has_name, false) AS has_name,
       stored_rows, valid_rows
FROM per LEFT JOIN dim USING (device_id)
WHERE NOT coalesce(dim.has_location, false) OR NOT coalesce(dim.has_name, false)
"""

DEVICE_CLOCK_FAULTS_SQL = "WITH " + _CTES + r"""
SELECT device_id, count(*) AS fault_rows, min(ingested_at) AS first_fault_at, max(ingested_at) AS last_fault_at
FROM valid WHERE abs(epoch(passed_at) - epoch(ingested_at::TIMESTAMP)) > 86400 GROUP BY 1
"""

DEVICE_OUTAGES_SQL = r"""
WITH t AS (SELECT DISTINCT device_id, ingested_at FROM passages),
g AS (SELECT device_id, lag(ingested_at) OVER (PARTITION BY device_id ORDER BY ingested_at) AS gap_start,
             ingested_at AS gap_end FROM t)
SELECT device_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_s
FROM g WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 1800
"""

EXPORT_FLOW_KV_SQL = "WITH " + _CTES + _FLOW_CTE + r"""
SELECT device_id || '-' || strftime(minute, '%Y-%m-%d-%H-%M') AS row_key,
       coalesce(CAST(avg_speed AS VARCHAR), 'null') || '-' || CAST(vehicle_count AS VARCHAR) AS value
FROM flow
"""

EXPORT_LAST_SEEN_KV_SQL = LAST_SEEN_SQL.replace(
    "SELECT * FROM latest\nUNION ALL",
    "SELECT plate AS row_key, plate || '|' || strftime(passed_at, '%Y-%m-%d %H:%M:%S') || '|' || device_id AS value FROM (SELECT * FROM latest\nUNION ALL",
).rstrip() + ")\n"

EXPORT_COMPANION_KV_SQL = "WITH " + _CTES + r"""
SELECT DISTINCT device_id || '-' || coalesce(direction, 'null') || '-' || strftime(time_bucket(INTERVAL 1 minute, passed_at), '%Y-%m-%d %H:%M') AS row_key,
       plate AS value
FROM sightings
"""

SQL_FLOW_KEY_SQL = "WITH " + _CTES + r"""
SELECT p.passage_id, p.device_id, p.passed_at AS passed_at_text,
       p.device_id || '-' || substr(replace(replace(p.passed_at, ':', '-'), ' ', '-'), 1, 16) AS flow_key
FROM passages p
WHERE length(substr(p.passed_at, 1, 19)) = 19
  AND try_strptime(substr(p.passed_at, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

SQL_TRAFFIC_FLOW_SQL = "WITH " + _CTES + r"""
, keyed AS (
  SELECT p.device_id || '-' || substr(replace(replace(p.passed_at, ':', '-'), ' ', '-'), 1, 16) AS flow_key,
         try_cast(trim(p.speed_raw) AS DOUBLE) AS speed, p.plate
  FROM passages p
  WHERE length(substr(p.passed_at, 1, 19)) = 19
    AND try_strptime(substr(p.passed_at, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND p.speed_raw IS DISTINCT FROM '0'
)
SELECT flow_key, avg(speed) AS avg_speed, count(plate) AS vehicle_count FROM keyed GROUP BY 1
"""

PLATE_VARIANTS_SQL = r"""
WITH r AS (
  SELECT plate, upper(regexp_replace(plate, '^\s+|\s+$', '', 'g')) AS plate_norm FROM passages WHERE plate IS NOT NULL
)
SELECT plate_norm, list_sort(list(DISTINCT plate)) AS variants, count(*) AS rows
FROM r WHERE plate_norm NOT IN ('00000000', 'NULL')
GROUP BY 1 HAVING count(DISTINCT plate) >= 2
"""

ANALYTIC_QUERIES = (
    "origin_destination_hourly",
    "flow_hourly",
    "device_daily",
    "flow_peak_minutes",
    "flow_hour_of_day",
    "companion_cell_sizes",
    "companion_pairs",
    "top_companions",
    "clone_suspects",
    "alert_device_pairs",
    "top_alert_plates",
    "alerts_hourly",
    "same_second_conflicts",
    "alert_threshold_sweep",
    "hidden_jumps",
    "plate_activity",
    "plate_trips",
    "device_pair_transit",
    "passage_quality",
    "duplicate_passages",
    "late_passages",
    "device_coverage",
    "device_clock_faults",
    "device_outages",
    "export_flow_kv",
    "export_last_seen_kv",
    "export_companion_kv",
    "sql_flow_key",
    "sql_traffic_flow",
    "plate_variants",
    "companion_groups",
    "flow_anomalies",
    "alert_confirmations",
)


# Plate state replaced by every one-minute ingest batch: the sighting with the
# greatest (ingest minute, passed_at, device_id) wins; else the prior state.
STREAM_LAST_SEEN_SQL = "WITH " + _CTES + r"""
, latest AS (
  SELECT plate,
         arg_max(passed_at, (floor(epoch_us(ingested_at) / 60000000), passed_at, device_id)) AS passed_at,
         arg_max(device_id, (floor(epoch_us(ingested_at) / 60000000), passed_at, device_id)) AS device_id
  FROM sightings GROUP BY plate
)
SELECT * FROM latest
UNION ALL
SELECT s.plate, s.passed_at, s.device_id FROM good_state s
WHERE s.plate NOT IN (SELECT plate FROM latest)
"""

# Legs alerting in only one of the one-batch run and the one-minute replay.
ALERT_CUT_DIFFERENCES_SQL = (
    "WITH batch AS (" + CLONE_ALERTS_SQL + "), minute AS (" + CLONE_ALERTS_BY_MINUTE_SQL + r"""),
b AS (SELECT DISTINCT plate, prev_passed_at, prev_device_id, passed_at, device_id FROM batch),
m AS (SELECT DISTINCT plate, prev_passed_at, prev_device_id, passed_at, device_id FROM minute)
SELECT *, 'batch_only' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM m)
UNION ALL
SELECT *, 'minute_only' AS side FROM (SELECT * FROM m EXCEPT SELECT * FROM b)
"""
)

EXPORT_ALERTS_KV_SQL = (
    "WITH a AS (" + CLONE_ALERTS_SQL + r""")
SELECT strftime(detected_at, '%Y-%m-%d %H:%M:%S') || '-' || plate AS row_key,
       strftime(prev_passed_at, '%Y-%m-%d %H:%M:%S') || '|' || prev_device_id || '|' || coalesce(prev_device_name, '')
       || '|' || strftime(passed_at, '%Y-%m-%d %H:%M:%S') || '|' || device_id || '|' || coalesce(device_name, '')
       || '|' || CAST(speed_mps AS VARCHAR) AS value
FROM a
"""
)

# Flow partials of the first ingest hour of the log.
TRAFFIC_FLOW_INTERVAL_SQL = "WITH " + _CTES + r"""
, b AS (SELECT make_timestamp(CAST(floor(epoch_us(min(ingested_at)) / 3600000000) * 3600000000 AS BIGINT)) AS t0 FROM passages)
SELECT device_id, time_bucket(INTERVAL 1 minute, passed_at) AS minute, avg(speed) AS avg_speed,
       count(plate) AS vehicle_count, coalesce(sum(speed), 0.0) AS speed_sum, count(speed) AS speed_n
FROM valid, b
WHERE speed_raw IS DISTINCT FROM '0'
  AND ingested_at::TIMESTAMP >= b.t0 AND ingested_at::TIMESTAMP < b.t0 + INTERVAL 1 hour
GROUP BY 1, 2
"""

# One run over the first ingest day with only the prior state before it.
RUN_INTERVAL_FIRST_DAY_SQL = CLONE_ALERTS_SQL.replace(
    "SELECT plate, passed_at, device_id, 1 AS src FROM sightings",
    "SELECT plate, passed_at, device_id, 1 AS src FROM sightings, "
    "(SELECT make_timestamp(CAST(floor(epoch_us(min(ingested_at)) / 86400000000) * 86400000000 AS BIGINT)) AS d0 "
    "FROM passages) b WHERE ingested_at::TIMESTAMP >= b.d0 AND ingested_at::TIMESTAMP < b.d0 + INTERVAL 1 day",
).replace(
    "(SELECT detected_at FROM run_time)",
    "(SELECT make_timestamp(CAST((floor(epoch_us(min(ingested_at)) / 86400000000) + 1) * 86400000000 AS BIGINT)) FROM passages)",
)

# ---- single steps ---------------------------------------------------------------------

SCAN_DEVICE_LOCATIONS_SQL = "WITH " + _CTES + "SELECT device_id, x, y FROM loc"
DEDUPE_DEVICES_SQL = SCAN_DEVICE_LOCATIONS_SQL
SCAN_DEVICE_NAMES_SQL = "WITH " + _CTES + "SELECT device_id, device_name FROM names"
FILTER_INGEST_INTERVAL_SQL = r"""
WITH b AS (SELECT make_timestamp(CAST(floor(epoch_us(min(ingested_at)) / 3600000000) * 3600000000 AS BIGINT)) AS t0 FROM passages)
SELECT p.* FROM passages p, b
WHERE p.ingested_at::TIMESTAMP >= b.t0 AND p.ingested_at::TIMESTAMP < b.t0 + INTERVAL 1 hour
"""
NORMALIZE_PASSAGES_SQL = CLEAN_PASSAGES_SQL
FILTER_MOVING_SQL = "WITH " + _CTES + r"""
SELECT passage_id, plate, passed_at, direction, device_id, lane, speed_raw, speed, ingested_at
FROM valid WHERE speed_raw IS DISTINCT FROM '0'
"""
FILTER_VALID_PLATES_SQL = "WITH " + _CTES + r"""
SELECT passage_id, plate, passed_at, direction, device_id, lane, speed_raw, speed, ingested_at FROM sightings
"""
PROJECT_FLOW_INPUT_SQL = "WITH " + _CTES + r"""
SELECT device_id, time_bucket(INTERVAL 1 minute, passed_at) AS minute, speed, plate
FROM valid WHERE speed_raw IS DISTINCT FROM '0'
"""
PROJECT_SIGHTINGS_SQL = "WITH " + _CTES + "SELECT plate, passed_at, device_id FROM sightings"
PLATE_LEGS_SQL = "WITH " + _CTES + "," + _SEQUENCE + r"""
x AS (SELECT 1)
SELECT plate, prev_passed_at, prev_device_id, passed_at, device_id, prev_src = 0 AS from_state
FROM legs WHERE src = 1 AND prev_passed_at IS NOT NULL
"""
JOIN_PRIOR_STATE_SQL = PLATE_LEGS_SQL.rstrip() + " AND prev_src = 0\n"
JOIN_LEG_DISTANCE_SQL = (
    "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + "x AS (SELECT 1)\n"
    + "SELECT plate, prev_passed_at, prev_device_id, passed_at, device_id, distance_km FROM scored2\n"
)
LEG_DISTANCE_SQL = JOIN_LEG_DISTANCE_SQL
LEG_GAP_SQL = (
    "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + "x AS (SELECT 1)\n"
    + "SELECT plate, prev_passed_at, passed_at, gap_s FROM scored2\n"
)
LEG_SPEED_SQL = (
    "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + "x AS (SELECT 1)\n"
    + "SELECT plate, prev_passed_at, prev_device_id, passed_at, device_id, speed_mps FROM scored2\n"
)
FILTER_IMPOSSIBLE_LEGS_SQL = SCORED_LEGS_SQL.rstrip() + "\nWHERE speed_mps > 30 AND distance_km > 3.0\n"
JOIN_DEVICE_NAMES_SQL = (
    "WITH " + _CTES + "," + _SEQUENCE + _SCORE.format(extra="") + "x AS (SELECT 1)\n"
    + _ALERTS.format(detected="NULL").replace(", NULL AS detected_at", "")
)
FLOW_KEY_SQL = "WITH " + _CTES + r"""
SELECT p.passage_id, p.device_id,
       p.device_id || '-' || substr(replace(replace(p.passed_at, ':', '-'), ' ', '-'), 1, 16) AS flow_key
FROM passages p
WHERE length(substr(p.passed_at, 1, 19)) = 19 AND substr(p.passed_at, 1, 4) <> '0000'
  AND try_strptime(substr(p.passed_at, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

STEP_QUERIES = (
    "scan_device_locations",
    "scan_device_names",
    "dedupe_devices",
    "filter_ingest_interval",
    "normalize_passages",
    "filter_moving",
    "filter_valid_plates",
    "project_flow_input",
    "project_sightings",
    "plate_legs",
    "join_prior_state",
    "join_leg_distance",
    "leg_distance",
    "leg_gap",
    "leg_speed",
    "filter_impossible_legs",
    "join_device_names",
    "flow_key",
)

# Convoys: every plate reachable through companion pairs, as a recursive closure.
COMPANION_GROUPS_SQL = "WITH RECURSIVE " + _CTES + _INDEX_CTE + r""",
edges AS (SELECT plate_a AS a, plate_b AS b FROM pairs UNION SELECT plate_b, plate_a FROM pairs),
reach(p, q) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.p, e.b FROM reach r JOIN edges e ON r.q = e.a
)
SELECT p AS plate, min(q) AS group_id, count(DISTINCT q) AS group_size FROM reach GROUP BY p
"""

# Camera-hours more than 3 standard deviations from the zero-filled hour-of-day profile.
FLOW_ANOMALIES_SQL = "WITH " + _CTES + f""",
hourly AS (
  SELECT device_id, time_bucket(INTERVAL 1 hour, passed_at) AS hour, count(plate) AS vehicle_count
  FROM {_FLOW_ROWS} GROUP BY 1, 2
),
days AS (SELECT DISTINCT device_id, CAST(hour AS DATE) AS day FROM hourly),
grid AS (
  SELECT d.device_id, CAST(d.day AS TIMESTAMP) + to_hours(h.h) AS hour
  FROM days d, (SELECT unnest(range(24)) AS h) h
),
dense AS (
  SELECT g.device_id, g.hour, coalesce(x.vehicle_count, 0) AS vehicle_count, hour(g.hour) AS hod
  FROM grid g LEFT JOIN hourly x ON x.device_id = g.device_id AND x.hour = g.hour
),
profile AS (
  SELECT device_id, hod, count(*) AS n, sum(vehicle_count) AS s, sum(vehicle_count * vehicle_count) AS ss
  FROM dense GROUP BY 1, 2
),
loo AS (
  SELECT d.device_id, d.hour, d.vehicle_count, p.n - 1 AS others,
         (p.s - d.vehicle_count) / (p.n - 1) AS expected,
         sqrt(greatest((p.ss - d.vehicle_count * d.vehicle_count) / (p.n - 1)
                       - ((p.s - d.vehicle_count) / (p.n - 1)) ^ 2, 0)) AS sd
  FROM dense d JOIN profile p USING (device_id, hod)
  WHERE p.n - 1 >= 3
)
SELECT device_id, hour, CAST(vehicle_count AS BIGINT) AS vehicle_count, expected,
       (vehicle_count - expected) / sd AS z_score
FROM loo WHERE sd > 1e-9 AND abs((vehicle_count - expected) / sd) > 3.0
"""

# An alerting jump a -> b followed at once by an alerting jump b -> c back to within 3 km of a.
ALERT_CONFIRMATIONS_SQL = "WITH " + _CTES + r""",
seq AS (
  SELECT plate, passed_at, device_id, 1 AS src FROM sightings
  UNION ALL SELECT plate, passed_at, device_id, 0 AS src FROM good_state
),
w AS (
  SELECT plate, passed_at AS c_passed_at, device_id AS c_device_id, src,
         lag(passed_at, 1) OVER o AS b_passed_at, lag(device_id, 1) OVER o AS b_device_id,
         lag(passed_at, 2) OVER o AS a_passed_at, lag(device_id, 2) OVER o AS a_device_id
  FROM seq WINDOW o AS (PARTITION BY plate ORDER BY src, passed_at, device_id)
),
t AS (
  SELECT w.*,
         coalesce((abs(a.x - b.x) + abs(a.y - b.y)) * pi() * 6371 / 180, 0.0) AS km1,
         coalesce((abs(b.x - c.x) + abs(b.y - c.y)) * pi() * 6371 / 180, 0.0) AS km2,
         (abs(a.x - c.x) + abs(a.y - c.y)) * pi() * 6371 / 180 AS back_km,
         CASE WHEN epoch(b_passed_at) = epoch(a_passed_at) THEN 10000000
              ELSE abs(epoch(b_passed_at) - epoch(a_passed_at)) + 20 END AS gap1,
         CASE WHEN epoch(c_passed_at) = epoch(b_passed_at) THEN 10000000
              ELSE abs(epoch(c_passed_at) - epoch(b_passed_at)) + 20 END AS gap2
  FROM w
  LEFT JOIN loc a ON a.device_id = w.a_device_id
  LEFT JOIN loc b ON b.device_id = w.b_device_id
  LEFT JOIN loc c ON c.device_id = w.c_device_id
  WHERE w.a_passed_at IS NOT NULL AND w.src = 1
)
SELECT plate, a_passed_at, a_device_id, b_passed_at, b_device_id, c_passed_at, c_device_id,
       km1 * 1000 / gap1 AS away_speed_mps, km2 * 1000 / gap2 AS back_speed_mps
FROM t
WHERE km1 * 1000 / gap1 > 30 AND km1 > 3.0 AND km2 * 1000 / gap2 > 30 AND km2 > 3.0 AND back_km <= 3.0
"""
