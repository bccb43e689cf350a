"""DuckDB statements that state what the launch queries return.

The shared prefix parses the landed documents with DuckDB's JSON functions:
invalid bodies are left out and the latest fetch of each document counts.
"""

_DOCS = r"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, doc_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM space_api WHERE json_valid(body) AND json_type(body) = 'OBJECT') WHERE rn = 1),
l AS (
  SELECT doc_id, CAST(body->>'$.flight_number' AS BIGINT) AS flight_number, body->>'$.date_utc' AS date_utc,
         CAST(body->>'$.success' AS BOOLEAN) AS success, body->>'$.rocket' AS rocket,
         body->>'$.launchpad' AS launchpad,
         CAST(body->'$.payloads' AS VARCHAR[]) AS payloads,
         coalesce(json_array_length(body, '$.cores'), 0) AS n_cores,
         body->>'$.cores[0].core' AS core, CAST(body->>'$.cores[0].flight' AS INTEGER) AS flight,
         CAST(body->>'$.cores[0].gridfins' AS BOOLEAN) AS gridfins,
         CAST(body->>'$.cores[0].reused' AS BOOLEAN) AS reused,
         CAST(body->>'$.cores[0].legs' AS BOOLEAN) AS legs, body->>'$.cores[0].landpad' AS landpad,
         CAST(body->>'$.cores[0].landing_success' AS BOOLEAN) AS landing_success,
         CAST(body->>'$.cores[0].landing_attempt' AS BOOLEAN) AS landing_attempt,
         body->>'$.cores[0].landing_type' AS landing_type
  FROM latest WHERE endpoint = 'launches'),
pay AS (SELECT doc_id, CAST(body->>'$.mass_kg' AS DOUBLE) AS mass_kg, body->>'$.orbit' AS orbit,
               body->>'$.customers[0]' AS customer FROM latest WHERE endpoint = 'payloads'),
cor AS (SELECT doc_id, CAST(body->>'$.block' AS DOUBLE) AS block, CAST(body->>'$.reuse_count' AS INTEGER) AS reuse_count,
               body->>'$.serial' AS serial FROM latest WHERE endpoint = 'cores'),
roc AS (SELECT doc_id, body->>'$.name' AS name FROM latest WHERE endpoint = 'rockets'),
pad AS (SELECT doc_id, body->>'$.name' AS name, CAST(body->>'$.latitude' AS DOUBLE) AS latitude,
               CAST(body->>'$.longitude' AS DOUBLE) AS longitude FROM latest WHERE endpoint = 'launchpads')
"""

_LOG = _DOCS + r""",
pm AS (SELECT l.doc_id, sum(p.mass_kg) AS payload_mass_kg,
              arg_min(p.customer, x.pos) AS customer
       FROM l, unnest(l.payloads) WITH ORDINALITY AS x(pid, pos)
       LEFT JOIN pay p ON p.doc_id = x.pid GROUP BY l.doc_id),
log AS (
  SELECT l.flight_number, CAST(substr(l.date_utc, 1, 10) AS DATE) AS date,
    CASE WHEN c.block IS NOT NULL THEN r.name || ' block ' ||
         CASE WHEN c.block = floor(c.block) THEN CAST(CAST(c.block AS BIGINT) AS VARCHAR) ELSE CAST(c.block AS VARCHAR) END
         ELSE r.name END AS booster_version,
    pd.name AS launch_site, pm.payload_mass_kg, pm.customer,
    CASE WHEN l.success IS NULL THEN NULL WHEN l.success THEN 'Success' ELSE 'Failure' END AS mission_outcome,
    CASE WHEN l.n_cores < 1 OR NOT coalesce(l.landing_attempt, false) THEN 'No attempt'
         ELSE (CASE WHEN l.landing_success IS NULL THEN 'Unknown' WHEN l.landing_success THEN 'Success' ELSE 'Failure' END)
              || CASE l.landing_type WHEN 'ASDS' THEN ' (drone ship)' WHEN 'RTLS' THEN ' (ground pad)'
                                     WHEN 'Ocean' THEN ' (ocean)' ELSE '' END END AS landing_outcome
  FROM l LEFT JOIN roc r ON r.doc_id = l.rocket LEFT JOIN pad pd ON pd.doc_id = l.launchpad
  LEFT JOIN cor c ON c.doc_id = l.core LEFT JOIN pm ON pm.doc_id = l.doc_id
  WHERE l.date_utc IS NOT NULL)
"""

_RECORDS = _DOCS + r""",
rec AS (
  SELECT row_number() OVER (ORDER BY l.date_utc, l.flight_number, l.doc_id) AS flightnumber,
    CAST(substr(l.date_utc, 1, 10) AS DATE) AS date, r.name AS boosterversion, p.mass_kg AS payloadmass,
    p.orbit, pd.name AS launchsite,
    (CASE WHEN l.landing_success IS NULL THEN 'None' WHEN l.landing_success THEN 'True' ELSE 'False' END)
      || ' ' || coalesce(l.landing_type, 'None') AS outcome,
    l.flight AS flights, l.gridfins, l.reused, l.legs, l.landpad AS landingpad,
    c.block, c.reuse_count AS reusedcount, c.serial, pd.longitude, pd.latitude
  FROM l LEFT JOIN roc r ON r.doc_id = l.rocket LEFT JOIN pad pd ON pd.doc_id = l.launchpad
  LEFT JOIN pay p ON p.doc_id = l.payloads[1] LEFT JOIN cor c ON c.doc_id = l.core
  WHERE l.n_cores = 1 AND len(l.payloads) = 1
    AND CAST(substr(l.date_utc, 1, 10) AS DATE) <= DATE '2020-11-13'
    AND r.name IS DISTINCT FROM 'Kestrel 1'),
recs AS (
  SELECT CAST(flightnumber AS INTEGER) AS flightnumber, date, boosterversion,
    coalesce(payloadmass, (SELECT avg(payloadmass) FROM rec)) AS payloadmass, orbit, launchsite, outcome,
    flights, gridfins, reused, legs, landingpad, block, reusedcount, serial, longitude, latitude
  FROM rec),
lab AS (SELECT *, CAST(CASE WHEN starts_with(outcome, 'False') OR starts_with(outcome, 'None') THEN 0 ELSE 1 END
                        AS INTEGER) AS class FROM recs)
"""

LAUNCH_RECORDS_SQL = _RECORDS + "SELECT * FROM recs"

LABEL_LANDING_OUTCOMES_SQL = _RECORDS + "SELECT * FROM lab"

LAUNCH_SUCCESS_RATES_SQL = _RECORDS + """
SELECT dimension, value, count(*) AS launches, avg(class) AS rate,
       sqrt(avg(class) * (1 - avg(class)) / count(*)) AS stderr
FROM (SELECT 'orbit' AS dimension, orbit AS value, class FROM lab
      UNION ALL SELECT 'year', CAST(year(date) AS VARCHAR), class FROM lab
      UNION ALL SELECT 'launchsite', launchsite, class FROM lab)
WHERE value IS NOT NULL GROUP BY dimension, value
"""

SUCCESS_BREAKDOWN_SQL = _RECORDS + """
SELECT launchsite AS label, CAST(sum(class) AS BIGINT) AS launches FROM lab
WHERE payloadmass BETWEEN 0 AND 10000 GROUP BY launchsite
"""

PAYLOAD_SLICE_SQL = _RECORDS + """
SELECT flightnumber, launchsite, payloadmass, class, boosterversion AS booster_category FROM lab
WHERE payloadmass BETWEEN 0 AND 10000
"""

LAUNCH_MAP_CELLS_SQL = _RECORDS + """
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       launchsite, count_if(class = 1) AS successes, count_if(class = 0) AS failures
FROM lab WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""

LAUNCHPAD_DISTANCES_SQL = _DOCS + """,
p AS (SELECT * FROM pad WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.doc_id AS a_id, a.name AS from_site, b.name AS to_site,
        6373.0 * 2 * atan2(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)),
          sqrt(1 - (pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))
        AS distance_km
      FROM p a JOIN p b ON a.doc_id <> b.doc_id)
SELECT from_site, to_site, distance_km,
       row_number() OVER (PARTITION BY a_id ORDER BY distance_km, to_site) = 1 AS nearest
FROM d
"""

NEAREST_LANDMARKS_SQL = _DOCS + """,
d AS (SELECT a.doc_id AS site_id, a.name AS site, m.kind, m.landmark_id, m.name AS landmark_name,
        6373.0 * 2 * asin(least(1, sqrt(pow(sin((radians(m.latitude) - radians(a.latitude)) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(m.latitude)) * pow(sin((radians(m.longitude) - radians(a.longitude)) / 2), 2))))
        AS distance_km
      FROM pad a JOIN landmarks m ON abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
                                 AND abs(m.latitude) <= 90 AND abs(m.longitude) <= 180)
SELECT site_id, site, kind, landmark_id, landmark_name, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY site_id, kind ORDER BY distance_km, landmark_id) = 1
"""

LAUNCH_LOG_SQL = _LOG + "SELECT * FROM log"

LAUNCH_SITES_SQL = _LOG + "SELECT DISTINCT launch_site FROM log WHERE launch_site IS NOT NULL"

LAUNCHES_BY_SITE_PREFIX_SQL = _LOG + """
SELECT * FROM log WHERE starts_with(lower(launch_site), 'cape') ORDER BY date, flight_number LIMIT 5
"""

CUSTOMER_PAYLOAD_SQL = _LOG + """
SELECT CAST(sum(payload_mass_kg) AS DOUBLE) AS total_payload_mass FROM log WHERE customer = 'Orbitline Systems'
"""

BOOSTER_MEAN_PAYLOAD_SQL = _LOG + """
SELECT avg(payload_mass_kg) AS avg_payload_mass FROM log WHERE booster_version = 'Kestrel 9 block 3'
"""

FIRST_LANDING_DATE_SQL = _LOG + """
SELECT min(date) AS first_date FROM log WHERE landing_outcome = 'Success (ground pad)'
"""

BOOSTERS_IN_PAYLOAD_RANGE_SQL = _LOG + """
SELECT flight_number, booster_version FROM log
WHERE landing_outcome = 'Success (drone ship)' AND payload_mass_kg > 4000 AND payload_mass_kg < 6000
"""

MISSION_OUTCOME_COUNTS_SQL = _LOG + """
SELECT mission_outcome, count(mission_outcome) AS total FROM log GROUP BY mission_outcome
"""

MAX_PAYLOAD_BOOSTERS_SQL = _LOG + """
SELECT flight_number, booster_version, payload_mass_kg FROM log
WHERE payload_mass_kg = (SELECT max(payload_mass_kg) FROM log)
"""

FAILED_LANDINGS_BY_MONTH_SQL = _LOG + """
SELECT flight_number, strftime(date, '%m') AS month_name, landing_outcome, booster_version, launch_site
FROM log WHERE year(date) = 2015 AND landing_outcome = 'Failure (drone ship)'
"""

LANDING_OUTCOME_RANKING_SQL = _LOG + """
SELECT landing_outcome, count(*) AS outcome_count,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS outcome_rank
FROM log WHERE date BETWEEN DATE '2010-06-04' AND DATE '2017-03-20' GROUP BY landing_outcome
"""

SCATTER_BINS_SQL = _RECORDS + """,
st AS (SELECT min(flightnumber) x0, max(flightnumber) x1, min(payloadmass) y0, max(payloadmass) y1 FROM lab
       WHERE payloadmass IS NOT NULL)
SELECT CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(floor((flightnumber - x0) / ((x1 - x0) / 10.0)) + 1, 10) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(floor((payloadmass - y0) / ((y1 - y0) / 10.0)) + 1, 10) END AS INTEGER) AS y_bin,
       class, count(*) AS rows
FROM lab, st WHERE payloadmass IS NOT NULL GROUP BY ALL
"""
