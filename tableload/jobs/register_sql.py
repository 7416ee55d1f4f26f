"""Reference SQL for the register jobs, used by the tests as independent
statements of what each job returns.

Written for DuckDB over the same Parquet tables, registered as views under
their names. Each statement is shaped differently from the Spark plan (NOT
EXISTS instead of anti joins, recursive CTEs instead of driver-side graph walks,
window numbering instead of range partitions).
"""

SPRING_FEED_CONFORMED_SQL = """
SELECT t_id, t_basket, CAST(NULL AS VARCHAR) AS t_ili_tid, code, name, municipality, kind,
       CAST(round(yield_lpm, 2) AS DECIMAL(10,2)) AS yield_lpm, elevation_m, geometry,
       'active' AS status, CAST(NULL AS BIGINT) AS overflow_to, tags, remarks, valid_from,
       CAST(NULL AS TIMESTAMP) AS updated_at
FROM spring_feed"""

CAPTURE_SNAPSHOT_CONFORMED_SQL = """
SELECT t_id, t_basket, spring_ref, capture_no, kind, depth_m,
       CAST(round_even(built_year, 0) AS INTEGER) AS built_year, geometry, remarks
FROM capture_feed"""

MEASUREMENT_FEED_CONFORMED_SQL = """
SELECT t_id, t_basket, spring_ref, measured_at, flow_lpm, temperature_c, conductivity_us,
       method, quality, remarks
FROM measurement_feed"""

SPRING_CODES_REPEATED_IN_BATCH_SQL = """
SELECT batch_no, code, count(*) AS rows FROM spring_feed
WHERE code IS NOT NULL GROUP BY batch_no, code HAVING count(*) > 1"""

READING_KEYS_REPEATED_IN_BATCH_SQL = """
SELECT batch_no, spring_ref, measured_at, count(*) AS rows FROM measurement_feed
WHERE spring_ref IS NOT NULL AND measured_at IS NOT NULL
GROUP BY batch_no, spring_ref, measured_at HAVING count(*) > 1"""

READINGS_OF_UNKNOWN_SPRINGS_SQL = """
SELECT * FROM measurement_feed f
WHERE f.spring_ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM spring s WHERE s.t_id = f.spring_ref)"""

READINGS_MISSING_REQUIRED_SQL = """
SELECT * FROM (
  SELECT f.*, list_filter([CASE WHEN t_basket IS NULL THEN 't_basket' END,
                           CASE WHEN spring_ref IS NULL THEN 'spring_ref' END,
                           CASE WHEN measured_at IS NULL THEN 'measured_at' END,
                           CASE WHEN quality IS NULL THEN 'quality' END],
                          lambda x: x IS NOT NULL) AS null_columns
  FROM measurement_feed f)
WHERE len(null_columns) > 0"""

UNKNOWN_BASKETS_SQL = """
WITH refs AS (
  SELECT 'spring' AS table_name, t_basket FROM spring
  UNION ALL SELECT 'capture', t_basket FROM capture
  UNION ALL SELECT 'measurement', t_basket FROM measurement
  UNION ALL SELECT 'spring_feed', t_basket FROM spring_feed
  UNION ALL SELECT 'capture_feed', t_basket FROM capture_feed
  UNION ALL SELECT 'measurement_feed', t_basket FROM measurement_feed)
SELECT table_name, t_basket, count(*) AS rows FROM refs r
WHERE t_basket IS NOT NULL AND NOT EXISTS (SELECT 1 FROM basket_defs b WHERE b.t_id = r.t_basket)
GROUP BY table_name, t_basket"""

KINDS_OUTSIDE_CODE_LIST_SQL = """
SELECT s.kind, count(*) AS rows,
       (SELECT min(k.ilicode) FROM spring_kind k
        WHERE lower(regexp_replace(k.ilicode, '^\\s+|\\s+$', '', 'g'))
            = lower(regexp_replace(s.kind, '^\\s+|\\s+$', '', 'g'))) AS close_match
FROM spring s
WHERE s.kind IS NOT NULL AND NOT EXISTS (SELECT 1 FROM spring_kind k WHERE k.ilicode = s.kind)
GROUP BY s.kind"""

TRANSFER_ID_PROBLEMS_SQL = """
SELECT t_id, t_ili_tid, problem FROM (
  SELECT t_id, t_ili_tid,
         CASE WHEN t_ili_tid IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(t_ili_tid,
                   '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}') THEN 'malformed'
              WHEN count(*) OVER (PARTITION BY t_ili_tid) > 1 THEN 'shared' END AS problem
  FROM spring)
WHERE problem IS NOT NULL"""

IDS_SHARED_BY_TABLES_SQL = """
WITH ids AS (
  SELECT DISTINCT t_id, 'dataset_defs' AS table_name FROM dataset_defs
  UNION SELECT DISTINCT t_id, 'basket_defs' FROM basket_defs
  UNION SELECT DISTINCT t_id, 'spring' FROM spring
  UNION SELECT DISTINCT t_id, 'capture' FROM capture
  UNION SELECT DISTINCT t_id, 'measurement' FROM measurement)
SELECT t_id, list_sort(list(table_name)) AS tables FROM ids
WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) >= 2"""

ROWS_PER_BASKET_SQL = """
WITH counts AS (
  SELECT 'spring' AS table_name, t_basket, count(*) AS rows FROM spring GROUP BY t_basket
  UNION ALL SELECT 'capture', t_basket, count(*) FROM capture GROUP BY t_basket
  UNION ALL SELECT 'measurement', t_basket, count(*) FROM measurement GROUP BY t_basket)
SELECT c.table_name, c.t_basket, (SELECT min(b.topic) FROM basket_defs b WHERE b.t_id = c.t_basket) AS topic,
       c.rows
FROM counts c"""

ROWS_PER_DATASET_SQL = """
WITH owner AS (
  SELECT b.t_id AS basket, d.t_id AS dataset
  FROM basket_defs b JOIN dataset_defs d ON d.t_id = b.dataset_t_id),
rows_ AS (
  SELECT 'spring' AS t, t_basket FROM spring
  UNION ALL SELECT 'capture', t_basket FROM capture
  UNION ALL SELECT 'measurement', t_basket FROM measurement),
tagged AS (
  SELECT r.t, (SELECT min(o.dataset) FROM owner o WHERE o.basket = r.t_basket) AS dataset FROM rows_ r),
keys AS (SELECT t_id AS dataset_t_id, datasetname FROM dataset_defs
         UNION ALL SELECT NULL, NULL)
SELECT k.dataset_t_id, k.datasetname,
       (SELECT count(*) FROM tagged x WHERE x.t = 'spring' AND x.dataset IS NOT DISTINCT FROM k.dataset_t_id) AS springs,
       (SELECT count(*) FROM tagged x WHERE x.t = 'capture' AND x.dataset IS NOT DISTINCT FROM k.dataset_t_id) AS captures,
       (SELECT count(*) FROM tagged x WHERE x.t = 'measurement' AND x.dataset IS NOT DISTINCT FROM k.dataset_t_id) AS readings
FROM keys k"""

SCHEMA_ID_HIGH_WATER_SQL = """
WITH ids AS (SELECT t_id FROM dataset_defs UNION ALL SELECT t_id FROM basket_defs
             UNION ALL SELECT t_id FROM spring UNION ALL SELECT t_id FROM capture
             UNION ALL SELECT t_id FROM measurement)
SELECT max(t_id) AS max_id, coalesce(greatest(1, max(t_id) + 1), 1) AS next_id FROM ids"""

SNAPSHOT_ID_SYNC_REWOUND_SQL = """
SELECT max(t_id) AS max_id, coalesce(max(t_id) + 1, 1) AS next_id FROM capture_feed"""

DATASET_REGISTRY_SEED_SQL = "SELECT t_id, datasetname FROM dataset_defs"

READING_IDS_FILLED_SQL = """
WITH start_ AS (
  SELECT 1 + max(t_id) AS s FROM (
    SELECT t_id FROM dataset_defs UNION ALL SELECT t_id FROM basket_defs UNION ALL SELECT t_id FROM spring
    UNION ALL SELECT t_id FROM capture UNION ALL SELECT t_id FROM measurement
    UNION ALL SELECT t_id FROM measurement_feed))
SELECT batch_no, received_at, spring_ref, measured_at,
       coalesce(t_id, (SELECT s FROM start_) - 1 + CASE WHEN t_id IS NULL THEN
         row_number() OVER (PARTITION BY t_id IS NULL
                            ORDER BY batch_no, spring_ref NULLS FIRST, measured_at NULLS FIRST,
                                     received_at NULLS FIRST, t_basket NULLS FIRST, flow_lpm NULLS FIRST,
                                     temperature_c NULLS FIRST, conductivity_us NULLS FIRST,
                                     method NULLS FIRST, quality NULLS FIRST, remarks NULLS FIRST) END) AS t_id,
       t_basket, flow_lpm, temperature_c, conductivity_us, method, quality, remarks
FROM measurement_feed"""

CAPTURE_CHANGES_SQL = """
WITH snap AS (
  SELECT t_id, t_basket, spring_ref, capture_no, kind, depth_m,
         CAST(round_even(built_year, 0) AS INTEGER) AS built_year, geometry, remarks FROM capture_feed)
SELECT coalesce(s.spring_ref, n.spring_ref) AS spring_ref, coalesce(s.capture_no, n.capture_no) AS capture_no,
       CASE WHEN s.spring_ref IS NULL THEN 'inserted' WHEN n.spring_ref IS NULL THEN 'deleted'
            WHEN len(d.cols) > 0 THEN 'changed' ELSE 'same' END AS change,
       CASE WHEN s.spring_ref IS NOT NULL AND n.spring_ref IS NOT NULL THEN d.cols ELSE [] END AS changed_columns
FROM capture s FULL OUTER JOIN snap n ON s.spring_ref = n.spring_ref AND s.capture_no = n.capture_no,
LATERAL (SELECT list_filter([
    CASE WHEN n.t_id IS NOT NULL AND s.t_id IS DISTINCT FROM n.t_id THEN 't_id' END,
    CASE WHEN s.t_basket IS DISTINCT FROM n.t_basket THEN 't_basket' END,
    CASE WHEN s.kind IS DISTINCT FROM n.kind THEN 'kind' END,
    CASE WHEN s.depth_m IS DISTINCT FROM n.depth_m THEN 'depth_m' END,
    CASE WHEN s.built_year IS DISTINCT FROM n.built_year THEN 'built_year' END,
    CASE WHEN s.geometry IS DISTINCT FROM n.geometry THEN 'geometry' END,
    CASE WHEN s.remarks IS DISTINCT FROM n.remarks THEN 'remarks' END], lambda x: x IS NOT NULL) AS cols) d"""

NO_CHANGED_VALUES_SQL = "SELECT CAST(NULL AS BIGINT) AS t_id, CAST(NULL AS VARCHAR) AS column_name WHERE false"

REFERENCES_TO_SPRING_SQL = """
SELECT DISTINCT table_name, column_name FROM target_columns
WHERE ref_table = 'spring' AND table_name <> 'spring'"""

SPRING_CODES_REPEATED_IN_FEED_SQL = """
SELECT code, count(*) AS rows FROM spring_feed WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1"""

_REFERENCE_EDGES = """
edges AS (SELECT DISTINCT table_name AS child, ref_table AS parent FROM target_columns
          WHERE ref_table IS NOT NULL AND ref_table <> table_name)"""

REGISTRY_DEPENDENTS_SQL = f"""
WITH RECURSIVE {_REFERENCE_EDGES},
walk(root, table_name, depth) AS (
  SELECT parent, child, 1 FROM edges WHERE parent IN ('t_ili2db_dataset', 't_ili2db_basket')
  UNION ALL
  SELECT w.root, e.child, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.table_name
  WHERE w.depth < (SELECT count(DISTINCT table_name) FROM target_columns))
SELECT root, table_name, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY root, table_name"""

_TABLE_ROWS = """
table_rows AS (
  SELECT 't_ili2db_dataset' AS table_name, (SELECT count(*) FROM dataset_defs) AS n
  UNION ALL SELECT 't_ili2db_basket', (SELECT count(*) FROM basket_defs)
  UNION ALL SELECT 'spring_kind', (SELECT count(*) FROM spring_kind)
  UNION ALL SELECT 'spring', (SELECT count(*) FROM spring)
  UNION ALL SELECT 'capture', (SELECT count(*) FROM capture)
  UNION ALL SELECT 'measurement', (SELECT count(*) FROM measurement))"""

_CLEARED = f"""
{_REFERENCE_EDGES},
reach(table_name, depth) AS (
  SELECT 't_ili2db_dataset', 0 UNION ALL SELECT 't_ili2db_basket', 0
  UNION ALL
  SELECT e.child, r.depth + 1 FROM reach r JOIN edges e ON e.parent = r.table_name
  WHERE r.depth < (SELECT count(DISTINCT table_name) FROM target_columns)),
cleared AS (SELECT DISTINCT table_name FROM reach),
{_TABLE_ROWS}"""

REGISTRY_CASCADE_CLEAR_SQL = f"""
WITH RECURSIVE {_CLEARED},
tables_ AS (SELECT table_name, CAST(count(DISTINCT column_name) AS INTEGER) AS columns
            FROM target_columns GROUP BY table_name)
SELECT t.table_name, t.table_name IN (SELECT table_name FROM cleared) AS cleared,
       CASE WHEN t.table_name IN (SELECT table_name FROM cleared) THEN 0 ELSE r.n END AS rows,
       t.columns
FROM tables_ t JOIN table_rows r ON r.table_name = t.table_name"""

SCHEMA_AFTER_RESET_SQL = f"""
WITH RECURSIVE {_CLEARED},
tables_ AS (SELECT DISTINCT table_name FROM target_columns),
refused AS (
  SELECT EXISTS (SELECT 1 FROM dataset_defs WHERE t_id IS NULL)
      OR EXISTS (SELECT 1 FROM dataset_defs WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
      OR EXISTS (SELECT 1 FROM basket_defs WHERE t_id IS NULL OR topic IS NULL)
      OR EXISTS (SELECT 1 FROM basket_defs WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
      OR EXISTS (SELECT 1 FROM basket_defs b WHERE b.dataset_t_id IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM dataset_defs d WHERE d.t_id = b.dataset_t_id)) AS r),
after AS (
  SELECT t.table_name,
         CASE WHEN (SELECT r FROM refused) THEN (SELECT n FROM table_rows r WHERE r.table_name = t.table_name)
              WHEN t.table_name = 't_ili2db_dataset' THEN (SELECT count(*) FROM dataset_defs)
              WHEN t.table_name = 't_ili2db_basket' THEN (SELECT count(*) FROM basket_defs)
              WHEN t.table_name IN (SELECT table_name FROM cleared) THEN 0
              ELSE (SELECT n FROM table_rows r WHERE r.table_name = t.table_name) END AS rows
  FROM tables_ t)
SELECT table_name, rows,
       CASE WHEN (SELECT r FROM refused) THEN
         1 + (SELECT max(t_id) FROM (SELECT t_id FROM dataset_defs UNION ALL SELECT t_id FROM basket_defs
              UNION ALL SELECT t_id FROM spring UNION ALL SELECT t_id FROM capture
              UNION ALL SELECT t_id FROM measurement))
       ELSE greatest(1 + (SELECT count(*) FROM dataset_defs) + (SELECT count(*) FROM basket_defs),
                1 + (SELECT max(t_id) FROM (SELECT t_id FROM dataset_defs UNION ALL SELECT t_id FROM basket_defs)))
       END AS next_id
FROM after"""

NO_RESET_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS BIGINT) AS rows, CAST(NULL AS BIGINT) AS next_id
WHERE false"""

DATASET_ROWS_REMOVED_SQL = """
WITH RECURSIVE
ds AS (SELECT t_id FROM dataset_defs WHERE label = 'ds_003'),
bk AS (SELECT t_id FROM basket_defs WHERE dataset_t_id IN (SELECT t_id FROM ds)),
gone(t_id) AS (
  SELECT t_id FROM spring WHERE t_basket IN (SELECT t_id FROM bk)
  UNION
  SELECT s.t_id FROM spring s JOIN gone g ON s.overflow_to = g.t_id)
SELECT DISTINCT 'spring' AS table_name, t_id FROM gone
UNION ALL
SELECT 'capture', t_id FROM capture
WHERE t_basket IN (SELECT t_id FROM bk) OR spring_ref IN (SELECT t_id FROM gone)
UNION ALL
SELECT 'measurement', t_id FROM measurement
WHERE t_basket IN (SELECT t_id FROM bk) OR spring_ref IN (SELECT t_id FROM gone)"""

CAPTURE_AFTER_SNAPSHOT_MERGE_SQL = """
WITH snap AS (
  SELECT t_id, t_basket, spring_ref, capture_no, kind, depth_m,
         CAST(round_even(built_year, 0) AS INTEGER) AS built_year, geometry, remarks FROM capture_feed),
merged AS (
  SELECT coalesce(n.t_id, s.t_id) AS t_id, coalesce(n.t_basket, s.t_basket) AS t_basket,
         s.spring_ref, s.capture_no, coalesce(n.kind, s.kind) AS kind, coalesce(n.depth_m, s.depth_m) AS depth_m,
         coalesce(n.built_year, s.built_year) AS built_year, coalesce(n.geometry, s.geometry) AS geometry,
         coalesce(n.remarks, s.remarks) AS remarks, n.spring_ref IS NOT NULL AS touched, false AS fresh
  FROM capture s LEFT JOIN snap n ON n.spring_ref = s.spring_ref AND n.capture_no = s.capture_no
  UNION ALL
  SELECT n.*, true, true FROM snap n
  WHERE NOT EXISTS (SELECT 1 FROM capture s WHERE s.spring_ref = n.spring_ref AND s.capture_no = n.capture_no)),
start_ AS (
  SELECT 1 + max(t_id) AS s FROM (
    SELECT t_id FROM dataset_defs UNION ALL SELECT t_id FROM basket_defs UNION ALL SELECT t_id FROM spring
    UNION ALL SELECT t_id FROM capture UNION ALL SELECT t_id FROM measurement UNION ALL SELECT t_id FROM snap)),
filled AS (
  SELECT * EXCLUDE (t_id),
         coalesce(t_id, (SELECT s FROM start_) - 1 + row_number() OVER (
           PARTITION BY t_id IS NULL AND fresh ORDER BY spring_ref, capture_no)) AS t_id
  FROM merged),
refused AS (
  SELECT EXISTS (SELECT 1 FROM snap GROUP BY spring_ref, capture_no HAVING count(*) > 1)
      OR EXISTS (SELECT 1 FROM merged WHERE touched AND (
           t_basket IS NULL OR spring_ref IS NULL OR capture_no IS NULL
           OR t_basket NOT IN (SELECT t_id FROM basket_defs)
           OR spring_ref NOT IN (SELECT t_id FROM spring)))
      OR EXISTS (SELECT 1 FROM merged m WHERE m.touched AND m.t_id IS NOT NULL
                 AND (SELECT count(*) FROM merged o WHERE o.t_id = m.t_id) > 1) AS r)
SELECT t_id, t_basket, spring_ref, capture_no, kind, depth_m, built_year, geometry, remarks
FROM filled WHERE NOT (SELECT r FROM refused)
UNION ALL
SELECT * FROM capture WHERE (SELECT r FROM refused)"""

CAPTURE_AFTER_SNAPSHOT_REPLACE_SQL = """
WITH snap AS (
  SELECT t_id, t_basket, spring_ref, capture_no, kind, depth_m,
         CAST(round_even(built_year, 0) AS INTEGER) AS built_year, geometry, remarks FROM capture_feed),
start_ AS (
  SELECT 1 + max(t_id) AS s FROM (
    SELECT t_id FROM dataset_defs UNION ALL SELECT t_id FROM basket_defs UNION ALL SELECT t_id FROM spring
    UNION ALL SELECT t_id FROM capture UNION ALL SELECT t_id FROM measurement UNION ALL SELECT t_id FROM snap)),
refused AS (
  SELECT EXISTS (SELECT 1 FROM snap WHERE t_basket IS NULL OR spring_ref IS NULL OR capture_no IS NULL
                   OR t_basket NOT IN (SELECT t_id FROM basket_defs)
                   OR spring_ref NOT IN (SELECT t_id FROM spring))
      OR EXISTS (SELECT 1 FROM snap GROUP BY spring_ref, capture_no HAVING count(*) > 1)
      OR EXISTS (SELECT 1 FROM snap WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
      OR EXISTS (SELECT 1 FROM target_columns WHERE ref_table = 'capture' AND table_name <> 'capture') AS r)
SELECT coalesce(t_id, (SELECT s FROM start_) - 1 + row_number() OVER (
         PARTITION BY t_id IS NULL ORDER BY spring_ref, capture_no)) AS t_id,
       t_basket, spring_ref, capture_no, kind, depth_m, built_year, geometry, remarks
FROM snap WHERE NOT (SELECT r FROM refused)
UNION ALL
SELECT * FROM capture WHERE (SELECT r FROM refused)"""

SPRING_CODE_CASE_VARIANTS_SQL = """
WITH feed AS (SELECT batch_no, code, count(*) AS rows FROM spring_feed WHERE code IS NOT NULL
              GROUP BY batch_no, code)
SELECT f.batch_no, f.code, s.code AS stored_code, f.rows
FROM feed f JOIN spring s
  ON lower(regexp_replace(s.code, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(f.code, '^\\s+|\\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM spring x WHERE x.code = f.code)"""

LATE_READINGS_PER_BATCH_SQL = """
SELECT f.batch_no,
       sum(CASE WHEN f.measured_at <= (SELECT max(m.measured_at) FROM measurement m WHERE m.spring_ref = f.spring_ref)
                THEN 1 ELSE 0 END) AS late_rows,
       count(*) AS rows
FROM measurement_feed f GROUP BY f.batch_no"""
