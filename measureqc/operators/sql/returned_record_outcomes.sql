-- Returns of records to curation (a version in progress after an active one) and how each was resolved.
WITH versions AS (
  SELECT DISTINCT experiment_record_id AS id, export_batch AS batch, exported_at AS at, curation_status AS status,
         measurement_value AS value, nullif(measurement_units, '') AS units
  FROM record_export),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch) AS k FROM versions),
returns AS (
  SELECT r.id, r.k, r.batch, r.at, p.value AS old_value, p.units AS old_units,
         (SELECT min(n.k) FROM numbered n WHERE n.id = r.id AND n.k > r.k AND n.status IN (35, 40)) AS resolved
  FROM numbered r JOIN numbered p ON p.id = r.id AND p.k = r.k - 1
  WHERE r.status = 30 AND p.status IN (35, 40))
SELECT r.id, r.batch, r.at, n.batch, n.at,
       CASE WHEN n.k IS NOT NULL THEN n.value IS DISTINCT FROM r.old_value END,
       CASE WHEN n.k IS NOT NULL THEN n.units IS DISTINCT FROM r.old_units END
FROM returns r LEFT JOIN numbered n ON n.id = r.id AND n.k = r.resolved
