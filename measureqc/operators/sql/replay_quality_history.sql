-- The state of all records as of each export: each record's newest version up to it, judged by its unit.
WITH versions AS (
  SELECT DISTINCT experiment_record_id AS id, export_batch AS batch, exported_at AS moment, curation_status AS status,
         measurement_value AS value, nullif(measurement_units, '') AS units FROM record_export),
exports AS (SELECT batch, max(moment) AS moment FROM versions GROUP BY batch),
factors AS (
  SELECT ont_id, unit_from, unit_to, count(*) AS n
  FROM (SELECT DISTINCT ont_id, unit_from, unit_to, term_specific_scale, zero_offset FROM term_unit_scales
        WHERE term_specific_scale IS NOT NULL AND zero_offset IS NOT NULL)
  GROUP BY ALL),
records AS (SELECT DISTINCT experiment_record_id AS id, clinical_measurement_id FROM experiment_record),
judged AS (
  SELECT v.*, lead(v.batch) OVER (PARTITION BY v.id ORDER BY v.batch) AS until, coalesce(v.status IN (35, 40), false) AS active,
         s.standard_unit IS NOT NULL AND v.value IS NOT NULL AS tried,
         coalesce(v.units = s.standard_unit, false) OR coalesce(f.n = 1, false) AS fits
  FROM versions v LEFT JOIN records r ON r.id = v.id
  LEFT JOIN clinical_measurement m ON m.clinical_measurement_id = r.clinical_measurement_id
  LEFT JOIN standard_units s ON s.ont_id = m.clinical_measurement_ont_id
  LEFT JOIN factors f ON f.ont_id = s.ont_id AND f.unit_from = v.units AND f.unit_to = s.standard_unit)
SELECT e.batch, e.moment, count(*), count(*) FILTER (active), count(*) FILTER (status = 30), count(*) FILTER (active AND units IS NULL),
       count(*) FILTER (active AND tried AND fits), count(*) FILTER (active AND tried AND NOT fits)
FROM exports e JOIN judged j ON j.batch <= e.batch AND (j.until IS NULL OR j.until > e.batch)
GROUP BY e.batch, e.moment
