-- The conversion table with an identity row added for each inferred standard unit.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record), terms AS (
  SELECT c.clinical_measurement_ont_id AS ont_id, r.measurement_units, r.curation_status
  FROM rec r JOIN clinical_measurement c ON c.clinical_measurement_id = r.clinical_measurement_id),
cands AS (
  SELECT ont_id, max(measurement_units) AS unit
  FROM terms WHERE curation_status = 40
  GROUP BY ont_id
  HAVING count(DISTINCT measurement_units) + max(CASE WHEN measurement_units IS NULL THEN 1 ELSE 0 END) = 1
     AND ont_id NOT IN (SELECT ont_id FROM standard_units))
SELECT ont_id, unit_from, unit_to, term_specific_scale, zero_offset FROM term_unit_scales
UNION ALL
SELECT DISTINCT c.ont_id, c.unit, c.unit, 1.0, 0.0 FROM cands c
WHERE c.unit IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM term_unit_scales t WHERE t.ont_id = c.ont_id AND t.unit_from = c.unit AND t.unit_to = c.unit
    AND t.term_specific_scale = 1.0 AND t.zero_offset = 0.0)
