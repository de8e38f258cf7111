-- Records with units spelt as the one catalog unit that equals them but for case and outer spaces.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record),
known AS (
  SELECT unit_from AS unit FROM unit_scales UNION SELECT unit_to FROM unit_scales UNION SELECT standard_unit FROM standard_units),
single AS (SELECT lower(trim(unit)) AS key, min(unit) AS unit FROM known WHERE unit <> '' GROUP BY key HAVING count(*) = 1)
SELECT r.* REPLACE (coalesce(s.unit, r.measurement_units) AS measurement_units)
FROM rec r LEFT JOIN single s ON s.key = lower(trim(r.measurement_units))
