-- Every unit that candidate terms use in records of any status.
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
SELECT DISTINCT t.ont_id, t.measurement_units AS unit
FROM terms t WHERE t.ont_id IN (SELECT ont_id FROM cands)
   OR (t.ont_id IS NULL AND EXISTS (SELECT 1 FROM cands WHERE ont_id IS NULL))
