-- Record count per (term, unit, status); a missing measurement row gives a NULL term.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record)
SELECT c.clinical_measurement_ont_id AS ont_id, r.measurement_units, r.curation_status, count(*) AS record_count
FROM rec r LEFT JOIN clinical_measurement c ON c.clinical_measurement_id = r.clinical_measurement_id
GROUP BY 1, 2, 3
