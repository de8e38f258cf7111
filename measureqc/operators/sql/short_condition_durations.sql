-- Short sodium-diet duration bounds, direct condition link, active records.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record),
bounds AS (
  SELECT experiment_record_id, exp_cond_ont_id, exp_cond_dur_sec_low_bound AS duration
  FROM experiment_condition WHERE exp_cond_ont_id = 'XCO:0000022'
  UNION ALL
  SELECT experiment_record_id, exp_cond_ont_id, exp_cond_dur_sec_high_bound
  FROM experiment_condition WHERE exp_cond_ont_id = 'XCO:0000022')
SELECT e.study_id, e.experiment_id, e.experiment_name, r.experiment_record_id, b.exp_cond_ont_id, b.duration
FROM bounds b
JOIN rec r ON r.experiment_record_id = b.experiment_record_id
JOIN experiment e ON e.experiment_id = r.experiment_id
WHERE b.duration > 0 AND b.duration < 60
  AND r.curation_status IN (35, 40)
  AND e.study_id IN (SELECT study_id FROM study)
  AND r.measurement_method_id IN (SELECT measurement_method_id FROM measurement_method)
