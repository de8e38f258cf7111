-- Records with a short sodium-diet duration (grouped audit) set to in progress.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record), spairs AS (SELECT DISTINCT condition_group_id, experiment_condition_id FROM cond_group_experiment_cond),
flagged AS (
  SELECT DISTINCT r.experiment_record_id
  FROM experiment_condition c
  JOIN spairs p ON p.experiment_condition_id = c.experiment_condition_id
  JOIN rec r ON r.condition_group_id = p.condition_group_id
  JOIN experiment e ON e.experiment_id = r.experiment_id
  WHERE c.exp_cond_ont_id = 'XCO:0000022'
    AND ((c.exp_cond_dur_sec_low_bound > 0 AND c.exp_cond_dur_sec_low_bound < 60)
      OR (c.exp_cond_dur_sec_high_bound > 0 AND c.exp_cond_dur_sec_high_bound < 60))
    AND r.curation_status IN (35, 40)
    AND e.study_id IN (SELECT study_id FROM study)
    AND e.study_id NOT IN (14, 21, 22, 41, 381, 401, 421, 441, 461, 481, 482, 522, 526, 527, 528, 529, 717)
    AND r.measurement_method_id IN (SELECT measurement_method_id FROM measurement_method))
SELECT r.experiment_record_id, r.experiment_id, r.sample_id, r.clinical_measurement_id, r.measurement_method_id,
       r.condition_group_id,
       CASE WHEN f.experiment_record_id IS NOT NULL THEN 30 ELSE r.curation_status END AS curation_status,
       r.measurement_value, r.measurement_units, r.measurement_sd, r.measurement_sem, r.measurement_error,
       r.last_modified_date, r.last_modified_by, r.record_notes
FROM rec r LEFT JOIN flagged f ON f.experiment_record_id = r.experiment_record_id
