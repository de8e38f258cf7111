-- Every broken reference of every current record.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record)
SELECT experiment_record_id, 'experiment' AS reference, experiment_id AS missing_id FROM rec
 WHERE experiment_id IS NULL OR experiment_id NOT IN (SELECT experiment_id FROM experiment)
UNION ALL
SELECT r.experiment_record_id, 'study', e.study_id FROM rec r JOIN experiment e ON e.experiment_id = r.experiment_id
 WHERE e.study_id IS NULL OR e.study_id NOT IN (SELECT study_id FROM study)
UNION ALL
SELECT experiment_record_id, 'sample', sample_id FROM rec
 WHERE sample_id IS NULL OR sample_id NOT IN (SELECT sample_id FROM animal_sample)
UNION ALL
SELECT experiment_record_id, 'clinical_measurement', clinical_measurement_id FROM rec
 WHERE clinical_measurement_id IS NULL OR clinical_measurement_id NOT IN (SELECT clinical_measurement_id FROM clinical_measurement)
UNION ALL
SELECT experiment_record_id, 'measurement_method', measurement_method_id FROM rec
 WHERE measurement_method_id IS NULL OR measurement_method_id NOT IN (SELECT measurement_method_id FROM measurement_method)
UNION ALL
SELECT experiment_record_id, 'condition_group', condition_group_id FROM rec
 WHERE condition_group_id IS NULL OR condition_group_id NOT IN (SELECT condition_group_id FROM cond_group_experiment_cond)
