-- Records with a missing curated SD filled from SEM and the animal count.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record)
SELECT r.experiment_record_id, r.experiment_id, r.sample_id, r.clinical_measurement_id, r.measurement_method_id,
       r.condition_group_id, r.curation_status, r.measurement_value, r.measurement_units,
       CASE WHEN r.curation_status = 40 AND r.measurement_sem IS NOT NULL AND r.measurement_sd IS NULL
                 AND s.number_of_animals > 0
            THEN r.measurement_sem * sqrt(s.number_of_animals) ELSE r.measurement_sd END AS measurement_sd,
       r.measurement_sem, r.measurement_error, r.last_modified_date, r.last_modified_by, r.record_notes
FROM rec r LEFT JOIN animal_sample s ON s.sample_id = r.sample_id
