-- Active records per (role, accession) whose accession is unknown or obsolete.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record),
a AS (SELECT * FROM rec WHERE curation_status IN (35, 40)),
uses AS (
  SELECT 'strain' AS role, s.strain_ont_id AS term_acc, a.experiment_record_id
  FROM a JOIN animal_sample s ON s.sample_id = a.sample_id
  UNION ALL
  SELECT 'measurement', c.clinical_measurement_ont_id, a.experiment_record_id
  FROM a JOIN clinical_measurement c ON c.clinical_measurement_id = a.clinical_measurement_id
  UNION ALL
  SELECT 'method', m.measurement_method_ont_id, a.experiment_record_id
  FROM a JOIN measurement_method m ON m.measurement_method_id = a.measurement_method_id
  UNION ALL
  SELECT 'condition', c.exp_cond_ont_id, a.experiment_record_id
  FROM a JOIN (SELECT DISTINCT condition_group_id, experiment_condition_id FROM cond_group_experiment_cond) p
    ON p.condition_group_id = a.condition_group_id
  JOIN experiment_condition c ON c.experiment_condition_id = p.experiment_condition_id)
SELECT u.role, u.term_acc,
       CASE WHEN o.term_acc IS NULL THEN 'unknown' ELSE 'obsolete' END AS problem,
       count(DISTINCT u.experiment_record_id) AS record_count
FROM uses u LEFT JOIN ont_terms o ON o.term_acc = u.term_acc
WHERE u.term_acc IS NOT NULL AND (o.term_acc IS NULL OR o.is_obsolete = 1)
GROUP BY 1, 2, 3
