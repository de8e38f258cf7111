-- Records whose direct and group-linked condition sets differ.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record),
d AS (SELECT DISTINCT c.experiment_record_id, c.experiment_condition_id
      FROM experiment_condition c WHERE c.experiment_record_id IN (SELECT experiment_record_id FROM rec)),
g AS (SELECT DISTINCT r.experiment_record_id, p.experiment_condition_id
      FROM rec r JOIN cond_group_experiment_cond p ON p.condition_group_id = r.condition_group_id
      WHERE p.experiment_condition_id IN (SELECT experiment_condition_id FROM experiment_condition)),
j AS (SELECT coalesce(d.experiment_record_id, g.experiment_record_id) AS experiment_record_id,
             d.experiment_condition_id IS NOT NULL AS in_d, g.experiment_condition_id IS NOT NULL AS in_g
      FROM d FULL JOIN g ON d.experiment_record_id = g.experiment_record_id
                        AND d.experiment_condition_id = g.experiment_condition_id)
SELECT experiment_record_id,
       sum(CASE WHEN in_d THEN 1 ELSE 0 END) AS direct_conditions,
       sum(CASE WHEN in_g THEN 1 ELSE 0 END) AS group_conditions,
       sum(CASE WHEN in_d AND NOT in_g THEN 1 ELSE 0 END) AS only_direct,
       sum(CASE WHEN in_g AND NOT in_d THEN 1 ELSE 0 END) AS only_group
FROM j GROUP BY 1
HAVING sum(CASE WHEN in_d AND NOT in_g THEN 1 ELSE 0 END) > 0 OR sum(CASE WHEN in_g AND NOT in_d THEN 1 ELSE 0 END) > 0
