-- Records whose animal-count derivation is refused: zero SEM or disagreeing records.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record), cand AS (
  SELECT r.experiment_record_id, r.sample_id, r.measurement_sd, r.measurement_sem,
         CASE WHEN r.measurement_sem <> 0 THEN CAST(round((r.measurement_sd / r.measurement_sem) ^ 2) AS BIGINT) END AS n
  FROM rec r JOIN animal_sample s ON s.sample_id = r.sample_id
  WHERE r.curation_status = 40 AND r.measurement_sd IS NOT NULL AND r.measurement_sem IS NOT NULL
    AND s.number_of_animals = 0),
per AS (SELECT sample_id, min(n) AS lo, max(n) AS hi FROM cand WHERE measurement_sem <> 0 GROUP BY 1)
SELECT sample_id, experiment_record_id, 'sem_zero' AS reason, CAST(NULL AS BIGINT) AS derived_count
FROM cand WHERE measurement_sem = 0
UNION ALL
SELECT c.sample_id, c.experiment_record_id, 'conflict', c.n
FROM cand c JOIN per ON per.sample_id = c.sample_id
WHERE c.measurement_sem <> 0 AND per.lo <> per.hi
