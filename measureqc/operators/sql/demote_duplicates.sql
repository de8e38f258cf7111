-- Every member of every duplicate group set to in progress.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record), pairs AS (SELECT DISTINCT condition_group_id, experiment_condition_id FROM cond_group_experiment_cond),
c1 AS (SELECT p.condition_group_id, c.exp_cond_ont_id AS cond1_ont_id, c.exp_cond_assoc_value_min AS cond1_value_min,
              c.exp_cond_assoc_value_max AS cond1_value_max
       FROM pairs p JOIN experiment_condition c ON c.experiment_condition_id = p.experiment_condition_id
       WHERE c.exp_cond_ordinality = 1),
c2 AS (SELECT p.condition_group_id, c.exp_cond_ont_id AS cond2_ont_id, c.exp_cond_assoc_value_min AS cond2_value_min,
              c.exp_cond_assoc_value_max AS cond2_value_max
       FROM pairs p JOIN experiment_condition c ON c.experiment_condition_id = p.experiment_condition_id
       WHERE c.exp_cond_ordinality = 2),
base AS (
  SELECT r.experiment_record_id, r.experiment_id, r.condition_group_id,
         r.measurement_value, r.measurement_units, r.measurement_sd, r.measurement_sem, r.measurement_error,
         m.measurement_method_ont_id, cm.clinical_measurement_ont_id,
         s.strain_ont_id, s.number_of_animals, s.sex, s.age_days_from_dob_low_bound, s.age_days_from_dob_high_bound,
         c1.cond1_ont_id, c1.cond1_value_min, c1.cond1_value_max
  FROM rec r
  JOIN animal_sample s ON s.sample_id = r.sample_id
  JOIN clinical_measurement cm ON cm.clinical_measurement_id = r.clinical_measurement_id
  JOIN measurement_method m ON m.measurement_method_id = r.measurement_method_id
  JOIN c1 ON c1.condition_group_id = r.condition_group_id
  WHERE r.curation_status IN (35, 40)),
sig AS (
  SELECT b.*, c2.cond2_ont_id, c2.cond2_value_min, c2.cond2_value_max
  FROM base b LEFT JOIN c2 ON c2.condition_group_id = b.condition_group_id),
grp AS (
  SELECT row_number() OVER (ORDER BY measurement_value * number_of_animals DESC NULLS FIRST,
           measurement_value ASC NULLS LAST, measurement_units ASC NULLS LAST, measurement_sd ASC NULLS LAST,
           measurement_sem ASC NULLS LAST, measurement_error ASC NULLS LAST, measurement_method_ont_id ASC NULLS LAST,
           clinical_measurement_ont_id ASC NULLS LAST, strain_ont_id ASC NULLS LAST, number_of_animals ASC NULLS LAST,
           sex ASC NULLS LAST, age_days_from_dob_low_bound ASC NULLS LAST, age_days_from_dob_high_bound ASC NULLS LAST,
           cond1_ont_id ASC NULLS LAST, cond1_value_min ASC NULLS LAST, cond1_value_max ASC NULLS LAST,
           cond2_ont_id ASC NULLS LAST, cond2_value_min ASC NULLS LAST, cond2_value_max ASC NULLS LAST) AS group_rank, *
  FROM (
    SELECT measurement_value, measurement_units, measurement_sd, measurement_sem, measurement_error,
           measurement_method_ont_id, clinical_measurement_ont_id, strain_ont_id, number_of_animals, sex,
           age_days_from_dob_low_bound, age_days_from_dob_high_bound, cond1_ont_id, cond1_value_min, cond1_value_max,
           cond2_ont_id, cond2_value_min, cond2_value_max, count(*) AS row_count
    FROM sig GROUP BY ALL HAVING count(*) > 1)),
members AS (
  SELECT g.group_rank, e.study_id, b.experiment_id, b.experiment_record_id,
         b.measurement_value, b.measurement_units, b.measurement_sd, b.measurement_sem, b.measurement_error,
         b.measurement_method_ont_id, b.clinical_measurement_ont_id, b.strain_ont_id, b.number_of_animals, b.sex,
         b.age_days_from_dob_low_bound, b.age_days_from_dob_high_bound, b.cond1_ont_id, b.cond1_value_min, b.cond1_value_max
  FROM base b
  JOIN experiment e ON e.experiment_id = b.experiment_id
  JOIN grp g ON g.measurement_method_ont_id = b.measurement_method_ont_id
    AND g.clinical_measurement_ont_id = b.clinical_measurement_ont_id
    AND g.strain_ont_id = b.strain_ont_id AND g.cond1_ont_id = b.cond1_ont_id
    AND g.measurement_value IS NOT DISTINCT FROM b.measurement_value
    AND g.measurement_units IS NOT DISTINCT FROM b.measurement_units
    AND g.measurement_sd IS NOT DISTINCT FROM b.measurement_sd
    AND g.measurement_sem IS NOT DISTINCT FROM b.measurement_sem
    AND g.measurement_error IS NOT DISTINCT FROM b.measurement_error
    AND g.number_of_animals IS NOT DISTINCT FROM b.number_of_animals
    AND g.sex IS NOT DISTINCT FROM b.sex
    AND g.age_days_from_dob_low_bound IS NOT DISTINCT FROM b.age_days_from_dob_low_bound
    AND g.age_days_from_dob_high_bound IS NOT DISTINCT FROM b.age_days_from_dob_high_bound
    AND g.cond1_value_min IS NOT DISTINCT FROM b.cond1_value_min
    AND g.cond1_value_max IS NOT DISTINCT FROM b.cond1_value_max
  WHERE e.study_id IS NULL
     OR e.study_id NOT IN (14, 21, 22, 41, 381, 401, 421, 441, 461, 481, 482, 522, 526, 527, 528, 529, 717))
SELECT r.experiment_record_id, r.experiment_id, r.sample_id, r.clinical_measurement_id, r.measurement_method_id,
       r.condition_group_id,
       CASE WHEN r.experiment_record_id IN (SELECT experiment_record_id FROM members) THEN 30
            ELSE r.curation_status END AS curation_status,
       r.measurement_value, r.measurement_units, r.measurement_sd, r.measurement_sem, r.measurement_error,
       r.last_modified_date, r.last_modified_by, r.record_notes
FROM rec r
