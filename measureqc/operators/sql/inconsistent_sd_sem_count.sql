-- Curated records whose SEM is more than a tenth off SD / sqrt(N).
WITH rec AS (
  SELECT DISTINCT experiment_record_id AS id, sample_id, measurement_sd AS sd, measurement_sem AS sem
  FROM experiment_record WHERE curation_status = 40)
SELECT r.id, r.sample_id, r.sd, r.sem, s.number_of_animals, r.sd / sqrt(s.number_of_animals) AS expected,
       CASE WHEN r.sem <> 0 THEN CAST(round((r.sd / r.sem) * (r.sd / r.sem)) AS BIGINT) END
FROM rec r JOIN animal_sample s ON s.sample_id = r.sample_id AND s.number_of_animals > 0
WHERE abs(r.sem - r.sd / sqrt(s.number_of_animals)) > 0.1 * abs(r.sd / sqrt(s.number_of_animals))
