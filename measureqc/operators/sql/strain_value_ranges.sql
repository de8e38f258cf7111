-- Curated measurements in standard units pooled per term, strain and sex; each record stands for its animals.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, clinical_measurement_id, sample_id, nullif(measurement_units, '') AS units,
         measurement_value AS value, measurement_sd AS sd, measurement_sem AS sem
  FROM experiment_record WHERE curation_status = 40),
factors AS (
  SELECT ont_id, unit_from, unit_to, count(*) AS n, min(scale) AS scale, min(shift) AS shift
  FROM (SELECT DISTINCT ont_id, unit_from, unit_to, term_specific_scale AS scale, zero_offset AS shift FROM term_unit_scales
        WHERE term_specific_scale IS NOT NULL AND zero_offset IS NOT NULL)
  GROUP BY ALL),
rows AS (
  SELECT s.ont_id, a.strain_ont_id, nullif(lower(trim(a.sex)), '') AS sex, s.standard_unit, a.number_of_animals AS n,
         CASE WHEN r.units = s.standard_unit THEN r.value WHEN f.n = 1 THEN r.value * f.scale + f.shift END AS x,
         coalesce(r.sd, r.sem * sqrt(a.number_of_animals))
           * CASE WHEN r.units = s.standard_unit THEN 1 WHEN f.n = 1 THEN abs(f.scale) END AS s
  FROM rec r JOIN clinical_measurement m USING (clinical_measurement_id)
  JOIN standard_units s ON s.ont_id = m.clinical_measurement_ont_id
  JOIN animal_sample a ON a.sample_id = r.sample_id AND a.strain_ont_id <> '' AND a.number_of_animals > 0
  LEFT JOIN factors f ON f.ont_id = s.ont_id AND f.unit_from = r.units AND f.unit_to = s.standard_unit),
used AS (SELECT *, sum(n * x) OVER g / sum(n) OVER g AS mean FROM rows WHERE x IS NOT NULL AND s IS NOT NULL
         WINDOW g AS (PARTITION BY ont_id, strain_ont_id, sex)),
pooled AS (
  SELECT ont_id, strain_ont_id, sex, standard_unit, count(*) AS records, sum(n)::bigint AS animals, min(mean) AS mean,
         CASE WHEN sum(n) > 1 THEN sqrt((sum((n - 1) * s * s) + sum(n * (x - mean) * (x - mean))) / (sum(n) - 1)) END AS sd,
         min(x) AS lowest, max(x) AS highest
  FROM used GROUP BY ALL)
SELECT ont_id, strain_ont_id, sex, standard_unit, records, animals, mean,
       CASE WHEN sd < 1e-9 * abs(mean) THEN 0 ELSE sd END, lowest, highest
FROM pooled
