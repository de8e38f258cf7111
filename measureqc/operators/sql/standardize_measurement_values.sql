-- Each active record's value in its term's standard unit, or why not.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record),
f AS (
  SELECT ont_id, unit_from, unit_to, count(*) AS n, min(term_specific_scale) AS scale, min(zero_offset) AS off
  FROM (SELECT DISTINCT ont_id, unit_from, unit_to, term_specific_scale, zero_offset FROM term_unit_scales
        WHERE term_specific_scale IS NOT NULL AND zero_offset IS NOT NULL)
  GROUP BY 1, 2, 3),
x AS (
  SELECT r.experiment_record_id, c.clinical_measurement_ont_id AS ont_id, r.measurement_units, s.standard_unit,
         r.measurement_value, f.n, f.scale, f.off
  FROM rec r JOIN clinical_measurement c ON c.clinical_measurement_id = r.clinical_measurement_id
  LEFT JOIN standard_units s ON s.ont_id = c.clinical_measurement_ont_id
  LEFT JOIN f ON f.ont_id = c.clinical_measurement_ont_id AND f.unit_from = r.measurement_units AND f.unit_to = s.standard_unit
  WHERE r.curation_status IN (35, 40)),
y AS (
  SELECT *, CASE WHEN standard_unit IS NULL THEN 'no_standard_unit'
                 WHEN measurement_value IS NULL THEN 'no_value'
                 WHEN measurement_units = standard_unit THEN 'same_unit'
                 WHEN n = 1 THEN 'converted'
                 WHEN n > 1 THEN 'ambiguous'
                 ELSE 'no_conversion' END AS conversion
  FROM x)
SELECT experiment_record_id, ont_id, measurement_units, standard_unit, measurement_value,
       CASE WHEN conversion = 'same_unit' THEN measurement_value
            WHEN conversion = 'converted' THEN measurement_value * scale + off END AS standard_value,
       conversion
FROM y
