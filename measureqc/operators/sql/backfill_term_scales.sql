-- Generic conversions copied for used (term, unit) pairs that lack a usable term conversion.
WITH rec AS (
  SELECT DISTINCT experiment_record_id, experiment_id, sample_id, clinical_measurement_id,
         measurement_method_id, condition_group_id, curation_status, measurement_value,
         nullif(measurement_units, '') AS measurement_units, measurement_sd, measurement_sem,
         nullif(measurement_error, '') AS measurement_error, last_modified_date,
         nullif(last_modified_by, '') AS last_modified_by, nullif(record_notes, '') AS record_notes
  FROM experiment_record),
used AS (
  SELECT DISTINCT c.clinical_measurement_ont_id AS ont_id, r.measurement_units
  FROM rec r JOIN clinical_measurement c ON c.clinical_measurement_id = r.clinical_measurement_id)
SELECT DISTINCT u.ont_id, u.measurement_units AS unit_from, s.standard_unit AS unit_to,
       g.scale AS term_specific_scale, g.zero_offset
FROM used u
JOIN standard_units s ON s.ont_id = u.ont_id
JOIN unit_scales g ON g.unit_from = u.measurement_units AND g.unit_to = s.standard_unit
WHERE NOT EXISTS (
  SELECT 1 FROM term_unit_scales t WHERE t.ont_id = u.ont_id
    AND coalesce(t.unit_from = u.measurement_units, true) AND coalesce(t.unit_to = s.standard_unit, true))
