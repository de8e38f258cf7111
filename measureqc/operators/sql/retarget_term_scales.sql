-- Every term conversion pointed at its term's standard unit; scale and offset unchanged.
SELECT t.ont_id, t.unit_from, CASE WHEN s.ont_id IS NOT NULL THEN s.standard_unit ELSE t.unit_to END AS unit_to,
       t.term_specific_scale, t.zero_offset
FROM term_unit_scales t LEFT JOIN standard_units s ON s.ont_id = t.ont_id
