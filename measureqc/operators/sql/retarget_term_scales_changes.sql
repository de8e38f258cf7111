-- Conversions whose target unit the retargeting changes.
SELECT t.ont_id, t.unit_from, t.unit_to AS old_unit_to, s.standard_unit AS new_unit_to,
       t.term_specific_scale, t.zero_offset
FROM term_unit_scales t JOIN standard_units s ON s.ont_id = t.ont_id
WHERE t.unit_to IS DISTINCT FROM s.standard_unit
