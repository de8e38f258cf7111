-- Active records whose value lies far from their term's median or whose unit is of another family.
WITH RECURSIVE rec AS (
  SELECT DISTINCT experiment_record_id, clinical_measurement_id, nullif(measurement_units, '') AS units, measurement_value AS value
  FROM experiment_record WHERE curation_status IN (35, 40)),
factors AS (
  SELECT ont_id, unit_from, unit_to, count(*) AS n, min(scale) AS scale, min(shift) AS shift
  FROM (SELECT DISTINCT ont_id, unit_from, unit_to, term_specific_scale AS scale, zero_offset AS shift FROM term_unit_scales
        WHERE term_specific_scale IS NOT NULL AND zero_offset IS NOT NULL)
  GROUP BY ALL),
converted AS (
  SELECT r.experiment_record_id AS id, m.clinical_measurement_ont_id AS term, r.units, s.standard_unit AS standard, r.value,
         CASE WHEN r.units = s.standard_unit THEN r.value WHEN f.n = 1 THEN r.value * f.scale + f.shift END AS standard_value,
         s.standard_unit IS NOT NULL AND r.value IS NOT NULL AND r.units IS DISTINCT FROM s.standard_unit AND f.n IS NULL AS stuck
  FROM rec r JOIN clinical_measurement m USING (clinical_measurement_id)
  LEFT JOIN standard_units s ON s.ont_id = m.clinical_measurement_ont_id
  LEFT JOIN factors f ON f.ont_id = s.ont_id AND f.unit_from = r.units AND f.unit_to = s.standard_unit),
edges AS (SELECT unit_from AS a, unit_to AS b FROM unit_scales UNION SELECT unit_to, unit_from FROM unit_scales),
linked AS (SELECT a, a AS b FROM edges UNION SELECT l.a, e.b FROM linked l JOIN edges e ON e.a = l.b),
medians AS (SELECT term, median(standard_value) AS middle FROM converted GROUP BY term),
judged AS (
  SELECT c.id, c.term, c.units, c.standard, c.value, c.standard_value, m.middle,
         CASE WHEN standard_value <> 0 AND middle <> 0
                   AND (abs(standard_value) >= 100 * abs(middle) OR 100 * abs(standard_value) <= abs(middle)) THEN 'magnitude'
              WHEN stuck AND units IN (SELECT a FROM edges) AND standard IN (SELECT a FROM edges)
                   AND NOT EXISTS (SELECT 1 FROM linked l WHERE l.a = c.units AND l.b = c.standard) THEN 'family' END AS problem
  FROM converted c LEFT JOIN medians m ON m.term = c.term)
SELECT * FROM judged WHERE problem IS NOT NULL
