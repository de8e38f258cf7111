-- Rejected strain terms in use with the valid terms that share a name.
WITH terms AS (
  SELECT t.term_acc AS acc, nullif(t.term, '') AS term, t.is_obsolete AS obsolete,
         EXISTS (SELECT 1 FROM ont_synonyms s WHERE s.term_acc = t.term_acc AND lower(s.synonym_name) LIKE 'strain id%') AS canonical
  FROM ont_terms t WHERE t.term_acc LIKE 'RS:%'),
names AS (
  SELECT acc, lower(trim(term)) AS name FROM terms WHERE trim(term) <> ''
  UNION SELECT term_acc, lower(trim(synonym_name)) FROM ont_synonyms WHERE trim(synonym_name) <> ''),
used AS (
  SELECT a.strain_ont_id AS acc, count(DISTINCT r.experiment_record_id) AS records
  FROM experiment_record r JOIN animal_sample a USING (sample_id) WHERE r.curation_status <> 50 GROUP BY 1),
matches AS (
  SELECT n.acc, count(DISTINCT v.acc) AS candidates, min(v.acc) AS one
  FROM names n JOIN names o ON o.name = n.name JOIN terms v ON v.acc = o.acc AND v.obsolete = 0 AND v.canonical GROUP BY n.acc)
SELECT t.acc, t.term, CASE WHEN t.obsolete = 1 THEN 'obsolete' ELSE 'no_strain_id' END, u.records, coalesce(m.candidates, 0),
       CASE WHEN m.candidates = 1 THEN m.one END
FROM terms t JOIN used u ON u.acc = t.acc LEFT JOIN matches m ON m.acc = t.acc
WHERE t.obsolete = 1 OR (t.obsolete = 0 AND NOT t.canonical)
