-- Ontology terms with the distinct names of their synonym rows.
SELECT nullif(t.term_acc, ''), nullif(t.term, ''), nullif(t.ont_id, ''), t.is_obsolete, s.names, nullif(t.definition, '')
FROM ont_terms t
LEFT JOIN (SELECT term_acc, list_sort(list(DISTINCT synonym_name)) AS names FROM ont_synonyms WHERE synonym_name <> '' GROUP BY term_acc) s
  ON s.term_acc = t.term_acc
