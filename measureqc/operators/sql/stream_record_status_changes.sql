-- Changes of curation status between successive exported versions of a record.
WITH versions AS (
  SELECT DISTINCT experiment_record_id AS id, export_batch AS batch, exported_at AS at, curation_status AS status
  FROM record_export),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch) AS k FROM versions)
SELECT n.id, p.batch, n.batch, n.at, p.status, n.status
FROM numbered n JOIN numbered p ON p.id = n.id AND p.k = n.k - 1
WHERE n.status IS DISTINCT FROM p.status
