-- Lanes joining a library more than 90 days after its first run.
WITH i AS (SELECT read_group, min(library) AS library, min(run_date) AS run_date FROM read_groups GROUP BY 1),
f AS (SELECT library, min(run_date) AS first_run FROM i WHERE library IS NOT NULL AND run_date IS NOT NULL GROUP BY 1),
c AS (SELECT read_group, count(*) AS n FROM alignments GROUP BY 1)
SELECT i.read_group, i.library, i.run_date,
  CAST(floor((epoch_us(i.run_date) - epoch_us(f.first_run)) / 86400000000.0) AS BIGINT) AS days_after_first,
  floor((epoch_us(i.run_date) - epoch_us(f.first_run)) / 86400000000.0) > 90 AS is_late,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n_records
FROM i JOIN f USING (library) LEFT JOIN c USING (read_group)
WHERE i.run_date IS NOT NULL
