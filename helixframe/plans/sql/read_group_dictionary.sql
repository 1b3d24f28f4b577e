-- Read groups used by placed reads, attributes from their header lines.
WITH used AS (SELECT DISTINCT read_group FROM alignments WHERE end_pos IS NOT NULL AND read_group IS NOT NULL),
info AS (SELECT read_group, min(sample) AS sample, min(library) AS library, min(upper(platform)) AS platform
         FROM read_groups GROUP BY 1)
SELECT u.read_group, i.sample, i.library, i.platform FROM used u LEFT JOIN info i USING (read_group)
