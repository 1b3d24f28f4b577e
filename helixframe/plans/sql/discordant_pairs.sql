-- Pairs on different contigs or further apart than three times the expected insert size.
WITH d AS (SELECT DISTINCT * FROM alignments),
g AS (SELECT read_group, read_name, flag, contig.name AS contig, start_pos, template_length FROM d
      WHERE flag & 2304 = 0 AND flag & 1028 = 0 AND mapq >= 20),
t AS (SELECT read_group, read_name,
        min({'a': contig IS NOT NULL, 'c': contig, 'b': start_pos IS NOT NULL, 's': start_pos, 'd': template_length IS NOT NULL, 't': template_length}) FILTER (WHERE flag & 64 <> 0) AS m1,
        min({'a': contig IS NOT NULL, 'c': contig, 'b': start_pos IS NOT NULL, 's': start_pos, 'd': template_length IS NOT NULL, 't': template_length}) FILTER (WHERE flag & 128 <> 0) AS m2
      FROM g GROUP BY 1, 2),
i AS (SELECT read_group, min(insert_size) AS insert_size FROM read_groups GROUP BY 1),
x AS (SELECT t.*, i.insert_size,
        CASE WHEN m1.c <> m2.c THEN 'contig'
             WHEN i.insert_size IS NOT NULL AND abs(m1.t) > 3 * i.insert_size THEN 'distance' END AS reason
      FROM t LEFT JOIN i USING (read_group) WHERE m1 IS NOT NULL AND m2 IS NOT NULL)
SELECT read_group, read_name, m1.c AS contig1, m1.s AS start1, m2.c AS contig2, m2.s AS start2, reason
FROM x WHERE reason IS NOT NULL
