-- Ordered @SQ lines (FASTA order) then @RG lines (name order) for placed reads.
WITH l AS (SELECT line_no, text FROM fasta_lines WHERE text LIKE '>%'),
fo AS (SELECT regexp_extract(text, '^>([^ \t]*)', 1) AS contig, row_number() OVER (ORDER BY line_no) AS ci FROM l),
sd AS (SELECT contig.name AS contig, max(contig.length) AS len FROM alignments WHERE end_pos IS NOT NULL GROUP BY 1),
used AS (SELECT DISTINCT read_group FROM alignments WHERE end_pos IS NOT NULL AND read_group IS NOT NULL),
info AS (SELECT read_group, min(sample) AS sample, min(library) AS library, min(upper(platform)) AS platform
         FROM read_groups GROUP BY 1),
lines AS (
  SELECT 0 AS sec, coalesce(fo.ci, 4611686018427387904) AS o1, sd.contig AS o2,
         '@SQ' || chr(9) || 'SN:' || sd.contig || chr(9) || 'LN:' || CAST(sd.len AS VARCHAR) AS text
  FROM sd LEFT JOIN fo USING (contig)
  UNION ALL
  SELECT 1, 0, u.read_group, '@RG' || chr(9) || 'ID:' || u.read_group
     || coalesce(chr(9) || 'SM:' || i.sample, '') || coalesce(chr(9) || 'LB:' || i.library, '')
     || coalesce(chr(9) || 'PL:' || i.platform, '')
  FROM used u LEFT JOIN info i USING (read_group))
SELECT CAST(row_number() OVER (ORDER BY sec, o1, o2) AS BIGINT) AS line_no, text FROM lines
