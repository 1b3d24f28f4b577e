-- Home reads of processed bins plus halo reads borrowed from the next bin.
WITH l AS (
  SELECT line_no, text, sum(CASE WHEN text LIKE '>%' THEN 1 ELSE 0 END) OVER (ORDER BY line_no) AS ci
  FROM fasta_lines),
h AS (SELECT ci, regexp_extract(text, '^>([^ \t]*)', 1) AS contig FROM l WHERE text LIKE '>%'),
g AS (SELECT h.contig, CAST(sum(length(regexp_replace(l.text, '\s', '', 'g'))) AS BIGINT) AS n
      FROM l JOIN h USING (ci) WHERE l.text NOT LIKE '>%' AND ci > 0 GROUP BY h.contig),
f AS (SELECT contig, CAST(unnest(range(0, (n + 9999) // 10000)) AS BIGINT) AS bin FROM g),
home AS (SELECT a.contig.name AS contig, (a.end_pos - 1) // 10000 AS bin, a.read_name, a.flag, a.start_pos, a.end_pos
         FROM alignments a JOIN f ON a.contig.name = f.contig AND (a.end_pos - 1) // 10000 = f.bin
         WHERE a.end_pos IS NOT NULL),
occ AS (SELECT DISTINCT contig, bin FROM home),
halo AS (SELECT contig.name AS contig, (start_pos - 301) // 10000 AS bin, read_name, flag, start_pos, end_pos
         FROM alignments WHERE end_pos IS NOT NULL AND start_pos > 300
           AND ((start_pos - 1) % 10000 < 300 OR (end_pos - 1) % 10000 < 300))
SELECT contig, bin, read_name, flag, start_pos, end_pos, false AS is_halo FROM home
UNION ALL
SELECT h.contig, h.bin, h.read_name, h.flag, h.start_pos, h.end_pos, true AS is_halo
FROM halo h WHERE EXISTS (SELECT 1 FROM occ o WHERE o.contig = h.contig AND o.bin = h.bin)
