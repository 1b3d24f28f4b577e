-- Reads paired with the 10000-base fragment holding their last aligned base.
WITH l AS (
  SELECT line_no, text, sum(CASE WHEN text LIKE '>%' THEN 1 ELSE 0 END) OVER (ORDER BY line_no) AS ci
  FROM fasta_lines),
h AS (SELECT ci, regexp_extract(text, '^>([^ \t]*)', 1) AS contig FROM l WHERE text LIKE '>%'),
g AS (SELECT h.contig, CAST(sum(length(regexp_replace(l.text, '\s', '', 'g'))) AS BIGINT) AS n
      FROM l JOIN h USING (ci) WHERE l.text NOT LIKE '>%' AND ci > 0 GROUP BY h.contig),
f AS (SELECT contig, CAST(unnest(range(0, (n + 9999) // 10000)) AS BIGINT) AS bin, n FROM g)
SELECT f.contig, f.bin, f.bin * 10000 AS fragment_start, CAST(least((f.bin + 1) * 10000, f.n) AS BIGINT) AS fragment_end,
  a.read_name, a.flag, a.start_pos, a.end_pos
FROM alignments a JOIN f ON a.contig.name = f.contig AND (a.end_pos - 1) // 10000 = f.bin
WHERE a.end_pos IS NOT NULL
