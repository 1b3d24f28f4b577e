-- FASTA lines to 10000-base fragments per contig.
WITH l AS (
  SELECT line_no, text, sum(CASE WHEN text LIKE '>%' THEN 1 ELSE 0 END) OVER (ORDER BY line_no) AS ci
  FROM fasta_lines),
h AS (SELECT ci, regexp_extract(text, '^>([^ \t]*)', 1) AS contig FROM l WHERE text LIKE '>%'),
g AS (SELECT h.contig, string_agg(upper(regexp_replace(l.text, '\s', '', 'g')), '' ORDER BY l.line_no) AS seq
      FROM l JOIN h USING (ci) WHERE l.text NOT LIKE '>%' AND ci > 0 GROUP BY h.contig),
b AS (SELECT contig, seq, length(seq) AS n, unnest(range(0, (length(seq) + 9999) // 10000)) AS bin FROM g)
SELECT contig, CAST(n AS BIGINT) AS contig_length, CAST(bin AS BIGINT) AS bin, CAST(bin * 10000 AS BIGINT) AS start_pos,
  CAST(least((bin + 1) * 10000, n) AS BIGINT) AS end_pos, substr(seq, CAST(bin * 10000 + 1 AS BIGINT), 10000) AS bases
FROM b
