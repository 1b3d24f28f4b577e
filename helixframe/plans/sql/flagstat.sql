-- Per-sample flag category counts; sample is the smallest over a group's header lines.
WITH s AS (SELECT read_group, min(sample) AS sample FROM read_groups GROUP BY 1),
r AS (SELECT a.flag, a.contig.name AS contig, a.mate_contig, s.sample
      FROM alignments a LEFT JOIN s USING (read_group)),
f AS (SELECT *, (flag & 2304) = 0 AS prim FROM r)
SELECT sample, count(*) AS total,
  count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
  count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary,
  count(*) FILTER (WHERE flag & 1024 <> 0) AS duplicates,
  count(*) FILTER (WHERE flag & 512 <> 0) AS qc_failed,
  count(*) FILTER (WHERE flag & 4 = 0) AS mapped,
  count(*) FILTER (WHERE prim AND flag & 1 <> 0) AS paired,
  count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 2 <> 0 AND flag & 4 = 0) AS properly_paired,
  count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 12 = 0) AS both_mapped,
  count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 8 <> 0 AND flag & 4 = 0) AS singletons,
  count(*) FILTER (WHERE prim AND flag & 1 <> 0 AND flag & 12 = 0 AND mate_contig <> contig) AS mate_other_contig
FROM f GROUP BY sample
