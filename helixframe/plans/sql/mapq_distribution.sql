-- Mapping-quality histogram per contig over placed primary rows.
SELECT contig.name AS contig, mapq, count(*) AS n FROM alignments
WHERE (flag & 2304) = 0 AND end_pos IS NOT NULL GROUP BY 1, 2
