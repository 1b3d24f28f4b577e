-- Reads fit for calling, with the CIGAR read length checked against the sequence.
WITH r AS (
  SELECT *, contig.name AS cname,
    (SELECT coalesce(sum(CAST(regexp_extract(e, '([0-9]+)', 1) AS BIGINT)), 0)
       FROM unnest(regexp_extract_all(cigar, '[0-9]+[MIS=X]')) AS t(e)) AS read_len
  FROM alignments)
SELECT read_name, flag, cname AS contig, start_pos, end_pos, mapq, cigar, md, sequence, qual, read_group
FROM r
WHERE end_pos IS NOT NULL AND (flag & 3844) = 0 AND mapq >= 20 AND mapq < 255
  AND sequence IS NOT NULL AND qual IS NOT NULL AND length(sequence) = length(qual)
  AND cigar IS NOT NULL AND read_len = length(sequence)
