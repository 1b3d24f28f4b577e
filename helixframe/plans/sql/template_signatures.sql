-- Per-template library, unclipped 5' ends, strands and score.
WITH lib AS (SELECT read_group, min(library) AS library FROM read_groups GROUP BY 1),
d AS (SELECT DISTINCT * FROM alignments),
r AS (
  SELECT read_group, read_name, contig.name AS contig,
    CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS strand,
    CASE WHEN flag & 16 <> 0 THEN end_pos - 1
           + coalesce(TRY_CAST(regexp_extract(cigar, '([0-9]+)H$', 1) AS BIGINT), 0)
           + coalesce(TRY_CAST(regexp_extract(cigar, '([0-9]+)S(?:[0-9]+H)?$', 1) AS BIGINT), 0)
         ELSE start_pos
           - coalesce(TRY_CAST(regexp_extract(cigar, '^([0-9]+)H', 1) AS BIGINT), 0)
           - coalesce(TRY_CAST(regexp_extract(cigar, '^(?:[0-9]+H)?([0-9]+)S', 1) AS BIGINT), 0) END AS five_prime,
    coalesce(list_sum(list_filter(list_transform(string_split(qual, ''), lambda ch: ascii(ch) - 33), lambda q: q >= 15)), 0) AS score
  FROM d WHERE flag & 2308 = 0),
e AS (
  SELECT read_group, read_name, count(*) AS n_reads, CAST(sum(score) AS BIGINT) AS score,
    min({'a': contig IS NOT NULL, 'c': contig, 'b': five_prime IS NOT NULL, 'f': five_prime, 'd': strand IS NOT NULL, 's': strand}) AS e1,
    max({'a': contig IS NOT NULL, 'c': contig, 'b': five_prime IS NOT NULL, 'f': five_prime, 'd': strand IS NOT NULL, 's': strand}) AS e2
  FROM r GROUP BY 1, 2),
t AS (
  SELECT e.read_group, e.read_name, lib.library, n_reads = 2 AS is_pair,
    e1.c AS contig1, e1.f AS five_prime1, e1.s AS strand1,
    CASE WHEN n_reads = 2 THEN e2.c END AS contig2, CASE WHEN n_reads = 2 THEN e2.f END AS five_prime2,
    CASE WHEN n_reads = 2 THEN e2.s END AS strand2, score, n_reads
  FROM e LEFT JOIN lib USING (read_group))
SELECT read_group, read_name, library, is_pair, contig1, five_prime1, strand1, contig2, five_prime2, strand2, score FROM t
