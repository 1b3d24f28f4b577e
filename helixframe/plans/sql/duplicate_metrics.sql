-- Per-library duplication metrics after marking.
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
  FROM e LEFT JOIN lib USING (read_group)),
pr AS (
  SELECT *, row_number() OVER (PARTITION BY library, contig1, five_prime1, strand1, contig2, five_prime2, strand2
                               ORDER BY score DESC, read_name, read_group NULLS FIRST) > 1 AS is_duplicate
  FROM t WHERE is_pair),
pe AS (SELECT library, contig1 AS c, five_prime1 AS f, strand1 AS s FROM t WHERE is_pair
       UNION SELECT library, contig2, five_prime2, strand2 FROM t WHERE is_pair),
lo AS (
  SELECT t.*, EXISTS (SELECT 1 FROM pe WHERE pe.library IS NOT DISTINCT FROM t.library AND pe.c = t.contig1
                      AND pe.f = t.five_prime1 AND pe.s = t.strand1) AS blocked
  FROM t WHERE NOT is_pair),
lr AS (
  SELECT * EXCLUDE (blocked), blocked OR row_number() OVER (
      PARTITION BY blocked, library, contig1, five_prime1, strand1
      ORDER BY score DESC, read_name, read_group NULLS FIRST) > 1 AS is_duplicate
  FROM lo),
dt AS (SELECT * FROM pr UNION ALL SELECT * FROM lr)
,
m1 AS (SELECT library,
    sum(CASE WHEN NOT is_pair THEN n_reads ELSE 0 END) AS unpaired_reads,
    count(*) FILTER (WHERE is_pair) AS read_pairs,
    sum(CASE WHEN NOT is_pair AND is_duplicate THEN n_reads ELSE 0 END) AS unpaired_duplicates,
    count(*) FILTER (WHERE is_pair AND is_duplicate) AS pair_duplicates
  FROM dt GROUP BY library),
m2 AS (SELECT lib.library,
    count(*) FILTER (WHERE flag & 2304 <> 0) AS secondary_or_supplementary,
    count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 4 <> 0) AS unmapped
  FROM d LEFT JOIN lib USING (read_group) GROUP BY lib.library),
m AS (SELECT coalesce(m1.library, m2.library) AS library,
    CAST(coalesce(unpaired_reads, 0) AS BIGINT) AS unpaired_reads, CAST(coalesce(read_pairs, 0) AS BIGINT) AS read_pairs,
    CAST(coalesce(secondary_or_supplementary, 0) AS BIGINT) AS secondary_or_supplementary,
    CAST(coalesce(unmapped, 0) AS BIGINT) AS unmapped,
    CAST(coalesce(unpaired_duplicates, 0) AS BIGINT) AS unpaired_duplicates,
    CAST(coalesce(pair_duplicates, 0) AS BIGINT) AS pair_duplicates
  FROM m1 FULL JOIN m2 ON m1.library IS NOT DISTINCT FROM m2.library)
SELECT *, CASE WHEN unpaired_reads + 2 * read_pairs > 0
  THEN (unpaired_duplicates + 2 * pair_duplicates) / (unpaired_reads + 2 * read_pairs) END AS percent_duplication
FROM m
