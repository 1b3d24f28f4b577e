-- Insert-size summary per read group over first mates of mapped same-contig pairs.
WITH d AS (SELECT DISTINCT * FROM alignments),
r AS (SELECT read_group, read_name, abs(template_length) AS size,
        coalesce((flag & 16 = 0 AND flag & 32 <> 0 AND start_pos <= mate_start)
        OR (flag & 16 <> 0 AND flag & 32 = 0 AND mate_start <= start_pos), false) AS fr
      FROM d WHERE flag & 2304 = 0 AND flag & 1 <> 0 AND flag & 64 <> 0 AND flag & 12 = 0
        AND contig.name = mate_contig AND flag & 1024 = 0 AND template_length <> 0),
t AS (SELECT read_group, read_name, min({'size': size, 'fr': fr}) AS v FROM r GROUP BY 1, 2),
s AS (SELECT read_group, v.size AS size, v.fr AS fr FROM t)
SELECT read_group, count(*) AS n, min(size) AS min_size, max(size) AS max_size,
  CAST(quantile_disc(size, 0.5) AS BIGINT) AS median_size, avg(size) AS mean_size,
  count(*) FILTER (WHERE fr) AS n_fr
FROM s GROUP BY read_group
