-- Mean reported quality per read group and machine cycle over distinct primary reads.
WITH d AS (SELECT DISTINCT * FROM alignments),
r AS (SELECT read_group, flag, qual, length(qual) AS n FROM d WHERE qual IS NOT NULL AND flag & 2304 = 0),
b AS (SELECT read_group, flag, n, unnest(range(0, n)) AS i, qual FROM r),
c AS (SELECT read_group,
        CAST(CASE WHEN flag & 128 <> 0 THEN -1 ELSE 1 END * CASE WHEN flag & 16 <> 0 THEN n - i ELSE i + 1 END AS INTEGER) AS cycle,
        ascii(substr(qual, CAST(i + 1 AS BIGINT), 1)) - 33 AS q FROM b)
SELECT read_group, cycle, count(*) AS n, avg(q) AS mean_quality FROM c GROUP BY 1, 2
