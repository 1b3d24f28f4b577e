-- Home bin of every placed read with a fragment length of 10000.
SELECT read_name, flag, contig.name AS contig, start_pos, end_pos, (end_pos - 1) // 10000 AS bin
FROM alignments WHERE end_pos IS NOT NULL
