-- Reads within 300 bases past a 10000-base boundary, keyed to the previous bin.
SELECT read_name, flag, contig.name AS contig, start_pos, end_pos, (start_pos - 301) // 10000 AS halo_bin
FROM alignments
WHERE end_pos IS NOT NULL AND start_pos > 300
  AND ((start_pos - 1) % 10000 < 300 OR (end_pos - 1) % 10000 < 300)
