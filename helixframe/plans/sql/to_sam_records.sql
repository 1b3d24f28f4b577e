-- SAM text line per alignment record.
SELECT read_name, concat_ws(chr(9), read_name, CAST(flag AS VARCHAR), coalesce(contig.name, '*'),
  coalesce(CAST(start_pos + 1 AS VARCHAR), '0'), CAST(mapq AS VARCHAR), coalesce(cigar, '*'),
  CASE WHEN mate_contig IS NULL THEN '*' WHEN contig.name IS NOT NULL AND mate_contig = contig.name THEN '='
       ELSE mate_contig END,
  coalesce(CAST(mate_start + 1 AS VARCHAR), '0'), CAST(template_length AS VARCHAR),
  coalesce(sequence, '*'), coalesce(qual, '*'),
  CASE WHEN md IS NOT NULL THEN 'MD:Z:' || md END,
  CASE WHEN attributes IS NOT NULL AND attributes <> '' THEN attributes END) AS text
FROM alignments
