-- Distinct 0-based positions covered by known SNP records.
SELECT DISTINCT chrom AS contig, CAST(p AS BIGINT) AS pos
FROM (SELECT chrom, unnest(range(pos - 1, pos - 1 + greatest(length(ref), 1))) AS p
      FROM known_variants WHERE source = 'known_snps.vcf')
