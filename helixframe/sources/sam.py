"""SAM text: parsing records and header lines into the flat read schema.

Lines are plain rows, so a file is read by as many tasks as it has splits;
each file's header (contig lengths, read groups) is a small table joined back
to its records by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions import cigar as C

INTEGER = r"^-?[0-9]+$"

PARSED_COLUMNS = ["file_name", "line_no", "read_name", "flag", "contig", "contig_length", "start_pos", "end_pos",
                  "mapq", "cigar", "md", "sequence", "qual", "mate_contig", "mate_start", "template_length",
                  "read_group", "sample", "library", "attributes"]


def _tag(fields: F.Column, name: str) -> F.Column:
    """Value of header tag ``name`` (e.g. 'SN') among tab-separated fields."""
    hit = F.filter(fields, lambda f: f.startswith(name + ":"))
    return F.substr(F.try_element_at(hit, F.lit(1)), F.lit(len(name) + 2))


def parse_sam(sam_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse SAM lines; returns (records, quarantine).

    Quarantine rows carry file_name, line_no, text and a reason.
    """
    lines = (sam_lines.select("file_name", "line_no", F.regexp_replace("text", "\r$", "").alias("text"))
             .filter(F.col("text") != ""))
    header = lines.filter(F.col("text").startswith("@"))
    hf = header.withColumn("_f", F.split("text", "\t"))
    sq = (hf.filter(F.col("text").startswith("@SQ\t"))
          .select("file_name", _tag(F.col("_f"), "SN").alias("contig"),
                  F.expr("try_cast(substr(filter(_f, x -> startswith(x, 'LN:'))[0], 4) AS BIGINT)").alias("contig_length"))
          .groupBy("file_name", "contig").agg(F.max("contig_length").alias("contig_length")))
    rg = (hf.filter(F.col("text").startswith("@RG\t"))
          .select("file_name", _tag(F.col("_f"), "ID").alias("read_group"), _tag(F.col("_f"), "SM").alias("sample"),
                  _tag(F.col("_f"), "LB").alias("library"))
          .groupBy("file_name", "read_group").agg(F.min("sample").alias("sample"), F.min("library").alias("library")))
    rec = lines.filter(~F.col("text").startswith("@")).withColumn("_f", F.split("text", "\t"))
    f = F.col("_f")

    def field(i):
        return F.try_element_at(f, F.lit(i + 1))
    seq_f, qual_f = field(9), field(10)
    reason = (F.when(F.size(f) < 11, F.lit("fewer than 11 fields"))
               .when(~field(1).rlike(INTEGER), F.lit("FLAG is not an integer"))
               .when(~field(3).rlike(INTEGER), F.lit("POS is not an integer"))
               .when(~field(4).rlike(INTEGER), F.lit("MAPQ is not an integer"))
               .when(~field(7).rlike(INTEGER), F.lit("PNEXT is not an integer"))
               .when(~field(8).rlike(INTEGER), F.lit("TLEN is not an integer"))
               .when((qual_f != "*") & (F.length(qual_f) != F.length(seq_f)), F.lit("QUAL length differs from SEQ")))
    rec = rec.withColumn("reason", reason)
    quarantine = rec.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    ok = rec.filter(F.col("reason").isNull())

    def star(c):
        return F.when(c == "*", F.lit(None)).otherwise(c)
    pos = field(3).cast("long")
    start = F.when(pos == 0, F.lit(None)).otherwise(pos - 1)
    contig = star(field(2))
    cigar = star(field(5))
    mate = field(6)
    pnext = field(7).cast("long")
    tags = F.slice(f, 12, F.greatest(F.size(f) - 11, F.lit(1)))
    tags = F.when(F.size(f) > 11, tags).otherwise(F.array().cast("array<string>"))
    md = F.substr(F.try_element_at(F.filter(tags, lambda t: t.startswith("MD:Z:")), F.lit(1)), F.lit(6))
    rgid = F.substr(F.try_element_at(F.filter(tags, lambda t: t.startswith("RG:Z:")), F.lit(1)), F.lit(6))
    others = F.array_join(F.filter(tags, lambda t: ~t.startswith("MD:")), "\t")
    parsed = ok.select(
        "file_name", "line_no", field(0).alias("read_name"), field(1).cast("int").alias("flag"),
        contig.alias("contig"), start.alias("start_pos"), field(4).cast("int").alias("mapq"), cigar.alias("cigar"),
        md.alias("md"), star(seq_f).alias("sequence"), star(qual_f).alias("qual"),
        F.when(mate == "=", contig).otherwise(star(mate)).alias("mate_contig"),
        F.when(pnext == 0, F.lit(None)).otherwise(pnext - 1).alias("mate_start"),
        field(8).cast("long").alias("template_length"), rgid.alias("read_group"),
        F.when(F.size(f) > 11, others).alias("attributes"))
    parsed = parsed.withColumn("end_pos", F.when(F.col("cigar").isNotNull() & F.col("start_pos").isNotNull(),
                                                 F.col("start_pos") + C.reference_span("cigar")))
    parsed = (parsed.join(sq, ["file_name", "contig"], "left")
                    .join(rg, ["file_name", "read_group"], "left"))
    return parsed.select(*PARSED_COLUMNS), quarantine
