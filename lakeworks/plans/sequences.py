"""Sequence records: parsing, tag lookup, transcription, translation, regions.

Every step is a per-record column expression (regular expressions and array
higher-order functions), so a record of any length is handled in one task
without shuffles beyond the de-duplication of repeated records.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.io import write_parquet
from lakeworks.session import fresh_path
from lakeworks.sources.tables import read_table

# Standard genetic code (NCBI table 1): amino acids for codons enumerated with
# bases in the order T, C, A, G at the first, second and third position.
CODON_BASES = "TCAG"
STANDARD_CODE = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def codon_table() -> dict[str, str]:
    return {"".join(c): aa for c, aa in zip(product(CODON_BASES, repeat=3), STANDARD_CODE)}


GENE_TAG = r"\[gene=([^\]]*)\]"

# Parsed records, tag selection and transcription in plain SQL over
# `fasta_records`, used to check the jobs. White space is Java's: space, tab,
# newline, vertical tab, form feed and carriage return.
FASTA_PARSE_SQL = r"""
WITH one AS (SELECT DISTINCT ON (seq_id) seq_id, header, residues FROM fasta_records ORDER BY seq_id),
parsed AS (
    SELECT seq_id,
           trim(CASE WHEN starts_with(regexp_replace(header, '^>', ''), seq_id)
                     THEN substring(regexp_replace(header, '^>', ''), length(seq_id) + 1)
                     ELSE regexp_replace(header, '^>', '') END) AS description,
           CASE WHEN regexp_matches(header, '\[gene=([^\]]*)\]')
                THEN regexp_extract(header, '\[gene=([^\]]*)\]', 1) END AS gene,
           upper(regexp_replace(residues, '[ \t\n\x{0B}\f\r]', '', 'g')) AS sequence
    FROM one
)
SELECT seq_id, description, gene,
       CASE WHEN regexp_full_match(sequence, '[ACGTN]+') THEN 'nucleotide' ELSE 'protein' END AS kind,
       sequence, CAST(length(sequence) AS INTEGER) AS length
FROM parsed
"""

SELECT_BY_TAG_SQL = f"""
SELECT seq_id, sequence FROM ({FASTA_PARSE_SQL}) WHERE gene = 'S'
"""

TRANSCRIBE_SEQUENCES_SQL = f"""
SELECT seq_id, replace(sequence, 'T', 'U') AS rna FROM ({FASTA_PARSE_SQL}) WHERE kind = 'nucleotide'
"""

_CODON_MAP_SQL = "MAP {" + ", ".join(f"'{c}': '{a}'" for c, a in codon_table().items()) + "}"

TRANSLATE_SEQUENCES_SQL = f"""
WITH n AS (SELECT seq_id, sequence FROM ({FASTA_PARSE_SQL}) WHERE kind = 'nucleotide'),
t AS (
    SELECT seq_id, array_to_string(list_transform(range(0, length(sequence) // 3),
               lambda i: coalesce(element_at({_CODON_MAP_SQL}, substring(sequence, 3 * i + 1, 3))[1], 'X')),
               '') AS protein
    FROM n
)
SELECT seq_id, protein, CAST(length(protein) AS INTEGER) AS length FROM t
"""

EXTRACT_REGIONS_SQL = f"""
SELECT seq_id, substring(protein, 455, 51) AS region FROM ({TRANSLATE_SEQUENCES_SQL}) WHERE length >= 505
"""


def parse_frame(records: DataFrame) -> DataFrame:
    one_each = records.dropDuplicates(["seq_id"])
    body = F.regexp_replace(F.col("header"), r"^>", "")
    desc = F.when(body.startswith(F.col("seq_id")),
                  F.expr("substring(regexp_replace(header, '^>', ''), length(seq_id) + 1)")).otherwise(body)
    gene = F.when(F.col("header").rlike(GENE_TAG), F.regexp_extract("header", GENE_TAG, 1))
    seq = F.upper(F.regexp_replace(F.col("residues"), r"\s", ""))
    out = one_each.select("seq_id", F.trim(desc).alias("description"), gene.alias("gene"), seq.alias("sequence"))
    kind = F.when(F.col("sequence").rlike("^[ACGTN]+$"), "nucleotide").otherwise("protein")
    return out.select("seq_id", "description", "gene", kind.alias("kind"), "sequence",
                      F.length("sequence").alias("length"))


def fasta_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse raw records into id, description, gene tag, kind and unwrapped sequence; write them."""
    out = out or fresh_path(spark, "fasta_parse")
    return write_parquet(parse_frame(read_table(spark, root, "fasta_records")), out)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_frame(read_table(spark, root, "fasta_records"))


def select_by_tag_frame(parsed: DataFrame, gene: str) -> DataFrame:
    return parsed.filter(F.col("gene") == F.lit(gene)).select("seq_id", "sequence")


def select_by_tag(spark: SparkSession, root: str, gene: str = "S") -> DataFrame:
    """Records whose header carries the gene tag ``gene`` (exact, case-sensitive)."""
    return select_by_tag_frame(_parsed(spark, root), gene)


def transcribe(seq: Column) -> Column:
    return F.translate(seq, "T", "U")


def transcribe_frame(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "nucleotide").select("seq_id", transcribe(F.col("sequence")).alias("rna"))


def transcribe_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Coding DNA to RNA (T becomes U)."""
    return transcribe_frame(_parsed(spark, root))


def translate(seq: Column) -> Column:
    """Protein letters for successive codons from the first base; stops are '*', unknown codons 'X'."""
    table = codon_table()
    lookup = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
    codons = F.regexp_extract_all(seq, F.lit("(...)"), 1)
    letters = F.transform(codons, lambda c: F.coalesce(F.try_element_at(lookup, c), F.lit("X")))
    return F.array_join(letters, "")


def translate_frame(parsed: DataFrame) -> DataFrame:
    prot = parsed.filter(F.col("kind") == "nucleotide").select("seq_id", translate(F.col("sequence")).alias("protein"))
    return prot.withColumn("length", F.length("protein"))


def translate_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Coding DNA to protein with the standard genetic code."""
    return translate_frame(_parsed(spark, root))


def regions_frame(proteins: DataFrame, start: int, end: int) -> DataFrame:
    return proteins.filter(F.col("length") >= end).select(
        "seq_id", F.substring("protein", start + 1, end - start).alias("region"))


def extract_regions(spark: SparkSession, root: str, start: int = 454, end: int = 505) -> DataFrame:
    """The 0-based half-open region [start, end) of each translated protein long enough to hold it."""
    return regions_frame(translate_frame(_parsed(spark, root)), start, end)
