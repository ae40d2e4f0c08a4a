"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a sample name may not keep: hyphen-minus, dot, every Unicode white-space
# character, and the information separators U+001C to U+001F. Each one becomes '_'.
SAMPLE_NAME_UNSAFE = (
    r"[-.\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Read file name suffixes by layout.
PAIRED_R1_SUFFIX = "_1.fastq.gz"
PAIRED_R2_SUFFIX = "_2.fastq.gz"
LONG_SUFFIX = ".fastq.gz"

RELEASE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_name(c) -> Column:
    """Replace each unsafe character of a free-text name by one '_' (runs are kept)."""
    return F.regexp_replace(col_(c), SAMPLE_NAME_UNSAFE, "_")


def release_date(c) -> Column:
    """ReleaseDate text as a date; null when it does not parse."""
    return F.try_to_date(col_(c), RELEASE_DATE_FORMAT)


def release_ts(c) -> Column:
    """ReleaseDate text as a zone-less timestamp; null when it does not parse."""
    c = col_(c)
    return F.when(F.try_to_timestamp(c, F.lit(RELEASE_DATE_FORMAT)).isNotNull(), F.to_timestamp_ntz(c, F.lit(RELEASE_DATE_FORMAT)))


def library_id(release, project) -> Column:
    """'yyyyMMdd-{BioProject}'; null if either part is missing (concat keeps nulls)."""
    return F.concat(F.date_format(release_date(release), "yyyyMMdd"), F.lit("-"), col_(project))


def path_part(c, i: int) -> Column:
    """The i-th (0-based) '/'-separated part of a path, null when absent."""
    return F.try_element_at(F.split(col_(c), "/"), F.lit(i + 1))


def file_name(c) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(col_(c), r"([^/]*)\z", 1)


def revcomp(c) -> Column:
    """Reverse complement over A, C, G, T; other letters keep their place in the reversal."""
    return F.reverse(F.translate(col_(c), "ACGT", "TGCA"))


def canonical(c) -> Column:
    """The lesser, in byte order, of a sequence and its reverse complement."""
    c = col_(c)
    return F.least(c, revcomp(c))


def phred_below(qual, threshold: int) -> Column:
    """Number of quality characters whose Phred+33 score is below ``threshold``."""
    top = chr(33 + threshold - 1)
    if threshold <= 0:
        return F.lit(0)
    cls = "[!-" + _escape_class(top) + "]"
    return F.regexp_count(col_(qual), F.lit(cls)).cast("int")


def phred_at_least(qual, threshold: int) -> Column:
    """Number of quality characters whose Phred+33 score is at least ``threshold``."""
    return (F.length(col_(qual)) - phred_below(qual, threshold)).cast("long")


def _escape_class(ch: str) -> str:
    return "\\" + ch if ch in "\\]^-[" else ch


def valid_fastq(name_line, seq, sep_line, qual) -> Column:
    """A record is valid when its name starts '@', its separator '+', its sequence holds
    only A, C, G, T and N, and its quality line is as long as the sequence and printable."""
    return (
        col_(name_line).startswith("@")
        & col_(sep_line).startswith("+")
        & col_(seq).rlike(r"^[ACGTN]*\z")
        & (F.length(col_(qual)) == F.length(col_(seq)))
        & col_(qual).rlike(r"^[!-~]*\z")
    )


def fastq_invalid_reason(name_line, seq, sep_line, qual) -> Column:
    """The first rule a record breaks, or null."""
    return (
        F.when(~col_(name_line).startswith("@"), F.lit("bad_name_line"))
        .when(~col_(sep_line).startswith("+"), F.lit("bad_separator"))
        .when(~col_(seq).rlike(r"^[ACGTN]*\z"), F.lit("bad_bases"))
        .when(F.length(col_(qual)) != F.length(col_(seq)), F.lit("quality_length"))
        .when(~col_(qual).rlike(r"^[!-~]*\z"), F.lit("bad_quality"))
    )


def read_id_from_name(name_line, strip_mate: bool) -> Column:
    """Text after '@' up to the first white space; optionally without a final '/1' or '/2'."""
    rid = F.regexp_extract(col_(name_line), r"^@(\S*)", 1)
    if strip_mate:
        rid = F.regexp_replace(rid, r"/[12]\z", "")
    return rid
