"""Catalogue, sheet and download jobs over a folder of cohort tables.

Each job takes the session and the folder holding the tables and returns a DataFrame.
SQL constants beside a job state the same result over the same tables as plain SQL;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.operators import catalog as cat
from isoforge.session import cut_lineage, run_dir
from isoforge.sources import sheets as sheet_files
from isoforge.sources.tables import read_table


def runs(spark: SparkSession, root: str) -> DataFrame:
    return cat.project_runinfo(read_table(spark, root, "run_catalogue"))


def read_runinfo(spark: SparkSession, root: str) -> DataFrame:
    """All catalogue rows of all project files, typed, with file and line."""
    return runs(spark, root)


READ_RUNINFO_SQL = """
SELECT source_file, line_no, Run, bases, BioProject, BioSample, SampleName, LibraryStrategy,
       LibrarySource, LibraryLayout, ReleaseDate,
       try_strptime(ReleaseDate, '%Y-%m-%d %H:%M:%S') AS release_ts
FROM run_catalogue
"""


def filter_wgs_genomic(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue runs of whole-genome sequencing of genomic material."""
    return cat.filter_wgs_genomic(runs(spark, root)).select("source_file", "line_no", "Run", "BioSample", "LibraryLayout", "bases")


FILTER_WGS_GENOMIC_SQL = """
SELECT source_file, line_no, Run, BioSample, LibraryLayout, bases
FROM run_catalogue WHERE LibraryStrategy = 'WGS' AND LibrarySource = 'GENOMIC'
"""


def derive_read_filenames(spark: SparkSession, root: str) -> DataFrame:
    """The read files each run would produce, from its layout."""
    return cat.with_read_filenames(runs(spark, root)).select(
        "source_file", "line_no", "Run", "short_R1_filename", "short_R2_filename", "long_filename"
    )


DERIVE_READ_FILENAMES_SQL = """
SELECT source_file, line_no, Run,
       CASE WHEN LibraryLayout = 'PAIRED' THEN Run || '_1.fastq.gz' END AS short_R1_filename,
       CASE WHEN LibraryLayout = 'PAIRED' THEN Run || '_2.fastq.gz' END AS short_R2_filename,
       CASE WHEN LibraryLayout = 'SINGLE' THEN Run || '.fastq.gz' END AS long_filename
FROM run_catalogue
"""


def best_run_per_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per BioSample and layout, the WGS genomic run with the most bases."""
    return cat.best_run_per_layout(runs(spark, root)).select(
        "BioSample", "LibraryLayout", "Run", "bases", "source_file", "line_no"
    )


_BEST_RUNS_CTE = """
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BioSample, LibraryLayout
                                 ORDER BY bases DESC NULLS LAST, source_file, line_no) AS rn
    FROM run_catalogue
    WHERE LibraryStrategy = 'WGS' AND LibrarySource = 'GENOMIC'
      AND BioSample IS NOT NULL AND LibraryLayout IS NOT NULL) t
  WHERE rn = 1)
"""

BEST_RUN_PER_LAYOUT_SQL = f"""
WITH {_BEST_RUNS_CTE}
SELECT BioSample, LibraryLayout, Run, bases, source_file, line_no FROM best
"""


def sanitize_sample_name(spark: SparkSession, root: str) -> DataFrame:
    """Free-text sample names made folder-safe."""
    return cat.with_sample_name(runs(spark, root)).select("source_file", "line_no", "SampleName", "sample")


# DuckDB spelling of the unsafe-character class of sample names.
_UNSAFE_RE2 = r"[-.\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SANITIZE_SAMPLE_NAME_SQL = f"""
SELECT source_file, line_no, SampleName, regexp_replace(SampleName, '{_UNSAFE_RE2}', '_', 'g') AS sample
FROM run_catalogue
"""


def derive_library_id(spark: SparkSession, root: str) -> DataFrame:
    """Each run's library id: release day and project."""
    return cat.with_library_id(runs(spark, root)).select("source_file", "line_no", "library_ID")


_LIB_EXPR = "strftime(try_strptime(ReleaseDate, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') || '-' || BioProject"

DERIVE_LIBRARY_ID_SQL = f"""
SELECT source_file, line_no, {_LIB_EXPR} AS library_ID FROM run_catalogue
"""


def collapse_biosample(spark: SparkSession, root: str) -> DataFrame:
    """Each BioSample's best paired and best single run as one sample row."""
    return cat.collapse_biosample(cat.best_run_per_layout(runs(spark, root)))


_COLLAPSED_CTE = f"""
{_BEST_RUNS_CTE},
named AS (
  SELECT * EXCLUDE (Sample), regexp_replace(SampleName, '{_UNSAFE_RE2}', '_', 'g') AS sample, {_LIB_EXPR} AS library_ID,
         CASE LibraryLayout WHEN 'PAIRED' THEN 0 WHEN 'SINGLE' THEN 1 ELSE 2 END AS lr
  FROM best),
collapsed AS (
  SELECT BioSample,
         arg_min(BioProject, (lr, LibraryLayout)) FILTER (WHERE BioProject IS NOT NULL) AS BioProject,
         arg_min(sample, (lr, LibraryLayout)) FILTER (WHERE sample IS NOT NULL) AS sample,
         arg_min(library_ID, (lr, LibraryLayout)) FILTER (WHERE library_ID IS NOT NULL) AS library_ID,
         max(CASE WHEN LibraryLayout = 'PAIRED' THEN Run || '_1.fastq.gz' END) AS short_R1_filename,
         max(CASE WHEN LibraryLayout = 'PAIRED' THEN Run || '_2.fastq.gz' END) AS short_R2_filename,
         max(CASE WHEN LibraryLayout = 'SINGLE' THEN Run || '.fastq.gz' END) AS long_filename
  FROM named GROUP BY BioSample)
"""

COLLAPSE_BIOSAMPLE_SQL = f"""
WITH {_COLLAPSED_CTE}
SELECT BioSample, BioProject, sample, library_ID, short_R1_filename, short_R2_filename, long_filename FROM collapsed
"""


def classify_samples(spark: SparkSession, root: str) -> DataFrame:
    """Collapsed samples sorted into hybrid, long-only and short-only sheets."""
    return cat.new_sheet_rows(runs(spark, root)).select(
        "BioSample", "assembly_type", "sample", "library_ID", "short_R1_filename", "short_R2_filename", "long_filename"
    )


_CLASSIFIED_CTE = f"""
{_COLLAPSED_CTE},
classified AS (
  SELECT *, CASE
      WHEN short_R1_filename IS NOT NULL AND short_R2_filename IS NOT NULL AND long_filename IS NOT NULL THEN 'hybrid'
      WHEN long_filename IS NOT NULL AND (short_R1_filename IS NULL OR short_R2_filename IS NULL) THEN 'long'
      WHEN short_R1_filename IS NOT NULL AND short_R2_filename IS NOT NULL AND long_filename IS NULL THEN 'short'
    END AS assembly_type
  FROM collapsed)
"""

CLASSIFY_SAMPLES_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT BioSample, assembly_type, sample, library_ID, short_R1_filename, short_R2_filename, long_filename
FROM classified WHERE assembly_type IS NOT NULL
"""


def merge_sample_sheet(spark: SparkSession, root: str) -> DataFrame:
    """New sheet rows merged insert-if-absent into the stored sheets; stored rows win."""
    stored = cat.stored_sheets(read_table(spark, root, "sheet_rows"))
    return cat.merge_sample_sheet(stored, cat.new_sheet_rows(runs(spark, root)))


_MERGED_CTE = f"""
{_CLASSIFIED_CTE},
stored AS (
  SELECT regexp_extract(path, '^samples/([a-z]+)_assembly/', 1) AS assembly_type, 0 AS src, line_no AS ord,
         BioSample, BioProject, sample, library_ID, short_R1_filename, short_R2_filename, long_filename
  FROM sheet_rows
  WHERE path IN ('samples/hybrid_assembly/bioproject_hybrid_samples.csv',
                 'samples/long_assembly/bioproject_long_samples.csv',
                 'samples/short_assembly/bioproject_short_samples.csv')),
unioned AS (
  SELECT * FROM stored
  UNION ALL
  SELECT assembly_type, 1, 0, BioSample, BioProject, sample, library_ID, short_R1_filename, short_R2_filename, long_filename
  FROM classified WHERE assembly_type IS NOT NULL),
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY assembly_type, BioSample ORDER BY src, ord) AS rn FROM unioned) t
  WHERE rn = 1)
"""

MERGE_SAMPLE_SHEET_SQL = f"""
WITH {_MERGED_CTE}
SELECT assembly_type, BioSample, BioProject, sample, library_ID, short_R1_filename, short_R2_filename,
       long_filename, src = 0 AS from_store
FROM merged
"""


def build_sample_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The entry job: catalogues to hybrid, long and short sheets, merged into the stored
    sheets, written as three CSV sheets and returned as rows."""
    sheets = cut_lineage(cat.build_sample_sheets(runs(spark, root), read_table(spark, root, "sheet_rows")))
    sheet_files.write_sample_sheets(sheets, run_dir(spark, "sheets"))
    return sheets


BUILD_SAMPLE_SHEETS_SQL = f"""
WITH {_MERGED_CTE}
SELECT BioSample, BioProject, sample, library_ID, short_R1_filename, short_R2_filename, long_filename, assembly_type
FROM merged
"""


def write_sample_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Write the built sheets as three CSV sheets and return their lines read back."""
    sheets = cat.build_sample_sheets(runs(spark, root), read_table(spark, root, "sheet_rows"))
    out = run_dir(spark, "sheets")
    sheet_files.write_sample_sheets(sheets, out)
    return sheet_files.read_written_sheets(spark, out)


WRITE_SAMPLE_SHEETS_SQL = f"""
WITH {_MERGED_CTE}
SELECT 'samples/' || assembly_type || '_assembly/bioproject_' || assembly_type || '_samples.csv' AS path,
       (row_number() OVER (PARTITION BY assembly_type ORDER BY BioSample NULLS FIRST) - 1) AS line_no,
       BioSample, BioProject, sample, library_ID, short_R1_filename, short_R2_filename, long_filename
FROM merged
"""


def read_sample_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every hybrid and short sheet row by column name; repeats stay."""
    return cat.read_sample_sheets(read_table(spark, root, "sheet_rows"))


READ_SAMPLE_SHEETS_SQL = """
SELECT CASE WHEN path LIKE 'samples/hybrid_assembly/%' THEN 'hybrid' ELSE 'short' END AS assembly_type,
       path, line_no, sample, library_ID, short_R1_filename, short_R2_filename,
       CASE WHEN path LIKE 'samples/hybrid_assembly/%' THEN long_filename END AS long_filename
FROM sheet_rows
WHERE (starts_with(path, 'samples/hybrid_assembly/') OR starts_with(path, 'samples/short_assembly/'))
  AND ends_with(path, '.csv')
"""


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Read files the stored sheets need, with accession validity and presence on disk."""
    return cat.plan_downloads(read_table(spark, root, "sheet_rows"), read_table(spark, root, "file_listing"))


PLAN_DOWNLOADS_SQL = """
WITH sheets AS (
  SELECT regexp_extract(path, '^samples/([a-z]+)_assembly/', 1) AS t, * FROM sheet_rows
  WHERE path IN ('samples/hybrid_assembly/bioproject_hybrid_samples.csv',
                 'samples/long_assembly/bioproject_long_samples.csv',
                 'samples/short_assembly/bioproject_short_samples.csv')),
acc AS (
  SELECT DISTINCT replace(long_filename, '.fastq.gz', '') AS accession, 'long' AS kind
  FROM sheets WHERE t IN ('hybrid', 'long') AND long_filename IS NOT NULL
  UNION
  SELECT DISTINCT replace(short_R1_filename, '_1.fastq.gz', ''), 'short'
  FROM sheets WHERE t IN ('hybrid', 'short') AND short_R1_filename IS NOT NULL),
files AS (
  SELECT accession, kind, 0 AS mate, 'reads/' || accession || '.fastq.gz' AS path FROM acc WHERE kind = 'long'
  UNION ALL
  SELECT accession, kind, 1, 'reads/' || accession || '_1.fastq.gz' FROM acc WHERE kind = 'short'
  UNION ALL
  SELECT accession, kind, 2, 'reads/' || accession || '_2.fastq.gz' FROM acc WHERE kind = 'short')
SELECT accession, kind, mate, path, regexp_full_match(accession, '[A-Z0-9]+') AS valid,
       path IN (SELECT path FROM file_listing) AS present
FROM files
"""


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's missing deliverables, the work a restart must redo."""
    return cat.pending_work(read_table(spark, root, "sheet_rows"), read_table(spark, root, "file_listing"))


_EXPECTED_CTE = """
samples AS (
  SELECT DISTINCT CASE WHEN starts_with(path, 'samples/hybrid_assembly/') THEN 'hybrid' ELSE 'short' END AS assembly_type,
         library_ID, sample
  FROM sheet_rows
  WHERE (starts_with(path, 'samples/hybrid_assembly/') OR starts_with(path, 'samples/short_assembly/'))
    AND ends_with(path, '.csv') AND sample IS NOT NULL AND library_ID IS NOT NULL),
rooted AS (
  SELECT *, 'results/' || library_ID || '/' || assembly_type || '_assembly/' || sample AS r FROM samples),
expected AS (
  SELECT assembly_type, library_ID, sample, unnest(
    CASE WHEN assembly_type = 'hybrid' THEN [
      r || '/qc/fastp/' || sample || '_R1_clean.fastq.gz', r || '/qc/fastp/' || sample || '_R2_clean.fastq.gz',
      r || '/logs/' || sample || '_fastp_report.html', r || '/logs/' || sample || '_fastp_report.json',
      r || '/qc/Filtlong/' || sample || '_long_clean.fastq.gz', r || '/assembly/Autocycler/autocycler_out/consensus_assembly.fasta',
      r || '/qc/Polypolish/' || sample || '_polypolish.fasta', r || '/stats/autocycler_assembly_metrics.tsv']
    ELSE [
      r || '/qc/fastp/' || sample || '_R1_clean.fastq.gz', r || '/qc/fastp/' || sample || '_R2_clean.fastq.gz',
      r || '/logs/' || sample || '_fastp_report.html', r || '/logs/' || sample || '_fastp_report.json',
      r || '/assembly/Unicycler/assembly.fasta'] END) AS path
  FROM rooted)
"""

RESUME_AFTER_STOP_SQL = f"""
WITH {_EXPECTED_CTE}
SELECT assembly_type, library_ID, sample, path FROM expected
WHERE path NOT IN (SELECT path FROM file_listing)
"""


def sample_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet sample: how many deliverables exist, and whether it is done."""
    return cat.sample_status(read_table(spark, root, "sheet_rows"), read_table(spark, root, "file_listing"))


SAMPLE_STATUS_REPORT_SQL = f"""
WITH {_EXPECTED_CTE},
found AS (
  SELECT e.*, f.size FROM expected e LEFT JOIN file_listing f ON e.path = f.path),
agg AS (
  SELECT assembly_type, library_ID, sample, CAST(count(*) AS INT) AS expected, CAST(count(size) AS INT) AS present,
         CAST(count(*) FILTER (WHERE size = 0) AS INT) AS empty
  FROM found GROUP BY ALL)
SELECT *, CASE WHEN present = expected AND empty = 0 THEN 'done' WHEN present = 0 THEN 'not_started' ELSE 'partial' END AS status
FROM agg
"""


def attach_read_files(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet sample's read files, their presence and shared sample names."""
    return cat.attach_read_files(read_table(spark, root, "sheet_rows"), read_table(spark, root, "file_listing"))


ATTACH_READ_FILES_SQL = """
WITH sheets AS (
  SELECT CASE WHEN starts_with(path, 'samples/hybrid_assembly/') THEN 'hybrid' ELSE 'short' END AS assembly_type, *
  FROM sheet_rows
  WHERE (starts_with(path, 'samples/hybrid_assembly/') OR starts_with(path, 'samples/short_assembly/')) AND ends_with(path, '.csv')),
files AS (
  SELECT assembly_type, library_ID, sample, path, line_no, 1 AS mate, short_R1_filename AS f FROM sheets
  UNION ALL SELECT assembly_type, library_ID, sample, path, line_no, 2, short_R2_filename FROM sheets
  UNION ALL SELECT assembly_type, library_ID, sample, path, line_no, 0, long_filename FROM sheets WHERE assembly_type = 'hybrid'),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY assembly_type, library_ID, sample, mate ORDER BY path, line_no) AS rn
    FROM files WHERE f IS NOT NULL) t WHERE rn = 1),
libs AS (
  SELECT assembly_type, sample, count(DISTINCT library_ID) + max(CAST(library_ID IS NULL AS INT)) AS n
  FROM chosen GROUP BY ALL)
SELECT c.assembly_type, c.library_ID, c.sample, CAST(c.mate AS INT) AS mate, 'reads/' || c.f AS path,
       EXISTS (SELECT 1 FROM file_listing l WHERE l.path = 'reads/' || c.f AND l.size > 0) AS present,
       c.sample IS NOT NULL AND coalesce(l.n, 0) > 1 AS shared_name
FROM chosen c LEFT JOIN libs l ON c.assembly_type = l.assembly_type AND c.sample IS NOT DISTINCT FROM l.sample
"""


def sample_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sample names shared by two or more BioSamples within a sheet."""
    return cat.sample_name_collisions(build_sample_sheets(spark, root))


SAMPLE_NAME_COLLISIONS_SQL = f"""
WITH {_MERGED_CTE},
rows AS (SELECT * FROM merged WHERE BioSample IS NOT NULL AND sample IS NOT NULL),
per_lib AS (
  SELECT assembly_type, sample, bool_or(library_ID IS NOT NULL AND n >= 2) AS same_library FROM (
    SELECT assembly_type, sample, library_ID, count(DISTINCT BioSample) AS n FROM rows GROUP BY ALL) GROUP BY ALL)
SELECT g.assembly_type, g.sample, g.n_biosamples, g.biosamples, coalesce(p.same_library, false) AS same_library
FROM (SELECT assembly_type, sample, count(DISTINCT BioSample) AS n_biosamples, list_sort(list(DISTINCT BioSample)) AS biosamples
      FROM rows GROUP BY ALL HAVING count(DISTINCT BioSample) >= 2) g
LEFT JOIN per_lib p USING (assembly_type, sample)
"""
