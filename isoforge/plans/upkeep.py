"""Jobs that tell what a running cohort needs redone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isoforge.operators import catalog, upkeep
from isoforge.plans import catalogue
from isoforge.sources.tables import read_table


def outdated_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored sheet rows that the catalogue would now sort or fill differently."""
    return upkeep.outdated_sheet_rows(read_table(spark, root, "sheet_rows"), catalog.new_sheet_rows(catalogue.runs(spark, root)))


OUTDATED_SHEET_ROWS_SQL = f"""
WITH {catalogue._MERGED_CTE},
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY assembly_type, BioSample ORDER BY ord) AS line FROM stored WHERE BioSample IS NOT NULL) t
  WHERE line = 1)
SELECT s.assembly_type, s.BioSample, c.assembly_type AS new_type,
       CASE WHEN s.assembly_type <> c.assembly_type THEN 'type' ELSE 'runs' END AS change,
       c.short_R1_filename, c.short_R2_filename, c.long_filename
FROM first_rows s JOIN classified c ON s.BioSample = c.BioSample AND c.assembly_type IS NOT NULL
WHERE s.assembly_type <> c.assembly_type OR s.short_R1_filename IS DISTINCT FROM c.short_R1_filename
   OR s.short_R2_filename IS DISTINCT FROM c.short_R2_filename OR s.long_filename IS DISTINCT FROM c.long_filename
"""


def find_broken_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Read files that a stopped or failed download left incomplete."""
    records = read_table(spark, root, "short_read_records").unionByName(read_table(spark, root, "long_read_records"))
    return upkeep.find_broken_downloads(read_table(spark, root, "file_listing"), records)


FIND_BROKEN_DOWNLOADS_SQL = """
WITH r AS (SELECT * FROM short_read_records UNION ALL SELECT * FROM long_read_records),
held AS (SELECT file AS path, count(*) AS n, arg_max(length(seq) <> length(qual), rec_no) AS cut FROM r GROUP BY file),
files AS (
  SELECT path FROM file_listing WHERE starts_with(path, 'reads/') AND regexp_matches(path, '\\.fastq(\\.gz)?$')
  UNION SELECT path FROM held),
named AS (
  SELECT path, CASE WHEN ends_with(path, '_1.fastq.gz') THEN left(path, length(path) - 11) || '_2.fastq.gz'
                    WHEN ends_with(path, '_2.fastq.gz') THEN left(path, length(path) - 11) || '_1.fastq.gz' END AS mate
  FROM files),
faults AS (
  SELECT path, 'empty' AS fault FROM files JOIN file_listing USING (path) WHERE size = 0
  UNION ALL SELECT path, 'unpacked' FROM files WHERE ends_with(path, '.fastq')
  UNION ALL SELECT path, 'no_mate' FROM named
            WHERE mate IS NOT NULL AND path IN (SELECT path FROM file_listing) AND mate NOT IN (SELECT path FROM file_listing)
  UNION ALL SELECT path, 'cut_off' FROM held WHERE cut
  UNION ALL SELECT n.path, 'fewer_records' FROM named n JOIN held a ON n.path = a.path JOIN held b ON n.mate = b.path WHERE a.n < b.n)
SELECT path, fault, regexp_replace(regexp_replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.gz$', ''), '\\.fastq$', ''), '_[12]$', '') AS accession
FROM faults
"""


def plan_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Steps each sample still has to run, why, and whether something blocks them."""
    return upkeep.plan_reruns(read_table(spark, root, "sheet_rows"), read_table(spark, root, "file_listing"))


PLAN_RERUNS_SQL = f"""
WITH {catalogue._EXPECTED_CTE},
reads AS ({catalogue.ATTACH_READ_FILES_SQL}),
makes AS (
  SELECT e.assembly_type, e.library_ID, e.sample, f.modified, e.path,
         CASE WHEN e.path LIKE '%/consensus_assembly.fasta' OR e.path LIKE '%/Unicycler/assembly.fasta' THEN 'assembly'
              WHEN e.path LIKE '%#_polypolish.fasta' ESCAPE '#' THEN 'polish' WHEN e.path LIKE '%_metrics.tsv' THEN 'metrics'
              WHEN e.path LIKE '%#_long#_clean.fastq.gz' ESCAPE '#' THEN 'long_qc' ELSE 'short_qc' END AS step
  FROM expected e LEFT JOIN file_listing f ON e.path = f.path),
steps AS (
  SELECT assembly_type, library_ID, sample, step, bool_or(modified IS NULL) AS lacks, min(modified) AS oldest FROM makes GROUP BY ALL),
needs(assembly_type, step, source) AS (
  VALUES ('hybrid', 'short_qc', '1'), ('hybrid', 'short_qc', '2'), ('hybrid', 'long_qc', '0'), ('hybrid', 'assembly', 'long_qc'),
         ('hybrid', 'polish', 'assembly'), ('hybrid', 'polish', 'short_qc'), ('hybrid', 'metrics', 'assembly'), ('hybrid', 'metrics', 'polish'),
         ('short', 'short_qc', '1'), ('short', 'short_qc', '2'), ('short', 'assembly', 'short_qc')),
inputs AS (
  SELECT r.assembly_type, r.library_ID, r.sample, CAST(r.mate AS VARCHAR) AS source, f.modified, r.present
  FROM reads r LEFT JOIN file_listing f ON r.path = f.path
  UNION ALL SELECT assembly_type, library_ID, sample, step, modified, true FROM makes WHERE step <> 'short_qc' OR path LIKE '%.fastq.gz'),
own AS (
  SELECT s.assembly_type, s.library_ID, s.sample, s.step, s.lacks,
         coalesce(bool_or(i.modified > s.oldest), false) AS newer,
         count(DISTINCT n.source) FILTER (WHERE n.source IN ('0', '1', '2'))
           > count(DISTINCT i.source) FILTER (WHERE i.present AND i.source IN ('0', '1', '2')) AS no_reads
  FROM steps s JOIN needs n ON s.assembly_type = n.assembly_type AND s.step = n.step
  LEFT JOIN inputs i ON i.assembly_type = s.assembly_type AND i.library_ID = s.library_ID AND i.sample = s.sample AND i.source = n.source
  GROUP BY ALL),
-- A step's reason and block spread along the at most four steps behind it.
wide AS (
  SELECT o.*, o.lacks OR o.newer AS runs FROM own o),
level1 AS (
  SELECT w.*, w.runs AS r1, w.runs AND w.no_reads AS b1 FROM wide w),
level2 AS (
  SELECT w.*, bool_or(w.r1) OR coalesce(bool_or(u.r1), false) AS r2, bool_or(w.b1) OR coalesce(bool_or(u.b1), false) AS b2
  FROM level1 w LEFT JOIN needs n ON n.assembly_type = w.assembly_type AND n.step = w.step
  LEFT JOIN level1 u ON u.assembly_type = w.assembly_type AND u.library_ID = w.library_ID AND u.sample = w.sample AND u.step = n.source GROUP BY ALL),
level3 AS (
  SELECT w.*, bool_or(w.r2) OR coalesce(bool_or(u.r2), false) AS r3, bool_or(w.b2) OR coalesce(bool_or(u.b2), false) AS b3
  FROM level2 w LEFT JOIN needs n ON n.assembly_type = w.assembly_type AND n.step = w.step
  LEFT JOIN level2 u ON u.assembly_type = w.assembly_type AND u.library_ID = w.library_ID AND u.sample = w.sample AND u.step = n.source GROUP BY ALL),
level4 AS (
  SELECT w.*, bool_or(w.r3) OR coalesce(bool_or(u.r3), false) AS r4, bool_or(w.b3) OR coalesce(bool_or(u.b3), false) AS b4
  FROM level3 w LEFT JOIN needs n ON n.assembly_type = w.assembly_type AND n.step = w.step
  LEFT JOIN level3 u ON u.assembly_type = w.assembly_type AND u.library_ID = w.library_ID AND u.sample = w.sample AND u.step = n.source GROUP BY ALL)
SELECT assembly_type, library_ID, sample, step,
       CASE WHEN lacks THEN 'missing' WHEN newer THEN 'outdated' ELSE 'upstream' END AS reason, b4 AS blocked
FROM level4 WHERE r4
"""
