import datetime

import pytest

from isoforge.operators.catalog import expected_outputs, sheet_samples
from isoforge.operators.upkeep import plan_reruns
from isoforge.plans import upkeep as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.outdated_sheet_rows, jobs.OUTDATED_SHEET_ROWS_SQL),
    (jobs.find_broken_downloads, jobs.FIND_BROKEN_DOWNLOADS_SQL),
    (jobs.plan_reruns, jobs.PLAN_RERUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_nothing_reruns_once_every_step_has_run(spark):
    sheet = [("samples/hybrid_assembly/a.csv", 0, "L", "s", "R_1.fastq.gz", "R_2.fastq.gz", "Q.fastq.gz")]
    sheets = spark.createDataFrame(sheet, "path string, line_no long, library_ID string, sample string, short_R1_filename string, short_R2_filename string, long_filename string")
    made = [r["path"] for r in expected_outputs(sheet_samples(sheets)).collect()]
    # In the order of the steps: reads, clean reads and reports, assembly, polishing, metrics.
    order = ["clean", "report", "consensus", "polypolish", "metrics"]
    day = datetime.datetime(2020, 1, 1)
    files = [(f"reads/{f}", 1, day) for f in sheet[0][4:]]
    files += [(p, 1, day + datetime.timedelta(days=max(i for i, part in enumerate(order, 1) if part in p))) for p in made]

    def plan(files):
        return {(r["step"], r["reason"], r["blocked"]) for r in plan_reruns(sheets, spark.createDataFrame(files, "path string, size long, modified timestamp")).collect()}

    assert plan(files) == set()
    later = [(p, s, day + datetime.timedelta(days=9) if p == "reads/Q.fastq.gz" else t) for p, s, t in files]
    behind = {("assembly", "upstream", False), ("polish", "upstream", False), ("metrics", "upstream", False)}
    assert plan(later) == {("long_qc", "outdated", False)} | behind
    assert plan([f for f in later if f[0] != "reads/R_2.fastq.gz" and "_R1_clean" not in f[0]]) == {
        ("short_qc", "missing", True), ("long_qc", "outdated", False), ("assembly", "upstream", False), ("polish", "upstream", True), ("metrics", "upstream", True)
    }
