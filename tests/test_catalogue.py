import pytest

from isoforge.plans import catalogue as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.read_runinfo, jobs.READ_RUNINFO_SQL),
    (jobs.filter_wgs_genomic, jobs.FILTER_WGS_GENOMIC_SQL),
    (jobs.derive_read_filenames, jobs.DERIVE_READ_FILENAMES_SQL),
    (jobs.best_run_per_layout, jobs.BEST_RUN_PER_LAYOUT_SQL),
    (jobs.sanitize_sample_name, jobs.SANITIZE_SAMPLE_NAME_SQL),
    (jobs.derive_library_id, jobs.DERIVE_LIBRARY_ID_SQL),
    (jobs.collapse_biosample, jobs.COLLAPSE_BIOSAMPLE_SQL),
    (jobs.classify_samples, jobs.CLASSIFY_SAMPLES_SQL),
    (jobs.merge_sample_sheet, jobs.MERGE_SAMPLE_SHEET_SQL),
    (jobs.build_sample_sheets, jobs.BUILD_SAMPLE_SHEETS_SQL),
    (jobs.write_sample_sheets, jobs.WRITE_SAMPLE_SHEETS_SQL),
    (jobs.read_sample_sheets, jobs.READ_SAMPLE_SHEETS_SQL),
    (jobs.plan_downloads, jobs.PLAN_DOWNLOADS_SQL),
    (jobs.resume_after_stop, jobs.RESUME_AFTER_STOP_SQL),
    (jobs.sample_status_report, jobs.SAMPLE_STATUS_REPORT_SQL),
    (jobs.attach_read_files, jobs.ATTACH_READ_FILES_SQL),
    (jobs.sample_name_collisions, jobs.SAMPLE_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
