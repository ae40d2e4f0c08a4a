from isoforge.functions.columns import valid_fastq
from isoforge.operators.catalog import RUNINFO_COLUMNS, SHEET_COLUMNS
from isoforge.session import run_dir
from isoforge.sources.sheets import read_written_sheets, write_sample_sheets
from isoforge.sources.text import read_csv_by_name


def test_a_line_break_is_no_base(spark):
    rows = spark.createDataFrame([("@r", "ACGT", "+", "IIII"), ("@r", "ACGT\r", "+", "IIIII"), ("@r", "ACGT\n", "+", "IIII\n")], "n string, s string, p string, q string")
    assert [r[0] for r in rows.select(valid_fastq("n", "s", "p", "q")).collect()] == [True, False, False]


def test_sheet_values_come_back_as_written(spark):
    rows = [(" B1 ", "P", 'a "b", c', "L", None, None, " x.gz", "long"), ("B2", "P", "s", "L", "1", "2", "3", "hybrid")]
    sheets = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in [*SHEET_COLUMNS, "assembly_type"]))
    out = run_dir(spark, "sheets")
    write_sample_sheets(sheets, out)
    got = read_written_sheets(spark, out).select(*SHEET_COLUMNS).collect()
    assert {tuple(r) for r in got} == {r[:-1] for r in rows}


def test_columns_beyond_the_128th_are_read(spark):
    path = run_dir(spark, "wide")
    names = [f"x{i}" for i in range(200)] + ["Run"]
    lines = spark.createDataFrame([(",".join(names),), (",".join(map(str, range(201))),)], "value string").coalesce(1)
    lines.write.text(path)
    assert "Run" in RUNINFO_COLUMNS
    assert [r["Run"] for r in read_csv_by_name(spark, path, ["Run"], required=["Run"]).collect()] == ["200"]


def alignments(spark, rows):
    """Placements made up for the test: (read, position, CIGAR, bases)."""
    cigar = "array<struct<len: int, op: string>>"
    schema = f"library_ID string, sample string, contig_id string, mate int, read_id string, pos long, cigar {cigar}, nm int, seq string"
    return spark.createDataFrame([("L", "S", "1", 1, read, pos, ops, 1, seq) for read, pos, ops, seq in rows], schema)
