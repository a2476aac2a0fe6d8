"""Repaired reports and their log on small made-up reports."""

from blotter.plans import repairs
from helpers import report, reports_df


def test_repairs_and_their_log(spark, workdir):
    codes = spark.createDataFrame([("0820", "THEFT", "x"), ("0110", "HOMICIDE", "x"), ("110", "ARSON", "x")], "code string, category string, label string")
    rows = [report(1, "2010-01-01", location="12 W ELM ST", area="0102"), report(2, "2010-01-01", location="12 W ELM ST", area="0101"),
            report(3, "2010-01-01", location=" 12 w  Elm st", code="820", area="102", category="theft"),
            report(4, "2010-01-01", location="", code="110", area="", category="HOMICIDE"), report(5, "2010-01-01", location="OAK ST", area=None, code="9999"),
            report(6, "2010-01-01", location=None, area=" 0103 ", code=None, category=" odd  one ")]
    repairs.write_repaired(reports_df(spark, rows), codes, workdir)
    got = {r.report_id: (r.location, r.code, r.category, r.area, r.repaired) for r in repairs.read_repaired(spark, workdir).collect()}
    assert got == {
        1: ("12 W ELM ST", "0820", "THEFT", "0102", []), 2: ("12 W ELM ST", "0820", "THEFT", "0101", []),
        3: ("12 W ELM ST", "0820", "THEFT", "0101", ["location", "code", "category", "area"]),  # two beats with one report: the smaller
        4: (None, "110", "ARSON", None, ["location", "category", "area"]), 5: ("OAK ST", "9999", "THEFT", None, []),
        6: (None, None, "ODD ONE", "0103", ["category", "area"])}
    log = {tuple(r) for r in repairs.read_repair_log(spark, workdir).where("report_id in (3, 4)").collect()}
    assert log == {(3, "location", " 12 w  Elm st", "12 W ELM ST"), (3, "code", "820", "0820"), (3, "category", "theft", "THEFT"), (3, "area", "102", "0101"),
                   (4, "location", "", None), (4, "category", "HOMICIDE", "ARSON"), (4, "area", "", None)}


def _codes(spark):
    return spark.createDataFrame([("0820", "THEFT", "x")], "code string, category string, label string")


def test_repaired_rows_are_finished_when_read(spark):
    """The table and the log both read them, so the blocks' beats must not be looked up again each time."""
    rows = [report(1, "2010-01-01"), report(2, "2010-01-01", area="x")]
    plan = repairs.repaired_reports(reports_df(spark, rows), _codes(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and "Join" not in plan and "Exchange" not in plan


def test_repeated_ids_and_empty_rows_stay(spark, workdir):
    empty = dict(location=None, code=None, category=None, area=None, case_number=None)
    rows = [report(1, "2010-01-01", area="9"), report(1, "2010-01-01", area="9"), report(2, None, **empty), report(3, None, **empty | {"area": " "}),
            report(4, "2010-01-01", area="0102"), report(5, "2010-01-01", location=" ", area="0103")]
    repairs.write_repaired(reports_df(spark, rows), _codes(spark), workdir)
    got = sorted((r.report_id, r.location, r.area, r.repaired) for r in repairs.read_repaired(spark, workdir).collect())
    assert got == [(1, "ELM ST", "0102", ["area"]), (1, "ELM ST", "0102", ["area"]), (2, None, None, []), (3, None, None, ["area"]),
                   (4, "ELM ST", "0102", []), (5, None, "0103", ["location"])]
    assert sorted((r.report_id, r.column, r.old_value) for r in repairs.read_repair_log(spark, workdir).collect()) == [
        (1, "area", "9"), (1, "area", "9"), (3, "area", " "), (5, "location", " ")]


def test_no_reports_give_an_empty_table_and_log(spark, workdir):
    repairs.write_repaired(reports_df(spark, []), _codes(spark), workdir)
    assert repairs.read_repaired(spark, workdir).count() == repairs.read_repair_log(spark, workdir).count() == 0
