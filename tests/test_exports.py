"""CSV export and import round trip, report lines and skew-safe numbering."""

import datetime as dt

from helpers import D, usage_df
from wattspark.operators import report as R
from wattspark.sources import csv_files as C


def test_export_files_equal_those_of_the_csv_writer(spark, tmp_path):
    odd = [(1, 1, 'a "b"', D(2024, 1, 1), 1e-5, "x,y"), (2, 1, "", D(2024, 1, 2), 1e7, " \r\n"), (3, 1, "é", D(2024, 1, 3), -0.0, None),
           (4, 2, "A\\", D(2024, 1, 1), 12345678.9, "'"), (5, 2, "#A", D(2024, 1, 1), 0.1, '"'), (6, 3, "A", D(2024, 1, 1), 1.0, "\t")]
    rows = C.export_rows(usage_df(spark, odd))
    C.write_export(rows, str(tmp_path / "ours"), partitions=1)
    ordered = rows.coalesce(1).sortWithinPartitions("user_id", "line_no")
    ordered.select("user_id", *C.EXPORT_COLUMNS).write.options(**C.CSV_OPTIONS).partitionBy("user_id").csv(str(tmp_path / "spark"))

    def texts(name):
        return {f.parent.name: f.read_bytes() for f in (tmp_path / name).glob("user_id=*/part-*.csv")}

    assert texts("ours") == texts("spark") and len(texts("ours")) == 3


def test_a_user_in_many_tasks_stays_in_order(spark, tmp_path):
    usage = usage_df(spark, [(i, 1, "A", D(2024, 1, 1) + dt.timedelta(days=i), float(i), None) for i in range(200)])
    C.write_export(C.export_rows(usage), str(tmp_path / "export"), partitions=4)
    parts = sorted((tmp_path / "export" / "user_id=1").iterdir())
    lines = [p.read_text().splitlines() for p in parts]
    assert len(parts) > 1 and all(p[0] == "date,company,kwh,co2_kg,notes" for p in lines)
    assert [float(line.split(",")[2]) for p in lines for line in p[1:]] == [float(i) for i in range(200)]


def test_report_lines_format(spark):
    usage = usage_df(spark, [(1, 1, "A", D(2024, 1, 2), -6.55, None), (2, 1, "A", D(2024, 1, 1), 0.01, "n")])
    got = [tuple(r) for r in R.report_lines(usage).orderBy("line_no").collect()]
    assert got == [(1, 1, "2024-01-01", "A", "0.01", "0.00", "n"), (1, 2, "2024-01-02", "A", "-6.55", "-3.11", "")]
