from datetime import date

import pytest

from fundrecon.operators.attribution import classify_files, require_valid, valid_only

# Ten funds and their file-name date layouts, as registry rows.
REGISTRY = [
    ("Applebead", r"\d{2}-\d{2}-\d{4}", "dd-MM-yyyy"), ("Whitestone", r"\d{2}-\d{2}-\d{4}", "dd-MM-yyyy"),
    ("Magnum", r"\d{2}-\d{2}-\d{4}", "dd-MM-yyyy"), ("Belaware", r"\d{2}_\d{2}_\d{4}", "dd_MM_yyyy"),
    ("Wallington", r"\d{2}_\d{2}_\d{4}", "dd_MM_yyyy"), ("Leeder", r"\d{2}_\d{2}_\d{4}", "MM_dd_yyyy"),
    ("Gohen", r"\d{2}-\d{2}-\d{4}", "MM-dd-yyyy"), ("Virtous", r"\d{2}-\d{2}-\d{4}", "MM-dd-yyyy"),
    ("Catalysm", r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"), ("Trustmind", r"\d{8}", "yyyyMMdd"),
    ("Newfund", None, None), ("Unknown", r"\d{8}", "yyyyMMdd"),
]

GOLDEN = [
    ("Applebead.28-02-2023%20breakdown.csv", "Applebead", date(2023, 2, 28)),
    ("Belaware.28_02_2023.csv", "Belaware", date(2023, 2, 28)),
    ("Fund%20Whitestone.28-02-2023%20-%20details.csv", "Whitestone", date(2023, 2, 28)),
    ("Leeder.01_31_2023.csv", "Leeder", date(2023, 1, 31)),
    ("Magnum.28-02-2023.csv", "Magnum", date(2023, 2, 28)),
    ("mend-report%20Wallington.28_02_2023.csv", "Wallington", date(2023, 2, 28)),
    ("Report-of-Gohen.01-31-2023.csv", "Gohen", date(2023, 1, 31)),
    ("rpt-Catalysm.2022-08-31.csv", "Catalysm", date(2022, 8, 31)),
    ("TT_monthly_Trustmind.20220831.csv", "Trustmind", date(2022, 8, 31)),
    ("Virtous.01-31-2023%20-%20securities.csv", "Virtous", date(2023, 1, 31)),
]


def classify(spark, names):
    files = spark.createDataFrame([(f"file:///data/in/{n}",) for n in names], "file_path string")
    registry = spark.createDataFrame(REGISTRY, "fund string, date_token string, date_layout string")
    rows = classify_files(files, registry).collect()
    return {r.file_path.rsplit("/", 1)[-1]: r for r in rows}


def test_golden_file_names(spark):
    got = classify(spark, [g[0] for g in GOLDEN])
    for name, fund, day in GOLDEN:
        assert got[name].fund == fund, name
        assert got[name].report_date == day, name
        assert got[name].status == "ok"


def test_epoch_is_utc_midnight(spark):
    got = classify(spark, ["Magnum.28-02-2023.csv"])
    assert got["Magnum.28-02-2023.csv"].report_epoch == 1677542400
    assert got["Magnum.28-02-2023.csv"].year == 2023 and got["Magnum.28-02-2023.csv"].month == 2


@pytest.mark.parametrize("name,status", [
    ("magnum.28-02-2023.csv", "unknown_fund"),
    ("Unknown.20230228.csv", "unknown_fund"),
    ("Fund+Magnum.28-02-2023.csv", "unknown_fund"),
    ("Magnum%20II.28-02-2023.csv", "unknown_fund"),
    ("Newfund.28-02-2023.csv", "no_layout"),
    ("Magnum.csv", "no_date"),
    ("Magnum.Feb2023.csv", "no_date"),
    ("Magnum.28-02-2023.28-02-2023.csv", "ambiguous_date"),
    ("Magnum.31-02-2023.csv", "invalid_date"),
    ("Leeder.13_01_2023.csv", "invalid_date"),
])
def test_statuses(spark, name, status):
    assert classify(spark, [name])[name].status == status


def test_layout_comes_from_the_fund(spark):
    got = classify(spark, ["Magnum.01-02-2023.csv", "Virtous.01-02-2023.csv", "Magnum%20Fund.28-02-2023.csv"])
    assert got["Magnum.01-02-2023.csv"].report_date == date(2023, 2, 1)
    assert got["Virtous.01-02-2023.csv"].report_date == date(2023, 1, 2)
    assert got["Magnum%20Fund.28-02-2023.csv"].fund == "Magnum"


def test_folders_play_no_part(spark):
    files = spark.createDataFrame([("file:///in/20230101/TT_monthly_Trustmind.20220831.csv",)], "file_path string")
    registry = spark.createDataFrame(REGISTRY, "fund string, date_token string, date_layout string")
    row = classify_files(files, registry).first()
    assert row.status == "ok" and row.report_date == date(2022, 8, 31)


def test_stray_percent_keeps_the_raw_name(spark):
    got = classify(spark, ["Magnum%2.28-02-2023.csv"])
    assert got["Magnum%2.28-02-2023.csv"].candidate == "Magnum%2"
    assert got["Magnum%2.28-02-2023.csv"].fund is None


def test_no_python_in_the_plan(spark):
    files = spark.createDataFrame([("file:///a/Magnum.28-02-2023.csv",)], "file_path string")
    registry = spark.createDataFrame(REGISTRY, "fund string, date_token string, date_layout string")
    plan = classify_files(files, registry)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_strict_mode_fails_whatever_is_read(spark):
    files = spark.createDataFrame([("/in/Magnum.28-02-2023.csv",), ("/in/Magnum.csv",)], "file_path string")
    registry = spark.createDataFrame(REGISTRY, "fund string, date_token string, date_layout string")
    found = classify_files(files, registry)
    assert valid_only(found).count() == 1 and require_valid(valid_only(found)).count() == 1
    for job in (lambda: require_valid(found).count(), lambda: require_valid(found).select("fund").collect()):
        with pytest.raises(Exception, match="cannot be attributed"):
            job()
