import csv
import os
import time

from fundrecon.sources.position_files import scan_landing_folder
from fundrecon.sources.reports import read_csv_report, write_csv_report

REGISTRY = [("Magnum", r"\d{2}-\d{2}-\d{4}", "dd-MM-yyyy"), ("Leeder", r"\d{2}_\d{2}_\d{4}", "MM_dd_yyyy")]
HEADER = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,ISIN,PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
STORE_ROWS = "row_id bigint, asset_class string, symbol string, security_name string, security_id string, price double, quantity double, realised_pl double, market_value double, fund string, report_epoch bigint, year int, month int"


def write_file(folder, name, rows, mtime, header=HEADER):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(header + "\n")
        csv.writer(fh, lineterminator="\n").writerows(rows)
    os.utime(path, (mtime, mtime))


def test_batch_scan_of_a_folder(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write_file(landing, "Magnum.28-02-2023.csv",
               [["Equities", "AAA", "A", "", " 75.98 ", "N/A", "", "1,234.56"]], time.time(),
               header="﻿Financial Type,Symbol,Security Name,Sedol,Price,Quantity,Realised P/L,Market Value")
    row = scan_landing_folder(spark, landing).first()
    assert (row.line_no, row.price, row.quantity, row.market_value) == (1, 75.98, None, None)


def test_reports_keep_spaces_and_replace_the_folder(spark, tmp_path):
    rows = spark.createDataFrame([(" Bonds ", 1.5), ("Cash", None)], "kind string, price double")
    headings, path = {"kind": "KIND", "price": "PRICE"}, str(tmp_path / "report")
    for _ in range(2):
        write_csv_report(rows, path, headings)
    assert sorted(read_csv_report(spark, path, headings, rows.schema).collect()) == sorted(rows.collect())
    assert spark.read.text(path).where("value = 'KIND,PRICE'").count() >= 1
