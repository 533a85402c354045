"""Imports of CSV and JSON files with made-up odd values."""

import json
import math
import os

import pytest

from tessera.sources.files import scan_csv
from tessera.sources.imports import import_matches, import_transactions
from tessera.sources.sinks import sink_csv

HEADER = "match_id,date,home_team,away_team,home_score,away_score,tournament,city,country,neutral\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_csv_values_survive(spark, scratch_dir):
    write(scratch_dir, "a.csv", HEADER + '1,1872-11-30," É, ""x""\\ ","two\nlines",,3,"",,c,true\n')
    write(scratch_dir, "b.csv", HEADER)
    (row,) = import_matches(spark, scratch_dir).collect()
    assert (row.home_team, row.away_team, row.home_score, row.away_score) == (' É, "x"\\ ', "two\nlines", None, 3)
    assert (str(row.date), row.tournament, row.city, row.neutral) == ("1872-11-30", "", None, True)


def test_csv_with_another_header_is_refused(spark, scratch_dir):
    write(scratch_dir, "a.csv", HEADER.replace("home_team,away_team", "away_team,home_team") + "1,1872-11-30,a,b,1,3,t,,c,true\n")
    with pytest.raises(Exception, match="(?i)header"):
        import_matches(spark, scratch_dir).collect()


def test_json_values_survive(spark, scratch_dir, caplog):
    documents = [
        {"transaction_id": "T1", "amount": "NaN", "pin_code": "0042", "ts": "2024-01-02T03:04:05.000006Z", "device": 'a "b"\\\n é'},
        {"transaction_id": "", "amount": "-Infinity"},
    ]
    write(f"{scratch_dir}/in", "a.json", json.dumps(documents, indent=1))
    write(f"{scratch_dir}/in", "b.json", "[]")
    with caplog.at_level("INFO", "tessera"):
        rows = sorted(import_transactions(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect(), key=lambda r: r.transaction_id)
    assert "imported 2 documents" in caplog.text
    assert (rows[0].amount, rows[0].ts, rows[0].transaction_id) == (-math.inf, None, "")
    assert math.isnan(rows[1].amount) and rows[1].ts.microsecond == 6
    assert (rows[1].pin_code, rows[1].device) == ("0042", documents[0]["device"])


@pytest.mark.parametrize("multi_line", [True, False])
def test_empty_text_and_null_come_back(spark, scratch_dir, multi_line):
    rows = [("", 1), (None, 2), ("a", None), (" b ", 4)]
    sink_csv(spark.createDataFrame(rows, "t string, n int"), f"{scratch_dir}/out", header=True)
    read = scan_csv(spark, f"{scratch_dir}/out", "t string, n int", multi_line=multi_line)
    assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)
