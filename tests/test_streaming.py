"""Streaming jobs: the same result whatever the trigger size, and restarts
that add nothing."""

import calendar
import datetime as dt
import os
import re

from ledgerloom.operators.cleaning import judged_lines
from ledgerloom.schemas import RAW_SCHEMA
from ledgerloom.streaming import alerts
from tests import golden


def _land(root, name, lines, landed):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="latin-1", newline="") as fh:
        fh.write(golden.HEADER + "\n")
        for line in lines:
            fh.write(line + "\n")
    stamp = calendar.timegm(landed.timetuple())
    os.utime(path, (stamp, stamp))


def _landing(tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "in/a.csv", golden.CSV_LINES[:6], dt.datetime(2021, 4, 12))
    _land(root, "in/b.csv", golden.CSV_LINES[6:], dt.datetime(2022, 1, 5))
    broken = list(golden.CSV_LINES[:3]) + ["1099,B2,MUG,1O,1/4/2021 8:05,1.00,20,France"]
    _land(root, "in/c.csv", broken, dt.datetime(2022, 1, 6))
    return root


def test_spending_alerts_same_for_any_trigger_size_and_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "BATCHES_PER_SUMMARY", 2)
    root = str(tmp_path / "landing")
    line = lambda customer, price, quantity=1: f"1,A,LAMP,{quantity},1/4/2021 8:05,{price},{customer},France"
    # Customer 7 buys in every file, 8 from the third on, and the others never raise an alert.
    prices = [10, 20, 30, 100, 101, 261, 2000]
    state, found = str(tmp_path / "state"), []
    for n, price in enumerate(prices):
        lines = [line(7, price), line("", 10**n), line(9, 10**n, -1)] + [line(8, 10**n)] * (n >= 2)
        _land(root, f"in/{9 - n}.csv", lines, dt.datetime(2021, 5, 1 + n))
        if n in (2, 3, 6):
            found.append(sorted(tuple(row)[:4] for row in alerts.stream_spending_alerts(spark, root, state).collect()))
    _land(root, "in/broken.csv", [line(7, 90_000), line(7, 1, "1O")], dt.datetime(2021, 6, 1))
    whole = [(7, "in/3.csv", 2000, 6), (8, "in/4.csv", 10**5, 3), (8, "in/3.csv", 10**6, 4)]
    # 100 x 3 is exactly five times the 60 spent before: no alert.
    assert found == [[], [], sorted(whole)]
    for per_trigger in (1, 3):
        one_by_one = str(tmp_path / f"by{per_trigger}")
        for _ in range(2):
            rows = alerts.stream_spending_alerts(spark, root, one_by_one, per_trigger).collect()
            assert sorted(tuple(row)[:4] for row in rows) == sorted(whole)
    assert {row.earlier_spend for row in rows if row.customerid == 7} == {522}


def test_spending_is_summed_per_accepted_file(spark):
    # Made-up lines: the last of b rejects it, though its own buyer is unknown.
    rows = [(7, "a", 2, "1.5", False), (7, "a", 1, "2.0", False), (7, "a", -1, "-9.0", False), (-1, "a", 1, "4.0", False)]
    rows += [(8, "b", 1, "5.0", False), (None, "b", None, None, True), (None, "c", 1, "6.0", False), (8, "c", 1, "7.0", False)]
    lines = spark.createDataFrame(rows, "CustomerID INT, file_name STRING, Quantity INT, amount STRING, _bad BOOLEAN")
    judged = lines.selectExpr("*", "CAST(amount AS DECIMAL(29,4)) AS SalesAmount", "TIMESTAMP_NTZ'2021-05-01 00:00:00' AS landed_at")
    found = alerts.spend_per_file(judged).select("customerid", "file_name", "spend").collect()
    assert sorted(map(tuple, found)) == [(7, "a", 3.5), (8, "c", 7)]


def test_code_for_judging_lines_is_short(spark, capsys):
    judged_lines(spark.createDataFrame([], RAW_SCHEMA)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Sums and joins of a stage come on top; together they must stay below 8000.
    assert sizes and max(sizes) < 5000
