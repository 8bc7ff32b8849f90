"""Flattening API responses, the schema contract, cursors, fetch windows and the landing zone."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from stratus.sources import landing

RESPONSES = "response_id long, location string, status_code int, start_date string, end_date string, body string"


def responses(spark, bodies, start="2024-01-01", end="2024-01-02"):
    rows = [(i, "new_york", 200, start, end, b if isinstance(b, str) or b is None else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def daily(**arrays):
    return {"latitude": 40.7, "longitude": -74.0, "daily": arrays}


LANDED = "date string, location string, load_id string"


def test_landing_append_and_scan_round_trip(spark, tmp_path):
    root = str(tmp_path / "landing")
    rows = [("2024-01-01", "new_york", 1.0, 0.0, 0.0, "1", "r1"), ("2024-01-01", None, 1.0, 0.0, 0.0, "1", "r2"),
            ("2024-01-01", "Ünïcode place " + "x" * 290, 1.0, 0.0, 0.0, "1", "r3")]
    df = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    landing.append_landing(df, root)
    landing.append_landing(df, root)
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    back = sorted((tuple(r) for r in landing.scan_landing(spark, root).collect()), key=key)
    assert back == sorted(rows * 2, key=key)


def test_scan_skips_bookkeeping_and_tolerates_bad_lines(spark, tmp_path):
    (tmp_path / "daily_weather=a").mkdir()
    (tmp_path / "_loads").mkdir()
    with gzip.open(tmp_path / "daily_weather=a" / "x.jsonl.gz", "wt") as f:
        f.write('{"date":"2024-01-01","location":"a","temperature_2m_max":"12.3","extra":1}\n{"date":"2024-01\n')
    with gzip.open(tmp_path / "_loads" / "y.jsonl.gz", "wt") as f:
        f.write('{"date":"bookkeeping"}\n')
    rows = landing.with_provenance(landing.scan_landing(spark, str(tmp_path))).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.date == "2024-01-01"][0]
    assert first.temperature_2m_max is None and first._bronze_source_file.endswith("x.jsonl.gz")
    assert any(r.date is None and r.location is None for r in rows)


def test_frame_contract_accepts_new_columns_and_refuses_type_changes(spark):
    import pytest

    from stratus.sources import contract

    old = spark.createDataFrame([("2024-01-01", 1.0)], "date string, temperature_2m_max double")
    new = spark.createDataFrame([("2024-01-02", 2.0, 3.0)], "date string, temperature_2m_max double, wind double")
    merged = contract.apply(old, new)
    assert sorted(tuple(r) for r in merged.collect()) == [("2024-01-01", 1.0, None), ("2024-01-02", 2.0, 3.0)]
    assert contract.check(old.schema, new.schema).verdict == "evolved"
    changed = spark.createDataFrame([("2024-01-03", "2.0")], "date string, temperature_2m_max string")
    with pytest.raises(contract.SchemaContractViolation):
        contract.apply(old, changed)


def test_many_landing_files_are_read_in_several_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_SCAN", 4)
    listed = []
    scan = landing.scan_landing
    monkeypatch.setattr(landing, "scan_landing", lambda *args: listed.append(scan(*args)) or listed[-1])
    rows = [(f"2024-01-{d:02d}", f"place{d % 7}", 1.0, 0.0, None, "1.5", f"r{d}") for d in range(1, 29)]
    landing.append_landing(spark.createDataFrame(rows, landing.LANDING_SCHEMA), str(tmp_path))
    (tmp_path / "_log").mkdir()
    with gzip.open(tmp_path / "_log" / "x.json.gz", "wt") as skipped, gzip.open(tmp_path / "loose.json.gz", "wt") as loose:
        skipped.write('{"row_id": "skipped"}\n')
        loose.write('{"row_id": "loose"}\nbroken\n')
    back = landing.scan_many_files(spark, str(tmp_path)).collect()
    assert sorted(r.row_id or "" for r in back) == sorted(["", "loose", *(r[-1] for r in rows)])
    assert len({r._bronze_ingested_at for r in back}) == 1
    assert {r._bronze_source_file.split("/")[-1] for r in back if r.row_id in (None, "loose")} == {"loose.json.gz"}
    assert len(listed) > 1 and all(len(df.inputFiles()) <= 4 for df in listed)
    (tmp_path / "none").mkdir()
    assert landing.scan_many_files(spark, str(tmp_path / "none")).count() == 0
