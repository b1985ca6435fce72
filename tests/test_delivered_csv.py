"""Delivered CSV parsing against a brute-force parse with Python's csv module."""

import csv
import datetime as dt
import gzip
import io
import os
import random
import re

import duckdb
import pytest

from closingbell import jobs
from closingbell.config import BAR_SCHEMA, NULL_TOKENS
from tests.helpers import assert_same_rows

INT = re.compile(r"^\s*[+-]?\d+\s*$")
DEC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
DAY = re.compile(r"^\s*\d{4}-\d{2}-\d{2}\s*$")


def _typed(value, kind):
    if value is None:
        return None, True
    if kind in ("bigint", "int"):
        return (int(value), True) if INT.match(value) else (None, False)
    if kind == "double":
        return (float(value), True) if DEC.match(value) else (None, False)
    if kind == "date":
        if not DAY.match(value):
            return None, False
        try:
            return dt.date.fromisoformat(value.strip()), True
        except ValueError:
            return None, False
    return value, True


def brute_force(tables_dir):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT object_key, line_no, line FROM read_parquet('{os.path.join(tables_dir, 'raw_bar_lines.parquet')}')"
    ).fetchall()
    files = {}
    for key, no, line in rows:
        files.setdefault(key, {})[no] = line
    scanned, quarantined = [], []
    for key, lines in files.items():
        if 1 not in lines:
            continue
        header = lines[1]
        delim = ";" if ";" in header else ","
        names = next(csv.reader([header], delimiter=delim))
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            fields = next(csv.reader([line], delimiter=delim))
            values, ok = [], True
            for f in BAR_SCHEMA.fields:
                pos = names.index(f.name) if f.name in names else None
                raw = fields[pos] if pos is not None and pos < len(fields) else None
                if raw in NULL_TOKENS:
                    raw = None
                v, good = _typed(raw, f.dataType.simpleString())
                values.append(v)
                ok = ok and good
            if len(fields) <= len(names):
                scanned.append((key, no, *values))
            if len(fields) != len(names):
                quarantined.append((key, no, line, "field_count"))
            elif not ok:
                quarantined.append((key, no, line, "bad_value"))
    return scanned, quarantined


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_scan_and_quarantine_match_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    scanned, quarantined = brute_force(tables)
    assert_same_rows(jobs.scan_csv(spark, tables), scanned)
    assert_same_rows(jobs.raw_csv_quarantine(spark, tables), quarantined)


def test_union_by_name_keeps_both_inputs_whole(spark, data_root):
    tables = os.path.join(data_root, "odd")
    scanned, _ = brute_force(tables)
    bars = spark.read.parquet(os.path.join(tables, "price_bars.parquet"))
    out = jobs.union_by_name(spark, tables)
    assert out.columns[:16] == bars.columns
    assert out.columns[16:] == ["object_key", "line_no"]
    assert out.count() == bars.count() + len(scanned)
    stored = out.where("object_key IS NULL").drop("object_key", "line_no")
    assert stored.exceptAll(bars).count() == 0 and bars.exceptAll(stored).count() == 0
    assert out.where("source_key IS NULL AND delivered_at IS NULL").count() == len(scanned)


def test_list_store_and_audit_a_real_folder(spark, scratch):
    from closingbell.sources.objects import list_files, list_store, object_listing_audit

    for name, text in [("2024-01-02/a.csv", "h\n1\n"), ("2024-01-02/b.csv.gz", "x"), ("2024-01-03/empty.csv", "")]:
        os.makedirs(os.path.join(scratch, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    listing = list_store(spark, scratch)
    assert sorted(r.object_key for r in list_files(listing, "2024-01-02").collect()) == [
        "2024-01-02/a.csv",
        "2024-01-02/b.csv.gz",
    ]
    audit = {r.object_key: (r.category, r.delivery_date) for r in object_listing_audit(listing).collect()}
    assert audit["2024-01-02/a.csv"] == ("csv", dt.date(2024, 1, 2))
    assert audit["2024-01-02/b.csv.gz"][0] == "not_csv"
    # Spark's file index leaves zero-byte files out of the listing.
    assert "2024-01-03/empty.csv" not in audit
