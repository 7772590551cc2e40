"""CSV lines parsed by Spark against a brute-force parse with Python's csv module."""

import csv
import decimal
import re

from platewise.schema import FEED_COLUMNS
from platewise.sources.csv_lines import ingest_csv_lines, parse_feed_lines

INT = re.compile(r"[+-]?[0-9]+")
PRICE = re.compile(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})")


def _brute(line: str):
    """(values, verdict) of one data line: 'ok', 'field count' or 'bad number'."""
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    # csv gives '' for both an unquoted empty field and a quoted one; find which were quoted
    raw_fields, buf, quoted, in_q, i = [], "", False, False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                buf += '"'
                i += 1
            elif ch == '"':
                in_q = False
            else:
                buf += ch
        elif ch == '"':
            in_q, quoted = True, True
        elif ch == ",":
            raw_fields.append((buf, quoted))
            buf, quoted = "", False
        else:
            buf += ch
        i += 1
    raw_fields.append((buf, quoted))
    assert [f for f, _ in raw_fields] == fields
    if len(raw_fields) != 19:
        return None, "field count"
    values = []
    for (text, was_quoted), (name, dtype) in zip(raw_fields, FEED_COLUMNS, strict=True):
        value = None if (text == "" and not was_quoted) else text
        kind = dtype.simpleString()
        if value is not None and kind == "int":
            if not INT.fullmatch(value) or not -(2**31) <= int(value) < 2**31:
                return None, "bad number"
            value = int(value)
        elif value is not None and kind.startswith("decimal"):
            if not PRICE.fullmatch(value) or abs(decimal.Decimal(value)) >= 10**8:
                return None, "bad number"
            value = decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
        values.append(value)
    return values, "ok"


def test_lines_match_brute_force(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "odd" / "feed_csv_lines.parquet"))
    data = [r for r in lines.collect() if r["line_no"] > 1 and r["line"].rstrip("\r") != ""]
    expected = {(r["source_file"], r["line_no"]): _brute(r["line"].rstrip("\r")) for r in data}
    parsed = parse_feed_lines(lines).collect()
    assert len(parsed) == len(expected)
    for r in parsed:
        values, verdict = expected[(r["source_file"], r["line_no"])]
        got_verdict = "ok" if r["field_count_ok"] and r["numbers_ok"] else ("field count" if not r["field_count_ok"] else "bad number")
        assert got_verdict == verdict, (r["source_file"], r["line_no"])
        if verdict == "ok":
            assert [r[n] for n, _ in FEED_COLUMNS] == values


def test_bad_line_rejects_whole_file(spark):
    header = ",".join(n for n, _ in FEED_COLUMNS)
    good = 'C1,F,Adult,"Alton, North",O1,1/5/24,KFC,"Chef\'s ""Big"" Burger",Fast Food,2,10.00,Card,3,,100,Active,,,Delivered'
    quoted_empty = 'C2,"",Adult,Alton,O2,1/5/24,KFC,Burger,Fast Food,2,10.5,Card,3,,100,Active,,,Delivered'
    decimal_comma = 'C3,F,Adult,Alton,O3,1/5/24,KFC,Burger,Fast Food,2,"10,50",Card,3,,100,Active,,,Delivered'
    float_rating = 'C4,F,Adult,Alton,O4,1/5/24,KFC,Burger,Fast Food,2,10.50,Card,3,,100,Active,4.0,,Delivered'
    short = "C5,F,Adult"
    rows = [
        ("a.csv", 1, "﻿" + header), ("a.csv", 2, good), ("a.csv", 3, quoted_empty), ("a.csv", 4, ""),
        ("b.csv", 1, header), ("b.csv", 2, good), ("b.csv", 3, decimal_comma), ("b.csv", 4, float_rating),
        ("c.csv", 1, header), ("c.csv", 2, float_rating), ("c.csv", 3, short),
        ("d.csv", 1, header), ("d.csv", 2, short),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    accepted, rejected = ingest_csv_lines(lines)
    got = {r["source_file"]: (r["first_bad_line"], r["reason"], r["data_lines"]) for r in rejected.collect()}
    assert got == {"b.csv": (3, "bad number", 3), "c.csv": (2, "bad number", 2), "d.csv": (2, "field count", 1)}
    acc = {(r["source_file"], r["line_no"]): r for r in accepted.collect()}
    assert sorted(acc) == [("a.csv", 2), ("a.csv", 3)]
    assert acc[("a.csv", 2)]["city"] == "Alton, North"
    assert acc[("a.csv", 2)]["dish_name"] == 'Chef\'s "Big" Burger'
    assert acc[("a.csv", 2)]["last_order_date"] is None
    assert acc[("a.csv", 3)]["gender"] == ""
    assert acc[("a.csv", 3)]["price"] == decimal.Decimal("10.50")


def test_csv_files_read_with_declared_schema(spark, tmp_path):
    from platewise.sources.csv_lines import read_feed_csv_files

    header = ",".join(n for n, _ in FEED_COLUMNS)
    good = 'C1,F,Adult,"Alton, North",O1,1/5/24,KFC,Burger,Fast Food,2,10.00,Card,3,,100,Active,,,Delivered'
    bad = "C2,F,Adult,Alton,O2,1/5/24,KFC,Burger,Fast Food,2.5,10.00,Card,3,,100,Active,,,Delivered"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ok.csv").write_text("﻿" + header + "\n" + good + "\n" + good + "\n", encoding="utf-8")
    (tmp_path / "in" / "bad.csv").write_text(header + "\n" + good + "\n" + bad + "\n", encoding="utf-8")
    rows = read_feed_csv_files(spark, str(tmp_path / "in")).collect()
    assert {r["source_file"] for r in rows} == {"ok.csv"}
    assert len(rows) == 2 and rows[0]["city"] == "Alton, North" and rows[0]["quantity"] == 2
