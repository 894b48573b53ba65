"""Per-market scrape files on small made-up files with broken lines."""

import os
import tempfile

from staylens import jobs
from staylens.sources.market_files import read_market_files

CITIES = {"new_york": "New York", "oslo": "Oslo", "rome": "Rome"}


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_broken_lines_columns_and_unknown_markets(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    write(folder, "notes_new_york.csv", '﻿"id","tax","note"\n"1","9","two\r\nlines, ""quoted"""\n"2","","short"\n"3","9","a","b"\n"4","9"\n"5","9","a","","c"\n')
    write(folder, "notes_oslo.csv", '"note","id"\n"æøå","7"\n"x","8",\n')
    write(folder, "notes_atlantis.csv", '"id","note"\n"1","sunk"\n')
    write(folder, "other_oslo.csv", '"id"\n"1"\n')
    found = read_market_files(spark, folder, "notes", CITIES)
    rows = {(r.city, r.id): (r.note, r.skipped) for r in found.rows.collect()}
    assert found.dropped == {"New York": 1, "Oslo": 0} and found.rows.columns == ["id", "note", "city", "skipped"]
    assert rows == {("New York", "1"): ('two\r\nlines, "quoted"', False), ("New York", "2"): ("short", False), ("New York", "3"): ("a", True),
                    ("New York", "4"): (None, False), ("New York", "5"): ("a", True), ("Oslo", "7"): ("æøå", False), ("Oslo", "8"): ("x", True)}


def test_no_files(spark, scratch_dir):
    found = read_market_files(spark, tempfile.mkdtemp(dir=scratch_dir), "notes", CITIES)
    assert found.rows.count() == 0 and found.dropped == {}


def test_files_are_staged_as_they_are_read_and_cleaned_by_market(spark, scratch_dir):
    # Made-up rows; one night and one review come twice, some cells are empty and each Oslo file ends in a broken line.
    folder, out = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    praise = "A quiet room with a view over the old harbour."
    tables = {
        "rental_listings": ("id,price", ["1,$50.00", "2,"]),
        "listing_calendar": ("listing_id,date,available,price,adjusted_price,minimum_nights,maximum_nights", ["1,2025-01-01,t,$5.00,,1,9"] * 2 + [",2025-01-02,t,,,1,9"]),
        "guest_reviews": ("listing_id,id,date,reviewer_id,reviewer_name,comments", [f"1,7,2025-01-01,3,Ada,{praise}"] * 2 + ["1,8,2025-01-01,3,Ada,"])}
    for table, (header, lines) in tables.items():
        write(folder, f"{table}_oslo.csv", "\n".join([header, *lines, "x," * 9 + "x"]) + "\n")
        write(folder, f"{table}_rome.csv", "\n".join([header, lines[0]]) + "\n")
    markets = spark.createDataFrame([(city, slug) for slug, city in CITIES.items()], "city string, city_slug string")
    found = {(r.table_name, r.city): (r.rows_read, r.lines_skipped, r.rows_clean) for r in jobs.market_files_cleaning_run(spark, folder, markets, out).collect()}
    assert found == {(table, city): of for table, (_, lines) in tables.items() for city, of in [("New York", (0, 0, 0)), ("Oslo", (len(lines), 1, 1)), ("Rome", (1, 0, 1))]}
    for table in tables:
        assert not [d for d in os.listdir(f"{out}/_staging/{table}") if d.startswith("city=")]
        assert sorted(d for d in os.listdir(f"{out}/{table}") if d.startswith("city=")) == ["city=Oslo", "city=Rome"]
