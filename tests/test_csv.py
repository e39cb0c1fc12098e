"""Headed CSV reads bind by header name and keep text intact."""

from pathlib import Path

from panelkit.sources.csv import read_headed_csv, write_headed_csv

HEADERS = {"entity": ("country", "string"), "code": ("code", "string"),
           "year": ("year", "int"), "paralytic_cases": ("num_cases", "double")}

# Made-up rows with awkward text: commas, quotes, line breaks, spaces, accents.
AWKWARD = [
    ("Alba, North", "ALB", 1980, 1.5),
    ('Brio "the river"', "BRI", 1981, None),
    ("Cora\nsecond line", None, 1982, 0.0),
    ("  Duna  ", "DUN", 1983, -2.0),
    ("Ésta", "EST", 1984, 3.25),
    ("", "ZZZ", 1985, 4.0),
]


def test_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "entity string, code string, year int, paralytic_cases double")
    write_headed_csv(df, f"{scratch}/cases")
    back = read_headed_csv(spark, f"{scratch}/cases", HEADERS, multiline=True)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    # An empty text field reads as missing, like the other missing-value tokens.
    expected = sorted([(e if e != "" else None, c, y, v) for e, c, y, v in AWKWARD], key=str)
    assert got == expected


def test_binds_by_name_and_reads_missing_tokens(spark, scratch):
    path = f"{scratch}/handmade.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('﻿year,"Estimated cases, adjusted (v2.1)",entity,code,\n')
        f.write('1980,NA,"Alba ""A""",ALB,\n')
        f.write('1981,2.5,"Brio\nB",N/A,\n')
        f.write('1982,NaN,Cora,null,\n')
    cols = {"entity": ("country", "string"), "code": ("code", "string"), "year": ("year", "int"),
            "Estimated cases, adjusted (v2.1)": ("num_cases", "double")}
    back = read_headed_csv(spark, path, cols, multiline=True).orderBy("year").collect()
    assert [tuple(r) for r in back] == [('Alba "A"', "ALB", 1980, None), ("Brio\nB", None, 1981, 2.5),
                                        ("Cora", None, 1982, None)]


def test_compressed_files_hold_the_same_rows(spark, scratch):
    df = spark.range(20_000).selectExpr("concat('area, ', id % 7) AS name", "CAST(id AS double) AS n")
    size = {}
    for how in ("none", "gzip"):
        write_headed_csv(df, f"{scratch}/{how}", compression=how)
        back = read_headed_csv(spark, f"{scratch}/{how}", {"name": ("name", "string"), "n": ("n", "double")}, multiline=True)
        assert back.exceptAll(df).isEmpty() and back.count() == 20_000
        size[how] = sum(f.stat().st_size for f in Path(f"{scratch}/{how}").glob("part-*"))
    assert size["gzip"] * 3 < size["none"]
