"""CSV columns bind by header in every file, and the published files give the same panel as the tables."""

import os

import pytest

from panelkit import jobs
from panelkit.sources import published
from panelkit.sources.csv import read_headed_csv

COLUMNS = {"Entity": ("country", "string"), "Year": ("year", "int"), "V": ("v", "double")}


def write(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_files_may_order_columns_differently(spark, scratch):
    folder = f"{scratch}/some files [1]"
    write(folder, "a b.csv", "Entity,Year,V", "Alba,1990,5")
    write(folder, "b.csv", "﻿Year,V,note,Entity", '1991,6,"x,y", Beta ')
    write(folder, "c.csv", "V,entity,Year,Entity", "NA,wrong,1992,Cora")
    back = read_headed_csv(spark, folder.replace("[", "\\[").replace("]", "\\]"), COLUMNS)
    assert sorted(map(tuple, back.collect())) == [(" Beta ", 1991, 6.0), ("Alba", 1990, 5.0), ("Cora", 1992, None)]


def test_a_missing_header_raises(spark, scratch):
    write(f"{scratch}/t", "a.csv", "Entity,Year,V", "Alba,1990,5")
    write(f"{scratch}/t", "b.csv", "Entity,Year", "Alba,1991")
    with pytest.raises(ValueError, match="b.csv.*'V'"):
        read_headed_csv(spark, f"{scratch}/t", COLUMNS)


def test_published_files_give_the_panel(spark, scratch):
    # The golden panel, typed by hand into the publishers' format.
    case_value, pol3 = list(published.CASES)[3], list(published.COVERAGE)[2]
    write(f"{scratch}/cases", "1.csv", f'"{case_value}",Year,Code,Entity', "100,1980,ALB,Alba", "50,1981,ALB,Alba", "8,1980,BRI,Brio")
    write(f"{scratch}/cases", "2.csv", f'Entity,Code,Year,"{case_value}"', "Alba,ALB,1982,", "Brio,BRI,1981,6")
    write(scratch, "metadata.csv", "IncomeGroup,Region,Country Code,", "Low income,North,ALB,", "NA,North,BRI,")
    write(f"{scratch}/pop", "1.csv", "Country Name,Country Code,Indicator Name,Indicator Code,1980,1981", "Alba,ALB,P,P,2000000,2000000")
    write(f"{scratch}/pop", "2.csv", "Country Code,1982,1980", "BRI,7,8000000")
    write(scratch, "coverage.csv", f'Year,Entity,"{pol3}"', "1980,Alba,40", "1982,Alba,55", "1980,Brio,NaN")
    files = published.PublishedPanel(f"{scratch}/cases", f"{scratch}/metadata.csv", f"{scratch}/pop", f"{scratch}/coverage.csv")
    got = jobs.panel_from_csv(spark, files, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == [
        ("Alba", "ALB", 1980, 100.0, "North", "Low income", 2e6, 50.0, 40.0),
        ("Alba", "ALB", 1981, 50.0, "North", "Low income", 2e6, 25.0, 47.5),
        ("Alba", "ALB", 1982, None, "North", "Low income", None, None, 55.0),
        ("Brio", "BRI", 1980, 8.0, "North", None, 8e6, 1.0, None),
        ("Brio", "BRI", 1981, 6.0, "North", None, None, None, None)]
    rates = spark.read.parquet(f"{scratch}/out/group_year_rates").orderBy("year").collect()
    assert [tuple(r) for r in rates] == [("Low income", 1980, 50.0, 100.0, 2e6, 50.0), ("Low income", 1981, 25.0, 50.0, 2e6, 25.0),
                                         ("Low income", 1982, None, 0.0, 0.0, None)]
