"""Raw CSV files split over many tasks, against Spark's reader of whole files; all texts are made up."""

import csv
import random

import pytest

from loginwatch.sources.csv_records import read_csv_records
from loginwatch.sources.files import _READ_CSV, read_cities_csv

SCHEMA = "a string, b string, c bigint"


@pytest.fixture
def small_blocks(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for name in names:
        spark.conf.set(name, "700")
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("header", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_equals_the_reader_of_whole_files(spark, tmp_path, small_blocks, header, line_end):
    draw = random.Random(2)
    texts = ["", "plain", 'say "hi"', "two\nlines", "a,b", "\n\n", '"', " é ", "long\n" * 60, '"\n"']
    for part in range(3):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator=line_end)
            out.writerows([("a", "b", "c")] if header else [])
            out.writerows((draw.choice(texts), draw.choice(texts), i) for i in range(120 * part))
    path = str(tmp_path)
    want = spark.read.csv(path, schema=SCHEMA, header=header, **_READ_CSV)
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    got = read_csv_records(spark, path, SCHEMA, header=header, options=_READ_CSV)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and got.count() == 360


def test_cities_of_one_large_file(spark, tmp_path, small_blocks):
    path = tmp_path / "cities.csv"
    path.write_text("City,Extra,State,Population,Latitude,Longitude\n" + 'Here,"x\ny",S,12,1.5,2\n' * 50 + "There,,T,many,,\n")
    found = read_cities_csv(spark, str(path)).collect()
    assert len(found) == 51 and found.count(("Here", "S", 12, 1.5, 2.0)) == 50 and ("There", "T", None, None, None) in found
