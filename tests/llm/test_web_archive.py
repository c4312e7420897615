"""Audits of a replica with deliberately damaged records, all of them made up."""

import random

from pyspark.sql import functions as F

from loginwatch.llm import web_archive

PAGES = "page_id long, url string, html string, file string"


def test_audit_finds_the_damage(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "LEAF_BYTES", 2000)
    monkeypatch.setattr(web_archive, "FANOUT", 3)
    draw = random.Random(1)
    rows = [(i, f"http://example.com/{i}", "é" * draw.choice([0, 10, 900]), "clash") for i in range(300)] + [(5, None, None, ""), (7, "a\nb", "x", ""), (7, "a\nb", "x", "")]
    archive = web_archive.write_archive(spark.createDataFrame(rows, PAGES)).persist()
    stored = sorted(archive.collect(), key=lambda r: (r.file, r.offset))
    assert len(stored) == len(rows)
    for a, b in zip(stored, stored[1:]):
        assert b.offset == (a.offset + len(a.record.encode()) if a.file == b.file else 0)
    damage = F.when(F.col("page_id") == 40, F.concat("record", F.lit("!"))).otherwise(F.col("record"))
    replica = archive.where("page_id != 250").withColumn("record", damage)
    replica = replica.union(spark.createDataFrame([(0, 10**7, 999, "extra")], replica.schema))
    place = {r.page_id: (r.file, r.offset) for r in stored}
    found = {(r.file, r.offset): r.status for r in web_archive.audit(archive, replica).collect()}
    assert found == {place[40]: "changed", place[250]: "missing", (0, 10**7): "extra"}
    assert web_archive.audit(archive, archive).count() == 0


def test_empty_tables(spark):
    archive = web_archive.write_archive(spark.createDataFrame([], PAGES))
    assert archive.count() == 0 and web_archive.audit(archive, archive).count() == 0
