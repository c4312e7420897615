"""What streaming jobs keep between micro-batches: offset ranges, change logs, refreshed lookups, repeated micro-batches."""

import random

import pytest

from loginwatch.sources.tables import  read_table
from loginwatch.sources.versions import folder_names
from loginwatch.streaming.state import ChangeLog


def test_change_log_is_merged_and_always_whole(spark, tmp_path):
    log, want = ChangeLog(spark, str(tmp_path), "user_id string, n int", compact_every=3), {}
    for batch in range(11):
        changed = {f"u{(batch * k) % 7}": batch for k in range(3)}
        old, want = want, want | changed
        log.write(spark.createDataFrame(list(changed.items()), "user_id string, n int"), batch)
        log.write(spark.createDataFrame([("u0", -1)], "user_id string, n int"), batch)  # a repeated micro-batch changes nothing
        assert dict(log.read().collect()) == dict(ChangeLog(spark, str(tmp_path), "user_id string, n int").read().collect()) == want
        assert dict(log.read(before=batch).collect()) == old
        assert len(folder_names(spark, f"{tmp_path}/changes")) <= 6 and len(folder_names(spark, f"{tmp_path}/whole")) <= 2
