"""Batch-keyed appends and finding the previous finished batch."""

import os

from rowcraft.sources.sinks import append_batch, latest_batch_before


def test_latest_batch_before_skips_unfinished_and_later_batches(spark, scratch):
    table = scratch + "/t"
    assert latest_batch_before(table, 5) is None
    for b in (0, 1, 3, 7):
        append_batch(spark.range(1), table, b)
    os.makedirs(table + "/batch_id=4")  # an interrupted write: no completion marker
    assert latest_batch_before(table, 2) == 1
    assert latest_batch_before(table, 4) == 3
    assert latest_batch_before(table, 5) == 3
    assert latest_batch_before(table, 7) == 3
    assert latest_batch_before(table, 9) == 7
    assert latest_batch_before(table, 0) is None
