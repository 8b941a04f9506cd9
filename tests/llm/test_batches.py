"""Batches in which texts reach Python workers, on rows made up for this test."""

import pyarrow as pa

from rollcall.llm import common


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    rows = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    got = rows.transform(common.with_library).mapInArrow(sizes, "n long, size long").collect()
    assert sum(r["n"] for r in got) == 3000
    assert max(r["size"] for r in got) < 2 * common.BATCH_BYTES
