"""Tests that row counts from task metrics stay exact although Spark retains only 1,000 stages."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import count_scanned_rows


def shuffled_twenty_times(df):
    # Use an RDD because the optimiser would collapse consecutive DataFrame repartitions.
    rdd = df._jdf.toJavaRDD()
    for _ in range(20):
        rdd = rdd.repartition(1)
    return rdd


def test_evicted_skipped_stages_do_not_affect_row_count(spark, tmp_path):
    spark.range(7, numPartitions=1).write.parquet(f"{tmp_path}/rows")
    rdd = shuffled_twenty_times(spark.read.parquet(f"{tmp_path}/rows"))
    assert count_scanned_rows(spark, lambda: [rdd.count() for _ in range(60)]) == 7


def test_row_count_fails_when_executed_stages_are_evicted(spark):
    df = spark.range(7, numPartitions=1)
    with pytest.raises(Py4JJavaError, match="No stage with id"):
        count_scanned_rows(
            spark, lambda: [shuffled_twenty_times(df).count() for _ in range(60)]
        )
