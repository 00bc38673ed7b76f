"""Tests that column profiles are exact and that task memory stays bounded as the input split grows."""

from clicksieve.operators.profiling import column_profile
from clicksieve.session import session_settings
from tests.effort import measuring


def test_task_memory_does_not_scale_with_split_size(spark):
    def measure_task_memory(num_rows):
        df = spark.range(num_rows, numPartitions=1).selectExpr(
            *(f"id + {i} AS c{i}" for i in range(4))
        )
        with measuring(spark) as metrics:
            profile = sorted(column_profile(df).collect())
        assert profile == [
            (name, num_rows, 0, num_rows, 1, None, None) for name in df.columns
        ]
        return metrics.task_memory

    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, small_partition_conf):
        assert measure_task_memory(1_000_000) < 2 * measure_task_memory(100_000)
