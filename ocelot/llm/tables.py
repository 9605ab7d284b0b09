"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.session import scratch_dir


class Workspace:
    """Holds the intermediate tables of one run and removes them when its result is written.

    Steps that read a frame more than once write it here, which also cuts the
    lineage: a lost executor recomputes from these files, not from the source.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = scratch_dir(spark, label)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the result, remove the intermediate tables, return the result read back."""
        path = f"{self.folder}-result"
        result.write.parquet(path)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(result.schema).parquet(path)


def small_enough(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A frame of a few numbers a row, marked for broadcast if it has at most ``rows`` rows.

    Counts them first, so pass a frame that is cheap to read. A larger one is
    left as it is and joined by a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
