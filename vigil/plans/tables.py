"""Access to the four source tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.flag_cache import read_flag_cache
from vigil.sources.landed import spread_pages
from vigil.sources.tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer partitions than the cluster has cores.

    A small file of one row group is one task, so the nested parse and the
    projection would run on one core.  Large inputs already split into many
    partitions and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class SourceTables:
    """The report archive, landed report and label pages, and the flag cache."""

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def reports(self) -> DataFrame:
        return spread(read_table(self.spark, self.dir, "reports"))

    def report_pages(self) -> DataFrame:
        return spread_pages(read_table(self.spark, self.dir, "report_pages"))

    def label_pages(self) -> DataFrame:
        return spread_pages(read_table(self.spark, self.dir, "label_pages"))

    def flag_cache(self) -> DataFrame:
        return read_flag_cache(self.spark, f"{self.dir}/flag_cache.parquet")
