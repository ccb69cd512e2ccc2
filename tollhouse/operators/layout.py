"""Partitioning and sorting of rows across tasks and output files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """A table's physical layout, which determines partition pruning and data skipping on read.

    Attributes:
        partition_by: Partition columns, with one directory per value.
        sort_by: Columns to sort by within each file, so that Parquet statistics can skip most pages.
            Rows with the same value in the first sort column are also written by the same tasks.
        clustered: Range-partition files on all ``sort_by`` columns, so that they overlap only at the boundaries.
            This costs an extra pass over the data for Spark to sample the range bounds.
        ranged: The input is already range-partitioned and sorted, one range per task, and is written as is.
    """

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    clustered: bool = False
    ranged: bool = False

    @property
    def first_partition(self) -> str | None:
        return self.partition_by[0] if self.partition_by else None

    def arrange(self, df: DataFrame, files: int | None = None) -> DataFrame:
        """Repartition and sort rows for writing. A hot key is split across files rather than written by one task.

        ``files`` sets the file count for a clustered or unsorted table. Otherwise adaptive query execution
        splits large partitions and coalesces small ones.
        """
        keys = [*self.partition_by, *self.sort_by]
        if self.ranged:
            return df
        if self.clustered:
            range_keys = [*keys, F.hash(*df.columns)]
            partitioned_df = (
                df.repartitionByRange(files, *range_keys)
                if files
                else df.repartitionByRange(*range_keys)
            )
            return partitioned_df.sortWithinPartitions(*keys)
        if keys:
            return df.hint(
                "rebalance", *self.partition_by, *self.sort_by[:1]
            ).sortWithinPartitions(*keys)
        return df.repartition(files) if files else df


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than the cluster has cores; otherwise skip the shuffle.

    Splits are based on compressed size, so a few megabytes of repetitive text can become one long-running task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *df.columns)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
