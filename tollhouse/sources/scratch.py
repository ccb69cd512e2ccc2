"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tollhouse.sources.files import Location


def scratch_folder(spark: SparkSession) -> Location:
    """Create an empty temporary directory accessible to all executors."""
    return temporary_folder(Location(spark, _shared_root(spark)))


def temporary_folder(parent: Location) -> Location:
    """Create an empty subdirectory of ``parent``. Only the subdirectory is deleted on application exit."""
    folder = parent / f"tollhouse-{uuid.uuid4().hex}"
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    location = scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
