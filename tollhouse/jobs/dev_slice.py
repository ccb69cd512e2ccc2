"""Create small subsets of the trip files for a production-like development environment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, sha1, when

from tollhouse.functions import count_rows
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import empty_frame
from tollhouse.operators.ranking import earliest_rows
from tollhouse.sources.scratch import temporary_folder
from tollhouse.sources.services import SERVICES, Service

ROWS_PER_FILE = 500

# Characters that allow path traversal, or that Spark and Hadoop misinterpret in a path.
UNSAFE_CHARACTERS = r"[/:\\*?\[\]{}\p{Cc}]"
# File names are limited to 255 bytes, and the checksum file's name needs five extra.
MAX_NAME_BYTES = 250


class SliceConflict(RuntimeError):
    """Raised when a file has already landed with a different row count. An overwritten file would never be reloaded."""


def land_slices(
    target: Lakehouse,
    trips: DataFrame,
    service: Service,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Land each source file's earliest rows in ``target`` under the same file name, and return the landed rows.

    Existing slices with the same row count are skipped, so the job can be rerun as new months arrive.
    A row count mismatch raises ``SliceConflict`` before any file is landed.
    """
    slices = earliest_rows(trips, "source_file", service.pickup_column, rows_per_file)

    # Ranking puts each slice in a single task, so each partition directory gets one file, which is then renamed.
    staging_dir = temporary_folder(target.folder / "drafts") / "slices"
    file_name = _file_name(service)
    writer = slices.withColumn("slice", sha1(file_name)).write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("slice").parquet(staging_dir.path)
    read_parquet = target.spark.read.schema(trips.schema).parquet
    by_file = read_parquet(staging_dir.path).groupBy(
        file_name.alias("name"), sha1(file_name).alias("slice")
    )
    staged_slices = by_file.agg(count_rows("rows")).collect()

    destinations = {
        staged: target.landing.trips_folder / staged.name for staged in staged_slices
    }
    for staged, destination in destinations.items():
        if (
            destination.exists()
            and (row_count := read_parquet(destination.path).count()) != staged.rows
        ):
            raise SliceConflict(
                f"{destination.path} has {row_count} rows, not {staged.rows}: slice into a new environment"
            )
    target.landing.make_folders()
    for staged, destination in destinations.items():
        if not destination.exists():
            (part_file,) = (staging_dir / f"slice={staged.slice}").glob("part-*")
            part_file.move_to(destination)
    return (
        read_parquet(*[file.path for file in destinations.values()])
        if staged_slices
        else empty_frame(target.spark, trips.schema)
    )


def _file_name(service: Service) -> Column:
    """Sanitize the untrusted ``source_file`` by hashing names that are unsafe, hidden or match another service."""
    name = col("source_file")
    other_prefixes = "|".join(
        other.file_prefix for other in SERVICES if other != service
    )
    is_safe = ~name.rlike(
        rf"{UNSAFE_CHARACTERS}|\A([._]|{other_prefixes})"
    ) & octet_length(name).between(1, MAX_NAME_BYTES)
    return when(is_safe, name).otherwise(
        concat(lit(service.file_prefix), sha1(name), lit(".parquet"))
    )
