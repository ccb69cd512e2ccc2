"""Publish the release status and check the release freshness SLA."""

from datetime import datetime

from pyspark.sql import DataFrame, Row

from tollhouse.lakehouse import Lakehouse
from tollhouse.plans import releases

STATUS_VIEW = "v_release_status"


class SlaBreach(RuntimeError):
    """Raised when no release is certified within the grace period after files are registered."""


def refresh_release_status(
    lake: Lakehouse, source: str = "release_log", target: str = "release_status"
) -> DataFrame:
    """Rebuild the status table from the release log and return the view exposed to gold readers."""
    lake.table(target).replace(releases.release_status(lake.read(source)))
    return create_release_status_view(lake, target)


def create_release_status_view(
    lake: Lakehouse, table_name: str = "release_status"
) -> DataFrame:
    """Create a temporary view over the status table so that readers need no access to operational tables."""
    lake.read(table_name).createOrReplaceTempView(STATUS_VIEW)
    return lake.spark.table(STATUS_VIEW)


def check_sla(lake: Lakehouse, as_of: datetime) -> Row:
    """Return the lakehouse health at ``as_of``. Raise ``SlaBreach`` if a build is stuck or failing."""
    health = releases.health_at(
        lake.read("file_manifest"), lake.read("release_log"), as_of
    ).first()
    if not health.keeping_up:
        raise SlaBreach(
            f"no release was certified within {releases.GRACE_PERIOD} of the files registered at {health.last_registered_at}"
        )
    return health
