"""Release monitoring: latest release status, freshness checks and audits against the quality gate."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tollhouse.functions import count_rows
from tollhouse.plans.reconciliation import gate
from tollhouse.study import DateRange

# Maximum allowed delay between a file's registration and a certified release.
GRACE_PERIOD = timedelta(hours=2)

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_DAY = timedelta(days=1) // MICROSECOND
LAST_EVENT_COLUMNS = ["last_registered_at", "last_certified_at"]


def release_status(releases: DataFrame) -> DataFrame:
    """Return the latest certification time, its periods and the release count as one row, even with no releases."""
    latest = F.max(struct("certified_at", "periods"))
    return releases.agg(
        latest["certified_at"].alias("last_certified_at"),
        count_rows("certified_releases"),
        latest["periods"].alias("last_periods"),
    )


def audit_releases(
    checks: DataFrame, releases: DataFrame, gate_log: DataFrame | None = None
) -> DataFrame:
    """Compare each run's gate result with its releases and report inconsistencies in ``finding``.

    The audit is point-in-time: it uses the run's latest result in ``gate_log``, falling back to its row checks with the
    default threshold. The current toll zone is ignored. This also catches runs interrupted between their checks
    and their release, which are never carried over because their months passed reconciliation.
    """
    gate_results = gate(releases, checks, crz_zones=None)
    if gate_log is not None:
        latest_results = gate_log.groupBy("run_id").agg(
            max_by("gate", "judged_at").alias("recorded_gate")
        )
        gate_results = gate_results.join(latest_results, "run_id", "left").withColumn(
            "gate", coalesce("recorded_gate", "gate")
        )
    certified_runs = releases.groupBy("run_id").agg(
        count_rows("releases"), F.max("certified_at").alias("certified_at")
    )
    passed = col("gate") == "pass"
    release_count = col("releases")
    finding = (
        when(passed & (release_count == 0), "never_certified")
        .when((release_count > 0) & (col("checks") == 0), "certified_without_checks")
        .when((release_count > 0) & ~passed, "certified_despite_gate")
        .when(release_count > 1, "certified_repeatedly")
        .otherwise("consistent")
    )
    return (
        gate_results.select("run_id", "checks", "gate")
        .join(certified_runs, "run_id", "left")
        .fillna(0, "releases")
        .withColumn("finding", finding)
    )


def health_at(manifest: DataFrame, releases: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row indicating whether a registered file's release was overdue at ``as_of``."""
    events = _events(manifest, releases).filter(col("happened_at") <= as_of)
    latest = events.agg(
        *[F.max(event_col).alias(event_col) for event_col in LAST_EVENT_COLUMNS]
    )
    return _with_health_state(latest.withColumn("checked_at", lit(as_of)))


def health_history(
    manifest: DataFrame, releases: DataFrame, dates: DateRange, utc_time: time
) -> DataFrame:
    """Compute the ``health_at`` result for each date at ``utc_time``.

    Each event is assigned to the first check at or after it, then forward-filled. The running
    maximum therefore covers one row per date, regardless of the size of the logs.
    """
    first_check_micros = unix_micros(lit(datetime.combine(dates.first, utc_time, UTC)))
    check_no = col("check_no")
    checks = manifest.sparkSession.range(len(dates.days()), numPartitions=1).toDF(
        "check_no"
    )
    next_check_no = greatest(
        ceil((unix_micros("happened_at") - first_check_micros) / MICROS_PER_DAY), lit(0)
    )
    running_window = Window.orderBy("check_no")
    history = (
        _events(manifest, releases)
        .withColumn("check_no", next_check_no)
        .filter(check_no < len(dates.days()))
        .unionByName(checks, allowMissingColumns=True)
        .groupBy("check_no")
        .agg(*[F.max(event_col).alias(event_col) for event_col in LAST_EVENT_COLUMNS])
        .select(
            date_add(lit(dates.first), check_no.cast("int")).alias("check_date"),
            timestamp_micros(first_check_micros + check_no * MICROS_PER_DAY).alias(
                "checked_at"
            ),
            *[
                F.max(event_col).over(running_window).alias(event_col)
                for event_col in LAST_EVENT_COLUMNS
            ],
        )
    )
    return _with_health_state(history).drop("checked_at")


def _events(manifest: DataFrame, releases: DataFrame) -> DataFrame:
    registrations = manifest.select(col("registered_at").alias("last_registered_at"))
    certifications = releases.select(col("certified_at").alias("last_certified_at"))
    events = registrations.unionByName(certifications, allowMissingColumns=True)
    return events.withColumn("happened_at", coalesce(*LAST_EVENT_COLUMNS))


def _with_health_state(checks: DataFrame) -> DataFrame:
    # Use epoch microseconds because timestamp intervals are affected by DST in the session time zone.
    elapsed_micros = unix_micros("checked_at") - unix_micros("last_registered_at")
    state = (
        when(isnull("last_registered_at"), "no_files")
        .when(elapsed_micros < GRACE_PERIOD // MICROSECOND, "recent")
        .when(col("last_certified_at") >= col("last_registered_at"), "certified")
        .otherwise("breach")
    )
    return checks.withColumns({"state": state, "keeping_up": state != "breach"})
