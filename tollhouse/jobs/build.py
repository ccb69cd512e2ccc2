"""Build job: process newly landed trip files, then certify a release or record an incident."""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp, desc, lit
from pyspark.sql.types import StructType

from tollhouse.jobs.gold import refresh_gold
from tollhouse.jobs.refresh import refresh_lakehouse
from tollhouse.jobs.release import refresh_release_status
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import distinct_values, literal_rows
from tollhouse.plans import reconciliation
from tollhouse.plans.reconciliation import MAX_QUARANTINE_PCT
from tollhouse.sources.landing import LINEAGE_SCHEMA
from tollhouse.sources.schemas import OPERATIONAL_SCHEMAS, RUN_VERDICT

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateResult:
    """Quality gate result for a single run."""

    checks: int
    mismatches: int
    quarantine_pct: float
    misplaced_zones: list[str]
    gate: str
    reasons: str


@dataclass(frozen=True)
class BuildResult:
    """Result of a build run. ``row_checks`` and ``verdict`` are None if there were no months to process."""

    run_id: str
    files_registered: int
    periods: list[str]
    row_checks: DataFrame | None = None
    verdict: GateResult | None = None

    @property
    def outcome(self) -> str:
        """The run status: 'pass', 'fail' or 'skipped'."""
        return self.verdict.gate if self.verdict else "skipped"


class QualityGateFailed(RuntimeError):
    """Raised when a run's tables were refreshed but not certified. The message matches the recorded incident."""

    def __init__(self, build: BuildResult) -> None:
        super().__init__(
            f"quality gate failed at {build.verdict.quarantine_pct}% quarantined: {build.verdict.reasons}"
        )
        self.build = build


class UnknownRun(LookupError):
    """Raised when no run with the given ID reached the reconciliation step."""


def run_build(
    lake: Lakehouse,
    run_id: str,
    max_quarantine_pct: float = MAX_QUARANTINE_PCT,
    recheck: Collection[str] = (),
) -> BuildResult:
    """Register, load, aggregate, reconcile, validate and certify. Writes nothing if there are no months to process.

    Months that have already reconciled are skipped, even if their run was never certified. Pass them in
    ``recheck`` to rerun the quality gate on them.

    Raises:
        QualityGateFailed: The gate failed. An incident has been recorded instead of a release.
    """
    build = prepare_build(lake, run_id, recheck)
    if not build.periods:
        return build

    refresh_lakehouse(lake, run_id)
    return _finalize_build(
        lake,
        replace(build, row_checks=reconcile(lake, run_id, build.periods)),
        max_quarantine_pct,
    )


def repair_build(
    lake: Lakehouse, run_id: str, max_quarantine_pct: float | None = None
) -> BuildResult:
    """Rerun the quality gate for an earlier run after the cause of its incident has been fixed.

    Refreshes the toll zone and gold tables using the current study settings. The run's months, rows and checks
    are reused, as is its quarantine threshold by default: nothing is registered, loaded or reconciled. A run is
    certified at most once.

    Raises:
        QualityGateFailed: The gate failed again, and another incident has been recorded.
        UnknownRun: The run has no recorded verdict or row count checks.
    """
    run_filter = col("run_id") == run_id
    row_checks = lake.read("reconciliation_log").filter(run_filter)
    last_verdict = (
        lake.exists("run_verdicts")
        and lake.read("run_verdicts")
        .filter(run_filter)
        .orderBy(desc("judged_at"))
        .first()
    )
    periods = (
        last_verdict.periods
        if last_verdict
        else sorted(distinct_values(row_checks, "file_period"))
    )
    if not periods:
        raise UnknownRun(f"run {run_id} left nothing to repair")
    if max_quarantine_pct is None:
        max_quarantine_pct = (
            last_verdict.max_quarantine_pct if last_verdict else MAX_QUARANTINE_PCT
        )
    refresh_gold(lake)
    return _finalize_build(
        lake, BuildResult(run_id, 0, periods, row_checks), max_quarantine_pct
    )


def attempt_build(
    lake: Lakehouse,
    run_id: str,
    max_quarantine_pct: float = MAX_QUARANTINE_PCT,
    job: Callable[..., BuildResult] = run_build,
) -> BuildResult:
    """Call ``run_build`` or ``repair_build`` and return the result even if the gate fails, e.g. for a backfill."""
    try:
        return job(lake, run_id, max_quarantine_pct)
    except QualityGateFailed as error:
        return error.build


def prepare_build(
    lake: Lakehouse, run_id: str, recheck: Collection[str] = ()
) -> BuildResult:
    """Register new files and select the months to process: newly registered, unreconciled or listed in ``recheck``."""
    new_files = register_files(lake)
    unreconciled = reconciliation.unreconciled_periods(
        lake.read("file_manifest"), lake.read("reconciliation_log")
    )
    periods = sorted(
        {
            *[file.file_period for file in new_files],
            *distinct_values(unreconciled, "file_period"),
            *recheck,
        }
    )
    log.info("run %s: %d new files, months %s", run_id, len(new_files), periods)
    return BuildResult(run_id, len(new_files), periods)


def register_files(lake: Lakehouse) -> list[Row]:
    """Add unregistered monthly files and their row counts to the manifest, and return the new entries.

    The file naming convention allows one entry per service and month, so the manifest's size is independent of
    trip volume. Files that are already registered are not read again.
    """
    manifest = lake.read("file_manifest")
    registered_files = distinct_values(manifest, "landed_file")
    entries = reconciliation.unregistered_files(
        lambda service: lake.landing.trips(
            service, LINEAGE_SCHEMA, skip=registered_files
        ),
        manifest,
    ).collect()
    if entries:
        now = current_timestamp()
        _append(lake, "file_manifest", [(*entry, now) for entry in entries])
    return entries


def reconcile(
    lake: Lakehouse, run_id: str, periods: list[str] | None = None
) -> DataFrame:
    """Reconcile row counts against the manifest for ``periods`` (default: all), then log and return the checks.

    The source file filter is pushed down to the scans, so Parquet statistics can be used to skip other months.
    """
    manifest = lake.read("file_manifest")
    if periods is not None:
        manifest = manifest.filter(col("file_period").isin(periods))
    file_filter = col("source_file").isin(
        distinct_values(manifest, reconciliation.registered_file())
    )
    checks = reconciliation.reconcile_row_counts(
        manifest,
        bronze=lambda service: lake.read(service.bronze_table).filter(file_filter),
        clean=lambda service: lake.read(service.clean_table).filter(file_filter),
        quarantined=lambda service: lake.read(service.quarantine_table).filter(
            file_filter
        ),
    )
    log_entries = checks.withColumns(
        {"run_id": lit(run_id), "checked_at": current_timestamp()}
    )
    return lake.table("reconciliation_log").append(
        log_entries.to(StructType.fromDDL(OPERATIONAL_SCHEMAS["reconciliation_log"]))
    )


def evaluate_quality_gate(
    lake: Lakehouse, run_id: str, row_checks: DataFrame, max_quarantine_pct: float
) -> GateResult:
    """Evaluate the quality gate on a run's row count checks and the current toll zone."""
    run_df = literal_rows(lake.spark, [(run_id,)], "run_id string")
    verdict = reconciliation.gate(
        run_df, row_checks, lake.read("gold_crz_zones"), max_quarantine_pct, lake.study
    )
    return GateResult(**verdict.drop("run_id", "bad_zones").first().asDict())


def _finalize_build(
    lake: Lakehouse, build: BuildResult, max_quarantine_pct: float
) -> BuildResult:
    """Run the gate and record its verdict and threshold. Then certify the run, or record an incident and raise."""
    run_id, now = build.run_id, current_timestamp()
    build = replace(
        build,
        verdict=evaluate_quality_gate(
            lake, run_id, build.row_checks, max_quarantine_pct
        ),
    )
    log.info("run %s: %s", run_id, build.verdict)
    record = (
        run_id,
        build.periods,
        max_quarantine_pct,
        build.outcome,
        build.verdict.reasons,
        now,
    )
    lake.table("run_verdicts").append(literal_rows(lake.spark, [record], RUN_VERDICT))

    if build.outcome == "fail":
        error = QualityGateFailed(build)
        _append(lake, "incidents", [(run_id, str(error), now)])
        raise error
    periods_json = json.dumps(build.periods)
    if (
        lake.read("release_log")
        .filter((col("run_id") == run_id) & (col("periods") == periods_json))
        .isEmpty()
    ):
        _append(
            lake, "release_log", [(run_id, periods_json, now, "passed quality gate")]
        )
    refresh_release_status(lake)
    return build


def _append(lake: Lakehouse, table: str, rows: list[tuple]) -> None:
    lake.table(table).append(literal_rows(lake.spark, rows, OPERATIONAL_SCHEMAS[table]))
