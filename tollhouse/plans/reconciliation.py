"""Row count reconciliation and the quality gate that decides whether a run can be published."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    size,
    when,
    zeroifnull,
)

from tollhouse.functions import count_rows, percent, summed
from tollhouse.operators.frames import union_all
from tollhouse.plans.zones import misplaced_zones
from tollhouse.sources.services import SERVICES, Service
from tollhouse.study import STUDY, Study

MAX_QUARANTINE_PCT = 2.0

DATASET_MONTH_KEY = ["dataset", "file_period"]
STAGES = ["bronze_rows", "silver_rows", "quarantined_rows"]
CHECK_COLUMNS = [*DATASET_MONTH_KEY, "expected_rows", *STAGES, "status"]

ServiceReader = Callable[[Service], DataFrame]


def registered_file() -> Column:
    """Return a manifest entry's ``source_file``: the extracted file for an archive, otherwise the landed file."""
    return coalesce("unpacked_file", "landed_file").alias("source_file")


def unregistered_files(read_landed: ServiceReader, manifest: DataFrame) -> DataFrame:
    """Build a manifest entry, without a timestamp, for each unregistered monthly file. Other files are ignored."""

    def list_monthly_files(service: Service) -> DataFrame:
        pattern = rf"\A{service.file_prefix}([0-9]{{4}}-[0-9]{{2}})\.parquet\z"
        file_counts = (
            read_landed(service)
            .groupBy(col("source_file").alias("landed_file"))
            .agg(count_rows("expected_rows"))
        )
        # Use explode because Spark would push a filter below the aggregation and run the regex on every row.
        matched_month = explode(regexp_extract_all("landed_file", lit(pattern)))
        return file_counts.select(
            "*",
            matched_month.alias("file_period"),
            lit(service.dataset).alias("dataset"),
        )

    null_unpacked_file = lit(None).cast("string").alias("unpacked_file")
    return (
        union_all(map(list_monthly_files, SERVICES))
        .join(manifest.select("landed_file"), "landed_file", "left_anti")
        .select(
            "dataset", "landed_file", null_unpacked_file, "file_period", "expected_rows"
        )
    )


def unreconciled_periods(manifest: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the registered months in which at least one dataset has never passed reconciliation."""
    reconciled = checks.filter(col("status") == "OK").select(*DATASET_MONTH_KEY)
    return manifest.join(reconciled, DATASET_MONTH_KEY, "left_anti").select(
        "file_period"
    )


def pending_periods(
    new_files: DataFrame, manifest: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return the months to build: those with new files, and registered months that never passed reconciliation.

    Carrying over unreconciled months lets a regular run finish the work of an interrupted one.
    """
    new_periods = new_files.select("file_period", lit(True).alias("is_new"))
    carried_over = unreconciled_periods(manifest, checks).withColumn(
        "is_new", lit(False)
    )
    periods = (
        new_periods.union(carried_over)
        .groupBy("file_period")
        .agg(when(bool_or("is_new"), "new").otherwise("carried_over").alias("reason"))
    )
    # The unpartitioned window is safe because there is only one row per month.
    return periods.withColumn("n_new", count("*").over(Window.partitionBy())).orderBy(
        "file_period"
    )


def reconcile_row_counts(
    manifest: DataFrame,
    bronze: ServiceReader,
    clean: ServiceReader,
    quarantined: ServiceReader,
) -> DataFrame:
    """Check that the registered, loaded and validated row counts match for each dataset and month.

    Rows are assigned to their source file's month, regardless of their own date. Only the lineage column is read,
    in a single pass over all months.
    """
    stage_rows = union_all(
        reader(service).select(
            "source_file",
            lit(service.dataset).alias("dataset"),
            lit(stage).alias("stage"),
        )
        for stage, reader in zip(STAGES, (bronze, clean, quarantined), strict=True)
        for service in SERVICES
    )
    actual_counts = stage_rows.groupBy("dataset", "source_file").agg(
        *[count_if(col("stage") == stage).alias(stage) for stage in STAGES]
    )
    expected_counts = (
        manifest.filter(col("dataset").isin([service.dataset for service in SERVICES]))
        .groupBy(*DATASET_MONTH_KEY, registered_file())
        .agg(*summed("expected_rows"))
    )
    counts_match = expr(
        "bronze_rows = expected_rows AND bronze_rows = silver_rows + quarantined_rows"
    )
    return (
        expected_counts.join(actual_counts, ["dataset", "source_file"], "left")
        .groupBy(*DATASET_MONTH_KEY)
        .agg(*summed("expected_rows", *STAGES))
        .fillna(0, STAGES)
        .withColumn("status", when(counts_match, "OK").otherwise("MISMATCH"))
    )


def gate(
    runs: DataFrame,
    checks: DataFrame,
    crz_zones: DataFrame | None,
    max_quarantine_pct: float = MAX_QUARANTINE_PCT,
    study: Study = STUDY,
) -> DataFrame:
    """Evaluate the quality gate for each ``run_id`` in ``runs`` or ``checks``, listing all failure reasons.

    If ``crz_zones`` is None, each run is evaluated on its own row checks only.
    """
    quarantine_pct = zeroifnull(
        percent(F.sum("quarantined_rows"), greatest(F.sum("bronze_rows"), lit(1)))
    )
    invalid_zones = (
        array().cast("array<string>")
        if crz_zones is None
        else misplaced_zones(crz_zones, study).scalar()
    )
    run_metrics = (
        checks.unionByName(runs.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count("status").alias("checks"),
            count_if(col("status") != "OK").alias("mismatches"),
            F.round(quarantine_pct, 3).alias("quarantine_pct"),
            (quarantine_pct > max_quarantine_pct).alias("over_limit"),
        )
        .withColumn("misplaced_zones", invalid_zones)
        .withColumn("bad_zones", size("misplaced_zones").cast("bigint"))
    )
    failure_reasons = _gate_failure_reasons(max_quarantine_pct, study)
    passed = failure_reasons == ""
    return run_metrics.withColumns(
        {
            "gate": when(passed, "pass").otherwise("fail"),
            "reasons": when(passed, "none").otherwise(failure_reasons),
        }
    ).drop("over_limit")


def _gate_failure_reasons(max_quarantine_pct: float, study: Study) -> Column:
    """Return a message listing every failed gate condition, or an empty string if all pass."""

    def format_reason(failed: Column, message: str, value: Column) -> Column:
        return when(failed, concat(lit(f"{message}: "), value.cast("string")))

    invalid_zones = array_join("misplaced_zones", ", ")
    return concat_ws(
        "; ",
        when(col("checks") == 0, "the run has no row checks"),
        format_reason(
            col("mismatches") > 0, "row checks with a mismatch", col("mismatches")
        ),
        format_reason(
            col("over_limit"),
            f"quarantine percentage above {max_quarantine_pct}",
            col("quarantine_pct"),
        ),
        format_reason(
            col("bad_zones") > 0,
            f"tolled zones outside {study.toll_borough}",
            invalid_zones,
        ),
    )
