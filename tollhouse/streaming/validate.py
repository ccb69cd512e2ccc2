"""Bronze-to-silver validation: route new rows to the clean or quarantine table and record rule metrics."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.rules import RuleSet
from tollhouse.plans.trips import TRIP_RULES, Limits, conform
from tollhouse.session import map_concurrently, run_concurrently, limit_task_size
from tollhouse.sources.schemas import CONFORMED_TRIP, QUARANTINED_TRIP
from tollhouse.sources.services import Service
from tollhouse.sources.tables import Table
from tollhouse.streaming.batches import apply_new_batches

FILE_KEY_COLUMNS = ["service", "source_file"]


def validate_trips(lake: Lakehouse, service: Service) -> None:
    """Validate the service's new bronze rows. Each of the three streams has its own checkpoint.

    Any table whose validation limits differ from the environment's is then fully rebuilt from bronze.
    """
    bronze = lake.stream_table(service.bronze_table)
    limits = get_table_limits(lake.table("rule_limits"))
    clean, quarantine, metrics = map(
        lake.table,
        (service.clean_table, service.quarantine_table, service.metrics_table),
    )
    clean.create_if_missing(CONFORMED_TRIP)
    quarantine.create_if_missing(QUARANTINED_TRIP)
    if not bronze.exists():
        return
    trips_df = conform(bronze.read_stream(), service, lake.study)
    rules = limits.rules()
    run_concurrently(
        lake.spark,
        lambda: load_clean(trips_df, clean, rules),
        lambda: load_quarantine(trips_df, quarantine, rules),
        lambda: record_rule_metrics(trips_df, metrics, rules),
    )

    transforms = {
        clean: rules.clean,
        quarantine: rules.quarantine,
        metrics: lambda df: rules.metrics(df, by=FILE_KEY_COLUMNS),
    }

    def rebuild(table: Table) -> None:
        table.replace(
            transforms[table](conform(bronze.read(), service, lake.study)),
            arrange=False,
            limits=asdict(limits),
        )

    with limit_task_size(lake.spark):
        map_concurrently(
            lake.spark,
            rebuild,
            [table for table in transforms if get_table_limits(table) != limits],
        )


def get_table_limits(table: Table) -> Limits:
    """Return the limits used to validate a table's rows. ``rule_limits`` stores the environment's limits."""
    return Limits(**table.get_property("limits", {}))


def load_clean(trips_df: DataFrame, table: Table, rules: RuleSet = TRIP_RULES) -> None:
    """Append valid trips. A row without lineage raises ``RuleViolation`` and fails the entire batch."""
    with rules.reporting_violations():
        _append_batches(rules.clean(trips_df), table)


def load_quarantine(
    trips_df: DataFrame, table: Table, rules: RuleSet = TRIP_RULES
) -> None:
    """Append invalid trips along with the rules they failed."""
    with rules.reporting_violations():
        _append_batches(rules.quarantine(trips_df), table)


def record_rule_metrics(
    trips_df: DataFrame, table: Table, rules: RuleSet = TRIP_RULES
) -> None:
    """Append each batch's pass and fail counts per file and rule."""

    def append_metrics(outcomes_df: DataFrame, batch_id: int) -> None:
        table.append(
            rules.count_outcomes(outcomes_df, by=FILE_KEY_COLUMNS), last_batch=batch_id
        )

    # Evaluate the rules in the stream, because Spark doesn't prune columns across a foreachBatch boundary.
    apply_new_batches(
        rules.outcomes(trips_df, keep=FILE_KEY_COLUMNS), table, append_metrics
    )


def _append_batches(stream_df: DataFrame, table: Table) -> None:
    table.create_if_missing(stream_df.schema)
    with limit_task_size(table.spark):
        apply_new_batches(
            stream_df,
            table,
            lambda df, batch_id: table.append(df, arrange=False, last_batch=batch_id),
        )
