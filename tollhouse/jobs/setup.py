"""Idempotent environment setup. Only missing objects are created, so it can run on every deployment."""

from tollhouse.governance.entitlements import grant_if_absent
from tollhouse.governance.sql_access import define_access_functions
from tollhouse.governance.tags import apply_standard_tags
from tollhouse.jobs.release import create_release_status_view
from tollhouse.jobs.zone_load import ZoneLoadResult, load_zones
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import literal_rows
from tollhouse.sources.schemas import OPERATIONAL_SCHEMAS


def run_setup(lake: Lakehouse, user: str) -> ZoneLoadResult:
    """Create folders, tables and access rules, grant the user an entitlement if they have none, and load the zones.

    Gold tables are tagged before they are first built, so they are never readable without their policies.
    """
    lake.landing.make_folders()
    create_operations_tables(lake)
    create_release_status_view(lake)
    grant_if_absent(lake, literal_rows(lake.spark, [(user,)], "user_email string"))
    apply_standard_tags(lake)
    define_access_functions(lake)
    return load_zones(lake)


def create_operations_tables(lake: Lakehouse) -> None:
    for name, schema in OPERATIONAL_SCHEMAS.items():
        lake.table(name).create_if_missing(schema)
