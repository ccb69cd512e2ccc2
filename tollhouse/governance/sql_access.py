"""SQL interface to the gold tables and their access policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollhouse.governance.policies import ALL_SCOPES, Audience
from tollhouse.jobs.release import create_release_status_view
from tollhouse.lakehouse import Lakehouse

# Each correlated subquery uses only equality predicates, so Spark runs it as a hash join.
ROW_FILTER = """
    CREATE OR REPLACE TEMPORARY FUNCTION {environment}_may_see(reader STRING, scope STRING) RETURNS BOOLEAN
    RETURN (SELECT count(*) > 0 FROM {entitlements} WHERE user_email = reader AND scope_value = '{all_scopes}')
        OR (SELECT count(*) > 0 FROM {entitlements} WHERE user_email = reader AND scope_value = scope)"""
PAY_MASK = """
    CREATE OR REPLACE TEMPORARY FUNCTION {environment}_mask_pay(reader STRING, amount DOUBLE) RETURNS DOUBLE
    RETURN if((SELECT bool_or(can_see_sensitive) FROM {entitlements} WHERE user_email = reader), amount, NULL)"""


class ReaderSession:
    """An isolated Spark session in which one reader can query the gold tables and the release status by name.

    Views are refreshed to the current table versions before each query, so the row filter and the pay mask
    reflect entitlement changes from any writer. The access functions are also available, restricted to this
    reader's entitlements. Other tables and file paths cannot be queried.
    """

    def __init__(self, lake: Lakehouse, reader: str) -> None:
        self.reader = reader
        self._lake = Lakehouse(
            _create_restricted_session(lake.spark),
            lake.folder.parent.path,
            lake.environment,
        )
        self._versions: dict[str, int] = {}

    def sql(self, query: str) -> DataFrame:
        """Run a read-only query. DDL, DML and other commands are rejected with a syntax error."""
        self._catch_up()
        return self._lake.spark.sql(f"({query.rstrip().removesuffix(';')}\n)")

    def _catch_up(self) -> None:
        lake = self._lake
        gold_tables = [name for name in lake.table_names("gold_*") if lake.exists(name)]
        versions = {
            name: lake.table(name).version().number
            for name in (*gold_tables, "entitlements", "release_status")
        }
        if versions == self._versions:
            return
        audience = Audience(lake, [self.reader])
        for name in gold_tables:
            audience.read(name).drop("reader").createOrReplaceTempView(name)
        _define_functions(
            lake, lake.read("entitlements").filter(col("user_email") == self.reader)
        )
        if lake.exists("release_status"):
            create_release_status_view(lake)
        self._versions = versions


def define_access_functions(lake: Lakehouse) -> None:
    """Register both policies as temporary SQL functions that reflect this session's later entitlement edits.

    In the 'dev' environment they are named ``dev_may_see(reader, scope)`` and ``dev_mask_pay(reader, amount)``.
    Use them for query results that aren't persisted and therefore have no tags.
    """
    _define_functions(lake, lake.read("entitlements"))


def refresh_access_functions(lake: Lakehouse) -> None:
    """Refresh the access functions with the current entitlements, if they are registered in this session."""
    if lake.spark.catalog.tableExists(_grants_view_name(lake)):
        define_access_functions(lake)


def _grants_view_name(lake: Lakehouse) -> str:
    return f"{lake.environment}_grants"


def _define_functions(lake: Lakehouse, grants_df: DataFrame) -> None:
    view_name = _grants_view_name(lake)
    grants_df.createOrReplaceTempView(view_name)
    for definition in (ROW_FILTER, PAY_MASK):
        lake.spark.sql(
            definition.format(
                environment=lake.environment,
                entitlements=view_name,
                all_scopes=ALL_SCOPES,
            )
        )


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, no temporary views, and SQL on file paths disabled."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    return session
