"""Column tags. Tags classify columns; access policies control who can read the tagged columns."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import literal_rows
from tollhouse.sources.tables import Version


class Tag(NamedTuple):
    name: str
    value: str


PARTNER = Tag("access_scope", "partner")
FINANCIAL = Tag("sensitivity", "financial")

# Allowed values for each tag.
TAG_VALUES = {
    "access_scope": ("partner",),
    "sensitivity": ("financial", "restricted", "location"),
}

# Rules that are part of a table's definition. They behave like tags but can't be changed or removed.
BUILT_IN_RULES = {
    "gold_platform_daily": {
        "platform_code": PARTNER,
        "total_driver_pay": FINANCIAL,
        "avg_driver_share": FINANCIAL,
    },
}

STANDARD_TAGS = {
    "gold_daily_segment": {"platform_code": PARTNER, "total_driver_pay": FINANCIAL},
    "gold_fee_summary": {
        "platform_code": PARTNER,
        "total_driver_pay": FINANCIAL,
        "avg_driver_share": FINANCIAL,
    },
    "gold_wait_times": {"platform_code": PARTNER},
    "gold_wait_era": {"platform_code": PARTNER},
}


class TagRefused(ValueError):
    """Raised when the tag or column is unknown, or the column already has a built-in rule."""


def set_tag(lake: Lakehouse, table: str, column: str, tag: Tag) -> None:
    """Store a column tag in the table properties, which persist across refreshes. The table need not exist yet."""
    if tag.value not in TAG_VALUES.get(tag.name, ()):
        raise TagRefused(f"{tag.name}={tag.value} is not a known tag")
    if column in BUILT_IN_RULES.get(table, {}):
        raise TagRefused(f"{table}.{column} has a rule of its own")
    version = lake.table(table).version()
    if version.columns and column not in version.schema.names:
        raise TagRefused(f"{table} has no column {column}")

    tags = version.properties.get("tags", {})
    column_tags = tags.setdefault(column, {})
    if column_tags.get(tag.name) != tag.value:
        column_tags[tag.name] = tag.value
        lake.table(table).set_properties(tags=tags)


def apply_standard_tags(lake: Lakehouse) -> None:
    for table, columns in STANDARD_TAGS.items():
        for column, tag in columns.items():
            set_tag(lake, table, column, tag)


def get_tags(lake: Lakehouse, table: str) -> list[tuple[str, Tag]]:
    """Return the (column, tag) pairs stored in the table properties."""
    tags_by_column = Version.latest(lake.location(table)).properties.get("tags", {})
    return [
        (column, Tag(name, value))
        for column, tags in tags_by_column.items()
        for name, value in tags.items()
    ]


def governed_columns(lake: Lakehouse, table: str) -> defaultdict[Tag, list[str]]:
    """Group the table's columns by tag, including both stored tags and built-in rules."""
    columns_by_tag = defaultdict(list)
    for column, tag in [*BUILT_IN_RULES.get(table, {}).items(), *get_tags(lake, table)]:
        columns_by_tag[tag].append(column)
    return columns_by_tag


def list_tags(lake: Lakehouse, tables: Iterable[str]) -> DataFrame:
    """Return one row per stored column tag, sorted by table, column and tag."""
    tag_rows = sorted(
        (table, column, *tag)
        for table in tables
        for column, tag in get_tags(lake, table)
    )
    return literal_rows(
        lake.spark,
        tag_rows,
        "table_name string, column_name string, tag_name string, tag_value string",
    )
