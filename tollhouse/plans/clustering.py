"""Cutting trips into ranges of pickup date and zone, with as few bytes in the shuffle as possible.

A shuffle spends eight bytes on every number, though nearly all of a trip's are a few thousand seconds or cents.
Those travel four to a bigint. Any value that wouldn't come back exactly travels in its own column as it is.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft, unix_date, when
from pyspark.sql.types import StructType

from tollhouse.functions import elapsed_seconds
from tollhouse.plans.trips import deduplicate, with_derived_columns
from tollhouse.sources.schemas import DELIVERED_TRIP
from tollhouse.study import STUDY, Study


@dataclass(frozen=True)
class Codec:
    """SQL from a value to what is measured of it, from that to a small whole number, and back over both steps."""

    measure: str = "{0}"
    encode: str = "{0}"
    decode: str = "{0}"
    restore: str = "{0}"


# Only its reciprocal tells a negative zero from zero.
INTEGER_CODEC = Codec()
HUNDREDTHS_CODEC = Codec(
    encode="if({0} > 0 OR pow({0}, -1) > 0, rint({0} * 100), NULL)", decode="{0} / 100D"
)
SECONDS_CODEC = Codec(encode="bigint({0})", decode="cast({0} AS INTERVAL SECOND)")
SECONDS_BEFORE_PICKUP_CODEC = replace(
    SECONDS_CODEC, measure="try_subtract(pickup_ts, {0})", restore="pickup_ts - {0}"
)
SECONDS_AFTER_PICKUP_CODEC = replace(
    SECONDS_CODEC, measure="try_subtract({0}, pickup_ts)", restore="pickup_ts + {0}"
)

PACKED_COLUMNS = {
    "_route": {
        "request_ts": SECONDS_BEFORE_PICKUP_CODEC,
        "dropoff_ts": SECONDS_AFTER_PICKUP_CODEC,
        "trip_time_s": INTEGER_CODEC,
        "do_zone_id": INTEGER_CODEC,
    },
    "_amounts": dict.fromkeys(
        ["trip_miles", "passenger_fare", "driver_pay", "tips"], HUNDREDTHS_CODEC
    ),
}
BITS_PER_FIELD = 16
NOT_PACKED = 2**BITS_PER_FIELD - 1


def range_partition_trips(
    stored: DataFrame, keys: tuple[str, ...], files: int
) -> DataFrame:
    """Conformed trips, unchanged, in ``files`` ranges of the keys. A hot key is spread over several."""
    cuts = [_pickup_date() if key == "pickup_date" else key for key in keys]
    packed = pack(stored.select(*delivered_columns(), "fee_era"))
    ranged = unpack(packed.repartitionByRange(files, *cuts, F.hash(*packed.columns)))
    return with_derived_columns(ranged, keep=["fee_era"])


def deduplicate_and_cluster_trips(clean: DataFrame, study: Study = STUDY) -> DataFrame:
    """Each trip once, in sorted ranges of pickup date and zone. One shuffle does both, because copies share a range.

    Pickup time cuts a hot day and zone further. Only rows that agree on all three go to one task.
    """
    packed = pack(clean.select(*delivered_columns()))
    ranged = unpack(
        packed.repartitionByRange(_pickup_date(), "pu_zone_id", "pickup_ts")
    )
    placed = ranged.withColumn("pickup_date", _pickup_date()).withColumn(
        "_place", _sort_key()
    )
    return deduplicate(placed, study, ["_place", "pickup_date", "pu_zone_id"])


def pack(trips: DataFrame) -> DataFrame:
    """Move every value that fits into the ``PACKED`` columns, and leave null in its place."""
    columns = {
        name: coding
        for members in PACKED_COLUMNS.values()
        for name, coding in members.items()
    }
    others = [name for name in trips.columns if name not in columns]

    def code(name: str) -> str:
        exact = f"_{name} BETWEEN 0 AND {NOT_PACKED} AND {columns[name].decode.format(f'_{name}')} = _{name}_measure"
        return f"if({exact}, _{name}, {NOT_PACKED}) AS _{name}"

    def number(name: str) -> str:
        return f"try_cast({columns[name].encode.format(f'_{name}_measure')} AS bigint) AS _{name}"

    measures = [
        f"{coding.measure.format(name)} AS _{name}_measure"
        for name, coding in columns.items()
    ]
    words = [
        " | ".join(
            f"shiftleft(_{name}, {place * BITS_PER_FIELD})"
            for place, name in enumerate(members)
        )
        + f" AS {word}"
        for word, members in PACKED_COLUMNS.items()
    ]
    rest = [f"if(_{name} = {NOT_PACKED}, {name}, NULL) AS {name}" for name in columns]
    numbered = trips.selectExpr("*", *measures).selectExpr("*", *map(number, columns))
    coded = numbered.selectExpr(*trips.columns, *map(code, columns))
    return coded.selectExpr(
        *words, "pickup_ts", *[name for name in others if name != "pickup_ts"], *rest
    )


def unpack(packed: DataFrame) -> DataFrame:
    """The rows that were given to ``pack``."""
    values = {}
    for word, members in PACKED_COLUMNS.items():
        for place, (name, coding) in enumerate(members.items()):
            code = f"(shiftright({word}, {place * BITS_PER_FIELD}) & {NOT_PACKED})"
            value = coding.restore.format(coding.decode.format(code))
            values[name] = expr(f"if({code} = {NOT_PACKED}, {name}, {value})")
    return packed.withColumns(values).drop(*PACKED_COLUMNS)


def _pickup_date() -> Column:
    return expr("date(pickup_ts)")


def _sort_key() -> Column:
    """One number that never falls as pickup date, zone and time rise. Zone ids beyond 15 bits share a day's ends.

    A sort has only its first column at hand, and has to fetch both rows from memory wherever that one ties.
    """
    zone = col("pu_zone_id")
    second = elapsed_seconds(col("pickup_date").cast("timestamp_ntz"), "pickup_ts")
    within_day = (
        when(zone >= 2**15, 2**32 - 1)
        .when(zone >= 0, shiftleft(zone, 17) + second)
        .otherwise(0)
    )
    return shiftleft(unix_date("pickup_date").cast("bigint"), 32) + within_day


def delivered_columns() -> list[str]:
    """Texts come last, where they and the columns that packing has emptied compress as one run."""
    fields = StructType.fromDDL(DELIVERED_TRIP).fields
    return [
        field.name
        for field in sorted(
            fields, key=lambda field: field.dataType.typeName() == "string"
        )
    ]
