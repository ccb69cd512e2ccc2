"""Parse JSON weather documents and aggregate them to one row per station and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    substring,
    transform,
    when,
)

from tollhouse.functions import count_rows, max_if, strict_date, summed, without_prefix

# Weather elements used by the study: precipitation and snowfall in mm, temperatures in degrees Celsius.
ELEMENTS = ["PRCP", "SNOW", "TMAX", "TMIN"]
STATION_PREFIX = "GHCND:"

READING_KEY = ["obs_date", "station_id", "datatype"]

RESULT_SCHEMA = "struct<date: string, datatype: string, station: string, value: double>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARKER = "end of document"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document's header, leaving ``results`` as a JSON string. Malformed documents keep their row."""
    doc = col("doc")
    # Read as a string, an array is indistinguishable from a string-encoded array, so count elements in the raw JSON.
    elements = from_json("doc_text", "results array<string>")["results"]
    return documents.withColumn("doc", _parse_document(results_type="string")).select(
        "source_file",
        doc.isNotNull().alias("readable"),
        "doc.station",
        doc["start"].alias("start_date"),
        doc["end"].alias("end_date"),
        "doc.fetched_at",
        when(doc["results"].isNotNull(), array_size(elements))
        .cast("bigint")
        .alias("n_results"),
        "doc.results",
    )


def stored_observations(parsed_df: DataFrame) -> DataFrame:
    """Like ``observations``, but for the output of ``parse_documents``, such as the raw table."""
    results = coalesce(
        from_json("results", f"array<{RESULT_SCHEMA}>", STRICT_JSON_OPTIONS),
        _parse_each_result(from_json("results", "array<string>")),
    )
    return _explode_results(
        parsed_df.filter(col("n_results") > 0), col("fetched_at"), results
    )


def typed_documents(documents: DataFrame) -> DataFrame:
    """Return ``source_file`` and a ``doc`` struct with typed results. ``doc`` is null for malformed documents.

    Most documents need only one parse. A non-object result nulls the whole typed array, so
    documents with null results fall back to parsing each element separately.
    """
    typed_doc = col("at_once")
    untyped_doc = col("untyped")
    return (
        documents.withColumn(
            "at_once", _parse_document(results_type=f"array<{RESULT_SCHEMA}>")
        )
        .withColumn(
            "untyped",
            when(
                typed_doc["results"].isNull(),
                _parse_document(results_type="array<string>"),
            ),
        )
        .select(
            "source_file",
            when(typed_doc["results"].isNotNull(), typed_doc)
            .otherwise(
                untyped_doc.withField(
                    "results", _parse_each_result(untyped_doc["results"])
                )
            )
            .alias("doc"),
        )
    )


def observations(documents: DataFrame) -> DataFrame:
    """Explode each document's results into typed rows, including duplicates and revisions."""
    return _explode_results(
        typed_documents(documents), col("doc.fetched_at"), col("doc.results")
    )


def prefilter_by_station(documents: DataFrame, station_id: str) -> DataFrame:
    """Filter to documents that may contain readings for a station, without parsing them.

    Documents with a backslash are also kept, because the id could be JSON-escaped.
    """
    doc_text = col("doc_text")
    return documents.filter(doc_text.contains(station_id) | doc_text.contains("\\"))


def latest_readings(observations_df: DataFrame) -> DataFrame:
    """Return the most recently fetched value and the number of ``versions`` for each reading.

    Ties on fetch time resolve to the largest value. Nulls sort lowest for both fetch time and value.
    """
    return _aggregate_latest(observations_df, count_rows("versions"))


def merge_readings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two ``latest_readings`` outputs. Equivalent to recomputing over their combined observations."""
    return _aggregate_latest(existing_df.unionByName(incoming_df), *summed("versions"))


def daily_weather(readings_df: DataFrame) -> DataFrame:
    """Pivot to one row per station and day with each element's latest value, even if that value is null."""
    versioned_value = struct("fetched_at", "value")
    datatype = col("datatype")
    latest_values = [
        max_if(versioned_value, datatype == element)["value"].alias(element.lower())
        for element in ELEMENTS
    ]
    return readings_df.groupBy("obs_date", "station_id").agg(*latest_values)


def _parse_document(results_type: str) -> Column:
    """Parse ``doc_text`` into a struct. Returns null unless it is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the text is parsed
    as the first item of an array and accepted only if the second item is the appended end marker.
    """
    schema = f"array<struct<station: string, start: string, end: string, fetched_at: string, results: {results_type}>>"
    wrapped_json = concat(
        lit("["), "doc_text", lit(f', {{"station": "{END_MARKER}"}}]')
    )

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["station"] == END_MARKER), get(items, 0)
        )

    # Binding the result to a lambda argument evaluates from_json once, although it is referenced repeatedly.
    return transform(
        array(from_json(wrapped_json, schema, STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def _parse_each_result(elements: Column) -> Column:
    return transform(
        elements, lambda element: from_json(element, RESULT_SCHEMA, STRICT_JSON_OPTIONS)
    )


def _explode_results(
    documents: DataFrame, fetched_at: Column, results: Column
) -> DataFrame:
    # With a plain explode, Spark infers a filter on the array size, which parses every document again.
    exploded_df = documents.select(
        "source_file",
        fetched_at.alias("fetched_at"),
        posexplode_outer(results).alias("position", "result"),
    )
    return exploded_df.filter(isnotnull("position")).select(
        "source_file",
        "fetched_at",
        strict_date(substring("result.date", 1, len("yyyy-MM-dd"))).alias("obs_date"),
        without_prefix("result.station", STATION_PREFIX).alias("station_id"),
        "result.datatype",
        "result.value",
    )


def _aggregate_latest(readings_df: DataFrame, version_count: Column) -> DataFrame:
    return (
        readings_df.groupBy(*READING_KEY)
        .agg(F.max(struct("fetched_at", "value")).alias("latest"), version_count)
        .select(*READING_KEY, "latest.*", "versions")
    )
