"""Test weather document parsing against Python's JSON parser, using deliberately malformed documents."""

import json
import random
from datetime import date

import pytest

from tests.comparison import nulls_last, sorted_rows
from tests.made_up import make_weather_document, make_df, make_weather_reading
from tollhouse.plans import weather

EDGE_CASE_FIELDS = {
    "date": [
        "2025-01-05T00:00:00",
        "2024-02-29",
        "2025-02-29T00:00:00",
        "2025-01-5",
        "",
        None,
    ],
    "datatype": ["PRCP", "prcp", "", "Ünïcode", None],
    "station": ["GHCND:A", "GHCND:GHCND:A", "ghcnd:A", "A", None],
    "value": [0, -1.5, 1e21, 10**25, "2.5", "NaN", "", True, None, [1], {"value": 1}],
    "extra": [[{"date": "2020-01-01"}], {"value": 3}],
}


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    rng = random.Random(5)

    def make_random_result() -> object:
        fields = {
            name: rng.choice(values)
            for name, values in EDGE_CASE_FIELDS.items()
            if rng.random() < 0.85
        }
        shuffled = dict(rng.sample(sorted(fields.items()), len(fields)))
        return (
            shuffled
            if rng.random() < 0.9
            else rng.choice([None, 1, "text", "", False, [], [shuffled]])
        )

    valid_json = make_weather_document(
        "2025-03-01",
        [
            make_weather_reading("2025-01-05", "PRCP", 1.25),
            make_weather_reading("2025-01-06", "SNOW", 0),
        ],
    )
    variants = [
        *[valid_json[:length] for length in range(len(valid_json) + 1)],
        *[
            valid_json + suffix
            for suffix in (" \n", "x", "]", "}", ",", valid_json, "// note")
        ],
        *[
            valid_json.replace("1.25", literal)
            for literal in ("NaN", "Infinity", "01", "+1", "1.", "'1'")
        ],
        *[
            make_weather_document(None, results)
            for results in (None, 3, "", "[{}]", {}, {"results": [{}]})
        ],
        *[
            make_weather_document(
                "2025-03-02",
                [make_random_result() for _ in range(rng.randrange(5))],
                indent=1,
            )
            for _ in range(300)
        ],
    ]
    return {f"{index:04}.json": text for index, text in enumerate(variants)}


def parse_document(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_results(parsed: dict | None) -> list | None:
    return parsed["results"] if parsed and isinstance(parsed["results"], list) else None


def parse_observation(result: object) -> tuple:
    fields = result if isinstance(result, dict) else {}
    try:
        obs_date = date.fromisoformat((fields.get("date") or "")[:10])
    except ValueError:
        obs_date = None
    station = fields.get("station")
    value = fields.get("value")
    numeric_value = float(value) if type(value) in (int, float) else None
    return (
        obs_date,
        station and station.removeprefix("GHCND:"),
        fields.get("datatype"),
        numeric_value,
    )


def test_only_valid_json_objects_are_readable(spark, texts):
    parsed_df = weather.parse_documents(make_df(spark, "weather_docs", texts.items()))
    expected = []
    for name, text in texts.items():
        parsed = parse_document(text)
        results = get_results(parsed)
        expected.append(
            (
                name,
                bool(parsed),
                parsed and parsed["station"],
                None if results is None else len(results),
            )
        )
    assert (
        sorted_rows(parsed_df, "source_file", "readable", "station", "n_results")
        == expected
    )


@pytest.mark.parametrize(
    "flatten",
    [
        weather.observations,
        lambda documents_df: weather.stored_observations(
            weather.parse_documents(documents_df)
        ),
    ],
    ids=["from_text", "from_the_raw_table"],
)
def test_flattens_each_result_to_one_observation(spark, texts, flatten):
    expected = [
        (name, parse_document(text)["fetched_at"], *parse_observation(result))
        for name, text in texts.items()
        for result in get_results(parse_document(text)) or []
    ]
    assert sorted_rows(
        flatten(make_df(spark, "weather_docs", texts.items()))
    ) == sorted(expected, key=nulls_last)
