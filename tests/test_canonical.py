from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedvitals.functions.shapes import extract_field_paths, mask_json_values
from feedvitals.operators.canonical import parse_canonical_entities, validate_lines
from tests.tables import at, make_df, collect_sorted_rows

VALID_JSON_PREFIX = '{"feed_type": "trips", "fetch_ts": "2026-03-07T20:30:00.9-06:00"'


def raw(spark, *lines):
    return make_df(
        spark,
        "raw_entities",
        [(text, at("03:00"), "f.jsonl", n) for n, text in enumerate(lines, start=1)],
    )


def test_validate_lines_reports_first_matching_rejection_reason(spark):
    # The malformed lines are synthetic.
    expected_reasons = {
        VALID_JSON_PREFIX + "}": None,
        VALID_JSON_PREFIX + ', "source_header_ts": null}': None,
        VALID_JSON_PREFIX
        + ', "source_header_ts": "17", "payload": {"id": 1, "id": 2}}': None,
        VALID_JSON_PREFIX + ', "source_header_ts": 1772937000000}': "bad_header_ts",
        VALID_JSON_PREFIX + ', "source_header_ts": ""}': "bad_header_ts",
        '{"feed_type": "", "fetch_ts": "soon", "source_header_ts": "n/a"}': "bad_fetch_ts",
        '{"feed_type": {"name": "trips"}}': "no_feed",
        VALID_JSON_PREFIX: "not_json_object",
        VALID_JSON_PREFIX + "}" + VALID_JSON_PREFIX + "}": "not_json_object",
        VALID_JSON_PREFIX + "}]": "not_json_object",
        VALID_JSON_PREFIX + "},{}]": "not_json_object",
        VALID_JSON_PREFIX + "},null] junk": "not_json_object",
        VALID_JSON_PREFIX + '},{"_seal": 0}]': "not_json_object",
        VALID_JSON_PREFIX + ', "_seal": [1]}': None,
        "null": "not_json_object",
    }
    assert (
        dict(
            collect_sorted_rows(
                validate_lines(raw(spark, *expected_reasons)), "raw", "reason"
            )
        )
        == expected_reasons
    )


def test_entity_id_is_null_unless_string_or_integer(spark):
    json_values = [
        '" v1 "',
        "42",
        '"true"',
        '"1.5"',
        '"{x"',
        "true",
        "1.5",
        "1e3",
        "{}",
        "null",
    ]
    entities_df = parse_canonical_entities(
        raw(
            spark,
            *[f'{VALID_JSON_PREFIX}, "entity_id": {value}}}' for value in json_values],
        )
    )
    expected_ids = [" v1 ", "42", "true", "1.5", "{x", *[None] * 5]
    expected = [
        (row_number, entity_id, at("02:30"))
        for row_number, entity_id in enumerate(expected_ids, start=1)
    ]
    assert (
        collect_sorted_rows(entities_df, "file_row_number", "entity_id", "fetch_ts_utc")
        == expected
    )


@pytest.mark.parametrize(
    "faulty", ['{"fetch_ts": "soon"}', VALID_JSON_PREFIX + ', "source_header_ts": -1}']
)
def test_strict_mode_reports_file_and_line_of_invalid_timestamp(spark, faulty):
    with pytest.raises(Exception, match="Unreadable clock in f.jsonl, line 2"):
        parse_canonical_entities(
            raw(spark, VALID_JSON_PREFIX + "}", faulty), strict=True
        ).select("feed_type").collect()


def test_strict_mode_accepts_missing_timestamps(spark):
    assert (
        parse_canonical_entities(
            raw(spark, VALID_JSON_PREFIX + "}", "{}"), strict=True
        ).count()
        == 2
    )


TEXT_STRATEGY = st.text('a1":\\ ,{é\n', max_size=4)
JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT_STRATEGY,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TEXT_STRATEGY, children, max_size=3),
    max_leaves=6,
)


@st.composite
def json_texts(draw) -> str:
    """Generate a serialized JSON object, often with a single-character mutation."""
    text = json.dumps(
        {"id": draw(JSON_STRATEGY), draw(TEXT_STRATEGY): draw(JSON_STRATEGY)}
    )
    position = draw(st.integers(0, 2 * len(text)))
    return (
        text[:position]
        + draw(st.sampled_from(["", '"', "0", "\\", "\t"]))
        + text[position + 1 :]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(json_texts(), min_size=40, max_size=40))
def test_masking_preserves_field_paths_and_json_validity(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    for text, original_paths, masked_paths in df.select(
        "text",
        extract_field_paths("text"),
        extract_field_paths(mask_json_values("text")),
    ).collect():
        assert (masked_paths and sorted(masked_paths)) == (
            original_paths and sorted(original_paths)
        ), text


def test_masking_handles_long_string_values(spark):
    text = json.dumps({"note": 'é"\\' * 200_000, "last": 1})
    masked_json = (
        spark.createDataFrame([(text,)], "text string")
        .select(mask_json_values("text"))
        .first()[0]
    )
    assert masked_json == '{"note":true, "last":true}'
