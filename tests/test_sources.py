import json
from datetime import date

import pytest

from tests.builders import (
    make_response,
    utc_timestamp,
    get_executed_plan,
    make_responses_df,
    make_story,
)
from tests.comparison import assert_same_rows, to_row_tuples, sample_dir
from wirelake.lake.scratch import materialize
from wirelake.schemas import INT, STORY, TEXT, columns
from wirelake.settings import NO_LIMIT, FeedSettings
from wirelake.sources.discovery import (
    infer_record_schema,
    explode_record_fields,
    profile_stored_keys,
)
from wirelake.sources.feed import scan_edition, source_records, story_records
from wirelake.sources.inputs import read_input
from wirelake.sources.responses import (
    body_with_string_markers,
    read_response_files,
    record_count,
    classify_responses,
    unnest_records,
)

# The malformed response bodies are synthetic.
EXPECTED_OUTCOMES = {
    None: "bad_json",
    "": "bad_json",
    " \n": "bad_json",
    "{bad": "bad_json",
    "{'data':[]}": "bad_json",
    '{"data":[{}]} x': "bad_json",
    '{"data":[{}]}{}': "bad_json",
    '{"data":[{}]},{"seal":"1"}': "bad_json",
    '{"data":[{}]}]}': "bad_json",
    '{"data":[{},]}': "bad_json",
    '{"data":[{"score":NaN}]}': "bad_json",
    '{"data":[{"uuid":"unclosed\n}]}': "bad_json",
    '{"data":[{"other":"\\q"}]}': "bad_json",
    "null": "no_data",
    '"data"': "no_data",
    '""': "no_data",
    '[{"data":[]}]': "no_data",
    '{"Data":[],"notice":{"data":[]}}': "no_data",
    '{"data":null}': "bad_data",
    '{"data":""}': "bad_data",
    '{"data":"[{}]"}': "bad_data",
    '{"data":{"uuid":"a"}}': "bad_data",
    '{"data":[{},null]}': "bad_data",
    '{"data":["{}"]}': "bad_data",
    '{"data":[[{}],{}]}': "bad_data",
    '{"data":[]}': "empty",
    ' {\n"d\\u0061ta" : [ {} ], "seal": 1, "unreadable": []}\n': "ok",
    '{"data":[{"uuid":"a","uuid":"b"}]}': "ok",
    '{"data":[{"uuid":{"a":1},"categories":{"a":1},"relevance_score":[]}]}': "ok",
}


def test_classifies_response_bodies(spark):
    responses = make_responses_df(
        spark, *[{"body": body} for body in EXPECTED_OUTCOMES]
    )
    assert (
        dict(to_row_tuples(classify_responses(responses).select("body", "outcome")))
        == EXPECTED_OUTCOMES
    )
    assert story_records(responses).count() == list(EXPECTED_OUTCOMES.values()).count(
        "ok"
    )


def outcome_in_python(body: str) -> str:
    try:
        payload = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(payload, dict) or "data" not in payload:
        return "no_data"
    data = payload["data"]
    if not isinstance(data, list) or not all(
        isinstance(record, dict) for record in data
    ):
        return "bad_data"
    return "ok" if data else "empty"


def test_corrupted_body_classification_matches_python_parser(spark):
    # Synthetic corruptions of a valid body: truncate it, or delete or insert a character, at each offset.
    valid_body = '{"m":{"n":1},"data":[{"uuid":"a\\n","categories":["b",null],"x":{"y":-1.5}},{}],"z":[]}'
    bodies = set()
    for offset in range(len(valid_body) + 1):
        prefix, suffix = valid_body[:offset], valid_body[offset:]
        bodies |= {prefix, suffix, prefix + suffix[1:]}
        bodies |= {prefix + char + suffix for char in "{}[]\",:\\\n0x' "}
    responses = make_responses_df(spark, *[{"body": body} for body in bodies])
    expected = [(body, outcome_in_python(body)) for body in bodies]
    assert_same_rows(classify_responses(responses).select("body", "outcome"), expected)
    marked_responses = responses.withColumns(
        {"sent": responses.body, "body": body_with_string_markers()}
    )
    assert_same_rows(
        classify_responses(marked_responses).select("sent", "outcome"), expected
    )
    loaded_bodies = unnest_records(responses, STORY, "body").select("body").distinct()
    assert_same_rows(
        loaded_bodies, [(body,) for body, outcome in expected if outcome == "ok"]
    )


def test_failed_request_yields_no_records_regardless_of_body(spark):
    responses = make_responses_df(
        spark,
        *[
            make_response(make_story("a"), http_status=code)
            for code in (399, 400, None)
        ],
    )
    assert_same_rows(
        classify_responses(responses).select("http_status", "outcome", record_count()),
        [(399, "ok", 1), (400, "request_failed", 0), (None, "request_failed", 0)],
    )


def test_story_records_include_ingestion_metadata_and_published_date(spark):
    responses = make_responses_df(
        spark,
        make_response(
            {"uuid": "1", "published_on": "2025-08-22T10:00:00"}, {}, query_locale="gb"
        ),
    )
    selected_columns = [
        "uuid",
        "position",
        "origin_endpoint",
        "query_locale",
        "published_date",
    ]
    assert_same_rows(
        story_records(responses).select(*selected_columns),
        [
            ("1", 0, "top_stories", "gb", date(2025, 8, 22)),
            (None, 1, "top_stories", "gb", None),
        ],
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    record = {"relevance_score": "high", "categories": 7, "uuid": 12, "title": "kept"}
    stories = story_records(make_responses_df(spark, make_response(record)))
    assert to_row_tuples(stories.select(*record)) == [(None, ("7",), "12", "kept")]


def test_story_schema_supports_adding_and_removing_fields(spark):
    responses = make_responses_df(
        spark,
        make_response({"words": 5, "geo": {"place": "x"}}, {"words": "6", "geo": 1}),
    )
    schema = columns(STORY, words=INT, geo=columns(place=TEXT))
    extended_stories = story_records(responses, FeedSettings(story_record=schema))
    assert_same_rows(
        extended_stories.select("words", "geo.place"), [(5, "x"), (6, None)]
    )
    undated_stories = story_records(
        responses, FeedSettings(story_record=columns(uuid=TEXT))
    )
    assert_same_rows(undated_stories.select("published_date"), [(None,), (None,)])


def test_explode_record_fields_reports_original_json_types(spark):
    body = r"""{"data": [{
        "again": 1, "again": "2", "a:" : "b:", "quote\\": "\":\"", "word": "true", "flag": false,
        "list": ["x:", ":"], "é": {"é": 1, "è": 2, "è": 3}, "huge": 1e400, "none": null, "": ""
    }]}"""
    result = explode_record_fields(make_responses_df(spark, {"body": body})).select(
        "field_name", "json_type"
    )
    string_fields = [
        (name, "string") for name in ("again", "a:", "quote\\", "word", "")
    ]
    other_fields = {
        "flag": "boolean",
        "list": "array",
        "é": "object",
        "huge": "number",
        "none": "null",
    }
    assert_same_rows(result, [*string_fields, *other_fields.items()])


def test_large_body_with_escaped_quotes_is_parsed_unless_truncated(spark):
    body = make_response({"description": 'é"' * 200_000})["body"]
    result = explode_record_fields(
        make_responses_df(spark, {"body": body}, {"body": body[:-5]})
    )
    assert_same_rows(
        result.select("field_name", "json_type"), [("description", "string")]
    )


def test_infers_lossless_types_for_undeclared_keys(spark):
    first_record = {
        "uuid": 1,
        "a.count": 5,
        "flag": True,
        "geo": {"x": [1]},
        "mixed": 5,
        "ratio": 1,
    }
    second_record = {"a.count": None, "mixed": "six", "ratio": 0.5, "unset": None}
    conflicting_record = {
        "UUID": "x",
        "page": 9,
        "source_name": "x",
        "": 1,
        "Unset": None,
    }
    responses = make_responses_df(
        spark, make_response(first_record, second_record, conflicting_record)
    )
    schema = infer_record_schema(responses, columns(uuid=TEXT))
    assert schema.simpleString() == (
        "struct<uuid:string,Unset:string,a.count:bigint,flag:boolean,geo:string,mixed:string,"
        "ratio:double,extra_keys:string>"
    )
    rows = to_row_tuples(story_records(responses, FeedSettings(story_record=schema)))
    assert rows[0][:7] == ("1", None, 5, True, '{"x":[1]}', "5", 1.0)
    assert (
        infer_record_schema(responses, STORY, columns(ratio=TEXT))["ratio"].dataType
        == TEXT
    )
    assert rows[2][7] == '{"UUID":"x","page":"9","source_name":"x","":"1"}'


def test_keys_beyond_column_limit_are_preserved_and_profiled(spark):
    record = {
        **{f"key{n:03d}": n for n in range(501)},
        "position": 1,
        "Title": "x",
        "extra_keys": 2,
    }
    responses = make_responses_df(spark, make_response(record, {"key500": None}))
    schema = infer_record_schema(responses, STORY)
    stories = materialize(story_records(responses, FeedSettings(story_record=schema)))
    report = profile_stored_keys(stories, schema)
    has_column_by_key = {
        row.column_name: row.has_column
        for row in report.collect()
        if row.filled_rows == 1
    }
    assert has_column_by_key.keys() == record.keys()
    keys_without_column = {
        name for name, has_column in has_column_by_key.items() if not has_column
    }
    assert keys_without_column == {"key499", "position", "Title", "extra_keys"}


def test_string_category_is_coerced_to_single_element_array(spark):
    raw_categories = ["arts", '["arts"]', "", ["é", None], [], None]
    sources = source_records(
        make_responses_df(
            spark, make_response(*[{"categories": value} for value in raw_categories])
        )
    )
    assert_same_rows(
        sources.select("categories"),
        [(["arts"],), (['["arts"]'],), ([""],), (["é", None],), ([],), (None,)],
    )


def test_body_is_parsed_once_even_with_filters(spark):
    responses = read_input(spark, sample_dir("sf0.001"), "story_responses")
    plan = get_executed_plan(
        story_records(responses, FeedSettings("us", "en", 3)).filter("uuid > ''")
    )
    assert plan.count("from_json(StructField(values") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(("limit", "expected"), [(2, "ac"), (None, "acd")])
def test_scan_edition_ranks_stories_across_pages(spark, limit, expected):
    edition = {"locale": "us", "language": "en"}
    responses = make_responses_df(
        spark,
        make_response(make_story("c", **edition), make_story("d", **edition), page=2),
        make_response(
            make_story("a", **edition),
            make_story("b", locale="gb", language="en"),
            make_story("x"),
            page=1,
        ),
        make_response(make_story("y", **edition), query_language="es"),
    )
    ranked = scan_edition(responses, FeedSettings("us", "en", limit))
    assert_same_rows(ranked.select("feed_rank", "uuid"), list(enumerate(expected, 1)))


def test_reads_saved_json_files_as_responses(spark, tmp_path):
    (tmp_path / "one.json").write_text('{\n"data": [{"uuid": "a"},\n{"uuid": "b"}]\n}')
    (tmp_path / "two.json").write_text('{"error": "none"}')
    responses = read_response_files(
        spark, str(tmp_path), utc_timestamp("2025-03-01"), "ar", "es"
    )
    stories = story_records(responses).select("uuid", "query_locale")
    assert_same_rows(stories, [("a", "ar"), ("b", "ar")])


def test_settings_precedence_is_argument_then_environment_then_default(monkeypatch):
    for name in ("DEFAULT_COUNTRY", "DEFAULT_LANGUAGE", "DEFAULT_LIMIT"):
        monkeypatch.delenv(name, raising=False)
    assert FeedSettings.resolve() == FeedSettings("us", "en", 3)
    monkeypatch.setenv("DEFAULT_COUNTRY", "ar")
    monkeypatch.setenv("DEFAULT_LIMIT", "100")
    assert FeedSettings.resolve() == FeedSettings("ar", "en", 100)
    assert FeedSettings.resolve("mx", "es", NO_LIMIT) == FeedSettings("mx", "es", None)
    with pytest.raises(ValueError, match="at least 1"):
        FeedSettings.resolve(limit=-1)
