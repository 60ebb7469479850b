import json
import re
from pathlib import Path

import pytest

from tests.builders import make_response, make_response_rows, make_story, write_rows
from tests.comparison import to_row_tuples
from wirelake.cli import main
from wirelake.errors import RunInterruptedError
from wirelake.operators.enrich import UNKNOWN_SOURCE
from wirelake.plans.gold import read_gold
from wirelake.schemas import SOURCE_RESPONSE, STORY_RESPONSE


@pytest.fixture
def landed(tmp_path) -> str:
    landing_dir = tmp_path / "landed"
    story_with_extra_key = make_story("c", word_count=7)
    stories = make_response_rows(
        make_response(make_story("a"), make_story("b")),
        make_response(story_with_extra_key, query_locale="gb"),
    )
    write_rows(
        landing_dir / "story_responses.parquet" / "0.parquet", STORY_RESPONSE, stories
    )
    sources = make_response_rows(
        make_response({"domain": "a.test", "locale": "us", "language": "en"})
    )
    write_rows(landing_dir / "source_responses.parquet", SOURCE_RESPONSE, sources)
    return str(landing_dir)


def test_refresh_reads_arguments_and_environment(lake, landed, monkeypatch, capsys):
    monkeypatch.setenv("DATA_LAKE_BASE", lake.root)
    monkeypatch.setenv("DEFAULT_LIMIT", "1")
    main(["refresh", "--landed", landed, "--locale", "us", "--language", "en"])
    assert json.loads(capsys.readouterr().out)["stories_extracted"] == 1
    assert to_row_tuples(read_gold(lake)) == [("a.test", 1)]


def test_interrupted_daily_load_resumes_on_rerun(lake, landed):
    daily_args = [
        "daily",
        "monday",
        "--lake",
        lake.root,
        "--landed",
        landed,
        "--whole-feed",
    ]
    with pytest.raises(RunInterruptedError):
        main([*daily_args, "--stop-after", "bronze"])
    main([*daily_args, "--all-keys"])
    main(["backfill", "2025-03-01", "2025-03-31", "--lake", lake.root])
    assert to_row_tuples(read_gold(lake)) == [("a.test", 3)]


def test_ingest_preserves_extra_keys_and_downstream_layers_build_without_feed(
    lake, landed, capsys
):
    main(["ingest", f"{landed}/story_responses.parquet", "--lake", lake.root])
    extra_keys = dict(
        to_row_tuples(lake.bronze_stories.read().select("uuid", "extra_keys"))
    )
    assert extra_keys == {"a": None, "b": None, "c": '{"word_count":"7"}'}

    for command in ("compact", "silver", "gold"):
        main([command, "--lake", lake.root])
    assert to_row_tuples(read_gold(lake)) == [(UNKNOWN_SOURCE, 3)]
    main(["query", "unmatched_domains", lake.root])
    assert re.search(r"a\.test\| +3\|", capsys.readouterr().out)


def test_query_reads_parquet_directory_and_writes_result(spark, landed, tmp_path):
    main(
        ["query", "stream_bronze_ingest", landed, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert re.search(
        r"stream_bronze_ingest +Bronze without a nightly job", capsys.readouterr().out
    )


def test_readme_example_runs(lake, landed):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"lake_dir": lake.root, "data_dir": landed})
    assert "image_url" not in lake.silver.read().columns
