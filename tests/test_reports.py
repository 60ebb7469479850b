"""Test reports against hand-computed results on small inputs with ties, nulls and boundaries."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    make_response,
    utc_timestamp,
    make_delivery_rows,
    make_response_rows,
    make_story,
    write_rows,
)
from tests.comparison import assert_same_rows
from wirelake.lake.layout import BRONZE_SOURCES, BRONZE_STORIES, GOLD, SILVER
from wirelake.operators.enrich import UNKNOWN_SOURCE
from wirelake.reports import queries
from wirelake.sources.inputs import INPUT_SCHEMAS


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            rows = make_delivery_rows(*rows) if name == "story_archive" else rows
            write_rows(tmp_path / f"{name}.parquet", INPUT_SCHEMAS[name], rows)
        return query(spark, str(tmp_path))

    return run_query


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def midnight(day_of_month: int):
    return utc_timestamp(day(day_of_month).isoformat())


def make_extracted_story(
    extraction_day: int, uuid: str | None, *args, **fields
) -> dict:
    """Build a story extracted at midnight UTC on the given day of March 2025."""
    return make_story(uuid, *args, extracted_at=midnight(extraction_day), **fields)


def make_source_snapshot(
    extraction_day: int, source_id: str | None, domain: str | None, categories=None
) -> dict:
    source = {"source_id": source_id, "domain": domain, "categories": categories}
    return {**source, "extracted_at": midnight(extraction_day)}


SNAPSHOTS = [
    *[make_source_snapshot(n, "steady", None) for n in (1, 1, 2, 3)],
    *[make_source_snapshot(n, "returns", "r.test") for n in (1, 3)],
    make_source_snapshot(1, "reorders", "o.test", ["a", "b"]),
    *[make_source_snapshot(n, "reorders", "o.test", ["b", "a"]) for n in (2, 3)],
    *[make_source_snapshot(n, "grows", "g.test") for n in (2, 3)],
    make_source_snapshot(3, "grows", "Z.test"),
    make_source_snapshot(2, None, "nameless.test"),
]


def test_catalogue_changes(report):
    assert_same_rows(
        report(queries.catalogue_changes, source_snapshots=SNAPSHOTS),
        [
            (midnight(2), "returns", "removed", "r.test", None),
            (midnight(3), "returns", "added", None, "r.test"),
            (midnight(2), "reorders", "changed", "o.test", "o.test"),
            (midnight(2), "grows", "added", None, "g.test"),
            (midnight(3), "grows", "changed", "g.test", "Z.test"),
        ],
    )


def test_catalogue_history(report):
    assert_same_rows(
        report(queries.catalogue_history, source_snapshots=SNAPSHOTS).drop(
            "language", "locale"
        ),
        [
            ("steady", None, None, midnight(1), None),
            ("returns", "r.test", None, midnight(1), midnight(2)),
            ("returns", "r.test", None, midnight(3), None),
            ("reorders", "o.test", '["a","b"]', midnight(1), midnight(2)),
            ("reorders", "o.test", '["b","a"]', midnight(2), None),
            ("grows", "g.test", None, midnight(2), None),
            ("grows", "Z.test", None, midnight(3), None),
        ],
    )


def test_point_in_time_enrichment(report):
    pre_snapshot_story = make_story(
        "early", "r.test", extracted_at=midnight(1) - timedelta(microseconds=1)
    )
    archive = [
        pre_snapshot_story,
        make_extracted_story(1, "on time", "r.test"),
        make_extracted_story(2, "delisted", "r.test"),
    ]
    tables = {"story_archive": archive, "source_snapshots": SNAPSHOTS}
    result = report(queries.point_in_time_enrichment, **tables)
    assert_same_rows(
        result.select("uuid", "snapshot_at", "source_id"),
        [
            ("early", None, None),
            ("on time", midnight(1), "returns"),
            ("delisted", midnight(2), None),
        ],
    )


def test_story_revisions(report):
    archive = [
        make_extracted_story(1, "a", title="one"),
        make_extracted_story(
            2, "a", title="one", published_on="2025-03-10T08:00:00Z", published_at=None
        ),
        make_extracted_story(3, "a", title="one", response_id=9),
        make_extracted_story(
            3, "a", "b.test", 11, title=None, description="", response_id=8
        ),
        make_extracted_story(1, None, title="x"),
        make_extracted_story(2, None, title="y"),
    ]
    changed_fields = "title,description,url,published"
    assert_same_rows(
        report(queries.story_revisions, story_archive=archive),
        [
            ("a", 1, midnight(3), changed_fields, "one", None),
            ("a", 2, midnight(3), changed_fields, None, "one"),
        ],
    )


def test_top_list_tenure(report):
    archive = [
        *[make_extracted_story(1, "a", position=5)] * 2,
        make_extracted_story(2, "a", position=1, page=2),
        make_extracted_story(3, "a", position=2, query_locale="gb"),
        make_extracted_story(4, "a", position=3, page=2),
        make_extracted_story(3, None, position=4),
    ]
    assert_same_rows(
        report(queries.top_list_tenure, story_archive=archive).drop(
            "uuid", "query_language"
        ),
        [
            ("us", day(1), day(2), 2, 5),
            ("gb", day(3), day(3), 1, 2),
            ("us", day(4), day(4), 1, None),
        ],
    )


def test_run_completeness(report):
    writes_by_run = {
        "all at once": [
            (name, 1) for name in (BRONZE_STORIES, BRONZE_SOURCES, SILVER, GOLD, GOLD)
        ],
        "no gold": [(SILVER, 1), (BRONZE_STORIES, 2)],
        "no sources": [(BRONZE_STORIES, 1), (SILVER, 2), (GOLD, 3), ("other", 4)],
        "silver again": [(BRONZE_STORIES, 1), (SILVER, 2), (GOLD, 3), (SILVER, 4)],
    }
    log = [
        {"run_id": run_id, "table_name": table, "written_at": midnight(write_day)}
        for run_id, writes in writes_by_run.items()
        for table, write_day in writes
    ]
    assert_same_rows(
        report(queries.run_completeness, write_log=log),
        [
            ("all at once", 4, midnight(1), midnight(1), "complete"),
            ("no gold", 2, midnight(1), midnight(2), "unfinished"),
            ("no sources", 4, midnight(1), midnight(4), "stale_input"),
            ("silver again", 4, midnight(1), midnight(4), "out_of_order"),
        ],
    )


def test_write_volume_drops(report):
    counts_by_path = {
        "too early": [100, 100, 0],
        "exactly half": [100, 100, 100, 50],
        "twice": [100, 100, 100, 40, 42],
        "forgets": [10**6, *[10] * 7, 5],
    }
    log = [
        {
            "path": path,
            "run_id": "r",
            "written_at": midnight(n),
            "row_count": row_count,
            "mode": mode,
        }
        for path, daily_counts in counts_by_path.items()
        for n, count in enumerate(daily_counts, 1)
        for mode, row_count in (
            ("overwrite", count),
            ("overwrite", count),
            ("append", 0),
        )
    ]
    baselines_with_spike = [(n + 1, (10**6 + 10 * (n - 1)) / n) for n in range(3, 8)]
    assert_same_rows(
        report(queries.write_volume_drops, write_log=log).drop("run_id"),
        [
            ("twice", midnight(4), 40, 100, 100.0),
            ("twice", midnight(5), 42, 40, 85.0),
            *[
                ("forgets", midnight(n), 10, 10, baseline)
                for n, baseline in baselines_with_spike
            ],
        ],
    )


def test_trending_keywords(report):
    tied_keywords = ",".join(f"k{n}" for n in range(11))
    keywords = [
        (1, "ada"),
        (2, "ada"),
        (9, " Ada ,ada,,bo"),
        (9, "ADA"),
        (20, tied_keywords),
        (20, tied_keywords),
    ]
    archive = [
        make_extracted_story(n, str(index), keywords=text)
        for index, (n, text) in enumerate(keywords)
    ]
    top_ten = ["k0", "k1", "k10", *(f"k{n}" for n in range(2, 9))]
    assert_same_rows(
        report(
            queries.trending_keywords,
            story_archive=[*archive, make_extracted_story(9, "0", keywords="bo")],
        ),
        [
            (day(9), 1, "ada", 2, 1, 1.75),
            *[
                (day(20), rank, keyword, 2, 0, 2.0)
                for rank, keyword in enumerate(top_ten, 1)
            ],
        ],
    )


def test_undelivered_pages(report):
    failed = {"http_status": 503}
    truncated = {"body": '{"data":['}
    attempts = [failed, make_response(), failed | {"page": 2}, truncated | {"page": 2}]
    attempts += [make_response(make_story("a"), page=3), failed | {"page": 3}]
    attempts += [make_response(page=2, query_locale="gb")]
    result = report(
        queries.undelivered_pages, story_responses=make_response_rows(*attempts)
    )
    assert_same_rows(
        result.drop("query_language", "extracted_at"), [("us", 2, 2, 200, "bad_json")]
    )


def test_silent_sources(report):
    archive = [
        make_extracted_story(1, "a"),
        make_extracted_story(14, "a"),
        make_extracted_story(2, "b", "b.test"),
        make_extracted_story(15, None),
    ]
    sources = [
        make_source_snapshot(1, "s", domain)
        for domain in ("a.test", "a.test", "b.test", "c.test", None)
    ]
    assert_same_rows(
        report(queries.silent_sources, story_archive=archive, source_catalogue=sources),
        [("a.test", 1, day(1), 14), ("c.test", 0, None, None)],
    )


def test_late_arrival_report(report):
    archive = [
        make_extracted_story(10, str(n), day=published_day)
        for n, published_day in enumerate([11, 10, 7, None])
    ]
    archive.append(
        make_extracted_story(10, "evening", published_on="2025-03-09T23:30:00-03:00")
    )
    result = report(queries.late_arrival_report, story_archive=archive)
    assert_same_rows(
        result.drop("query_locale", "query_language"),
        [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0), (None, 1, None)],
    )


def test_duplicate_report(report):
    archive = [
        *[make_extracted_story(1, "a", position=0)] * 2,
        make_extracted_story(1, None),
        make_extracted_story(2, None),
        make_extracted_story(2, "A"),
    ]
    assert_same_rows(
        report(queries.duplicate_report, story_archive=archive),
        [(day(1), 3, 2, 1, 1), (day(2), 2, 1, 1, 0)],
    )


def test_daily_source_counts(report):
    archive = [make_story(str(n), day=n) for n in (1, 7, 8, None)] + [
        make_story("x", "A.test", day=8)
    ]
    sources = [make_source_snapshot(1, "a", "a.test")] * 2
    assert_same_rows(
        report(
            queries.daily_source_counts, story_archive=archive, source_catalogue=sources
        ),
        [
            ("a.test", day(1), 1, 1, 1.0),
            ("a.test", day(7), 1, 2, 1.0),
            ("a.test", day(8), 1, 2, 0.5),
            (UNKNOWN_SOURCE, day(8), 1, 1, 0.5),
        ],
    )


def test_edition_overlap(report):
    uuids = {"us": ["a", "a", "b", None], "gb": ["a", "c", "d"], "ie": ["A", None]}
    archive = [
        make_story(uuid, query_locale=locale)
        for locale in uuids
        for uuid in uuids[locale]
    ]
    result = report(queries.edition_overlap, story_archive=archive)
    assert_same_rows(result, [("gb-en", "us-en", 3, 2, 1, 0.25)])


def test_unmatched_domains(report):
    archive = [make_story("1"), make_story("2", "me@WWW.a.test:80")]
    archive += [make_story("3", url=None), make_story("4", url="x")]
    sources = [
        make_source_snapshot(1, "s", domain) for domain in ("a.test", " A.test", " ")
    ]
    result = report(
        queries.unmatched_domains, story_archive=archive, source_catalogue=sources
    )
    assert_same_rows(
        result.drop("first_seen"),
        [("me@WWW.a.test:80", 1, " A.test"), (None, 1, None), ("", 1, None)],
    )
