"""Tests for live feed extraction using an in-process fake transport. No ports are opened."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import make_df
from tests.comparison import assert_same_rows
from wirelake.cli import main
from wirelake.errors import IncompleteExtractionError
from wirelake.plans.catalogue import read_catalogue
from wirelake.plans.extraction import extract_feed
from wirelake.plans.runs import RunSummary, run_full_refresh
from wirelake.schemas import EDITION
from wirelake.session import ship_module_to_executors
from wirelake.sources.live import Paging
from wirelake.sources.service import FeedService

# Fake API token for tests; it grants no access.
TOKEN = "made-up-token"


class FakeTransport(requests.adapters.BaseAdapter):
    """Serve three pages for `us`, a repeating page for `ie`, HTTP 401 for `gb` and 20 full pages for `ca`.

    Pages 3-8 of `ca` return HTTP 503 while an `outage` file exists next to the request log.
    Any other locale raises a connection error.
    """

    def __init__(self, request_log: str) -> None:
        self.request_log = request_log

    def send(self, request, **_):
        query = dict(parse_qsl(urlsplit(request.url).query))
        with open(self.request_log, "a") as log:
            log.write(f"{request.url} {request.headers.get('Authorization')}\n")
        response = requests.Response()
        if query["locale"] == "us":
            page = query["page"]
            record = {"uuid": page, "url": f"//ñ{page}.test", "domain": f"ñ{page}.test"}
            response.status_code, body = 200, {
                "data": [record] if int(page) <= 3 else []
            }
        elif query["locale"] == "ca":
            page, page_size = int(query["page"]), int(query["limit"])
            records = [
                {"uuid": f"{page:02d}-{n:02d}"} for n in range(page_size) if page <= 20
            ]
            is_down = (
                3 <= page <= 8 and Path(self.request_log).with_name("outage").exists()
            )
            response.status_code, body = 503 if is_down else 200, {"data": records}
        elif query["locale"] == "ie":
            response.status_code, body = 200, {"data": [{"uuid": "same"}]}
        elif query["locale"] == "gb":
            response.status_code, body = 401, {"error": f"{TOKEN} is not accepted"}
        else:
            raise requests.ConnectionError(request.url)
        response._content = json.dumps(body, ensure_ascii=False).encode()
        return response

    def close(self):
        pass


@dataclass(frozen=True)
class FakeService(FeedService):
    request_log: str = ""

    def connect(self):
        os.environ[self.token_variable] = TOKEN
        session = requests.Session()
        session.mount(self.base_url, FakeTransport(self.request_log))
        return session

    def requests_made(self) -> list[str]:
        return Path(self.request_log).read_text().splitlines()


ship_module_to_executors(__name__)


@pytest.fixture
def service(tmp_path, monkeypatch) -> FakeService:
    monkeypatch.setenv("SCRIPTED_TOKEN", TOKEN)
    return FakeService(
        "https://feed.invalid/v1",
        token_variable="SCRIPTED_TOKEN",
        token_parameter="api_token",
        attempts=2,
        pause_seconds=0,
        request_log=str(tmp_path / "requests.log"),
    )


def editions(spark, **story_limits):
    rows = [
        {
            "edition": locale,
            "query_locale": locale,
            "query_language": "en",
            "story_limit": limit,
        }
        for locale, limit in story_limits.items()
    ]
    return make_df(spark, EDITION, rows)


def test_pagination_stops_at_story_limit_and_end_of_catalogue(spark, lake, service):
    paging = Paging(page_size=1)
    stories_df, sources_df = extract_feed(
        lake, editions(spark, us=2), service, paging=paging
    )
    assert_same_rows(stories_df.select("page", "query_limit"), [(1, 1), (2, 1)])
    assert_same_rows(sources_df.select("page"), [(1,), (2,), (3,), (4,), (5,)])
    assert run_full_refresh(lake, stories_df, sources_df) == RunSummary(2, 3, 2, 2)


def test_batch_extraction_is_idempotent_and_response_ids_are_unique(
    spark, lake, service
):
    editions_df = editions(spark, us=None, ca=None)
    extract_feed(lake, editions_df, service, "monday", limited=False)
    initial_requests = service.requests_made()
    assert (
        len(initial_requests)
        == lake.landed_stories.read().count() + lake.landed_sources.read().count()
    )

    extract_feed(lake.next_run(), editions_df, service, "monday", limited=False)
    assert service.requests_made() == initial_requests

    extract_feed(lake.next_run(), editions_df, service, "tuesday")
    response_ids = [row.response_id for row in lake.landed_stories.read().collect()]
    assert len(response_ids) == len(set(response_ids)) == 5 + 22 + 2


def test_failed_responses_are_stored_with_token_redacted(spark, lake, service):
    with pytest.raises(
        IncompleteExtractionError, match="top_stories of gb-en, top_stories of nz-en"
    ):
        extract_feed(lake, editions(spark, gb=3, nz=3), service)
    assert_same_rows(
        lake.landed_stories.read().select("query_locale", "http_status", "body"),
        [("gb", 401, '{"error": "[token] is not accepted"}'), ("nz", None, None)],
    )
    assert all(
        f"api_token={TOKEN} Bearer {TOKEN}" in line for line in service.requests_made()
    )
    files = [path for path in Path(lake.root).rglob("*") if path.is_file()]
    assert not any(TOKEN.encode() in path.read_bytes() for path in files)


@pytest.mark.parametrize(("locale", "requests_per_page"), [("gb", 1), ("nz", 2)])
def test_only_transient_errors_are_retried(service, locale, requests_per_page):
    pages = list(service.pages("sources", {"locale": locale}, range(1, 100)))
    assert [page.page for page in pages] == [1, 2, 3]
    assert len(service.requests_made()) == 3 * requests_per_page


def test_pagination_stops_when_service_ignores_page_parameter(service):
    assert len(list(service.pages("sources", {"locale": "ie"}, range(1, 100)))) == 4


def test_cli_fetches_story_limit_in_one_request(lake, service, monkeypatch):
    monkeypatch.setattr("wirelake.cli.FeedService", lambda *_, **__: service)
    edition_args = ["--locale", "us", "--language", "en", "--limit", "250"]
    main(
        ["refresh", "--lake", lake.root, "--base-url", service.base_url, *edition_args]
    )
    (request,) = [line for line in service.requests_made() if "/v1/news/top?" in line]
    assert "locale=us&language=en&limit=250&page=1" in request
    assert lake.silver.read().count() == 1


def test_outage_preserves_tables_and_rerun_fetches_only_missing_pages(
    lake, service, monkeypatch, tmp_path
):
    monkeypatch.setattr("wirelake.cli.FeedService", lambda *_, **__: service)
    monkeypatch.setenv("API_BASE_URL", service.base_url)
    editions(lake.spark, us=3, ca=250).write.parquet(
        str(tmp_path / "feed_editions.parquet")
    )
    refresh_args = [
        "refresh",
        "--lake",
        lake.root,
        "--editions",
        str(tmp_path),
        "--batch",
    ]

    def assert_tables_complete():
        grouped_stories = lake.bronze_stories.read().groupBy(
            "query_locale", "extracted_at"
        )
        summary_df = grouped_stories.agg(count("*"), F.max("uuid")).drop("extracted_at")
        assert_same_rows(summary_df, [("us", 1, "1"), ("ca", 250, "03-49")])
        assert read_catalogue(lake).count() == 3 + 2000

    main([*refresh_args, "monday"])
    (tmp_path / "outage").touch()
    with pytest.raises(IncompleteExtractionError, match="sources of ca-en"):
        main([*refresh_args, "tuesday"])
    assert_tables_complete()

    (tmp_path / "outage").unlink()
    prior_request_count = len(service.requests_made())
    main([*refresh_args, "tuesday"])
    assert_tables_complete()
    rerun_log = "\n".join(service.requests_made()[prior_request_count:])
    assert not any(param in rerun_log for param in ("locale=us", "page=1&", "page=2&"))
