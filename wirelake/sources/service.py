"""HTTP client for the remote feed service, run on executors."""

import json
import os
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import requests

from wirelake.session import ship_module_to_executors

# Endpoint paths, relative to the service's base URL.
ENDPOINT_PATHS = {"top_stories": "/news/top", "sources": "/news/sources"}

_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)

RawResponse = tuple[int | None, str | None]


class Page(NamedTuple):
    """The response for one page. `records_sent` is `None` if the response is invalid."""

    page: int
    http_status: int | None
    body: str | None
    records_sent: int | None


@dataclass(frozen=True)
class FeedService:
    """Feed service client with its connection, timeout and retry settings.

    Only the name of the token's environment variable is stored. Each executor reads the token
    itself, which keeps it out of query plans, event logs and tables. It is sent as a bearer token,
    and also as the query parameter `token_parameter` if the service requires it.
    """

    base_url: str
    token_variable: str = "API_TOKEN"
    token_parameter: str | None = None
    timeout_seconds: float = 30
    attempts: int = 3
    pause_seconds: float = 1
    max_failed_pages: int = 3

    def connect(self) -> requests.Session:
        """Create an HTTP session. Override to add a proxy, certificates or a custom transport."""
        return requests.Session()

    def pages(
        self, endpoint: str, params: dict[str, object], page_numbers: Iterable[int]
    ) -> Iterator[Page]:
        """Yield the requested pages until one is empty or `max_failed_pages` fail consecutively.

        Only an empty page marks the end of the feed; reaching the failure limit does not. A
        duplicate of the previous page counts as a failure, so pagination still terminates if the
        service ignores the page number.
        """
        consecutive_failures, previous_records = 0, None
        with self.connect() as session:
            for page_number in page_numbers:
                status, body = self._get(
                    session, endpoint, {**params, "page": page_number}
                )
                records = _parse_records(status, body)
                yield Page(
                    page_number, status, body, None if records is None else len(records)
                )
                consecutive_failures = (
                    consecutive_failures + 1
                    if records in (None, previous_records)
                    else 0
                )
                if records == [] or consecutive_failures >= self.max_failed_pages:
                    return
                previous_records = records or previous_records

    def _get(
        self, session: requests.Session, endpoint: str, params: dict[str, object]
    ) -> RawResponse:
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            status, body = self._get_once(session, endpoint, params)
            if status not in _RETRYABLE_STATUSES:
                break
        return status, body

    def _get_once(
        self, session: requests.Session, endpoint: str, params: dict
    ) -> RawResponse:
        token = os.environ.get(self.token_variable)
        headers = {"Authorization": f"Bearer {token}"} if token else {}
        if token and self.token_parameter:
            params = {**params, self.token_parameter: token}
        url = self.base_url.rstrip("/") + ENDPOINT_PATHS[endpoint]
        try:
            response = session.get(
                url, params=params, headers=headers, timeout=self.timeout_seconds
            )
        except requests.RequestException:
            # Suppress the exception: its message can include the URL and leak the token.
            return None, None
        body = response.content.decode("utf-8-sig", errors="replace")
        return response.status_code, body.replace(token, "[token]") if token else body


def _parse_records(status: int | None, body: str | None) -> list | None:
    """Parse just enough of a response to drive pagination. Return `None` if it is invalid."""
    if status is None or status >= 400:
        return None
    try:
        # NaN and Infinity are not valid JSON; parsing them with `int` rejects them.
        data = json.loads(body, parse_constant=int)["data"]
    except (ValueError, LookupError, TypeError, RecursionError):
        return None
    is_valid = isinstance(data, list) and all(
        isinstance(record, dict) for record in data
    )
    return data if is_valid else None


ship_module_to_executors(__name__)
