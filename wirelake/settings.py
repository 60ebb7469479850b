"""Job settings, resolved from arguments, then environment variables, then defaults."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from wirelake.schemas import SOURCE_WITH_EXTRA_KEYS, STORY_WITH_EXTRA_KEYS

# Default feed request parameters.
DEFAULT_LOCALE = "us"
DEFAULT_LANGUAGE = "en"
DEFAULT_STORY_LIMIT = 3

NO_LIMIT = 0


@dataclass(frozen=True)
class FeedSettings:
    """Filters that select which part of the feed a job ingests. `None` disables a filter.

    The record schemas define which keys become columns. By default, all others go to `extra_keys`.
    """

    locale: str | None = None
    language: str | None = None
    limit: int | None = None
    story_record: StructType = field(
        default_factory=lambda: STORY_WITH_EXTRA_KEYS, repr=False
    )
    source_record: StructType = field(
        default_factory=lambda: SOURCE_WITH_EXTRA_KEYS, repr=False
    )

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise ValueError(f"the story limit must be at least 1, not {self.limit}")

    @classmethod
    def resolve(
        cls,
        locale: str | None = None,
        language: str | None = None,
        limit: int | None = None,
    ) -> FeedSettings:
        """Resolve the settings for one edition.

        Missing arguments fall back to the `DEFAULT_COUNTRY`, `DEFAULT_LANGUAGE` and `DEFAULT_LIMIT`
        environment variables, then to the defaults. Pass `NO_LIMIT` to disable the story limit.
        """
        if limit is None:
            limit = int(os.environ.get("DEFAULT_LIMIT") or DEFAULT_STORY_LIMIT)
        return cls(
            locale=locale or os.environ.get("DEFAULT_COUNTRY") or DEFAULT_LOCALE,
            language=language or os.environ.get("DEFAULT_LANGUAGE") or DEFAULT_LANGUAGE,
            limit=None if limit == NO_LIMIT else limit,
        )


UNFILTERED_FEED = FeedSettings()
