"""Load a news feed into a lake of bronze, silver and gold tables, and report on it."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wirelake.lake import Lake
from wirelake.plans.attempts import load_complete_extractions
from wirelake.plans.catalogue import read_catalogue
from wirelake.plans.compaction import TARGET_FILE_BYTES, compact_days
from wirelake.plans.extraction import extract_feed
from wirelake.plans.gold import rebuild_gold
from wirelake.plans.runs import Stage, run_daily_load, run_full_refresh
from wirelake.plans.silver import backfill_silver, rebuild_silver, refresh_silver
from wirelake.registry import discover_queries
from wirelake.schemas import STORY_RESPONSE
from wirelake.session import build_session
from wirelake.settings import UNFILTERED_FEED, FeedSettings
from wirelake.sources.discovery import infer_record_schema
from wirelake.sources.feed import build_edition_frame
from wirelake.sources.inputs import read_input
from wirelake.sources.live import Paging
from wirelake.sources.service import FeedService
from wirelake.streaming.job import watch_folder
from wirelake.streaming.layers import BronzeIngest


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wirelake").setLevel(logging.INFO)
    options.command(options)


def refresh(options: argparse.Namespace) -> None:
    """Replace bronze from the feed, rebuild silver and gold, and print the four row counts."""
    lake = _open_lake(options)
    summary = run_full_refresh(lake, *_load_feed(lake, options, appending=False))
    print(
        json.dumps({"lake": lake.root, "run_id": lake.audit.run_id, **asdict(summary)})
    )


def daily(options: argparse.Namespace) -> None:
    """Reload the catalogue, append a batch of stories, and update silver and gold. Restartable."""
    lake = _open_lake(options)
    stories, sources, settings = _load_feed(lake, options, appending=True)
    run_daily_load(
        lake,
        stories,
        options.batch,
        settings,
        source_responses=sources,
        only_new=options.only_new,
        stop_after=options.stop_after,
    )


def attempts(options: argparse.Namespace) -> None:
    """Load the extractions that a folder's page_attempts complete into bronze."""
    lake = _open_lake(options)
    load_complete_extractions(
        lake, read_input(lake.spark, options.data_dir, "page_attempts")
    )


def silver(options: argparse.Namespace) -> None:
    """Bring silver up to date with the stored bronze tables, without asking the feed."""
    lake = _open_lake(options)
    build = rebuild_silver if options.rebuild else refresh_silver
    build(lake, read_catalogue(lake))


def gold(options: argparse.Namespace) -> None:
    """Rebuild gold from the stored silver table."""
    rebuild_gold(_open_lake(options))


def compact(options: argparse.Namespace) -> None:
    """Merge the small files of bronze, and print the folders that are no longer read."""
    table = _open_lake(options).bronze_stories
    compact_days(table, options.target_bytes)
    print(*table.superseded_folders(), sep="\n")


def backfill(options: argparse.Namespace) -> None:
    """Rebuild a range of silver days with the stored catalogue, and then gold."""
    lake = _open_lake(options)
    backfill_silver(lake, read_catalogue(lake), options.first_day, options.last_day)
    rebuild_gold(lake)


def ingest(options: argparse.Namespace) -> None:
    """Stream the story responses that land in a folder into bronze."""
    lake = _open_lake(options)
    landing = watch_folder(
        lake.spark, options.folder, STORY_RESPONSE, options.files_per_batch
    )
    BronzeIngest(lake).start(landing, options.every).awaitTermination()


def query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, or on a lake."""
    result = discover_queries()[options.name](_get_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake",
        default=os.environ.get("DATA_LAKE_BASE", "lake"),
        help="the lake's folder (default: $DATA_LAKE_BASE, else ./lake)",
    )

    feed = argparse.ArgumentParser(add_help=False, parents=[lake])
    origin = feed.add_mutually_exclusive_group()
    origin.add_argument(
        "--landed", metavar="DATA_DIR", help="read the responses landed there"
    )
    origin.add_argument(
        "--editions", metavar="DATA_DIR", help="fetch all its feed_editions"
    )
    feed.add_argument(
        "--base-url",
        default=os.environ.get("API_BASE_URL"),
        help="the service's address (default: $API_BASE_URL); executors read $API_TOKEN",
    )
    feed.add_argument(
        "--token-parameter",
        default=os.environ.get("API_TOKEN_PARAMETER"),
        help="also send the token as this query parameter (default: $API_TOKEN_PARAMETER)",
    )
    feed.add_argument("--locale", help="default: $DEFAULT_COUNTRY, else us")
    feed.add_argument("--language", help="default: $DEFAULT_LANGUAGE, else en")
    feed.add_argument(
        "--limit", type=int, help="0 for none (default: $DEFAULT_LIMIT, else 3)"
    )
    feed.add_argument(
        "--whole-feed", action="store_true", help="take every landed record"
    )
    feed.add_argument(
        "--all-keys", action="store_true", help="give undeclared keys columns too"
    )

    parser = argparse.ArgumentParser(prog="wirelake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = {"help": command.__doc__, "description": command.__doc__}
        added = commands.add_parser(command.__name__, parents=list(parents), **about)
        added.set_defaults(command=command)
        return added

    command = add(refresh, feed)
    command.add_argument(
        "--batch", help="a name for this extraction; reuse it to resume"
    )

    command = add(daily, feed)
    command.add_argument(
        "batch", help="a name for this load, such as its date; reuse it to resume"
    )
    command.add_argument(
        "--only-new", action="store_true", help="skip stories that bronze has"
    )
    command.add_argument("--stop-after", type=Stage, choices=list(Stage))

    add(attempts, lake).add_argument("data_dir")
    add(silver, lake).add_argument(
        "--rebuild", action="store_true", help="replace every day"
    )
    add(gold, lake)
    add(compact, lake).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )

    command = add(backfill, lake)
    command.add_argument("first_day", type=date.fromisoformat)
    command.add_argument("last_day", type=date.fromisoformat)

    command = add(ingest, lake)
    command.add_argument("folder")
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add(query)
    command.add_argument("name", choices=list(discover_queries()), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    command.add_argument("--rows", type=int, default=20, help="rows to show otherwise")

    add(queries)
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(_get_session(), options.lake)


def _load_feed(
    lake: Lake, options: argparse.Namespace, *, appending: bool
) -> tuple[DataFrame, DataFrame, FeedSettings]:
    """The story responses, source responses and settings that the options ask for."""
    settings = UNFILTERED_FEED
    if not (options.whole_feed or options.editions):
        settings = FeedSettings.resolve(options.locale, options.language, options.limit)

    if options.landed:
        stories = read_input(lake.spark, options.landed, "story_responses")
        sources = read_input(lake.spark, options.landed, "source_responses")
    else:
        stories, sources = _extract(lake, options, settings, options.batch)

    if options.all_keys:
        stored = (
            lake.bronze_stories.schema()
            if appending and lake.bronze_stories.exists()
            else ()
        )
        settings = replace(
            settings,
            story_record=infer_record_schema(stories, settings.story_record, stored),
            source_record=infer_record_schema(sources, settings.source_record),
        )
    return stories, sources, settings


def _extract(
    lake: Lake, options: argparse.Namespace, settings: FeedSettings, batch: str | None
) -> tuple[DataFrame, DataFrame]:
    if not options.base_url:
        raise SystemExit("give the service's --base-url, or --landed responses")
    if options.whole_feed:
        raise SystemExit(
            "the service is asked by edition: use --editions, not --whole-feed"
        )
    service = FeedService(options.base_url, token_parameter=options.token_parameter)
    if options.editions:
        editions = read_input(lake.spark, options.editions, "feed_editions")
        return extract_feed(lake, editions, service, batch)
    # The limit applies per response, so a limited extraction is asked for as a single page.
    paging = Paging(page_size=max(settings.limit or 0, Paging.page_size))
    return extract_feed(
        lake, build_edition_frame(lake.spark, settings), service, batch, paging
    )
