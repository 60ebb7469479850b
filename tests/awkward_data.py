"""Generate a small edge-case dataset with nulls, duplicates, ties, hot keys and boundary values.

All data, including the malformed response bodies, is synthetic.
"""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import utc_timestamp, write_rows
from wirelake.sources.inputs import INPUT_SCHEMAS

EDITIONS = [("us", "en"), ("us", "en"), ("us", "es"), ("gb", "en"), ("ie", "en")]
DOMAINS = ["a.test"] * 4 + ["A.test", "www.a.test", "u@b.test:80", "b.test", "ñ.test"]
DOMAINS += [f"site{number}.test" for number in range(12)]
LISTED_DOMAINS = [*DOMAINS, None, "", " B.test ", "quiet.test", "Fuente Desconocida"]
SOURCE_IDS = [
    None,
    "",
    "hot",
    "hot",
    "hot",
    "Hot",
    *(f"s{number}" for number in range(25)),
]
TITLES = [None, "", "  ", "Same", "Same", "é" * 49, "😀" * 50, 'A "b"\nc', "x" * 51]
CATEGORIES = [
    None,
    [],
    [None],
    [""],
    ["markets"],
    ["Markets", "markets"],
    ["world", "markets", None],
    ["markets", "world"],
    ["arts"],
    ["économie", "a/b=c%"],
    ["markets", "x" * 300],
]
PUBLISHED = [
    None,
    None,
    "",
    "soon",
    "2025",
    "2025-02-30T09:15:00Z",
    "0001-01-01T00:00:00",
    "1582-10-10",
    "1969-12-31T23:59:59.5Z",
    "2025-03-09T23:30:00-03:00",
    "2025-03-10",
    "2025-03-16 23:59:59.999999",
    "2025-03-17T05:00:00+05:30",
    "2025-03-17T00:00:00",
    "2025-03-23T23:59:59Z",
    "2025-03-24T00:00:00.000Z",
    "9999-12-31T23:59:59Z",
]
BAD_BODIES = [
    None,
    "",
    "<html></html>",
    '{"data":[{"uuid":"cut',
    '{"data":[]} and more',
    "null",
    '[{"uuid":"u1"}]',
    '{"Data":[],"x":{"data":[]}}',
    '{"data":null}',
    '{"data":{}}',
    '{"data":"[]"}',
    '{"data":[{},null]}',
    '{"data":[7,{"uuid":"u1"}]}',
]
RELOAD_TIMES = [
    "2025-03-05",
    "2025-03-15",
    "2025-03-15 00:30",
    "2025-03-20",
    "2025-03-28 12:00",
]


def write_empty_data(data_dir: Path) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


def write_edge_case_data(data_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(Random(seed))
    for name, schema in INPUT_SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.random.shuffle(rows)
        write_rows(data_dir / f"{name}.parquet", schema, rows)
    return str(data_dir)


class _EdgeCaseGenerator:
    """Row generator with one method per input table, named after that table."""

    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.pick = rng.choice

    def story_archive(self) -> list[dict]:
        days = [
            "03-03",
            "03-13",
            "03-14",
            "03-15",
            "03-20",
            "03-23",
            "03-29",
            "03-31",
            "04-06",
        ]
        rows = []
        for response_id in range(90):
            request = {
                **self._request(response_id, days),
                "origin_endpoint": "top_stories",
            }
            positions = range(self.pick([1, 4, 7]))
            rows += [
                {**self._story(), **request, "position": position}
                for position in positions
            ]
        return self._with_copies(rows)

    def story_responses(self) -> list[dict]:
        days = ["03-03", "03-14", "04-06", "04-07", "04-08", "04-13", "04-14"]
        return [
            {
                **self._request(response_id, days),
                "query_limit": 9,
                **self._answer(self._story),
            }
            for response_id in range(60, 160)
        ]

    def source_responses(self) -> list[dict]:
        def make_source() -> dict:
            return {
                **self._source(),
                "categories": self.pick([*CATEGORIES, "arts", '["arts"]']),
            }

        return [
            {**self._request(n, ["04-13"]), **self._answer(make_source)}
            for n in range(16)
        ]

    def source_catalogue(self) -> list[dict]:
        return self._listed([self._source() for _ in range(24)], "2025-04-06")

    def source_snapshots(self) -> list[dict]:
        sources = [self._source() for _ in range(30)]
        snapshots = [
            self._listed(self.random.sample(sources, 20), time) for time in RELOAD_TIMES
        ]
        return [row for snapshot in snapshots for row in snapshot]

    def partner_stories(self) -> list[dict]:
        rights = [None, {}, {"licence": "ñ\n"}, {"licence": "open", "paywalled": False}]
        return [
            {
                **self._story(),
                "delivery_id": delivery_id,
                "extracted_at": self._time(["03-12", "03-14", "03-15", "03-21"]),
                "word_count": self.pick([None, 0, 700]),
                "rights": self.pick(rights),
            }
            for delivery_id in range(70)
        ]

    def legacy_stories(self) -> list[dict]:
        timestamps = [
            "NaT",
            "2025-02-20 23:30:00-03:00",
            "2025-02-20 10:00:00.250000",
            "later",
        ]
        rows = [
            {
                **{name: str(value) for name, value in self._story().items()},
                "categories": self.pick([*map(str, CATEGORIES), "nan", "['cut"]),
                "relevance_score": self.pick(
                    ["nan", "None", "1.5", "1e-05", "high", ""]
                ),
                "fecha_extraccion": self.pick(timestamps),
                "endpoint_origen": "top_stories",
                "pais_consulta": self.pick(["us", "None"]),
                "idioma_consulta": "en",
                "fecha_publicacion": self.pick(timestamps),
                "fecha_particion": self.pick(["NaT", "2025-02-20", "2025-02-31", None]),
            }
            for _ in range(50)
        ]
        return self._with_copies(rows)

    def write_log(self) -> list[dict]:
        tables = [
            "top_stories",
            "sources",
            "top_stories_enriched",
            "news_count_by_source",
            "other",
        ]
        rows = []
        for run in range(50):
            start = self._time(["03-10", "03-11", "03-12"])
            rows += [
                {
                    "run_id": f"run{min(run, 40)}",
                    "table_name": table,
                    "written_at": start
                    + timedelta(minutes=index + self.pick([0, 0, 0, 1, 2])),
                    "row_count": self.pick([0, 1, 50, 99, 100, 100, 101, 10**12]),
                    "path": f"lake{self.pick([1, 1, 2])}/{table}",
                    "mode": self.pick(
                        ["overwrite", "overwrite", "Overwrite", "append"]
                    ),
                    "format": "parquet",
                }
                for index, table in enumerate(tables)
                if self.random.random() < 0.85
            ]
        return self._with_copies(rows + [{**row, "format": "orc"} for row in rows[:20]])

    def feed_editions(self) -> list[dict]:
        limits = {
            ("us", "en"): None,
            ("us", "es"): 1,
            ("gb", "en"): 100,
            ("nz", "en"): 0,
        }
        return [
            {"edition": "-".join(key), "query_locale": key[0], "query_language": key[1]}
            | {"story_limit": limit}
            for key, limit in limits.items()
        ]

    def page_attempts(self) -> list[dict]:
        rows = []
        for endpoint, make_record in (
            ("top_stories", self._story),
            ("sources", self._source),
        ) * 40:
            extraction = {
                **self._request(0, ["04-14", "04-15", "04-16"]),
                "query_limit": 8,
            }
            for page in self.pick(
                [[1], [1, 1], [1, 2], [1, 1, 2, 2, 2], [1, 3], [2], [0, 2]]
            ):
                request = {
                    "response_id": len(rows),
                    "requested_at": self._time(["04-17"]),
                }
                page_fields = {"origin_endpoint": endpoint, "page": page}
                rows.append(
                    {
                        **extraction,
                        **request,
                        **page_fields,
                        **self._answer(make_record),
                    }
                )
        return rows

    def _time(self, days: list[str]) -> datetime:
        seconds = self.pick([0, 0, -1e-6, 1e-6, 1800, 3600, 3600.000001, 5400.000002])
        return utc_timestamp(f"2025-{self.pick(days)}") + timedelta(seconds=seconds)

    def _request(self, response_id: int, days: list[str]) -> dict:
        locale, language = self.pick(EDITIONS)
        return {
            "response_id": response_id,
            "extracted_at": self._time(days),
            "query_locale": locale,
            "query_language": language,
            "page": self.pick([1, 1, 2]),
        }

    def _story(self) -> dict:
        address = f"{self.pick(DOMAINS)}/{self.random.randrange(9)}"
        bad_urls = [
            None,
            "",
            address,
            f"//{address}",
            f" \x01ht\ttp://\n{address}#x",
            "https://",
        ]
        random_uuids = [f"u{self.random.randrange(150)}"] * 7
        return {
            "uuid": self.pick(
                [self.pick([None, "", "U1", "😀", "￮"]), "hot", "hot", *random_uuids]
            ),
            "title": self.pick([*TITLES, f"Title {self.random.randrange(20)}"]),
            "description": self.pick([None, "", "None", "Text"]),
            "keywords": self.pick(
                [None, "", " , ", "Ada, ada ,Bo", "bo,Cy", "Cy,\tÉd", "ada"]
            ),
            "url": self.pick([self.pick(bad_urls), *[f"https://{address}"] * 3]),
            "language": self.pick([None, "en", "en", "EN", "es"]),
            "published_on": self.pick([None, self.pick(PUBLISHED)]),
            "published_at": self.pick(PUBLISHED),
            "source": self.pick(SOURCE_IDS),
            "categories": self.pick(CATEGORIES),
            "relevance_score": self.pick([None, 0.1, -3.0, 1e300]),
            "locale": self.pick([None, "us", "us", "gb"]),
        }

    def _source(self) -> dict:
        return {
            "source_id": self.pick(SOURCE_IDS),
            "domain": self.pick(LISTED_DOMAINS),
            "language": self.pick([None, "en", "en"]),
            "locale": self.pick([None, "us", "us"]),
            "categories": self.pick(CATEGORIES),
        }

    def _listed(self, sources: list[dict], extracted_at: str) -> list[dict]:
        lineage = {
            "extracted_at": utc_timestamp(extracted_at),
            "origin_endpoint": "sources",
        }
        return self._with_copies([{**source, **lineage} for source in sources])

    def _answer(self, make_record: Callable[[], dict]) -> dict:
        extra_fields = [
            {},
            {"size": 7},
            {"size": "7"},
            {"size": None},
            {"UUID": {"a": [True]}},
        ]
        records = [
            {
                key: value
                for key, value in make_record().items()
                if self.random.random() < 0.95
            }
            | self.pick(extra_fields)
            for _ in range(self.pick([0, 1, 5, 8]))
        ]
        body = json.dumps(
            {"meta": {}, "data": records},
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, 1]),
        )
        return {
            "http_status": self.pick([200] * 9 + [399, 400, None]),
            "body": self.pick([body] * 4 + [self.pick(BAD_BODIES)]),
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)
