"""Schema definitions for feed records, landed responses and other input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampType()
DATE = DateType()

# Sort key for story arrival order. Stored in columns because file order is not meaningful.
ARRIVAL_ORDER = ("extracted_at", "response_id", "position")
# Identifies one story in one response. Rows with the same key are duplicates.
DELIVERY_KEY = ("response_id", "position")
# The requested country and language.
EDITION_KEY = ("query_locale", "query_language")
# Identifies one paginated extraction of an endpoint for an edition, including retries.
EXTRACTION_KEY = ("origin_endpoint", *EDITION_KEY, "extracted_at")
# Catch-all field that stores keys not declared in the record schema as a JSON object.
EXTRA_KEYS = "extra_keys"

STORIES_ENDPOINT = "top_stories"
SOURCES_ENDPOINT = "sources"


def columns(*base_schemas: StructType, **new_fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `new_fields`.

    Callers can also use this to extend a record schema: `columns(STORY, word_count=INT)`.
    """
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in new_fields.items()]
    )


STORY = columns(
    uuid=TEXT,
    title=TEXT,
    description=TEXT,
    keywords=TEXT,
    snippet=TEXT,
    url=TEXT,
    image_url=TEXT,
    language=TEXT,
    published_on=TEXT,
    published_at=TEXT,
    source=TEXT,
    categories=TEXT_LIST,
    relevance_score=DoubleType(),
    locale=TEXT,
)

SOURCE = columns(
    source_id=TEXT, domain=TEXT, language=TEXT, locale=TEXT, categories=TEXT_LIST
)

STORY_WITH_EXTRA_KEYS = columns(STORY, **{EXTRA_KEYS: TEXT})
SOURCE_WITH_EXTRA_KEYS = columns(SOURCE, **{EXTRA_KEYS: TEXT})

STORY_RESPONSE = columns(
    response_id=BIGINT,
    extracted_at=TIME,
    query_locale=TEXT,
    query_language=TEXT,
    query_limit=INT,
    page=INT,
    http_status=INT,
    body=TEXT,
)

SOURCE_RESPONSE = columns(
    response_id=BIGINT, extracted_at=TIME, page=INT, http_status=INT, body=TEXT
)

PAGE_ATTEMPT = columns(STORY_RESPONSE, origin_endpoint=TEXT, requested_at=TIME)

DELIVERED_STORY = columns(
    STORY,
    extracted_at=TIME,
    origin_endpoint=TEXT,
    query_locale=TEXT,
    query_language=TEXT,
    response_id=BIGINT,
    page=INT,
    position=INT,
)

LISTED_SOURCE = columns(SOURCE, extracted_at=TIME, origin_endpoint=TEXT)

PARTNER_STORY = columns(
    delivery_id=BIGINT,
    extracted_at=TIME,
    uuid=TEXT,
    url=TEXT,
    title=TEXT,
    description=TEXT,
    published_at=TEXT,
    language=TEXT,
    categories=TEXT_LIST,
    word_count=INT,
    rights=columns(licence=TEXT, paywalled=BooleanType()),
)

# Legacy bronze schema: all columns are strings, and lineage columns have Spanish names.
LEGACY_STORY = columns(
    uuid=TEXT,
    title=TEXT,
    description=TEXT,
    keywords=TEXT,
    snippet=TEXT,
    url=TEXT,
    image_url=TEXT,
    language=TEXT,
    published_on=TEXT,
    published_at=TEXT,
    source=TEXT,
    categories=TEXT,
    relevance_score=TEXT,
    locale=TEXT,
    fecha_extraccion=TEXT,
    endpoint_origen=TEXT,
    pais_consulta=TEXT,
    idioma_consulta=TEXT,
    fecha_publicacion=TEXT,
    fecha_particion=TEXT,
)

WRITE_RECORD = columns(
    run_id=TEXT,
    table_name=TEXT,
    written_at=TIME,
    row_count=BIGINT,
    path=TEXT,
    mode=TEXT,
    format=TEXT,
)

EDITION = columns(edition=TEXT, query_locale=TEXT, query_language=TEXT, story_limit=INT)

SOURCE_COUNT = columns(source_name=TEXT, story_count=BIGINT)
