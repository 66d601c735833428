"""Schemas for post events and the tables that store them."""

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# The twelve fields of a post event, in serialization order.
EVENT_TYPES = {
    "category": "string",
    "index": "bigint",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "poster_name": "string",
    "follower_count": "string",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "bigint",
    "save_location": "string",
}

# The columns of the serving table, in table order.
SERVING_TYPES = {
    "unique_id": "string",
    "index_id": "int",
    "title": "string",
    "category": "string",
    "description": "string",
    "follower_count": "bigint",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
}

EVENT_FIELDS = tuple(EVENT_TYPES)
SERVING_COLUMNS = tuple(SERVING_TYPES)
CLEANED_COLUMNS = (*SERVING_COLUMNS, "poster_name")

# A record is identified by its topic partition and offset. The envelope adds the producer
# timestamp, and its three columns define event order ("earliest", "previous", "latest") everywhere.
RECORD_KEY = ("src_partition", "src_offset")
ENVELOPE_COLUMNS = ("ingested_at", *RECORD_KEY)

# The source table has no primary key, so a deterministic order requires sorting by all columns.
SOURCE_ORDER = tuple(dict.fromkeys(("index", "unique_id", *EVENT_FIELDS)))

EVENT_SCHEMA = to_ddl(EVENT_TYPES)
SERVING_SCHEMA = to_ddl(SERVING_TYPES)
CLEANED_SCHEMA = f"{SERVING_SCHEMA}, poster_name string"
RECORD_KEY_SCHEMA = "src_partition int, src_offset bigint"
ENVELOPE_SCHEMA = f"ingested_at timestamp, {RECORD_KEY_SCHEMA}"

RAW_EVENT_SCHEMA = f"{EVENT_SCHEMA}, {ENVELOPE_SCHEMA}"
RECORD_SCHEMA = f"{ENVELOPE_SCHEMA}, topic string, msg_key binary, payload binary"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"
DOCUMENT_SCHEMA = "object_key string, modified_at timestamp, body string"
ERASURE_SCHEMA = "erasure_id bigint, poster_name string, requested_at timestamp"
