"""Column names and schemas for the chart data, from delivery to staging."""

# The twelve fields of a chart record, in feed order, with their data types after cleaning.
FIELD_TYPES = {
    "video_id": "string",
    "trending_date": "date",
    "title": "string",
    "channel_title": "string",
    "category_id": "int",
    "publish_time": "timestamp",
    "tags": "string",
    "views": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "comment_count": "bigint",
    "description": "string",
}
FIELDS = tuple(FIELD_TYPES)
COUNT_FIELDS = ("views", "likes", "dislikes", "comment_count")
NUMBER_FIELDS = ("category_id", *COUNT_FIELDS)
REQUIRED_FIELDS = ("video_id", "title", "trending_date", "publish_time")

# Columns beyond the twelve standard fields are stored as name-value pairs, so that files with
# different headers share one schema.
EXTRA_FIELDS = "extra_fields"
EXTRA_FIELDS_TYPE = "array<struct<name: string, value: string>>"

STAGED_TYPES = {**FIELD_TYPES, "source_file": "string", "country": "string"}
STAGED_COLUMNS = tuple(STAGED_TYPES)

STAGED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STAGED_TYPES.items())
RAW_SCHEMA = "source_file string, landed_at timestamp, " + ", ".join(
    f"{name} string" for name in FIELDS
)
FILES_SCHEMA = "file_name string, landed_at timestamp, content binary"
ARCHIVES_SCHEMA = "archive_id bigint, received_at timestamp, content binary"
DOCUMENTS_SCHEMA = "file_name string, content string"
