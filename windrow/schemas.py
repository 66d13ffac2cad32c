"""Topic and table schemas, and defaults for the feature jobs.

``arrival_seq`` is a record's sequence number in its topic: unique, increasing in arrival order,
and not necessarily contiguous.
"""

MEASURES = ("temperature", "humidity")
TEMPERATURE = ("temperature",)
MEAN_COLUMNS = ("average_temperature", "average_humidity")
WINDOW_MEAN_COLUMNS = ("window_count", *MEAN_COLUMNS)

# Grouping keys. With no key, all readings share one window or queue.
GLOBAL_KEYS = ()
PROJECT_KEYS = ("project_guid",)
SENSOR_KEYS = ("project_guid", "sensor_id")

# Length of the trailing window, in seconds, and decimal places of its published means.
TRAILING_SECONDS = 30
PUBLISHED_DIGITS = 2

RAW_MESSAGES = (
    "arrival_seq bigint, received_at timestamp, msg_key string, payload string"
)

# A record's topic partition; null is treated as 0. Ordering is not guaranteed across partitions.
PARTITION = "partition"
PARTITIONED_MESSAGES = "partition int, offset bigint, payload string"

FEATURE_MESSAGES = "arrival_seq bigint, received_at timestamp, payload string"

FRAMES = "arrival_seq bigint, received_at timestamp, frame binary"

TYPED_READINGS = (
    "arrival_seq bigint, received_at timestamp, project_guid string, data_id string, "
    "reading_time string, doubles map<string, double>"
)

SQL_ROWS = (
    "project_guid string, sensor_id string, reading_time string, doubles_json string, "
    "strings_json string, integers_json string, labels_json string"
)

PROJECT_STATICS = (
    "static_id bigint, project_guid string, updated_at timestamp, site_name string, "
    "site_kind string, elevation_m double"
)

# The declared fields of a raw message's payload.
WIRE_RECORD = (
    "project_guid string, id string, timestamp string, doubles map<string, double>"
)


def with_partition(schema: str) -> str:
    return f"{schema}, {PARTITION} int"
