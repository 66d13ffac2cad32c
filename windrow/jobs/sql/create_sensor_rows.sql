-- Sensor records whose measures, texts, counters and labels are JSON texts.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
    project_guid STRING,
    sensor_id STRING,
    reading_time STRING,
    doubles_json STRING,
    strings_json STRING,
    integers_json STRING,
    labels_json STRING
)
USING parquet
LOCATION :location
