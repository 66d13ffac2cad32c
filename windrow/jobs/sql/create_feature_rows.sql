-- Sensor records whose measures have been replaced by the result of a feature function.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
    project_guid STRING,
    sensor_id STRING,
    reading_time STRING,
    doubles_json STRING
)
USING parquet
LOCATION :location
