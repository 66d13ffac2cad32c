-- The trailing means of each sensor at each of its stamps.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
    project_guid STRING,
    sensor_id STRING,
    event_time TIMESTAMP,
    window_count BIGINT,
    average_temperature DOUBLE,
    average_humidity DOUBLE
)
USING parquet
LOCATION :location
