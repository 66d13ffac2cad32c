CREATE TABLE raw_readings (
    project_guid STRING,
    id STRING,
    `timestamp` STRING,
    doubles STRING
)
