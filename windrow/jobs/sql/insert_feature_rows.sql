INSERT INTO IDENTIFIER(:sink)
SELECT
    project_guid,
    sensor_id,
    reading_time,
    IDENTIFIER(:function)(project_guid, sensor_id, reading_time, doubles_json)
FROM {source}
