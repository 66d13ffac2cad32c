INSERT INTO fahrenheit_readings
SELECT project_guid, id, `timestamp`, extract_features(project_guid, id, `timestamp`, doubles)
FROM raw_readings
