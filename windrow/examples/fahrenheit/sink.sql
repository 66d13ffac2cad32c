CREATE TABLE fahrenheit_readings (
    projectGuid STRING,
    sensorId STRING,
    `timestamp` STRING,
    doubles STRING
)
