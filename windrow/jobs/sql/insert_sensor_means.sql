INSERT INTO IDENTIFIER(:sink)
WITH steps AS (
    SELECT
        project_guid,
        sensor_id,
        unix_seconds(event_time) AS stamp,
        count(*) AS readings,
        sum(temperature) AS temperature,
        sum(humidity) AS humidity
    FROM {source}
    GROUP BY ALL
),
-- A sensor's history is cut into hours. Each hour also gets the steps its windows reach back to.
hours AS (
    SELECT *, explode(sequence(floor(stamp / 3600), floor((stamp + :seconds) / 3600))) AS hour_no
    FROM steps
),
windows AS (
    SELECT
        *,
        sum(readings) OVER recent AS window_count,
        sum(temperature) OVER recent AS temperature_sum,
        sum(humidity) OVER recent AS humidity_sum
    FROM hours
    WINDOW recent AS (
        PARTITION BY project_guid, sensor_id, hour_no
        ORDER BY stamp
        RANGE BETWEEN :seconds PRECEDING AND CURRENT ROW
    )
)
SELECT
    project_guid,
    sensor_id,
    timestamp_seconds(stamp) AS event_time,
    window_count,
    temperature_sum / window_count AS average_temperature,
    humidity_sum / window_count AS average_humidity
FROM windows
WHERE hour_no = floor(stamp / 3600)
