-- The default feature function: a row's numeric measures, and the dew point that they give.
-- Spark inlines functions that are written in SQL, so they run in the JVM.

CREATE OR REPLACE TEMPORARY FUNCTION finite_numbers(object_text STRING)
RETURN map_filter(
    transform_values(
        try_parse_json(object_text)::MAP<STRING, VARIANT>,
        (name, item) -> try_cast(to_json(item) AS DOUBLE)
    ),
    (name, number) -> number IS NOT NULL
);

-- The Magnus formula over water, with the coefficients 17.62 and 243.12 degrees Celsius.
CREATE OR REPLACE TEMPORARY FUNCTION magnus_term(celsius DOUBLE, humidity DOUBLE)
RETURN CASE
    WHEN celsius BETWEEN -100 AND 100 AND humidity > 0 AND humidity <= 100
    THEN ln(humidity / 100) + 17.62 * celsius / (243.12 + celsius)
END;

CREATE OR REPLACE TEMPORARY FUNCTION with_dew_point(numbers MAP<STRING, DOUBLE>, term DOUBLE)
RETURN CASE
    WHEN term IS NULL THEN numbers
    ELSE map_concat(
        map_filter(numbers, (name, number) -> name <> 'dew_point'),
        map('dew_point', 243.12 * term / (17.62 - term))
    )
END;

CREATE OR REPLACE TEMPORARY FUNCTION climate_features(numbers MAP<STRING, DOUBLE>)
RETURN with_dew_point(numbers, magnus_term(numbers['temperature'], numbers['humidity']));

CREATE OR REPLACE TEMPORARY FUNCTION extract_features(
    project_guid STRING, sensor_id STRING, reading_time STRING, doubles_json STRING
)
RETURN to_json(climate_features(finite_numbers(doubles_json)));
