"""What the window queries return, stated in DuckDB's SQL over views named like the input tables.

The statements are definitions, written to be read rather than to be fast. Tests compare the
queries with them.
"""

_BASE_CTES = r"""
parsed AS (
    SELECT
        *,
        make_timestamp(epoch_us(received_at))::DATE AS received_on,
        try_strptime(reading_time, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
        epoch(event_time)::BIGINT AS stamp,
        if(isfinite(doubles['temperature']), doubles['temperature'], NULL) AS temperature,
        if(isfinite(doubles['humidity']), doubles['humidity'], NULL) AS humidity
    FROM sensor_readings
),
timed AS (
    FROM parsed
    WHERE strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') = reading_time AND year(event_time) > 0
),
complete AS (FROM timed WHERE temperature IS NOT NULL AND humidity IS NOT NULL),
of_projects AS (FROM timed WHERE project_guid IS NOT NULL),
temperatures AS (FROM of_projects WHERE temperature IS NOT NULL),
readings AS (FROM temperatures WHERE humidity IS NOT NULL),
measures AS (
    SELECT of_projects.*, 'average_' || entry.key AS feature, entry.value AS value
    FROM of_projects, unnest(map_entries(doubles)) AS entries(entry)
    WHERE isfinite(entry.value)
)"""

_PRECEDING_ROWS_WINDOW = (
    "ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _means_sql(over: str = "", table: str = "") -> str:
    return f"""
    count(*) {over} AS window_count,
    avg({table}temperature) {over} AS average_temperature,
    avg({table}humidity) {over} AS average_humidity"""


def _trailing_window_sql(
    seconds: int, keys: str = "project_guid", end: str = "CURRENT ROW"
) -> str:
    partition = f"PARTITION BY {keys}" if keys else ""
    return f"({partition} ORDER BY stamp RANGE BETWEEN {seconds} PRECEDING AND {end})"


def _members(source: str, size: int = 20, slide: int = 5) -> str:
    """Return the inputs and ``members``: a row for each row of ``source`` and window holding it."""
    return f"""{_BASE_CTES},
clocked AS (
    SELECT *, max(stamp) OVER ({_PRECEDING_ROWS_WINDOW}) AS clock, max(stamp) OVER () AS newest FROM {source}
),
members AS (
    SELECT
        *,
        (floor(stamp / {slide})::BIGINT + slides) * {slide} AS ends,
        make_timestamp((ends - {size}) * 1000000) AS window_start,
        make_timestamp(ends * 1000000) AS window_end,
        coalesce(ends > clock, true) AS in_time
    FROM clocked, generate_series(1, {size // slide}) AS ahead(slides)
)"""


SHARED_TRAILING_MEANS = f"""
WITH {_BASE_CTES}
SELECT arrival_seq, event_time, {_means_sql("OVER recent")}
FROM complete
WINDOW recent AS {_trailing_window_sql(30, keys="")}
"""

MEANS_KNOWN_ON_ARRIVAL = f"""
WITH {_BASE_CTES}
SELECT own.arrival_seq, project_guid, own.event_time, {_means_sql(table="other.")}
FROM readings own JOIN readings other USING (project_guid)
WHERE other.arrival_seq <= own.arrival_seq AND other.stamp BETWEEN own.stamp - 30 AND own.stamp
GROUP BY ALL
"""

_QUEUE_MEMBERSHIP_CTES = f"""{_BASE_CTES},
stays AS (
    SELECT *, (
        SELECT min(later.arrival_seq)
        FROM readings later
        WHERE later.project_guid = own.project_guid
            AND later.arrival_seq > own.arrival_seq
            AND later.stamp > own.stamp + 30
    ) AS leaves_at
    FROM readings own
)"""

PROJECT_QUEUE_MEANS = f"""
WITH {_QUEUE_MEMBERSHIP_CTES}
SELECT own.arrival_seq, project_guid, own.data_id, own.event_time, {_means_sql(table="other.")}
FROM readings own JOIN stays other USING (project_guid)
WHERE other.arrival_seq <= own.arrival_seq AND coalesce(own.arrival_seq < other.leaves_at, true)
GROUP BY ALL
"""

FINAL_QUEUE_MEMBERS = f"""
WITH {_QUEUE_MEMBERSHIP_CTES}
SELECT
    arrival_seq,
    project_guid,
    row_number() OVER (PARTITION BY project_guid ORDER BY arrival_seq) AS queue_position,
    event_time,
    temperature,
    humidity
FROM stays
WHERE leaves_at IS NULL
"""

_HORIZON_COLUMNS = ",".join(
    f"""
    count(*) OVER {_trailing_window_sql(seconds)} AS count_{seconds}s,
    avg(temperature) OVER {_trailing_window_sql(seconds)} AS temperature_{seconds}s,
    avg(humidity) OVER {_trailing_window_sql(seconds)} AS humidity_{seconds}s"""
    for seconds in (30, 600, 3600)
)

MEANS_OVER_THREE_HORIZONS = f"""
WITH {_BASE_CTES}
SELECT arrival_seq, project_guid, {_HORIZON_COLUMNS}
FROM readings
"""

TRAILING_MEANS_PER_MEASURE = f"""
WITH {_BASE_CTES}
SELECT
    arrival_seq,
    feature,
    project_guid,
    count(*) OVER recent AS value_count,
    avg(value) OVER recent AS feature_value
FROM measures
WINDOW recent AS {_trailing_window_sql(30, "project_guid, feature")}
"""

TRAILING_SPREAD = f"""
WITH {_BASE_CTES}
SELECT
    arrival_seq,
    project_guid,
    count(*) OVER recent AS window_count,
    min(temperature) OVER recent AS min_temperature,
    max(temperature) OVER recent AS max_temperature,
    avg(temperature) OVER recent AS average_temperature,
    stddev_pop(temperature) OVER recent AS stddev_temperature
FROM temperatures
WINDOW recent AS {_trailing_window_sql(30)}
"""

DEVIATION_ALERTS = f"""
WITH {_BASE_CTES}
SELECT
    arrival_seq,
    project_guid,
    event_time,
    temperature,
    count(*) OVER baseline AS baseline_count,
    avg(temperature) OVER baseline AS baseline_mean,
    stddev_pop(temperature) OVER baseline AS baseline_stddev
FROM temperatures
WINDOW baseline AS {_trailing_window_sql(600, end="1 PRECEDING")}
QUALIFY baseline_count >= 10 AND abs(temperature - baseline_mean) > 3 * baseline_stddev + 1e-6
"""

REVISED_TRAILING_MEANS = f"""
WITH {_BASE_CTES}
SELECT
    arrival_seq,
    project_guid,
    event_time, {_means_sql("OVER recent")},
    received_on AS loaded_on,
    max(received_on) OVER recent AS revised_on
FROM readings
WINDOW recent AS {_trailing_window_sql(30)}
"""

_WINDOW_COLUMNS = (
    f"window_start, window_end, {_means_sql()}, max(arrival_seq) AS last_seq"
)

PROJECT_WINDOWS = f"""
WITH {_members("readings")}
SELECT project_guid, {_WINDOW_COLUMNS} FROM members GROUP BY ALL
"""

HOUR_LONG_WINDOWS = f"""
WITH {_members("readings", 3600, 60)}
SELECT project_guid, {_WINDOW_COLUMNS} FROM members GROUP BY ALL
"""

WINDOWS_ON_LAST_ARRIVAL = f"""
WITH {_members("readings")}
SELECT
    project_guid,
    {_WINDOW_COLUMNS},
    arg_max_null(data_id, arrival_seq) AS data_id,
    arg_max_null(reading_time, arrival_seq) AS reading_time
FROM members
GROUP BY project_guid, window_start, window_end
"""

CLOSED_PROJECT_WINDOWS = f"""
WITH {_members("readings")}
SELECT project_guid, {_WINDOW_COLUMNS}, arg_max_null(data_id, arrival_seq) AS data_id
FROM members
WHERE in_time AND ends <= newest
GROUP BY project_guid, window_start, window_end
"""

CLOSED_SHARED_WINDOWS = f"""
WITH {_members("complete")}
SELECT {_WINDOW_COLUMNS} FROM members WHERE in_time AND ends <= newest GROUP BY ALL
"""

REPAIRED_WINDOWS = f"""
WITH {_members("readings")}
SELECT
    project_guid,
    window_start,
    window_end,
    count(*) FILTER (in_time) AS live_count, {_means_sql()},
    if(bool_or(in_time), 'update', 'insert') AS action
FROM members
GROUP BY project_guid, window_start, window_end
HAVING NOT bool_and(in_time)
"""

WINDOWS_OF_PARTIAL_READINGS = f"""
WITH {_members("of_projects")}
SELECT
    project_guid,
    window_start,
    window_end,
    count(*) AS window_count,
    count(temperature) AS temperature_count,
    count(humidity) AS humidity_count,
    coalesce(avg(temperature), 0) AS average_temperature,
    coalesce(avg(humidity), 0) AS average_humidity
FROM members
GROUP BY ALL
"""

WINDOW_MEDIAN_AND_CHANGE = f"""
WITH {_members("temperatures")}
SELECT
    project_guid,
    window_start,
    window_end,
    count(*) AS window_count,
    median(temperature) AS median_temperature,
    arg_max(temperature, arrival_seq) - arg_min(temperature, arrival_seq) AS temperature_change
FROM members
GROUP BY ALL
"""

WINDOW_MEANS_PER_MEASURE = f"""
WITH {_members("measures")}
SELECT
    project_guid,
    window_start,
    feature,
    window_end,
    count(*) AS value_count,
    avg(value) AS feature_value
FROM members
GROUP BY ALL
"""

MEANS_PER_STAMP = f"""
WITH {_BASE_CTES}
SELECT
    event_time AS window_end,
    event_time - INTERVAL 30 SECOND AS window_start, {_means_sql()},
    max(arrival_seq) AS last_seq,
    arg_max_null(project_guid, arrival_seq) AS project_guid,
    arg_max_null(data_id, arrival_seq) AS data_id
FROM complete
GROUP BY event_time
"""

LOSSES_BY_DELAY = f"""
WITH {_members("complete")},
losses AS (
    SELECT delay_seconds, count(*) FILTER (ends + delay_seconds <= clock) AS lost
    FROM members, unnest([0, 5, 20, 60, 300, 3600]) AS delays(delay_seconds)
    GROUP BY delay_seconds, arrival_seq
)
SELECT
    delay_seconds,
    count(*) AS reading_count,
    sum(lost)::BIGINT AS assignments_lost,
    count(*) FILTER (lost > 0) AS readings_hit,
    count(*) FILTER (lost = 4) AS readings_lost
FROM losses
GROUP BY ALL
"""

READINGS_WITH_CURRENT_SITE = """
WITH sites AS (
    FROM project_statics
    QUALIFY 1 = row_number() OVER (
        PARTITION BY project_guid ORDER BY updated_at DESC NULLS LAST, static_id DESC
    )
)
SELECT
    arrival_seq, project_guid, data_id, reading_time, static_id, site_name, site_kind, elevation_m
FROM sensor_readings LEFT JOIN sites USING (project_guid)
WHERE project_guid IS NOT NULL
"""

HOURLY_RECONCILIATION = """
SELECT
    date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (payload IS NULL) AS null_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(arrival_seq) AS first_seq,
    max(arrival_seq) AS last_seq
FROM raw_messages
GROUP BY ALL
"""
