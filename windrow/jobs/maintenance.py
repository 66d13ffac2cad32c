"""Batch jobs that update stored features to account for late-arriving readings."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow import storage
from windrow.functions.columns import floor_to_multiple
from windrow.functions.event_time import day_start, utc_date
from windrow.operators.blocks import BLOCK, with_time_blocks
from windrow.operators.decoding import filter_valid_readings
from windrow.operators.lateness import CLOCK, get_max_timestamp, with_coarse_clock
from windrow.operators.sliding import WINDOW_BOUNDS, SlidingWindows, sliding_means
from windrow.operators.totals import Aggregate, last_arrival_aggregate
from windrow.operators.trailing import with_trailing_means
from windrow.schemas import MEASURES, PROJECT_KEYS, TRAILING_SECONDS
from windrow.sources.tables import KeyedTable, get_partition_names, write_by_day
from windrow.streaming.windows import open_window_table, with_window_hour


def _get_affected_blocks(
    load_df: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Return the time blocks, per key, whose readings may share a window with the load."""
    blocks_df = with_time_blocks(load_df, seconds, before=seconds, after=seconds)
    return blocks_df.select(BLOCK, *keys).distinct()


def _read_stored_blocks(
    blocks_df: DataFrame, table: KeyedTable, seconds: int
) -> DataFrame:
    """Return the stored readings in the given blocks, scanning only their date partitions."""
    date_bounds = (
        utc_date(F.timestamp_seconds(F.col(BLOCK) + offset))
        for offset in (0, seconds - 1)
    )
    dates_df = blocks_df.select(F.explode(F.sequence(*date_bounds)).alias("event_date"))

    def filter_to_blocks(df: DataFrame) -> DataFrame:
        block = floor_to_multiple(F.unix_seconds("event_time"), seconds)
        return df.withColumn(BLOCK, block).join(
            blocks_df, blocks_df.columns, "left_semi"
        )

    return table.read(
        blocks_df.sparkSession,
        filter_to_blocks,
        get_partition_names(dates_df, "event_date"),
    )


def _compute_changed_features(
    load_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    seconds: int,
) -> DataFrame:
    """Compute features for every reading whose window contains a reading not yet stored."""
    new_df = load_df.join(stored_df, "arrival_seq", "left_anti").withColumn(
        "_is_new", F.lit(True)
    )
    combined_df = new_df.unionByName(stored_df.withColumn("_is_new", F.lit(False)))
    revised_on = Aggregate("revised_on", F.col("loaded_on"), F.max)
    has_new_readings = Aggregate("_gains", F.col("_is_new"), F.max)
    features_df = with_trailing_means(
        combined_df, keys, measures, seconds, [revised_on, has_new_readings]
    )
    return features_df.filter("_gains").drop("_is_new", "_gains")


def _upsert_daily_load(
    load_df: DataFrame,
    table: str,
    keys: Sequence[str],
    measures: Sequence[str],
    seconds: int,
) -> KeyedTable:
    """Upsert one day's valid readings into the feature table. ``load_df`` should be staged."""
    loaded_on = utc_date("received_at")
    event_date = utc_date("event_time")
    load_df = load_df.withColumns(
        {"loaded_on": loaded_on, "event_date": event_date}
    ).drop("received_at")
    open_table = partial(KeyedTable, table, ["arrival_seq"], "event_date")
    with storage.staging(load_df.sparkSession) as stage:
        blocks_df = stage(_get_affected_blocks(load_df, keys, seconds))
        stored_df = stage(
            _read_stored_blocks(blocks_df, open_table(load_df.schema), seconds).select(
                *load_df.columns
            )
        )
        changed_df = _compute_changed_features(
            load_df, stored_df, keys, measures, seconds
        )
        target_table = open_table(changed_df.schema)
        target_table.write(changed_df)
    return target_table


def apply_load(
    readings: DataFrame,
    table: str,
    day: datetime.date,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Upsert the readings received on one UTC day into a table of event-time trailing means.

    Only affected date partitions are read, and only changed rows are written. Readings that are
    already stored trigger no updates, so the load is idempotent. Returns the updated table.
    """
    received_at = F.col("received_at")
    next_day = day + datetime.timedelta(days=1)
    daily_df = readings.filter(
        (received_at >= day_start(day)) & (received_at < day_start(next_day))
    )
    with storage.staging(readings.sparkSession) as stage:
        load_df = stage(
            filter_valid_readings(daily_df, keys, measures, ["received_at"])
        )
        return _upsert_daily_load(load_df, table, keys, measures, seconds).read(
            readings.sparkSession
        )


def refresh_features(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Apply one load per UTC received date, oldest first, and return the feature table.

    The readings are scanned once and partitioned by date, so each load reads only its partition.
    """
    spark = readings.sparkSession
    day = F.unix_date("received_date")
    with storage.discarding(storage.create_temp_folder(spark, "loads")) as temp_folder:
        history_df = filter_valid_readings(readings, keys, measures, ["received_at"])
        partitioned_df = write_by_day(history_df, temp_folder.path, "received_at")
        # If there are no readings, apply an empty load so the table still gets a schema.
        for (epoch_day,) in sorted(partitioned_df.select(day).distinct().collect()) or [
            (0,)
        ]:
            load_df = partitioned_df.filter(day == epoch_day).drop("received_date")
            target_table = _upsert_daily_load(load_df, table, keys, measures, seconds)
    return target_table.read(spark)


def _get_closed_windows(windows: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return windows that end by the latest event time in ``history_df``, in the table's schema."""
    is_closed = F.col("window_end") <= get_max_timestamp(history_df, "event_time")
    return with_window_hour(windows.filter(is_closed))


def store_live_windows(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> None:
    """Batch-write the closed windows the streaming job would produce from these typed readings."""
    with storage.staging(readings.sparkSession) as stage:
        history_df = stage(filter_valid_readings(readings, keys, measures))
        with_clock_df = with_coarse_clock(history_df, windows, materialize=stage)
        live_df = sliding_means(
            with_clock_df,
            keys,
            windows,
            measures,
            [last_arrival_aggregate()],
            F.col(CLOCK),
        )
        open_window_table(table, keys).write(_get_closed_windows(live_df, history_df))


def repair_windows(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Upsert the closed windows that are missing or incomplete in the streaming job's table.

    Returns the corrections with the ``live_count`` they replace and the ``action`` taken.
    Other windows are not written, and the repair is idempotent.
    """
    history_df = filter_valid_readings(readings, keys, measures)
    complete_df = _get_closed_windows(
        sliding_means(history_df, keys, windows, measures, [last_arrival_aggregate()]),
        history_df,
    )
    target_table = open_window_table(table, keys, complete_df.schema)
    stored_df = target_table.read(readings.sparkSession)
    live_df = stored_df.select(
        *WINDOW_BOUNDS, *keys, F.col("window_count").alias("live_count")
    )
    live_count = F.zeroifnull("live_count")
    action = F.when(live_count == 0, "insert").otherwise("update")
    undercounted_df = complete_df.join(live_df, [*WINDOW_BOUNDS, *keys], "left").filter(
        F.col("window_count") > live_count
    )
    corrections_df = storage.stage(
        undercounted_df.withColumns({"live_count": live_count, "action": action})
    )
    target_table.write(corrections_df.select(*complete_df.columns))
    return corrections_df
