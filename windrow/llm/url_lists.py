"""Point-in-time matching of URL captures against blocklists and allowlists, as of fetch time.

Domain ownership changes, so a current list is unreliable for an old crawl. Each list is therefore
supplied as a change log, with one row per timestamped change:

| Column         | Meaning                                                                     |
|----------------|-----------------------------------------------------------------------------|
| `list_name`    | The list, such as a category or a publisher                                 |
| `pattern`      | `example.com` or `example.com/forum`: covers subdomains and deeper paths    |
| `action`       | `block`, `allow` or `remove`; it replaces the list's earlier entry          |
| `effective_at` | When the change took effect                                                 |
| `expires_at`   | When the entry expires unless renewed; null or a missing column means never |

This module uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.frames import get_unused_column_name
from windrow.operators.skew import salted_join, salt_hot_keys
from windrow.storage import stage

# In ascending precedence, to break ties between changes to an entry at the same timestamp.
_ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)

_VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_until")


def _labels(url: Column | str) -> Column:
    """Return the lower-cased labels of a URL's host, excluding empty labels and wildcards."""
    labels = F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.")
    return F.array_remove(F.array_remove(labels, ""), "*")


def _extract_path_segments(url: Column | str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _format_pattern(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log into the intervals during which a list blocks or allows a pattern.

    ``valid_from`` is inclusive; ``valid_until`` is exclusive, and null for an open-ended interval.
    Contiguous renewals are merged, and intervals for the same list and pattern never overlap.
    Changes without a host, a timestamp or a known action are ignored. The rest are deduplicated
    by aggregating first, so a pattern's history has at most one row per release of its list.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    action = F.lower(F.trim("action"))
    changes = entries.select(
        F.col("list_name").cast("string"),
        _labels("pattern").alias("labels"),
        _extract_path_segments("pattern").alias("segments"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(_ACTIONS)), action).alias("precedence"),
            expiry.isNull().alias("lasting"),
            expiry.cast("timestamp").alias("expires_at"),
            action.alias("action"),
        ).alias("change"),
    ).filter(
        (F.size("labels") > 0)
        & F.isnotnull("valid_from")
        & (F.col("change.precedence") > 0)
    )

    entry_keys = ["list_name", "labels", "segments"]
    entry_window = Window.partitionBy(*entry_keys).orderBy("valid_from")
    same_action = F.lag("action").over(entry_window) == F.col("action")
    is_renewal = same_action & (
        F.lag("valid_until").over(entry_window) == F.col("valid_from")
    )
    return (
        changes.groupBy(*entry_keys, "valid_from")
        .agg(F.max("change").alias("change"))
        .select(*entry_keys, "valid_from", "change.action", "change.expires_at")
        .withColumn(
            "valid_until",
            F.least(F.lead("valid_from").over(entry_window), "expires_at"),
        )
        .withColumn("is_renewal", F.coalesce(is_renewal, F.lit(False)))
        .withColumn("spell", F.count_if(~F.col("is_renewal")).over(entry_window))
        .filter((F.col("action") != "remove") & _is_before_expiry(F.col("valid_from")))
        .groupBy(*entry_keys, "action", "spell")
        .agg(
            F.min("valid_from").alias("start"),
            F.max_by("valid_until", "valid_from").alias("end"),
        )
        .select(
            "list_name",
            _format_pattern("labels", "segments").alias("pattern"),
            F.size("labels").alias("host_depth"),
            F.size("segments").alias("path_depth"),
            (F.col("action") == "block").alias("blocked"),
            F.col("start").alias("valid_from"),
            F.col("end").alias("valid_until"),
        )
    )


def _is_before_expiry(timestamp: Column) -> Column:
    return F.isnull("valid_until") | (timestamp < F.col("valid_until"))


def _explode_candidate_patterns(
    visits: DataFrame, max_host_depth: int, max_path_depth: int
) -> DataFrame:
    """Explode each visit into one row per pattern matching its URL, up to the given depths."""
    label_counts = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max_host_depth))
    )
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_path_depth))
    )
    suffix = F.slice("labels", -F.col("label_count"), F.col("label_count"))
    return (
        visits.withColumns(
            {"labels": _labels("url"), "segments": _extract_path_segments("url")}
        )
        .filter(F.size("labels") > 0)
        .withColumn("label_count", F.explode(label_counts))
        .withColumn("segment_count", F.explode(segment_counts))
        .withColumn(
            "pattern",
            _format_pattern(suffix, F.slice("segments", 1, F.col("segment_count"))),
        )
        .select("visit", "fetched_at", "pattern")
    )


def _join_active_intervals(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to the interval active at fetch time in every list with its pattern.

    Lookups and intervals are sorted together, and each lookup takes the latest interval starting at
    or before it. It therefore matches at most one interval per list, however long the history is.
    """
    counts = lookups.groupBy("pattern").count()
    interval_starts = intervals.select(
        "pattern",
        "list_name",
        F.col("valid_from").alias("instant"),
        F.struct("*").alias("spell"),
    )
    lookups, interval_starts, join_keys = salt_hot_keys(
        lookups, interval_starts, ["pattern"], "visit", counts
    )
    matched = lookups.join(
        interval_starts.select(*join_keys, "list_name").distinct(), join_keys
    )
    as_of_window = (
        Window.partitionBy(*join_keys, "list_name")
        .orderBy("instant", F.isnull("spell"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        matched.withColumnRenamed("fetched_at", "instant")
        .unionByName(interval_starts, allowMissingColumns=True)
        .withColumn("spell", F.last("spell", ignorenulls=True).over(as_of_window))
        .filter(F.isnotnull("visit") & F.isnotnull("spell"))
        .select("visit", "instant", "spell.*")
        .filter(_is_before_expiry(F.col("instant")))
    )


def with_list_verdicts(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the matched ``list_name``, ``pattern``, ``valid_from``, ``valid_until``.

    Among the entries active at fetch time, the longest host takes precedence, then the longest
    path, then block over allow, then the first list by name. Hosts match case-insensitively and
    paths match exactly, by whole segments; scheme, user, port, query and fragment are ignored.
    A capture with no matching entry, or a null URL or timestamp, is not blocked and has nulls in
    the other columns. All rows are preserved, and columns with these five names are replaced.

    Empty lists block nothing. Lists do not need to fit in memory, and captures of a hot host or
    URL are spread across tasks to mitigate skew.
    """
    intervals = stage(build_validity_intervals(entries))
    max_host_depth, max_path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    url = F.col(url_col).cast("string")
    fetched_at = F.col(fetched_at_col).cast("timestamp")
    visit_key = F.unhex(
        F.sha2(F.concat(F.unix_micros(fetched_at), F.lit(" "), url), 224)
    )
    visits = captures.groupBy(visit_key, url, fetched_at).count()
    visits = stage(visits.toDF("visit", "url", "fetched_at", "count"))
    lookups = _explode_candidate_patterns(
        visits.dropna(), max_host_depth or 1, max_path_depth or 0
    )

    precedence = (
        -F.col("host_depth"),
        -F.col("path_depth"),
        ~F.col("blocked"),
        "list_name",
    )
    verdicts = (
        _join_active_intervals(lookups, intervals)
        .groupBy("visit")
        .agg(
            F.min_by(F.struct(*_VERDICT_COLUMNS), F.struct(*precedence)).alias(
                "verdict"
            )
        )
    )
    keyed = captures.select(visit_key.alias("visit"), F.struct("*").alias("capture"))
    counts = visits.groupBy("visit").agg(F.sum("count").alias("count"))
    joined = salted_join(
        keyed, verdicts, ["visit"], F.spark_partition_id(), "left", counts
    )
    verdict_col = get_unused_column_name(captures, "verdict")
    joined = joined.select("capture.*", F.col("verdict").alias(verdict_col))
    columns = {name: F.col(verdict_col)[name] for name in _VERDICT_COLUMNS}
    columns["blocked"] = F.coalesce(columns["blocked"], F.lit(False))
    return joined.withColumns(columns).drop(verdict_col)
