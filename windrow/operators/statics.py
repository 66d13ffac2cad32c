"""Static reference data for projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATIC_FIELDS = ("static_id", "site_name", "site_kind", "elevation_m")


def get_latest_statics(revisions_df: DataFrame) -> DataFrame:
    """Return each project's latest revision, so that joining it never duplicates readings.

    A null ``updated_at`` sorts as oldest; ties are broken by the greatest ``static_id``.
    """
    latest = F.max_by(F.struct(*STATIC_FIELDS), F.struct("updated_at", "static_id"))
    valid_df = revisions_df.filter(F.col("project_guid").isNotNull())
    return (
        valid_df.groupBy("project_guid")
        .agg(latest.alias("_row"))
        .select("project_guid", "_row.*")
    )
