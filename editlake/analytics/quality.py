"""Data quality metrics for the stored Silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.clock import utc_date
from editlake.functions.edits import all_not_null
from editlake.schemas import KAFKA_POSITION_COLUMNS, EDIT


def daily_profile(stored_silver: DataFrame) -> DataFrame:
    """Report replayed rows, resent events, empty rows from malformed JSON and missing key fields per day.

    Rows are projected to flags and IDs before the first shuffle, so titles and edit summaries are never shuffled.
    """
    flags = {
        "empty_records": F.expr(" AND ".join(f"{name} IS NULL" for name in EDIT.names)),
        "missing_title": _is_missing("article_title"),
        "missing_editor": _is_missing("editor_name"),
        "missing_server": _is_missing("server_name"),
        "missing_size": (F.col("change_type") == "edit")
        & F.col("size_change").isNull(),
    }
    event_key = ("server_name", "event_id")
    flagged = stored_silver.withColumns({"dt": utc_date("kafka_timestamp"), **flags})
    records = flagged.groupBy(*KAFKA_POSITION_COLUMNS, "dt", *event_key, *flags).agg(
        F.count("*").alias("copies")
    )
    return records.groupBy("dt").agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("records"),
        *(F.count_if(name).alias(name) for name in flags),
        (F.count_if(all_not_null(*event_key)) - F.count_distinct(*event_key)).alias(
            "resent_records"
        ),
    )


def _is_missing(col_name: str) -> Column:
    return F.col(col_name).isNull() | (F.col(col_name) == "")
