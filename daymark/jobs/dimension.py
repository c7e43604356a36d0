"""Job that publishes a single calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from daymark.operators.constraints import require_valid
from daymark.schema import COLUMN_NAMES
from daymark.sources.store import StoredTable


def write_calendar(
    df: DataFrame, path: str | None = None, table: str | None = None
) -> DataFrame:
    """Validate a calendar, write it as the target's new version, and return ``(target, rows_loaded)``.

    Rows are written to ``path``, by default under the session's warehouse directory. If ``table`` is given, a
    catalog view of that name is then pointed at them, so SQL readers always see either the old calendar or
    the new one. An invalid calendar raises an error and leaves the target unchanged.
    """
    if not (path or table):
        raise ValueError("Give a path, a table name or both")
    spark = df.sparkSession
    require_valid(df)
    target = StoredTable(
        spark, path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}"
    )
    target.replace(df.select(*COLUMN_NAMES).orderBy("calendar_date"))
    if table:
        target.expose_as(table)
    return target.read().agg(
        lit(table or path).alias("target"), count("*").alias("rows_loaded")
    )
