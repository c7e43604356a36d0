"""Enrich a stream with calendar columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.dimension import enrich
from daymark.spec import STANDARD_SPEC, CalendarSpec
from daymark.streaming.runner import create_stream_writer


class EnrichedStream:
    """Enriches a stream with the selected calendar columns and appends it to Parquet files under ``path``.

    The join is stateless, so late rows are enriched like any other. Spark's file sink logs the files of
    each batch, which guarantees exactly-once output across restarts.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        date_col: str,
        columns: Sequence[str],
        path: str,
        calendar: DataFrame | CalendarSpec = STANDARD_SPEC,
    ) -> None:
        self._enriched = enrich(stream_df, date_col, calendar, columns)
        self._path = path

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        return (
            create_stream_writer(self._enriched, self._path, every)
            .format("parquet")
            .start(f"{self._path}/rows")
        )

    def read(self) -> DataFrame:
        """Read the output of all committed batches."""
        return self._enriched.sparkSession.read.schema(self._enriched.schema).parquet(
            f"{self._path}/rows"
        )
