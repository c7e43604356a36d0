"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read the table it
replaces. Instead, each commit here writes Parquet to a new folder under ``data/``, then publishes a small
manifest under ``versions/`` listing the table's current folders. A job that fails before publishing
leaves the previous version active. Nothing is ever deleted, and a table supports one writer at a time.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from daymark.session import in_own_session
from daymark.sources.files import Folder

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


class StoredTable:
    """A versioned Parquet table at ``path``.

    ``partition_by`` is an integer SQL expression over the table's columns with at most a few thousand distinct
    values, such as ``year(calendar_date)``. A commit rewrites only the affected partitions. An existing
    table keeps its original partition expression. If ``schema`` is given, a table that has not been
    written yet reads as empty. ``write_settings`` are SQL settings applied only to this table's writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str = "0",
        write_settings: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._write_settings = write_settings or {}
        self._schema_when_new = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.root
        self._version = {
            "number": 0,
            "partition_by": partition_by,
            "folders": {},
            "progress": None,
        }
        if latest_manifest := self._folder.last_name("versions/*.json"):
            self._version = json.loads(
                self._folder.read_text(f"versions/{latest_manifest}")
            )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._version["number"] > 0

    @property
    def progress(self) -> Any:
        """The input checkpoint recorded by the last write, committed atomically with its data."""
        return self._version["progress"]

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value."""
        return expr(self._version["partition_by"])

    def folders(self, partitions: Iterable[int] | None = None) -> list[str]:
        """Return the current version's data folders, optionally limited to the given partitions."""
        folders_by_partition = self._version["folders"]
        selected_partitions = (
            folders_by_partition if partitions is None else map(str, partitions)
        )
        return [
            f"{self.path}/{folder}"
            for partition in selected_partitions
            for folder in folders_by_partition.get(partition, [])
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version. The result is unaffected by later commits."""
        schema = (
            StructType.fromJson(self._version["schema"])
            if self.exists
            else self._schema_when_new
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if folders := self.folders(partitions):
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        # The limit tells the optimizer that the table is empty.
        return self.spark.createDataFrame([], schema).limit(0)

    def superseded_folders(self) -> list[str]:
        """Return data folders not in the current version, for a retention policy to delete while no job is writing."""
        write_ids = self._folder.names("data/*")
        all_folders = (
            f"data/{write_id}/{name}"
            for write_id in write_ids
            for name in self._folder.names(f"data/{write_id}/*=*")
        )
        return sorted(
            {f"{self.path}/{folder}" for folder in all_folders} - set(self.folders())
        )

    def expose_as(self, view_name: str) -> None:
        """Register a catalog view of the table for SQL readers. Every later commit, by any writer, refreshes it."""
        if view_name not in self._views:
            updated_manifest = {**self._version, "views": [*self._views, view_name]}
            if self.exists:
                self._commit(updated_manifest)
            else:
                self._version = updated_manifest
        elif self.exists:
            self._point_views()

    @property
    def _views(self) -> list[str]:
        return self._version.get("views", [])

    def _point_views(self) -> None:
        schema = StructType.fromJson(self._version["schema"])
        partitions_by_path = defaultdict(list)
        for folder in self.folders():
            write_path, _, partition = folder.rpartition(f"/{_PARTITION_COLUMN}=")
            partitions_by_path[write_path].append(partition)
        columns = ", ".join(map(_quote_identifier, schema.names))
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{_quote_identifier(write_path)} WHERE {_PARTITION_COLUMN} IN ({', '.join(partitions)})"
            for write_path, partitions in partitions_by_path.items()
        )
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in schema
        )
        for view_name in self._views:
            quoted_name = ".".join(map(_quote_identifier, view_name.split(".")))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted_name} AS {query or f'SELECT {null_columns} WHERE false'}"
            )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df, {}, progress)

    def replace_partitions(
        self, partitions: Iterable[int], df: DataFrame, progress: Any = None
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        dropped_partitions = set(map(str, partitions))
        retained_folders = {
            partition: folders
            for partition, folders in self._version["folders"].items()
            if partition not in dropped_partitions
        }
        self._publish(df, retained_folders, progress)

    def append(self, df: DataFrame, progress: Any = None) -> None:
        """Append ``df`` without rewriting existing data."""
        self.replace_partitions([], df, progress)

    def compact(self) -> None:
        """Compact partitions that appends have spread across multiple folders, preserving rows and progress."""
        fragmented_partitions = [
            partition
            for partition, folders in self._version["folders"].items()
            if len(folders) > 1
        ]
        self.replace_partitions(
            fragmented_partitions,
            self._gathered(self.read(fragmented_partitions)),
            self.progress,
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value. Without this shuffle, every task would write a small file to every partition."""
        return (
            df.withColumn(_PARTITION_COLUMN, self.partition)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _publish(
        self, df: DataFrame, retained_folders: dict[str, list[str]], progress: Any
    ) -> None:
        data_folder = f"data/{uuid.uuid4().hex}"
        with in_own_session(
            df.withColumn(_PARTITION_COLUMN, self.partition), self._write_settings
        ) as output_df:
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/{data_folder}"
            )
        folders = dict(retained_folders)
        for name in self._folder.names(f"{data_folder}/{_PARTITION_COLUMN}=*"):
            partition = name.removeprefix(f"{_PARTITION_COLUMN}=")
            folders[partition] = [
                *retained_folders.get(partition, []),
                f"{data_folder}/{name}",
            ]
        self._commit(
            {
                **self._version,
                "folders": folders,
                "progress": progress,
                "schema": df.schema.jsonValue(),
            }
        )

    def _commit(self, manifest: dict[str, Any]) -> None:
        manifest = {**manifest, "number": self._version["number"] + 1}
        self._folder.publish_text(
            f"versions/{manifest['number']:010d}.json", json.dumps(manifest)
        )
        self._version = manifest
        if self._views:
            self._point_views()
        logger.info("Published version %d of %s", manifest["number"], self.path)
