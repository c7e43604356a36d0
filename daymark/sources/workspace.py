"""Shared temporary storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="daymark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/daymark/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_and_reread(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling partition pruning on the ``partition_by`` columns.

    Use this instead of :func:`checkpoint` in loops. A checkpoint inherits the planner's size estimate, which
    each join multiplies until the number is so large that planning stalls. Rereading resets it to the actual size.
    """
    path = new_temp_path(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
