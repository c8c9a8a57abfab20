"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import functools
import itertools
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tagtide.session import is_local

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_folder(spark).rstrip('/')}/tagtide/{label}-{uuid.uuid4().hex}"


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. `path` must not exist."""
    df.write.parquet(path, partitionBy=partition_by)
    reloaded = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded.select(*df.columns) if partition_by else reloaded


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, label))


def materialize_counted(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or those matching `condition`, in the same pass."""
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    materialized = materialize(df.observe(observation, count.alias("rows")), label)
    return materialized, observation.get["rows"]


class DoubleBuffer:
    """Two alternating scratch folders for a loop where each iteration reads the previous result."""

    def __init__(self, spark: SparkSession):
        self._folders = itertools.cycle(
            [new_scratch_path(spark, "step") for _ in range(2)]
        )

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df`, overwriting the result from two iterations ago, and read it back."""
        folder = next(self._folders)
        df.write.parquet(folder, mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tagtide-')}"
