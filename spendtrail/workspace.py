"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendtrail import storage


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spendtrail-"))
    return configured_dir or sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that is deleted on application exit, and return its path."""
    return storage.TemporaryFolder(spark, get_checkpoint_dir(spark), prefix).path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize `df` to a reliable checkpoint so that plans can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` with `df` and return a DataFrame that reads it back."""
    if storage.is_input_folder(df, folder):
        raise ValueError(
            f"Writing to {folder} would destroy the job's own input; choose another folder"
        )
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint_dataframe`, but write Parquet so Spark has size statistics for planning broadcast joins."""
    return save_table(df, create_scratch_folder(df.sparkSession, prefix))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with size statistics, which one built directly from a list of tuples would lack."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
