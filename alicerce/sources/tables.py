"""Read input tables with their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from alicerce import schemas
from alicerce.errors import MissingFilesError
from alicerce.functions.dates import from_epoch_micros


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, folder or glob pattern without schema inference."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingFilesError(f"no Parquet files at {path}") from error
        raise


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of :data:`alicerce.schemas.INPUT_TABLES` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), schemas.INPUT_TABLES[table])


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot files, filling null ``file_modified_at`` with the file's modification time."""
    file_mtime = from_epoch_micros("unix_micros(_metadata.file_modification_time)")
    return read_parquet(spark, path, schemas.SERIES_SNAPSHOTS).withColumn(
        "file_modified_at", expr(f"coalesce(file_modified_at, {file_mtime})")
    )
