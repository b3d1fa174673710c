"""Table writers: conform to a declared schema, month layout, and snapshots."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Drop undeclared columns, add absent ones as NULL, order and cast as declared, and
    fail the job on a NULL in a required (non-nullable) column.

    The NULL check is a ``raise_error`` inside the projection, so it costs no extra pass.
    """
    cols = []
    for field in schema.fields:
        c = (F.col(field.name) if field.name in df.columns else F.lit(None)).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {field.name}"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


MONTH_COLUMN = "bid_month"
WRITERS_PER_MONTH = 8


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None, mode: str = "append",
                month_of: str | None = "bid_start", sort_by: str | None = "code") -> None:
    """Append or overwrite a Parquet table laid out by anchor month, sorted by code within.

    Overwriting with an empty frame empties the table. The month directory column is
    derived, so the data files hold exactly the declared columns.
    """
    out = conform(df, schema) if schema is not None else df
    writer_df = out
    partition_cols = []
    if month_of:
        writer_df = writer_df.withColumn(MONTH_COLUMN, F.date_format(F.col(month_of), "yyyy-MM"))
        partition_cols = [MONTH_COLUMN]
        # A month may hold most rows, so it is spread over several writers.
        spread = F.pmod(F.xxhash64(F.struct(*out.columns)), F.lit(WRITERS_PER_MONTH))
        writer_df = writer_df.repartition(MONTH_COLUMN, spread)
    if sort_by:
        writer_df = writer_df.sortWithinPartitions(*(partition_cols + [sort_by]))
    writer = writer_df.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`, without the layout column. With a
    schema, an emptied table (no data files) reads as zero rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, T.StringType())]))
    df = reader.parquet(path)
    if MONTH_COLUMN in df.columns:
        df = df.drop(MONTH_COLUMN)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_snapshot(df: DataFrame, table_root: str, **kwargs) -> str:
    """Write ``df`` as a new snapshot folder of a table and return its path.

    A path is never overwritten while it may be read; readers pick the newest committed
    snapshot, so a stopped write leaves the previous snapshot current.
    """
    name = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root.rstrip('/')}/{name}"
    write_table(df, path, mode="overwrite", **kwargs)
    return path


def latest_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed snapshot (one holding ``_SUCCESS``), or None."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_root.rstrip('/')}/{name}"
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def content_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and time of change of a file or folder."""
    fs, p = _fs(spark, path)
    total = fs.getContentSummary(p)
    return total.getLength(), total.getFileCount(), fs.getFileStatus(p).getModificationTime()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
