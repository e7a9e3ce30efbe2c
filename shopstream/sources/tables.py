"""Partitioned parquet tables: appended versions that readers reduce, and keyed upserts.

A table is a folder of parquet files partitioned by one column (a day, or a
hash bucket of the key).  Tables that streams write all day are append-only:
``append`` adds a batch's rows as new files, whatever the partition holds,
and the reader keeps one row per key (``pick_per_key``).  ``compact`` rewrites
the days that it is given with only those rows, once they are closed.

An upsert instead keeps one row per key in storage, chosen by an order
over columns (the smallest or the largest), and rewrites only the partitions
the batch touches:

1. the batch is reduced to its winner per key (partial aggregation first, so a
   hot key never gathers in one task);
2. the touched partition values are listed (days: a short list);
3. those partitions are read back (partition pruning), merged with the batch
   by the same rule, written to a staging folder, and copied over the table
   with dynamic partition overwrite.

The merge is a pure function of existing rows and batch rows, so applying the
same batch again changes nothing.  A key's partition value must not change
between versions (a device-day's day, an order's creation day, a bucket of the
key).  One writer per table; readers may briefly see a partition being copied.
On a table format with ``MERGE INTO`` the same rule becomes one statement.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop file system)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def as_struct_type(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (no type guessing of
    partition values); an absent table reads as empty."""
    st = as_struct_type(spark, schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], st)
    return spark.read.schema(st).parquet(path)


def scan_day(spark: SparkSession, path: str, schema: str | StructType, day_col: str, day: str) -> DataFrame:
    """One day of a day-partitioned table; the filter prunes to that folder."""
    return read_table(spark, path, schema).where(F.col(day_col) == day)


def scan_day_jdbc(spark: SparkSession, url: str, table: str, day_col: str, day: str,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """One day of a serving table over JDBC; the day filter is pushed to the
    database."""
    return spark.read.jdbc(url, table, properties=properties or {}).where(F.col(day_col) == day)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 largest: bool = False) -> DataFrame:
    """One row per key: the row smallest (or largest) by ``order``.

    The order columns come first in a struct holding the whole row, so the
    struct's own ordering (field by field, NULL lowest) decides; ties on the
    order columns fall to the remaining columns.  ``min``/``max`` aggregate
    partially before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_w"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in list(order) + rest]
                      ).select(*df.columns)


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values of a batch, for partition pruning.

    Only partition values reach the driver: days or buckets, a short list.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str,
                         partition_col: str | Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    (clustered(df, cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def clustered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Group rows by partition value before a partitioned write, so each value
    is written as a few files rather than one per task.  The rebalance lets
    AQE split a large value (a busy day) into several tasks and merge small
    ones, so no partition value lands in a single task."""
    return df.hint("rebalance", *cols)


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema: str | StructType,
           partition_col: str, keys: Sequence[str], order: Sequence[str],
           largest: bool = False, reduced: bool = False) -> list:
    """Merge ``batch`` into the table at ``path``; return the touched partitions.

    ``reduced`` says the batch already holds one row per key.
    """
    st = as_struct_type(spark, schema)
    columns = [f.name for f in st.fields]
    winners = batch.select(*columns)
    if not reduced:
        winners = pick_per_key(winners, keys, order, largest)
    winners = winners.persist()
    try:
        touched = touched_values(winners, partition_col)
        if not touched:
            return []
        if not path_exists(spark, path):
            # a new table: nothing to merge with, so write it in place
            clustered(winners, [partition_col]).write.partitionBy(partition_col).parquet(path)
            return touched
        existing = read_table(spark, path, st)
        part = F.col(partition_col)
        if partition_col not in keys:
            # a key may be stored under another partition than its new row's
            elsewhere = existing.select(*keys, partition_col).join(winners.select(*keys), list(keys), "left_semi")
            touched = sorted({*touched, *touched_values(elsewhere, partition_col)}, key=lambda v: (v is not None, v))
        present = [v for v in touched if v is not None]
        cond: Column = part.isin(present) if present else F.lit(False)
        if len(present) < len(touched):
            cond = cond | part.isNull()
        merged = pick_per_key(existing.where(cond).unionByName(winners), keys, order, largest)
        _replace(spark, merged, path, st, partition_col, touched)
        return touched
    finally:
        winners.unpersist()


def _replace(spark: SparkSession, rows: DataFrame, path: str, schema: StructType, partition_col: str,
             values: Sequence) -> None:
    """Replace the partitions ``values`` by ``rows``, which may read them: the rows are staged first."""
    with staged(spark, clustered(rows, [partition_col]), path, partition_col) as folder:
        new = spark.read.schema(schema).parquet(folder)
        overwrite_partitions(spark, new, path, partition_col)
        for value in {*values} - {*touched_values(new, partition_col)}:
            # every row has moved on: the partition is rewritten without rows
            (new.drop(partition_col).limit(0).coalesce(1).write.mode("overwrite")
             .parquet(f"{path.rstrip('/')}/{partition_col}={value}"))


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, path: str, *partition_cols: str) -> Iterator[str]:
    """Rows written to a folder of their own beside the table at ``path``, which goes afterwards.

    What is expensive to compute and feeds several outputs is computed once, and no executor has to keep it.
    """
    folder = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    try:
        rows.write.partitionBy(*partition_cols).parquet(folder)
        yield folder
    finally:
        remove_own_folder(spark, folder)


def append(rows: DataFrame, path: str, partition_col: str) -> None:
    """Add rows as new files to their partitions; files that are there stay as they are."""
    clustered(rows, [partition_col]).write.mode("append").partitionBy(partition_col).parquet(path)


def compact(spark: SparkSession, path: str, schema: str | StructType, partition_col: str, values: Sequence,
            winners: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the partitions ``values`` of an append-only table with the rows that ``winners`` keeps of them.

    Readers see the same table before and after.  Meant for days that writers have left.
    """
    st = as_struct_type(spark, schema)
    rows = winners(read_table(spark, path, st).where(F.col(partition_col).isin(list(values))))
    _replace(spark, rows.select(*st.fieldNames()), path, st, partition_col, values)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions`` tasks before heavy parsing; without a number
    they stay as they are read. Worth asking for when an input is one large row
    group; a table of many files needs no such shuffle."""
    return df.repartition(partitions) if partitions else df
