"""Intermediate tables of one run, joins by id against sides of a checked size, and passes over text in tasks."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.session import run_folder

# Bytes of an intermediate table, as stored, up to which it is copied to every task.
BROADCAST_BYTES = 2 << 20

# Whether Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Bits of the largest filter of hashed ids, and bits that one row of it holds, as powers of two.
FILTER_BITS, ROW_BITS = 26, 15

# Bytes of text in one Arrow batch. A task holds several copies of a batch, in the JVM and in Python.
BATCH_BYTES = 4 << 20


def release_memory() -> None:
    """Return freed memory of this Python process to the system."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):
        ctypes.CDLL(None).malloc_trim(0)


def give_back(rows: Iterator) -> Iterator:
    """Pass rows on, and return freed memory to the system after the last.

    Python workers live on from task to task, and would otherwise keep the most memory that any task has used.
    """
    try:
        yield from rows
    finally:
        release_memory()


def bound_batches(spark: SparkSession) -> None:
    """Have the session cut Arrow batches by bytes, so that long documents do not make them large."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class Workspace:
    """A fresh folder under the cluster's shared checkpoint folder for tables that one run writes and reads again.

    A written table cuts the lineage, so a lost executor costs only the tasks that run at the time.
    """

    def __init__(self, spark: SparkSession, name: str):
        bound_batches(spark)
        self.spark = spark
        self.folder = run_folder(spark, name)
        self.made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it read back; the shuffles behind it free their disk at once."""
        path = f"{self.folder}/{len(self.made)}-{name}"
        before = self.spark.conf.get(CLEAN_SHUFFLES, "false")
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _system(self, path: str):
        return self._path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def size(self, name: str) -> int:
        """Stored bytes of a table that this run wrote."""
        path = self.made[name]
        return self._system(path).getContentSummary(self._path(path)).getLength()

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer needs."""
        for name in names:
            path = self.made.pop(name)
            self._system(path).delete(self._path(path), True)
            self.made[f"{name} (deleted)"] = path

    def hint(self, df: DataFrame, name: str, most: int = BROADCAST_BYTES) -> DataFrame:
        """Mark a table of this run for broadcast if its stored size allows; else leave the join to a shuffle."""
        return F.broadcast(df) if self.size(name) <= most else df


    def _in_filter(self, df: DataFrame, key: str, ids: DataFrame, name: str) -> tuple[DataFrame, Column]:
        """A small table of bits that the hashes of ``ids`` set, and the test of a row of ``df`` against it."""
        bits = min(FILTER_BITS, max(ROW_BITS, (8 * ids.count()).bit_length()))

        def place(column: Column) -> Column:
            return F.pmod(F.xxhash64(column), F.lit(1 << bits))

        at = place(ids[ids.columns[0]])
        made = ids.select(at.alias("at")).groupBy(F.shiftright("at", ROW_BITS).alias("_part")).agg(
            F.bitmap_construct_agg(F.col("at") % (1 << ROW_BITS)).alias("_bits")
        )
        at = place(df[key])
        byte = F.substring("_bits", (F.shiftright(at, 3) % (1 << ROW_BITS - 3) + 1).cast("int"), F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("long")
        hit = F.floor(value / F.pow(F.lit(2), at % 8)) % 2 == 1
        return F.broadcast(self.save(made, f"{name}-filter")), (F.shiftright(at, ROW_BITS) == F.col("_part")) & hit

    def matching(self, df: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
        """Rows of ``df`` to join with table ``name`` of this run, whose ids are the column ``ids``: all that match, and few others.

        If the table is too large for broadcast, a join has to shuffle ``df``; this keeps most other rows out of it.
        """
        if self.size(name) <= BROADCAST_BYTES:
            return df
        return df.join(*self._in_filter(df, key, ids, name), "left_semi")

    def without(self, df: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
        """Rows of ``df`` whose key is not in the column ``ids`` of table ``name``; few but the matching ones are shuffled."""
        def exact(rows: DataFrame) -> DataFrame:
            return rows.join(self.hint(ids, name), rows[key] == ids[ids.columns[0]], "left_anti")

        if self.size(name) <= BROADCAST_BYTES:
            return exact(df)
        bits, hit = self._in_filter(df, key, ids, name)
        return df.join(bits, hit, "left_anti").union(exact(df.join(bits, hit, "left_semi")))


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of some rows of the driver; a struct within a row is a dict.

    It goes to the JVM as Arrow. Plain Python rows would start Python workers of their own on every executor.
    """
    kind = StructType.fromDDL(schema)
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(to_arrow_schema(kind))]
    return spark.createDataFrame(pa.table(columns, names=kind.names), kind)


def map_arrow(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` whose tasks return the memory that they used to the system when they end."""
    return df.mapInArrow(lambda batches: give_back(work(batches)), schema)


def map_batches(
    df: DataFrame, columns: list[Column], schema: str, work: Callable[[pa.RecordBatch], Iterator[dict]]
) -> DataFrame:
    """Run ``work`` on Arrow batches of the chosen columns; it yields columns of the new schema by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.RecordBatch.from_pydict(out) for batch in batches for out in work(batch))

    bound_batches(df.sparkSession)
    return map_arrow(df.select(*columns), run, schema)
