"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def build_session(master: str | None = None, app_name: str = "staylens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    On a cluster the master, memory and shuffle partitions come from the
    submitting environment; ``master`` and ``shuffle_partitions`` are meant for
    local runs and tests. Adaptive execution stays on so partition counts,
    join strategies and skewed partitions are re-planned at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. It must be set on a cluster, where a
    machine-local folder would not survive the loss of an executor. A session that runs on
    this machine alone gets a temporary folder if it names none.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into ``spark.checkpoint.dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of a costly plan, written once to shared storage for steps that read them several times."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows in a part of ``dealt`` rows, so that a task takes the same memory however long a table is.
DEALT_ROWS = 400_000


def dealt(df: DataFrame, *columns: str, rows: int = DEALT_ROWS) -> DataFrame:
    """The rows in parts of about ``rows`` at most, those with equal ``columns`` together.

    There are at least ``spark.sql.shuffle.partitions`` parts. Left to choose, Spark joins parts by
    their compressed size. Repetitive rows shrink so well that a task would then get far more of
    them than fit its memory."""
    fewest = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(fewest, -(-df.count() // rows)), *columns)


def dealt_by(df: DataFrame, key: str, *columns: str, rows: int = DEALT_ROWS) -> tuple[DataFrame, list[str]]:
    """``dealt`` rows, but those of one ``key`` stay together, so that a later step that groups by it moves little.

    The rows of a key that has very many are split in pieces by their ``columns``. Returns the rows
    and the names of what to group by, so that equal rows meet without being moved again."""
    fewest, most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), max(rows // 8, 1)
    large = F.collect_list(F.when(F.col("_n") > most, F.struct(key, F.ceil(F.col("_n") / most).alias("_pieces"))))
    found = df.groupBy(key).agg(F.count("*").alias("_n")).agg(F.sum("_n").alias("n"), large.alias("large")).first()
    parts = max(fewest, -(-(found.n or 0) // rows))
    if not found.large:
        return df.repartition(parts, key), list(columns)
    # There are at most as many such keys as pieces.
    pieces = df.sparkSession.createDataFrame(found.large, StructType([StructField("_key", df.schema[key].dataType), StructField("_pieces", LongType())]))
    piece = F.coalesce(F.pmod(F.xxhash64(*columns), F.col("_pieces")), F.lit(0)).alias("_piece")
    split = df.join(F.broadcast(pieces), F.col(key).eqNullSafe(F.col("_key")), "left").select(*df.columns, piece)
    return split.repartition(parts, key, "_piece"), [*columns, "_piece"]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can address a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
