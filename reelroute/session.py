"""Session helpers: the shared folder for checkpoints and intermediate tables, and a local builder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


#: Writes the checkpoints of streams. On local disks Spark's default starts a process for every small file.
CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables: ``spark.checkpoint.dir``.

    Every executor must reach it, so a cluster's session has to name it. A local session without the
    setting uses a folder of this library inside its warehouse.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/reelroute_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


#: The folders made inside the present ``temporary_folders`` block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder for intermediate data in the shared folder."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid4().hex}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate data of the jobs inside the block when it ends, also after a failure.

    Results must be written before: they are read from that data. Without such a block it stays.
    """
    token = _made.set(made := [])
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df written once to the shared folder and read back.

    What follows starts from the written rows: a lost executor costs no recomputation, several
    readers share the work, and joins are planned by the table's real size and may split its
    skewed keys.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(
    cores: str | None = "*", app: str = "reelroute", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with settings suited to this library's jobs.

    ``cores`` runs locally on that many cores (``*`` for all); ``None`` keeps the master that
    ``spark-submit`` or the cluster defaults configure. ``checkpoint_dir`` sets the folder for
    checkpoints and intermediate tables.
    """
    builder = SparkSession.builder if cores is None else SparkSession.builder.master(f"local[{cores}]")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILES)
        .getOrCreate()
    )
