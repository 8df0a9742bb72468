"""Writing model tables and locating shared storage.

Output tables are plain Parquet folders addressed by path; writing one replaces it, so re-running a
job gives the same table instead of appending to it. Intermediate results that must outlive their
lineage go to the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Overwrites the table at ``path`` with ``df`` and returns the table as read back."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_names(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder; nothing if it is missing. Any other trouble with the storage is raised."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def folder_has_files(spark: SparkSession, path: str) -> bool:
    return bool(_file_names(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table. Only a missing or empty folder counts as none: taking storage
    trouble for a new table would replace the stored one."""
    # A write that was stopped leaves only hidden files behind; a partition's folder is never hidden.
    return any("=" in name or not name.startswith(("_", ".")) for name in _file_names(spark, path))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir``, else from the folder already set on the context. There is
    no silent fallback to a machine-local folder: on a cluster that would lose data with its
    executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0] if _looks_generated(current) else current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _looks_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the configured directory.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable, using the session's configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and truncates its plan.

    Used by iterative jobs whose plans would otherwise grow with every round; a reliable
    checkpoint survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, key: str) -> DataFrame:
    """Writes ``df`` as a Parquet staging table in the shared checkpoint folder and reads it back.

    Cuts the lineage like ``checkpoint()`` but computes ``df`` only once and stores it columnar.
    The staging folder is named by ``key`` and replaced on every call with that key, so callers
    must use a key of their own per table they stage for.
    """
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    path = f"{checkpoint_root(df.sparkSession)}/tillroll/staging/{digest}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for a job's state under the shared checkpoint folder.

    The folder is keyed by the job name and its input paths, so re-running a job on the same input
    finds its own state again, and runs over different inputs never share state.
    """
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tillroll/{job}/{digest}"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where model tables are written by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
