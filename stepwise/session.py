"""Session defaults and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stepwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings the library's jobs are tuned for.

    AQE stays on so shuffles coalesce and skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a path every executor can reach (HDFS, S3, ...).
    It is read from the session; the library never invents one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder below the checkpoint root for tables a job writes itself."""
    pieces = [checkpoint_root(spark), "stepwise"]
    pieces += [part.strip("/") for part in parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def materialize(df):
    """Compute ``df`` once, save it in the checkpoint folder and return a
    DataFrame reading the saved copy: later jobs start from the saved rows
    (short plans, nothing recomputed, and safe when executors are lost)."""
    from pyspark import StorageLevel
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def spread(df, *keys: str):
    """Hash-partition ``df`` by ``keys`` over every task slot of the cluster.

    Used before per-row heavy work (scoring a wide model): the inputs are
    often small in bytes, so adaptive execution would otherwise coalesce them
    into a handful of tasks. An explicit partition count is kept as given; it
    never falls below the shuffle partitions, as few executors may be up yet."""
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
