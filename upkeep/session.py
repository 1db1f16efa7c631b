"""Session helpers: building a local session and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Rows that one task of a chain of ordered scans sorts at most, unless a single key has more.
ROWS_PER_TASK = 500_000


def local_session(app: str = "upkeep", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    Clusters should build their own session; this is for tests and one-machine runs.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage written tables put their files below it, so
    that every executor sees them and they survive the loss of an executor.
    Only a local session without the setting gets a fresh folder of its own,
    since there the machine is the whole cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="upkeep-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def materialize(df, purpose: str):
    """Compute ``df`` once into Spark's reliable checkpoint folder; ``purpose`` names the stage in job descriptions.

    Cuts the lineage of a multi-stage plan: a lost executor does not recompute
    the stages before it, and plans built from several joins of the same frame
    stay small.  Spark removes the files of frames that are no longer used when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is true.
    """
    checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    context.setLocalProperty("spark.job.description", purpose)
    try:
        return df.checkpoint()
    finally:
        context.setLocalProperty("spark.job.description", None)


def spread(df, size: int, *keys: str):
    """``df``, which has about ``size`` rows, dealt by ``keys`` over as many tasks as keep each one's sorts small.

    Without it a large table has as many tasks as a small one, and each scan of a chain sorts a share that grows with the table.
    A small ``df`` is returned as it is.
    """
    tasks = -(-size // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def workers_can_import(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed on them.

    Adds the package's parent folder to the worker ``PYTHONPATH`` carried by
    the context's UDF environment.  On a cluster where the package is
    installed, the extra entry is simply unused.
    """
    import os

    import upkeep

    root = os.path.dirname(os.path.dirname(os.path.abspath(upkeep.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])
