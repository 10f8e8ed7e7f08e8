"""Session settings and the shared work folder.

Jobs that persist tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder is shared storage
(HDFS, S3, ...), so every executor can read what another one wrote and a
lost executor never loses committed output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. ANSI mode stays on (Spark's default); time
# text carries its own zone, and results are reported in UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs depend on (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    On a cluster it raises if the session names none: a job must not fall
    back to a machine-local folder there. A local-mode session without one
    gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            # A local-mode application runs on one machine, so a local
            # folder is visible to every executor thread.
            import tempfile

            root = tempfile.mkdtemp(prefix="kosar-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/checkpoints) before running kosar jobs"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's tables below the checkpoint root."""
    return f"{checkpoint_root(spark)}/kosar/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kosar`` importable in Python workers, once per application.

    Python tasks (the BPR block trainer) unpickle functions defined in this
    package, so the executors need it on their path. This does what
    ``spark-submit --py-files`` does: zip the package on the driver and let
    Spark distribute it. A cluster with kosar installed loses nothing.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="kosar-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, sized by the user for the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df, *keys: str):
    """Hash-partition ``df`` on ``keys`` into the session's shuffle partitions.

    Used before a step that multiplies rows (a cross join with the
    catalogue, sampled draws): the input is small, so adaptive execution
    would coalesce its shuffle into very few tasks, and the expanded rows
    would then be produced and sorted by those few. An explicit partition
    count is left as it is. It is one more than the session's: Spark drops a
    repartitioning that equals the one ``df`` has from a join or grouping on
    the same keys, and would coalesce that one.
    """
    return df.repartition(shuffle_partitions(df.sparkSession) + 1, *keys)
