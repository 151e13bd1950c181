"""Session settings and shared storage locations.

Jobs that cut lineage or keep streaming state write under the cluster's checkpoint
folder (``spark.checkpoint.dir``), which must be shared storage on a cluster.  Only a
local session without that setting gets a fresh local folder, so tests run anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app: str = "flowlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew-join splitting, no UI,
    no constraint inference."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Constraint inference grows combinatorially with wide feature projections under
        # filters (model pipelines drop invalid rows after 31 derived features).
        "spark.sql.constraintPropagation.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Calendar days, hours and timestamp text are UTC in every job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="flowlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, which is set up if need be."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on whatever storage ``path`` names; an existing one stays as it is."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/flowlens/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI, for the few checks that list local files."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    """Create the parent folder of a local path; remote stores need no folders."""
    if "://" in path and not path.startswith("file:"):
        return
    os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)


def materialize(df, name: str, observe: list | None = None):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts lineage like a checkpoint, survives executor loss, and gives the optimizer
    the table's real size (a checkpoint keeps the estimate of the plan it replaced, and in
    an iterative job join estimates compound round after round).  Returns the DataFrame
    and its folder.  With ``observe`` (aggregate columns), also returns their values,
    computed while the rows are written rather than by another job."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if observe:
        from pyspark.sql import Observation

        seen = Observation(name)
        df.observe(seen, *observe).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path), path, seen.get
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever storage ``path`` names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def publish_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder that this run wrote its final name, in one step; fail if the name is taken."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(new_path)
    store = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(new.getParent())
    if store.exists(new) or not store.rename(old, new):
        raise FileExistsError(f"{new_path} was written by another run")
