"""Session settings and the shared work folder.

Jobs that write intermediate or exported files put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffle
# partitions and splitting skewed ones at run time), UTC session time, and
# Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "flightdeck",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above, for scripts and local runs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session. Only a local-mode session that names none
    (a laptop run or a test) gets a fresh local folder; on a cluster a
    machine-local folder would not be shared, so its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="flightdeck-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    Each call returns a different path, so reruns never collide and no run
    has to delete another's files.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """`df` computed now and saved in the shared checkpoint folder, lineage cut.

    Iterative jobs call this once per round, so their plans stay small and a
    lost executor never forces earlier rounds to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
