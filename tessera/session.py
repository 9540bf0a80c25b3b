"""Session helpers: building a session and locating the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIR: dict[str, str] = {}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    join partitions are split at run time; the session time zone is pinned to UTC so
    that wall-clock timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIR:
        _LOCAL_WORK_DIR[app] = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORK_DIR[app] + "/checkpoints")
    return _LOCAL_WORK_DIR[app]


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """Path under the shared folder; ``unique`` appends a fresh run id."""
    segments = [shared_dir(spark), "tessera", *parts]
    if unique:
        segments.append(uuid.uuid4().hex[:12])
    return "/".join(segments)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size explicit repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder (set up first if the session has none
    and runs locally): the rows are computed once and later uses read them back."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
