"""Spark session setup and the shared checkpoint folder for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from findling.storage.folder import Folder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("findling")
    if master:
        builder = builder.master(master)
    return builder.config(map=_SESSION_DEFAULTS | (config or {})).getOrCreate()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Set up the ``spark.checkpoint.dir`` folder for ``DataFrame.checkpoint`` and return its path.

    The setting is optional only in local mode. On a cluster, a temporary folder would be
    lost with the executor that wrote to it.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder, _ = _create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession) -> str:
    """Create a subfolder of the checkpoint folder that is deleted when the application exits."""
    return create_removable_work_folder(spark)[0]


def create_removable_work_folder(
    spark: SparkSession,
) -> tuple[str, Callable[[], object]]:
    """Like ``create_work_folder``, but also return a callback that deletes the folder early."""
    return _create_temp_folder(spark, ensure_checkpoint_folder(spark))


def _create_temp_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], object]]:
    folder = Folder(spark, f"{parent}/findling-{uuid.uuid4().hex}")
    return folder.uri, folder.create_temporary()
