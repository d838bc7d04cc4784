"""Create and configure Spark sessions with the settings the jobs require."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from acervo.storage.folder import Folder
from acervo.storage.scratch import is_local, scratch_path

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key. Otherwise the whole document is rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit Arrow batch size: each batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution detect skew in shuffles with more than 2000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_session(
    name: str = "acervo", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and configure it for this library."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Configure an existing session for this library. This is idempotent."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # Streaming queries keep state files per shuffle partition, and the default is 200.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was loaded from an archive (`--py-files`)."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "code"))
    name = f"acervo-{uuid.uuid4().hex}.zip"
    folder.create(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
