"""Making this package importable where Spark runs Python."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send the package to the session's Python workers, once per application.

    Operators whose functions run in Python workers call this, so that they work
    on clusters where the package is installed on the driver alone.
    """
    context = spark.sparkContext
    if context.applicationId in _shared_with:
        return
    package = Path(__file__).resolve().parent.parent
    archive = Path(tempfile.mkdtemp(prefix="barsmith-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shared_with.add(context.applicationId)
