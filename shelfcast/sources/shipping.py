"""Distribute this package to executors so that Python workers can import it without installing it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from shelfcast.sources.folders import create_scratch_folder

PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and ship them to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has then already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_location = create_scratch_folder(spark) / f"{PACKAGE_DIR.name}-modules.zip"
    archive_location.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_location.uri())
    _shipped_contexts.add(sc)
