"""Make this package importable in the Python workers of a cluster."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from trendlake.scratch import new_folder
from trendlake.sources import storage

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application.

    Called by the few steps that run Python on executors, so nothing has to be installed on the
    cluster. Skipped if the package was imported from a ZIP, which ``--py-files`` already shipped.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    zip_buffer.seek(0)
    folder = new_folder(spark, "package")
    zip_uri = f"{folder}/trendlake-{uuid.uuid4().hex}.zip"
    storage.make_folder(folder)
    storage.write_file_atomically(zip_uri, zip_buffer, drafts=folder)
    spark.sparkContext.addPyFile(zip_uri)
    _shipped_app_ids.add(app_id)
