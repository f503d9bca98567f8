"""Integrity checks for landed files. A valid Parquet footer doesn't rule out corrupt pages, so a full scan is needed."""

import logging
import re
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cordon import schemas
from cordon.sources.filesystem import Folder

log = logging.getLogger(__name__)

USABLE = "usable"
# Spark error conditions caused by invalid file contents. Other errors, such as cluster failures, are re-raised.
_CORRUPT_FILE_ERRORS = re.compile(
    r"FAILED_READ_FILE\.(?!FILE_NOT_EXIST)\w+|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA"
    r"|PARQUET_TYPE_\w+|COLUMN_ALREADY_EXISTS"
)


class FileInspectionResult(NamedTuple):
    source_file: str
    verdict: str
    row_count: int | None


def inspect_file(folder: Folder, name: str, service: str) -> FileInspectionResult:
    """Classify a monthly file or part-file directory as ``unreadable``, ``missing_column``, ``no_rows`` or ``usable``.

    Every value is decoded on the executors, but the values themselves are not validated.
    """
    scan_result = _scan_file(folder, name)
    if scan_result is None:
        return FileInspectionResult(name, "unreadable", None)
    columns, row_count = scan_result
    if not columns.issuperset(schemas.get_column_mapping(service).values()):
        return FileInspectionResult(name, "missing_column", row_count)
    return FileInspectionResult(name, USABLE if row_count else "no_rows", row_count)


def _scan_file(folder: Folder, name: str) -> tuple[set[str], int] | None:
    """Return the lowercase column names and row count, or ``None`` if the file is corrupt."""
    part_files = (
        [name]
        if folder.is_file(name)
        else [f"{name}/{part}" for part in folder.names(name)]
    )
    # Spark would silently skip zero-byte part files.
    if not part_files or any(folder.size_and_time(part)[0] == 0 for part in part_files):
        return None
    try:
        df = folder.spark.read.option("ignoreCorruptFiles", False).parquet(
            folder.path(name)
        )
        df.write.format("noop").mode("append").save()
        return {column.lower() for column in df.columns}, df.count()
    except (Py4JJavaError, PySparkException) as exc:
        corruption_match = _CORRUPT_FILE_ERRORS.search(str(exc))
        if corruption_match is None:
            raise
        log.warning("%s can't be read: %s", name, corruption_match.group())
        return None
