"""Publish plain Parquet copies of stored tables at stable paths.

A copy is staged alongside the table's versions, then swapped in with two renames. Readers see
either one complete version or, between the renames, no directory. Object stores rename file by
file, so readers there may see a partial version, but never a mix of two.
"""

import uuid

from playshelf.sources.folder import Folder
from playshelf.sources.stored import StoredTable

_VERSION_FILE = "_VERSION"


def publish_copy(table: StoredTable, path: str) -> None:
    """Publish the table's current version to `path`, unless it is already up to date.

    The previous copy is retained and subsequently listed by `table.unused_folders`.
    """
    spark = table.spark
    version = ",".join(table.version())
    published_dir = Folder(spark, path)
    if (
        published_dir.has(_VERSION_FILE)
        and published_dir.read_text(_VERSION_FILE) == version
    ):
        return
    staging_path, backup_path = (
        f"{table.path}/write-{uuid.uuid4().hex}" for _ in range(2)
    )
    table.read().write.parquet(staging_path)
    if published_dir.exists():
        published_dir.move_to(backup_path)
    try:
        Folder(spark, staging_path).move_to(path)
    finally:
        if not published_dir.exists() and Folder(spark, backup_path).exists():
            Folder(spark, backup_path).move_to(path)
    published_dir.create_text(_VERSION_FILE, version)
