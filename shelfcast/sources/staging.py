"""Crash-safe folder replacement: a failure at any point leaves a complete version readable.

The new version is written under a sibling ``_staging`` folder and renamed into place. The previous version
is kept under ``_outgoing`` during the swap and then moved to ``_retired``. Nothing is deleted; cleanup is
left to a retention job. Only one job at a time may replace a folder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from posixpath import join, split

from pyspark.sql import SparkSession

from shelfcast.sources.files import exists, list_names, move

_STAGING = "_staging"
_OUTGOING = "_outgoing"
_RETIRED = "_retired"


def _get_sibling_path(path: str, subdir: str) -> str:
    parent, name = split(path.rstrip("/"))
    return join(parent, subdir, name)


def _new_sibling_path(path: str, subdir: str) -> str:
    return f"{_get_sibling_path(path, subdir)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the current version's location: ``path``, or the outgoing folder if a job failed mid-swap."""
    outgoing_dir = _get_sibling_path(path, _OUTGOING)
    return (
        outgoing_dir
        if not exists(spark, path) and exists(spark, outgoing_dir)
        else path
    )


def _finalize_swap(spark: SparkSession, path: str) -> None:
    """Retire the outgoing version if the new one is in place; otherwise roll back to it."""
    if exists(spark, outgoing_dir := _get_sibling_path(path, _OUTGOING)):
        move(
            spark,
            outgoing_dir,
            _new_sibling_path(path, _RETIRED) if exists(spark, path) else path,
        )


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging folder that replaces ``path`` if the block exits without an error.

    The block can still read the existing data at ``path``.
    """
    staging_dir = _new_sibling_path(path, _STAGING)
    yield staging_dir
    _finalize_swap(spark, path)
    if exists(spark, path):
        move(spark, path, _get_sibling_path(path, _OUTGOING))
    move(spark, staging_dir, path)
    _finalize_swap(spark, path)
    spark.catalog.refreshByPath(path)


def list_stale_folders(spark: SparkSession, path: str) -> list[str]:
    """List retired versions and failed staging folders of ``path``, which are safe to delete while no job is writing."""
    parent_dirs = (_get_sibling_path(path, subdir) for subdir in (_RETIRED, _STAGING))
    return [
        f"{parent_dir}/{name}"
        for parent_dir in parent_dirs
        for name in sorted(list_names(spark, parent_dir))
    ]
