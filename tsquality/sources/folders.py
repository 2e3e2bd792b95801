"""Replace a table's contents by swapping in a staging folder.

The old folder is renamed to PATH.leaving, the new one to PATH, and the old one finally to
PATH.replaced_ID as a backup. If the swap is interrupted, readers still see one complete version.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tsquality.workspace import generate_unique_name, resolve_hadoop_path


def resolve_table_folder(spark: SparkSession, path: str) -> str:
    """Return the table's current folder: `path`, or the old folder if `path` is missing mid-swap."""
    old_folder = _beside(path, "leaving")
    return (
        old_folder if not _exists(spark, path) and _exists(spark, old_folder) else path
    )


def new_staging_folder(path: str) -> str:
    """Return a unique sibling path for staging the table's new contents."""
    return _beside(path, generate_unique_name("next"))


def swap_table_folder(spark: SparkSession, path: str, complete: str) -> None:
    """Replace the table at `path` with the fully written staging folder `complete`."""
    finalize_swap(spark, path)
    if _exists(spark, path):
        _rename(spark, path, _beside(path, "leaving"))
    _rename(spark, complete, path)
    finalize_swap(spark, path)


def finalize_swap(spark: SparkSession, path: str) -> None:
    """Finish a pending swap: keep the old folder as a backup, or roll back to it if the new one is not in place."""
    old_folder = _beside(path, "leaving")
    if _exists(spark, old_folder):
        _rename(
            spark,
            old_folder,
            (
                _beside(path, generate_unique_name("replaced"))
                if _exists(spark, path)
                else path
            ),
        )


def _beside(path: str, suffix: str) -> str:
    return f"{path.rstrip('/')}.{suffix}"


def _exists(spark: SparkSession, folder: str) -> bool:
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.exists(path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, path = resolve_hadoop_path(spark, old)
    if not fs.rename(path, resolve_hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")
