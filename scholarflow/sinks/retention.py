"""Find and vacuum a dataset's unreferenced files.

A job deletes only files that it wrote during the current run. Files from earlier runs are reported for the storage
owner to remove, so that a wrong path or corrupt manifest cannot cause data loss.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from scholarflow import filesystem
from scholarflow.sinks.manifests import CommitLog

# How long a reader may keep using a state's files after opening that state.
GRACE = timedelta(days=1)

_own_folders: set[str] = set()


@dataclass(frozen=True)
class CleanupResult:
    """The unreferenced paths that were ``removed``, and those from earlier runs that were ``left`` in place."""

    removed: tuple[str, ...] = ()
    left: tuple[str, ...] = ()

    def __add__(self, other: CleanupResult) -> CleanupResult:
        return CleanupResult(self.removed + other.removed, self.left + other.left)


def register_owned_folder(spark: SparkSession, new_folder: str) -> None:
    """Register a randomly named folder that this run is about to create, so that ``vacuum`` may delete it."""
    _own_folders.add(filesystem.qualify_path(spark, new_folder))


def find_unreferenced_paths(
    spark: SparkSession, dataset_folder: str, grace: timedelta = GRACE
) -> list[str]:
    """Return the paths not referenced by any manifest current within ``grace``, excluding in-progress writes."""
    referenced: set[str] = set()
    last_commit = 0
    for manifest in CommitLog(spark, dataset_folder).current_within(grace):
        referenced.update(part.path for part in manifest.parts)
        last_commit = max(last_commit, manifest.commit)
    partially_referenced = {
        path.partition("/")[0] for path in referenced if "/" in path
    }

    unreferenced = []
    for folder in filesystem.glob(
        spark, f"{filesystem.escape_glob(dataset_folder)}/{'[0-9]' * 8}-*-*"
    ):
        name = _basename(folder)
        if name in partially_referenced:
            files = filesystem.glob(spark, f"{filesystem.escape_glob(folder)}/part-*")
            unreferenced += [
                file for file in files if f"{name}/{_basename(file)}" not in referenced
            ]
        # A folder's name starts with its target commit number. Once that is taken, the folder can never be committed.
        elif name not in referenced and int(name.partition("-")[0]) <= last_commit:
            unreferenced.append(folder)
    return unreferenced


def vacuum(
    spark: SparkSession, dataset_folder: str, grace: timedelta = GRACE
) -> CleanupResult:
    """Delete the unreferenced paths written by this run and report the rest."""
    removed, skipped = [], []
    for path in find_unreferenced_paths(spark, dataset_folder, grace):
        if _own_folders.isdisjoint({path, path.rpartition("/")[0]}):
            skipped.append(path)
        else:
            fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            removed.append(path)
    return CleanupResult(tuple(removed), tuple(skipped))


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
