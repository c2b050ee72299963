"""Versioned output directories, such as exports and models, that are replaced atomically and never overwritten."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from failwatch.sources import files

_CURRENT_VERSION_FILE = "_current.json"
_VERSION_PREFIX = "version"

_published: dict[str, list[files.ManagedDirectory]] = {}


class VersionedOutput:
    """A directory of timestamped versions with a metadata file that points to the current one.

    Assumes a single writer. Readers see either the complete old version or the complete new one, even if the writer
    crashes. A version is visible only with the ``layout`` it was written with, which can be any JSON value.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: object = None):
        self._spark, self._layout = spark, layout
        self.folder = folder.rstrip("/")
        self._note = f"{self.folder}/{_CURRENT_VERSION_FILE}"

    def current(self) -> str | None:
        """Return the path of the current version, or ``None`` before the first commit or after ``withdraw``."""
        metadata = files.read_metadata(self._spark, self._note)
        if not metadata or metadata["layout"] != self._layout:
            return None
        path = f"{self.folder}/{metadata['version']}"
        return path if files.exists(self._spark, path) else None

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new version path, which is committed as current on success and deleted if the block raises.

        Of the versions published by this run, only the current one and, for in-flight readers, the previous one are kept.
        """
        version = files.ManagedDirectory(
            self._spark,
            self.folder,
            f"{_VERSION_PREFIX}-{datetime.now(UTC):%Y%m%dT%H%M%S}",
        )
        try:
            yield version.path
        except BaseException:
            version.remove()
            raise
        files.write_metadata(
            self._spark, self._note, {"version": version.name, "layout": self._layout}
        )
        published_versions = _published.setdefault(self.folder, [])
        published_versions.append(version)
        while len(published_versions) > 2:
            published_versions.pop(0).remove()

    def withdraw(self) -> None:
        """Unpublish the current version without deleting its files."""
        if files.read_metadata(self._spark, self._note):
            files.write_metadata(self._spark, self._note, None)

    def unused_folders(self) -> list[str]:
        """Return the paths of the versions that the metadata file does not reference."""
        current_version = (files.read_metadata(self._spark, self._note) or {}).get(
            "version"
        )
        versions = (
            name
            for name in files.list_directory(self._spark, self.folder)
            if name.startswith(f"{_VERSION_PREFIX}-")
        )
        return [f"{self.folder}/{name}" for name in versions if name != current_version]


def list_outputs(spark: SparkSession, parent: str) -> dict[str, VersionedOutput]:
    """Return the outputs directly under ``parent`` that have been committed at least once, keyed by name."""
    names = (
        name
        for name in files.list_directory(spark, parent)
        if files.exists(spark, f"{parent}/{name}/{_CURRENT_VERSION_FILE}")
    )
    return {name: VersionedOutput(spark, f"{parent}/{name}") for name in names}
