"""Versioned manifests that form a table's commit log.

Each commit adds a manifest that describes the whole table, so a reader needs only the latest.
A version can be created only once, so the second of two concurrent writers fails.
"""

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from fillscope.sources.files import Folder

_COMMITS_FOLDER = "_commits"

# Manifests are grouped into subfolders, so finding the latest takes two short directory listings.
_MANIFESTS_PER_SUBFOLDER = 1000


class StreamBatch(NamedTuple):
    """A micro-batch identifier. Batches arrive in order, so a table tracks only the latest."""

    stream: str
    number: int


BatchName = str | StreamBatch


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table. Version 0 means that the table does not exist yet.

    Attributes:
        version: The number of commits so far.
        schema: The table schema in Spark's JSON format.
        folders: The data folders, relative to the table root.
        applied: The committed batch names, and the latest batch number of each stream.
        notes: Custom metadata stored by the table class or the writing job.
    """

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, table: Folder) -> "Manifest":
        """Load the table's latest manifest."""
        for subfolder in reversed(table.names(_COMMITS_FOLDER)):
            if files := table.names(f"{_COMMITS_FOLDER}/{subfolder}"):
                return cls.numbered(table, int(files[-1].removesuffix(".json")))
        return cls()

    @classmethod
    def numbered(cls, table: Folder, version: int) -> "Manifest":
        """Load the manifest for the given version."""
        return (
            cls(**json.loads(table.read(_manifest_path(version)))) if version else cls()
        )

    def has(self, name: BatchName | None) -> bool:
        """Return whether the named batch has been committed."""
        return any(
            self.applied.get(key, -1) >= n for key, n in applied_entries(name).items()
        )

    def commit(self, table: Folder) -> None:
        """Commit this manifest. Raises if another writer has already committed its version."""
        try:
            table.create(_manifest_path(self.version), json.dumps(asdict(self)))
        except FileExistsError as error:
            raise concurrent_write_error(table) from error


def applied_entries(*names: BatchName | None) -> dict[str, int]:
    """Build the ``Manifest.applied`` entries that mark the named batches as committed."""
    return dict(
        name if isinstance(name, StreamBatch) else (name, 0) for name in names if name
    )


def concurrent_write_error(table: Folder) -> RuntimeError:
    """Build the error for a write based on a stale manifest."""
    return RuntimeError(
        f"Another job changed {table.path} meanwhile; run this one again"
    )


def _manifest_path(version: int) -> str:
    return f"{_COMMITS_FOLDER}/{version // _MANIFESTS_PER_SUBFOLDER:06d}/{version:09d}.json"
