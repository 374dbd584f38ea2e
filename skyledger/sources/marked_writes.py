"""Atomic writes using commit markers, for storage without atomic renames, such as object stores."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from skyledger.sources.folders import Folder

_METADATA_FILE = "facts.json"


@dataclass(frozen=True)
class CommittedWrite:
    """The data and metadata of a committed write."""

    folder: Folder

    @property
    def data(self) -> Folder:
        return self.folder / "data"

    def facts(self) -> dict[str, Any]:
        return json.loads(self.folder.read_text(_METADATA_FILE))


@dataclass(frozen=True)
class IdempotentWrites:
    """Named writes under ``root``, each committed at most once.

    Each attempt writes to its own folder, then commits by creating a marker file of the same name.
    The marker is empty, so it cannot be partially written. Uncommitted attempts are ignored.
    """

    root: Folder

    def finished(self) -> dict[str, CommittedWrite]:
        """Return the committed writes, ordered by name."""
        markers = (self.root / "done").names()
        return {
            marker.rpartition(".")[0]: CommittedWrite(self.root / marker)
            for marker in markers
        }

    def once(
        self, name: str, write_fn: Callable[[Folder], dict[str, Any] | None]
    ) -> CommittedWrite:
        """Run ``write_fn`` on a new folder and save its metadata, unless ``name`` is committed."""
        if committed := self.finished().get(name):
            return committed
        attempt = CommittedWrite(self.root / f"{name}.{uuid4().hex}")
        attempt.folder.write_text_in_place(
            _METADATA_FILE, json.dumps(write_fn(attempt.data), default=str)
        )
        (self.root / "done").write_text_in_place(attempt.folder.name, "")
        return attempt
