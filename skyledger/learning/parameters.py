"""JSON persistence for small sets of model parameters."""

import json
from dataclasses import asdict, dataclass
from typing import TypeVar

from skyledger.sources.folders import Folder

Kind = TypeVar("Kind", bound="Parameters")


@dataclass(frozen=True)
class Parameters:
    """Base dataclass that is serialized to ``<ClassName>.json`` in a folder."""

    @classmethod
    def load(cls: type[Kind], folder: Folder) -> Kind:
        return cls(**json.loads(folder.read_text(f"{cls.__name__}.json")))

    def save(self, folder: Folder) -> None:
        folder.write_text(f"{type(self).__name__}.json", json.dumps(asdict(self)))
