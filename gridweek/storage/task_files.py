"""Executor-side file I/O for layouts that Spark's built-in readers and writers do not support."""

import re
import uuid
from dataclasses import dataclass
from typing import Self

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

import gridweek
from gridweek.storage.paths import Location

# Pickle these helpers by value so that executors need PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(gridweek)

# On object stores a file becomes visible atomically on close, and a rename would copy it.
_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")


@dataclass(frozen=True)
class ExecutorFolder:
    """A shared folder identified by its full URI. It must be accessible through PyArrow on every executor."""

    uri: str

    @classmethod
    def of(cls, folder: Location) -> Self:
        return cls(re.sub(r"^s3[an]:", "s3:", folder.uri))

    def locate(self, name: str) -> tuple[FileSystem, str]:
        """Resolve a name relative to this folder to a file system and path."""
        file_system, root = FileSystem.from_uri(self.uri)
        return file_system, f"{root}/{name}"

    def names(self, subfolder: str, file_type: FileType) -> list[str]:
        """List the names of the entries of type ``file_type`` directly under ``subfolder``."""
        file_system, path = self.locate(subfolder)
        return [
            entry.base_name
            for entry in file_system.get_file_info(FileSelector(path))
            if entry.type == file_type
        ]

    def get(self, name: str) -> bytes:
        file_system, path = self.locate(name)
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def put(self, name: str, content: bytes) -> None:
        """Write a file atomically, even if two attempts of the same task run concurrently."""
        file_system, path = self.locate(name)
        staging_path = _get_staging_path(file_system, path)
        with file_system.open_output_stream(staging_path, compression=None) as stream:
            stream.write(content)
        _commit_file(file_system, staging_path, path)

    def copy(self, source: str, name: str) -> None:
        """Copy a file within this folder, with the same atomicity guarantee as ``put``."""
        file_system, path = self.locate(name)
        staging_path = _get_staging_path(file_system, path)
        file_system.copy_file(self.locate(source)[1], staging_path)
        _commit_file(file_system, staging_path, path)


def _get_staging_path(file_system: FileSystem, path: str) -> str:
    if file_system.type_name in _OBJECT_STORE_TYPES:
        return path
    parent = path.rpartition("/")[0]
    file_system.create_dir(parent)
    return f"{parent}/.{uuid.uuid4().hex}.draft"


def _commit_file(file_system: FileSystem, staging_path: str, path: str) -> None:
    if staging_path != path:
        file_system.move(staging_path, path)
