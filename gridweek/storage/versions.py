"""Atomic, versioned publishing.

Every write goes to a new numbered folder and is committed only once its ``manifest.json`` exists.
Readers use the highest committed version. An interrupted run therefore has no visible effect, and a
rerun replaces a result without modifying files that concurrent readers may still be using.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridweek.storage.paths import Location, OwnFolder

_VERSION_PREFIX = "version-"
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Version:
    """A version's folder and the manifest that describes it."""

    folder: Location
    manifest: dict

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write a Parquet table into this version and record its schema in the manifest."""
        df.write.parquet((self.folder / name).path)
        self.manifest.setdefault("tables", {})[name] = df.schema.toDDL()

    def read_table(self, name: str) -> DataFrame:
        schema = self.manifest["tables"][name]
        return self.folder.spark.read.schema(schema).parquet((self.folder / name).path)


def list_version_folders(root: Location) -> list[Location]:
    """List all version folders, including uncommitted ones, oldest first."""
    return [root / name for name in root.names(_VERSION_PREFIX)]


def version_number(folder: Location) -> int:
    return int(folder.name.removeprefix(_VERSION_PREFIX))


def begin_version(root: Location) -> OwnFolder:
    """Create the next version's folder. If two writers race for the same version, at most one succeeds."""
    existing_versions = map(version_number, list_version_folders(root))
    return (
        root / f"{_VERSION_PREFIX}{max(existing_versions, default=0) + 1:08d}"
    ).create_folder()


def commit_version(folder: Location, manifest: dict) -> None:
    """Commit a version by writing its manifest. Call this only after all its other files are written."""
    (folder / _MANIFEST_FILE).write_json(manifest)


def get_current_version(root: Location) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    for folder in reversed(list_version_folders(root)):
        manifest_file = folder / _MANIFEST_FILE
        if manifest_file.exists():
            return Version(folder, manifest_file.read_json())
    return None
