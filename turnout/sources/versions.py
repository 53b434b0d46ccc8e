"""Versioned output directories with atomic writes.

Each write goes to a new numbered subdirectory and becomes visible once its commit marker exists:

    games/version-000001-replace/_COMMITTED
    games/version-000002-append/_COMMITTED
    games/version-000003-append/              uncommitted write, ignored

The current snapshot is the latest `replace` plus all later appends. Nothing is overwritten or
deleted, so an interrupted job loses no data and concurrent readers are unaffected. Subdirectory
names avoid the partition format so that other tools do not read all versions as one dataset; point
those tools at the current subdirectory. There is no locking: use a single writer per directory.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from turnout.sources.files import Location

APPEND = "append"
REPLACE = "replace"
# A zero-copy replace: the version stores only the path to the source data.
LINK = "link"
# A compaction of several appends. Its tag is the first version number it covers.
MERGE = "merge"

VERSION_PREFIX = "version-"
COMMIT_MARKER = "_COMMITTED"
LINK_FILE = "_SOURCE"


class Version(NamedTuple):
    """A single write. The optional `tag` is an idempotency key that lets a retry detect it."""

    number: int
    mode: str
    tag: str = ""

    @classmethod
    def of_folder(cls, version_dir: str) -> "Version":
        number, *mode_and_tag = version_dir.rpartition(f"/{VERSION_PREFIX}")[2].split(
            "-", 2
        )
        return cls(int(number), *mode_and_tag)

    @property
    def first_covered(self) -> int:
        """The first version number covered; earlier writes from that number on are superseded."""
        if self.mode == MERGE:
            return int(self.tag)
        return self.number if self.mode == APPEND else 0

    def __str__(self) -> str:
        return f"{VERSION_PREFIX}{self.number:06d}-{self.mode}" + (
            f"-{self.tag}" if self.tag else ""
        )


class VersionedDirectory:
    """Manages the numbered versions under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder_of(self, version: Version) -> str:
        return f"{self.path}/{version}"

    def current(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first.

        Uses a single directory listing and skips the commit check for superseded versions.
        """
        active_versions: list[Version] = []
        for version in reversed(self._started()):
            is_superseded = (
                active_versions and version.number >= active_versions[-1].first_covered
            )
            if not is_superseded and self._is_committed(version):
                active_versions.append(version)
        return active_versions[::-1]

    def current_paths(self) -> list[str]:
        """Return the data paths of the current snapshot."""
        return [self._data_path(version) for version in self.current()]

    def obsolete_folders(self) -> list[str]:
        """Return superseded and abandoned version directories that a retention policy may delete.

        The latest committed tagged append is always excluded, as a retry may still look it up.
        """
        versions = self._started()
        active_versions = self.current()
        tagged_appends = (v for v in reversed(versions) if v.tag and v.mode == APPEND)
        last_tagged = next(filter(self._is_committed, tagged_appends), None)
        return [
            self.folder_of(version)
            for version in versions
            if active_versions
            and version < active_versions[-1]
            and version not in (*active_versions, last_tagged)
        ]

    def prepare(
        self, mode: str, write_fn: Callable[[str], None], tag: str = ""
    ) -> Version:
        """Write a new version with `write_fn`. It is invisible to readers until committed."""
        max_number = max((version.number for version in self._started()), default=0)
        version = Version(max_number + 1, mode, tag)
        write_fn(self.folder_of(version))
        return version

    def commit(self, version: Version) -> None:
        self._marker(version).write_text("")

    def write(self, mode: str, write_fn: Callable[[str], None], tag: str = "") -> str:
        """Prepare and commit a version, and return its directory.

        Tagged writes are idempotent: if a version with the same mode and tag is already committed,
        return its directory without writing.
        """
        for version in self._started() if tag else []:
            if (version.mode, version.tag) == (mode, tag) and self._is_committed(
                version
            ):
                return self.folder_of(version)
        version = self.prepare(mode, write_fn, tag)
        self.commit(version)
        return self.folder_of(version)

    def link(self, source: str) -> None:
        """Replace the snapshot with a reference to `source`, without copying or modifying it."""
        source_location = Location(self.spark, source)
        if not source_location.exists():
            raise FileNotFoundError(source)
        absolute_path = source_location.absolute()
        self.write(
            LINK,
            lambda path: Location(self.spark, f"{path}/{LINK_FILE}").write_text(
                absolute_path
            ),
        )

    def merge_appends(self) -> None:
        """Compact recent Parquet appends into one version, leaving the base version untouched.

        An earlier compaction is included only once it is followed by about as many versions as it
        covers. So n appends leave O(log n) directories, and each row is rewritten O(log n) times.
        """
        to_compact: list[Version] = []
        for version in reversed(self.current()):
            num_newer = to_compact[0].number - version.number if to_compact else 0
            if (
                version.mode in (REPLACE, LINK)
                or version.number - version.first_covered > num_newer
            ):
                break
            to_compact.append(version)
        if len(to_compact) > 1:
            df = self.spark.read.parquet(
                *map(self.folder_of, to_compact), mergeSchema=True
            )
            self.commit(
                self.prepare(MERGE, df.write.parquet, str(to_compact[-1].first_covered))
            )

    def _started(self) -> list[Version]:
        version_dirs = Location(self.spark, f"{self.path}/{VERSION_PREFIX}*").matches()
        return sorted(map(Version.of_folder, version_dirs))

    def _marker(self, version: Version) -> Location:
        return Location(self.spark, f"{self.folder_of(version)}/{COMMIT_MARKER}")

    def _is_committed(self, version: Version) -> bool:
        return self._marker(version).exists()

    def _data_path(self, version: Version) -> str:
        version_dir = self.folder_of(version)
        if version.mode == LINK:
            return Location(self.spark, f"{version_dir}/{LINK_FILE}").read_text()
        return version_dir
