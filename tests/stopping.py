"""Fault injection: fail a job after it writes files but before it commits them."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from turnout.sources.versions import Version, VersionedDirectory


class Stopped(Exception):
    pass


def fail_before_commit(path_suffix: str) -> AbstractContextManager:
    """Within the context, fail every commit to a directory whose path ends with `path_suffix`."""
    original_commit = VersionedDirectory.commit

    def commit_or_fail(self: VersionedDirectory, version: Version) -> None:
        if self.path.endswith(path_suffix):
            raise Stopped(path_suffix)
        original_commit(self, version)

    return patch.object(VersionedDirectory, "commit", commit_or_fail)
