"""Inject a job failure at commit time, when the data is written and the table update is about to be published."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cordon.sources.filesystem import Folder


@contextmanager
def stop_at_update(number: int, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the job's ``number``-th table commit, or just after if ``published``."""
    original_rename = Folder.rename
    attempted_commits = []

    def rename_with_failure(folder: Folder, src: str, dst: str) -> None:
        attempted_commits.append(dst)
        if published or len(attempted_commits) < number:
            original_rename(folder, src, dst)
        if len(attempted_commits) == number:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "rename", rename_with_failure)
        yield
