"""Fault injection at commit boundaries for testing job restarts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from urllib.parse import unquote, urlsplit

import pytest

from boardwright.sources.folder import Folder

_write_once = Folder.write_once
_crash_points: dict[str, bool] = {}
_patch_lock = Lock()


@contextmanager
def crash_at_commit(
    output: str, version: int, just_after: bool = False
) -> Iterator[None]:
    """Inject a crash just before or just after the store in ``output`` commits ``version``.

    The enclosed block must raise the injected error. Safe to use concurrently for different
    output directories.
    """
    commit_path = f"{Path(output).resolve()}/commits/{version:08d}.json"
    with _patch_lock:
        _crash_points[commit_path] = just_after
        Folder.write_once = _write_or_crash
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        with _patch_lock:
            del _crash_points[commit_path]
            if not _crash_points:
                Folder.write_once = _write_once


def _write_or_crash(folder: Folder, name: str, text: str) -> None:
    crash_after_write = _crash_points.get(
        f"{Path(unquote(urlsplit(folder.uri).path)).resolve()}/{name}"
    )
    if crash_after_write is not False:
        _write_once(folder, name, text)
    if crash_after_write is not None:
        raise InterruptedError("stopped by the test")
