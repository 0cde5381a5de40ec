"""Distinguish corrupt input files from other causes of job failure.

Spark evaluates lazily, so file corruption only surfaces in the job that reads the file, which may
be reading other sources too. The error message identifies the file. A failure that names no file,
such as a full disk or repeated executor loss, cannot be attributed to a source and must fail the
run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from wellbook.errors import UnreadableSourceError
from wellbook.storage.files import HadoopFileSystem

# Reader options that make corruption raise an error, regardless of the session config, instead of
# returning wrong values or silently dropping rows.
STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "parquet.page.verify-checksum.enabled": "true",
}

_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*] Encountered error while reading file (.+?)\. "
)
_CAUSE_PATTERN = re.compile(r"^Caused by: [\w.$]+: (.+)", re.MULTILINE)


class ReadFailure(NamedTuple):
    """An unreadable ``file`` and the ``reason`` the read failed."""

    file: str
    reason: str

    def __str__(self) -> str:
        return f"cannot read {self.file}: {self.reason}"

    def concerns(self, files: HadoopFileSystem, path: str) -> bool:
        """Return whether the failed file is at or under ``path``."""
        return f"{files.qualified(self.file)}/".startswith(f"{files.qualified(path)}/")


def parse_read_failure(error: Exception) -> ReadFailure | None:
    """Extract the file and root cause from a Spark read error; return ``None`` for other errors."""
    message = str(error)
    if not (file_match := _FAILED_FILE_PATTERN.search(message)):
        return None
    causes = _CAUSE_PATTERN.findall(message) or [
        message[file_match.end() :].partition("\n")[0]
    ]
    return ReadFailure(unquote(file_match[1]), causes[-1].strip())


@contextmanager
def blaming(files: HadoopFileSystem, path: str) -> Iterator[None]:
    """Re-raise read failures for files at or under ``path`` as ``UnreadableSourceError``."""
    try:
        yield
    except Exception as error:
        if (failure := parse_read_failure(error)) and failure.concerns(files, path):
            raise UnreadableSourceError(str(failure)) from error
        raise
