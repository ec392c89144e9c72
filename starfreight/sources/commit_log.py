"""A log of commits that several writers share without locks.

Every commit has a number, and only one writer can create a number.  Who comes second
learns so and starts again from the winner's state.  Readers take the latest commit, which
names all files that belong to it, so they see whole commits only.

This rests on a file system whose rename refuses a target that exists, as HDFS does; on a
local disk, hard links do the same.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starfreight.sources.storage import file_names, file_system, read_text, write_text

# Seconds after which a reader that never said it is done counts as gone.
LEASE_SECONDS = 24 * 3600


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all of its text, or return False if there is one already."""
    made = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, made, text)
    fs, source = file_system(spark, made)
    _, target = file_system(spark, path)
    try:
        if fs.getUri().getScheme() == "file":
            os.link(source.toUri().getPath(), target.toUri().getPath())
            return True
        return bool(fs.rename(source, target))
    except FileExistsError:
        return False
    finally:
        fs.delete(source, False)


class CommitLog:
    """Numbered commits, from 1, and the readers that still use them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}.json"

    def latest(self) -> int:
        """The number of the latest commit; 0 without one."""
        return max((int(name[:12]) for name in file_names(self.spark, f"{self.root}/commits") if name[12:] == ".json"), default=0)

    def read(self, number: int) -> dict:
        return json.loads(read_text(self.spark, self._path(number)))

    def commit(self, number: int, state: dict) -> bool:
        """Make ``state`` commit ``number``; False if another writer has made that commit."""
        return create_once(self.spark, self._path(number), json.dumps(state, sort_keys=True))

    @contextmanager
    def lease(self, number: int, seconds: float = LEASE_SECONDS) -> Iterator[int]:
        """Within the block, other sessions keep the files of commit ``number``."""
        path = f"{self.root}/leases/{uuid.uuid4().hex}.json"
        write_text(self.spark, path, json.dumps({"commit": number, "until": time.time() + seconds}))
        try:
            yield number
        finally:
            fs, made = file_system(self.spark, path)
            fs.delete(made, False)

    def leased(self) -> set[int]:
        """The commits that some reader still uses."""
        found = set()
        for name in file_names(self.spark, f"{self.root}/leases"):
            try:
                lease = json.loads(read_text(self.spark, f"{self.root}/leases/{name}"))
            except Exception as gone:  # The reader may end between listing and reading.
                if name in file_names(self.spark, f"{self.root}/leases"):
                    raise gone
                continue
            if lease["until"] > time.time():
                found.add(lease["commit"])
        return found
