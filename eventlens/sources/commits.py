"""A log of finished runs beside the data they wrote.

A run writes its files to a folder of its own and adds one record last.  Readers go by the
records, so they never see half a run, and a run that was stopped has changed nothing.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


class CommitLog:
    """The records of a store's finished runs, as small JSON files ``<folder>/commits/<number>.json``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder, self._jvm = folder.rstrip("/"), spark._jvm
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def records(self) -> list[dict]:
        """All records, oldest first."""
        found = []
        while self._files.exists(path := self._path(f"commits/{len(found) + 1:08d}.json")):
            stream = self._files.open(path)
            try:
                found.append(json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            finally:
                stream.close()
        return found

    def add(self, record: dict, number: int) -> None:
        """Make ``record`` the one with this number; fails if another run has taken it meanwhile."""
        draft, path = self._path(f"commits/.{uuid.uuid4().hex}"), self._path(f"commits/{number:08d}.json")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(record).encode())
        stream.close()
        if self._files.exists(path) or not self._files.rename(draft, path):
            self._files.delete(draft, False)
            raise RuntimeError(f"another run has finished first: {path}")

    @contextmanager
    def run(self):
        """``(name, folder)`` of a new run's own folder, which is removed if the run fails."""
        name = f"run-{uuid.uuid4().hex}"
        try:
            yield name, f"{self.folder}/{name}"
        except BaseException:
            self._files.delete(self._path(name), True)
            raise
