"""Small files that tell a later session which tables a folder holds.

Spark's default catalog forgets its tables when a session ends; their files stay. A
manifest keeps what is needed to declare a table again: its columns, where its files and
partitions are, and its properties, stream positions included.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifests:
    """One JSON file for each table in ``folder``, replaced as a whole."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._gateway = spark._jvm, spark.sparkContext._gateway
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self.folder = self._hadoop.Path(folder)
        self._files = self.folder.getFileSystem(self._conf)

    def write(self, table: str, state: dict) -> None:
        """Readers find the old state or the new one, also if this is stopped half-way."""
        draft = self._hadoop.Path(self.folder, f"_{table}-{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self._conf)
        context.rename(self._files.makeQualified(draft), self._files.makeQualified(self._hadoop.Path(self.folder, f"{table}.json")), overwrite)

    def read(self) -> dict[str, dict]:
        """The last state of every table."""
        if not self._files.exists(self.folder):
            return {}
        found = {}
        for status in self._files.listStatus(self.folder):
            name = status.getPath().getName()
            if name.endswith(".json") and not name.startswith((".", "_")):
                stream = self._files.open(status.getPath())
                text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                found[name.removesuffix(".json")] = json.loads(text)
        return found
