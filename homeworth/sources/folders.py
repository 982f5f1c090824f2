"""Write-once output folders on any Hadoop file system.

An entry is committed only once a hidden completion marker exists next to it. The marker is written
last and nothing is renamed, so the protocol is also safe on object stores. A restarted job builds
only the uncommitted entries. Nothing is overwritten or deleted: if an interrupted write leaves
partial output at ``name``, the next attempt writes to ``name.retry1``.
"""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from itertools import count
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMPLETION_MARKER_PATTERN = re.compile(
    r"\.(?P<entry>(?P<name>.+?)(\.retry\d+)?)\.complete"
)

_shared_directory_lock = threading.Lock()


def get_shared_directory(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which is also used for checkpoints."""
    sc = spark.sparkContext
    with _shared_directory_lock:
        checkpoint_dir = sc.getCheckpointDir()
        directory = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if directory is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            directory = tempfile.mkdtemp(prefix="homeworth-")
            atexit.register(shutil.rmtree, directory, ignore_errors=True)
        if checkpoint_dir is None:
            sc.setCheckpointDir(directory)
        return directory


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables, JSON documents and subfolders (``folder / name``)."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Return a new, empty scratch folder in the shared directory."""
        return cls(spark, get_shared_directory(spark)) / f"homeworth-{uuid.uuid4().hex}"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the entry is committed."""
        return self._find(name)[1]

    def listing(self) -> list[str]:
        """List the names of all files and subfolders, including uncommitted ones."""
        fs, hadoop_path = self._locate(self.path)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self) -> dict[str, Folder]:
        """Map the name of each committed entry to its location."""
        markers = filter(
            None, map(_COMPLETION_MARKER_PATTERN.fullmatch, self.listing())
        )
        return {marker["name"]: self / marker["entry"] for marker in markers}

    def path_of(self, name: str) -> str:
        entry, is_committed = self._find(name)
        if not is_committed:
            raise FileNotFoundError(f"{self.path} has no complete entry named {name}")
        return (self / entry).path

    def store(self, name: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a Parquet table unless it is already committed, then read it back.

        Pass a callable as ``df`` if building the plan is itself expensive, so reruns can skip it.
        """
        if self.has(name):
            return self.read(name)
        df = df if isinstance(df, DataFrame) else df()
        self.store_with(name, df.write.parquet)
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(name))

    def store_json(self, name: str, content: Any) -> None:
        self.store_bytes(name, json.dumps(content, indent=1).encode())

    def read_json(self, name: str) -> Any:
        fs, hadoop_path = self._locate(self.path_of(name))
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def store_bytes(self, name: str, content: bytes) -> None:
        """Write a small file unless it is already committed."""
        self.store_with(name, lambda path: self._create(path, content))

    def store_with(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with an unused path and commit the entry, unless already committed."""
        entry, is_committed = self._find(name)
        if not is_committed:
            write_fn((self / entry).path)
            self._create((self / f".{entry}.complete").path, b"")

    def claim(self, job_metadata: dict) -> None:
        """Record the job metadata, raising if the folder already holds different metadata."""
        self.store_json("purpose.json", job_metadata)
        if self.read_json("purpose.json") != json.loads(json.dumps(job_metadata)):
            raise ValueError(
                f"{self.path} holds the results of another job, input or settings; "
                "choose a new output folder"
            )

    def _find(self, name: str) -> tuple[str, bool]:
        """Return (committed attempt name, True), or else (first unused attempt name, False)."""
        for attempt in count():
            entry = f"{name}.retry{attempt}" if attempt else name
            if self._exists(f".{entry}.complete"):
                return entry, True
            if not self._exists(entry):
                return entry, False

    def _exists(self, name: str) -> bool:
        fs, hadoop_path = self._locate((self / name).path)
        return fs.exists(hadoop_path)

    def _create(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def get_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str, *input_paths: str
) -> Folder:
    """Return the output folder for a job run: ``output_dir``, or a scratch folder if it is None.

    An explicit output folder records a fingerprint of the files under ``input_paths``, so that
    a rerun on changed input fails instead of returning stale results.
    """
    if output_dir is None:
        return Folder.scratch(spark)
    folder = Folder(spark, str(output_dir))
    folder.claim(
        {
            "job": job_name,
            "inputs": [_compute_fingerprint(spark, path) for path in input_paths],
        }
    )
    return folder


def _compute_fingerprint(spark: SparkSession, path: str) -> dict:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    return (
        files.selectExpr("count(*) AS files", "sum(length) AS bytes", digest)
        .first()
        .asDict()
    )
