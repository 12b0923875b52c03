"""A persistent cache for expensive results, keyed by a hash of all their inputs.

Cache keys depend on the content of the inputs, not their location or modification time. Reordering
rows or moving them to other files still gives a cache hit; changing any value gives a miss.
"""

import hashlib
import threading
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from lipomix import __version__
from lipomix.sources import files
from lipomix.sources.scratch import get_checkpoint_root
from lipomix.sources.stored import VersionedFolder

_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)
_application_folders: dict[str, str] = {}


def compute_content_hash(df: DataFrame) -> str:
    """Hash the content of ``df`` in a single scan, ignoring row order."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
    n_rows, hash_sum = df.agg(count("*"), checksum).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


class SavedResults:
    """A result cache under ``folder``. Any subfolder may be evicted while the cache is idle."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def of_application(cls, spark: SparkSession) -> "SavedResults":
        """Return a cache in shared scratch space, scoped to the Spark application's lifetime."""
        app_id = spark.sparkContext.applicationId
        with _locks[app_id]:
            if app_id not in _application_folders:
                folder = files.TemporaryFolder(
                    spark, get_checkpoint_root(spark), "lipomix-results"
                )
                _application_folders[app_id] = folder.path
        return cls(spark, _application_folders[app_id])

    def get[T](
        self,
        kind: str,
        inputs: tuple,
        compute: Callable[[str], T],
        load: Callable[[str], T],
    ) -> T:
        """Return the result for ``inputs``: hashes and settings fully captured by their ``repr``.

        On a cache miss, ``compute`` builds the result, saves it to the given folder and returns it;
        on a hit, ``load`` reads it back. Partial writes are ignored. Threads requesting the same
        result block while one computes it. The cache key includes the Spark and library versions.
        """
        path = self._path(kind, inputs)
        cache_entry = VersionedFolder(self.spark, path)
        with _locks[path]:
            if not cache_entry.exists():
                with cache_entry.publish() as folder:
                    return compute(folder)
        return load(cache_entry.latest())

    def has(self, kind: str, inputs: tuple) -> bool:
        return VersionedFolder(self.spark, self._path(kind, inputs)).exists()

    def _path(self, kind: str, inputs: tuple) -> str:
        cache_key = repr((self.spark.version, __version__, inputs))
        return f"{self.folder}/{kind}/{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"
