"""Per-session reuse of the warehouse built from one raw folder.

Query jobs take `(spark, raw_dir)`. The first job of a session builds the
warehouse tables and writes them as Parquet into the session's shared
checkpoint folder (reliable storage, so a lost executor does not force a
rebuild from raw); later jobs over the same unchanged folder read those
tables, with column pruning, pushed filters and year-partition pruning.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import SparkSession

from verdant.plans.warehouse import Warehouse
from verdant.session import checkpoint_root, file_fingerprint
from verdant.sources.raw import RAW_SOURCES, RawTables, table_path

_lock = threading.Lock()
_built: dict[tuple[str, str, str], Warehouse] = {}


def input_state(spark: SparkSession, raw_dir: str) -> str:
    """Changes whenever a raw table of the folder does."""
    return "|".join(file_fingerprint(spark, table_path(raw_dir, n)) for n in RAW_SOURCES)


def raw_tables(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)


def warehouse_for(spark: SparkSession, raw_dir: str, materialise: bool = True) -> Warehouse:
    """The warehouse of `raw_dir`, checkpointed once per session and input state."""
    raw = RawTables(spark, raw_dir)
    if not materialise:
        return Warehouse(raw)
    checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, raw.root, input_state(spark, raw.root))
    with _lock:
        wh = _built.get(key)
        if wh is None:
            digest = hashlib.sha1("|".join(key).encode()).hexdigest()[:16]
            wh = Warehouse(raw).materialised(f"{checkpoint_root(spark)}/session-warehouse-{digest}")
            _built[key] = wh
    return wh
