"""Where jobs leave their tables and what they report beside them."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from verdant.session import checkpoint_root

log = logging.getLogger("verdant")


def written(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back: to `target`, replacing what is there, or to a new folder of the shared one."""
    path = target or f"{checkpoint_root(df.sparkSession)}/results/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite" if target else "error").parquet(path)
    log.info("%s: written to %s", name, path)
    return df.sparkSession.read.parquet(path)


def report(what: str, counts: DataFrame) -> dict:
    """Log a one-row table of counts and return it."""
    row = counts.first().asDict()
    log.info("%s: %s", what, ", ".join(f"{name} {value}" for name, value in row.items()))
    return row
