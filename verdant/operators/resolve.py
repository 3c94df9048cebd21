"""Entity resolution: map free-text names to registry codes.

All stages work on the distinct names only and join the answer back, the way
a data team would resolve a dimension: equality stages are equi-joins, the
containment stage joins generated substrings against registry keys (exact,
no pairwise comparison), and fuzzy matching bounds the scores by letter
counts before it compares strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.text import folded, name_key, similarity, token_sorted_py


def override_stage(names: DataFrame, overrides: DataFrame, name: str = "area") -> DataFrame:
    """Exact-name overrides: (name, code, override_found). A null code means "exclude"."""
    o = overrides.select(F.col("name").alias("_oname"), F.col("code").alias("_ocode")).dropDuplicates(["_oname"])
    j = names.join(o, names[name] == o["_oname"], "left")
    return j.select(
        F.col(name),
        F.col("_ocode").alias("override_code"),
        F.col("_oname").isNotNull().alias("override_found"),
    )


def match_normalized(names: DataFrame, registry: DataFrame, overrides: DataFrame, name: str = "area") -> DataFrame:
    """Override first, else equality of case-, accent- and blank-folded names.

    Returns (name, iso3, stage) with stage override, excluded, normalised or
    unmatched; ties between registry rows go to the smallest iso3.
    """
    ov = override_stage(names, overrides, name)
    reg = registry.select(name_key(F.col("name")).alias("_key"), F.col("iso3")).groupBy("_key").agg(
        F.min("iso3").alias("_niso3")
    )
    keyed = ov.withColumn("_key", name_key(F.col(name)))
    j = keyed.join(reg, "_key", "left")
    stage = (
        F.when(F.col("override_found") & F.col("override_code").isNull(), F.lit("excluded"))
        .when(F.col("override_found"), F.lit("override"))
        .when(F.col("_niso3").isNotNull(), F.lit("normalised"))
        .otherwise(F.lit("unmatched"))
    )
    iso3 = F.when(F.col("override_found"), F.col("override_code")).otherwise(F.col("_niso3"))
    return j.select(F.col(name), iso3.alias("iso3"), stage.alias("stage"))


def _substrings(col: str) -> F.Column:
    """Every non-empty substring of a string column, as an array."""
    n = F.length(F.col(col))
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.flatten(
        F.transform(
            starts,
            lambda s: F.transform(
                F.sequence(F.lit(1), F.greatest(n - s + 1, F.lit(1))),
                lambda ln: F.substring(F.col(col), s, ln),
            ),
        )
    )


def resolve_cascade(names: DataFrame, registry: DataFrame, overrides: DataFrame, name: str = "area") -> DataFrame:
    """Override, then case-insensitive equality with a code or name, then containment.

    Stages, first that applies wins:
      1. exact-name override (a null code excludes the name and stops);
      2. lower-cased equality with a registry iso3, trimmed iso2 or name;
      3. the folded name contains a folded registry name; longest wins.
    Within a stage the smallest iso3 wins. Returns (name, iso3, stage).
    """
    ov = override_stage(names, overrides, name)

    reg_keys = (
        registry.select(F.lower("iso3").alias("_k"), "iso3")
        .unionByName(registry.select(F.lower("iso2").alias("_k"), "iso3"))
        .unionByName(registry.select(F.lower("name").alias("_k"), "iso3"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min("iso3").alias("_eq_iso3"))
    )
    exact = names.select(name, F.lower(F.col(name)).alias("_k")).join(reg_keys, "_k").groupBy(name).agg(
        F.min("_eq_iso3").alias("_eq_iso3")
    )

    reg_folded = (
        registry.select(folded(F.col("name")).alias("_sub"), "iso3")
        .where(F.length("_sub") > 0)
        .groupBy("_sub")
        .agg(F.min("iso3").alias("_c_iso3"))
    )
    subs = (
        names.select(name, folded(F.col(name)).alias("_folded"))
        .select(name, F.explode(_substrings("_folded")).alias("_sub"))
        .where(F.length("_sub") > 0)
        .distinct()
    )
    contains = (
        subs.join(reg_folded, "_sub")
        .groupBy(name)
        .agg(F.min(F.struct((-F.length("_sub")).alias("neg_len"), F.col("_c_iso3"))).alias("_best"))
        .select(name, F.col("_best._c_iso3").alias("_c_iso3"))
    )

    j = ov.join(exact, name, "left").join(contains, name, "left")
    stage = (
        F.when(F.col("override_found") & F.col("override_code").isNull(), F.lit("excluded"))
        .when(F.col("override_found"), F.lit("override"))
        .when(F.col("_eq_iso3").isNotNull(), F.lit("exact"))
        .when(F.col("_c_iso3").isNotNull(), F.lit("partial"))
        .otherwise(F.lit("unmatched"))
    )
    iso3 = (
        F.when(F.col("override_found"), F.col("override_code"))
        .otherwise(F.coalesce(F.col("_eq_iso3"), F.col("_c_iso3")))
    )
    return j.select(F.col(name), iso3.alias("iso3"), stage.alias("stage"))


_MATCH_SCHEMA = T.StructType(
    [
        T.StructField("_name", T.StringType()),
        T.StructField("_candidate", T.StringType()),
        T.StructField("_score", T.DoubleType()),
    ]
)

# Candidates are sent to the names in blocks of about this many.
BLOCK = 20_000


def _closest(candidates: list[str]):
    """The best of `candidates` for each name, ties to the smallest.

    No common subsequence is longer than the letters that both strings have.
    Counts of letters therefore bound every score at once, and only candidates
    whose bound reaches the best score so far are compared.
    """
    candidates = sorted(candidates)
    keys = [token_sorted_py(c) for c in candidates]
    letters = {x: i for i, x in enumerate(sorted(set("".join(keys))))}
    lengths = np.array([len(k) for k in keys])

    def counts(key: str) -> np.ndarray:
        return np.bincount([letters[x] for x in key if x in letters], minlength=len(letters))

    table = np.array([counts(k) for k in keys])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for names in batches:
            rows = []
            for name in names["_name"]:
                key = token_sorted_py(name)
                bound = 200.0 * np.minimum(table, counts(key)).sum(1) / np.maximum(len(key) + lengths, 1)
                best, score = None, -1.0
                for i in np.argsort(-bound, kind="stable"):
                    if bound[i] < score:
                        break
                    if len(key) + lengths[i] == 0:
                        continue
                    s = similarity(name, candidates[i])
                    if s > score or (s == score and candidates[i] < best):
                        best, score = candidates[i], s
                if best is not None:
                    rows.append((name, best, score))
            yield pd.DataFrame(rows, columns=["_name", "_candidate", "_score"])

    return run


def fuzzy_best_match(names: DataFrame, name: str, candidates: DataFrame, candidate: str) -> DataFrame:
    """Best candidate per distinct name by token-sorted LCS similarity.

    Returns (name, candidate, score); ties go to the smallest candidate, and
    both are null when there is no candidate. The names stay distributed; the
    candidates visit them in blocks of bounded size.
    """
    distinct_names = names.select(F.col(name).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    cand = candidates.select(F.col(candidate).alias("_candidate")).where(F.col("_candidate").isNotNull()).distinct()
    blocks = cand.count() // BLOCK + 1
    found = names.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    for block in range(blocks):
        some = [r[0] for r in cand.where(F.pmod(F.xxhash64("_candidate"), F.lit(blocks)) == block).collect()]
        if some:
            found = found.union(distinct_names.mapInPandas(_closest(some), _MATCH_SCHEMA))
    best = found.groupBy("_name").agg(F.min(F.struct((-F.col("_score")).alias("neg_score"), F.col("_candidate"))).alias("_b"))
    return distinct_names.join(best, "_name", "left").select(
        F.col("_name").alias(name), F.col("_b._candidate").alias(candidate), (-F.col("_b.neg_score")).alias("score")
    )
