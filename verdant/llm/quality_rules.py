"""Rule-based quality filter: repetition rules and divergence from language references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import WORD_PATTERN

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
}
WORD_BINS = 8
# Reference tables up to this many languages are broadcast; larger ones take an ordinary join.
BROADCAST_LANGUAGES = 10_000


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of counts; null when one is empty."""

    def total(x: Column) -> Column:
        return F.nullif(F.aggregate(x, F.lit(0.0), lambda s, v: s + v), F.lit(0.0))

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    n, m = total(p), total(q)
    terms = F.zip_with(p, q, lambda x, y: term(x / n, y / m) + term(y / m, x / n))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, v: s + v) / 2, F.lit(0.0)))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts that the rules use, for every row of `docs` (doc_id, text, lang)."""
    text = F.coalesce("text", F.lit(""))
    lists = F.create_map(*(x for k, words in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, words)))))
    rows = docs.select("doc_id", "lang", text.alias("text")).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)),
            "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_PATTERN)),
            "common": F.coalesce(F.try_element_at(lists, F.col("lang")), F.array().cast("array<string>")),
        }
    )
    # Sorting by hash, then place, brings equal windows together.
    window = F.transform(
        F.slice("words", 3, F.greatest(F.size("words"), F.lit(1))),
        lambda w, i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), w).alias("hash"), i.alias("place")),
    )
    rows = rows.withColumn("keys", F.sort_array(window))

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(x["hash"] == F.get("keys", i)["hash"], F.lit(False))

    repeated = F.filter("keys", lambda x, i: same(x, i + 1) | same(x, i - 1))
    rows = rows.withColumn("repeated", F.transform(repeated, lambda x: x["place"]))
    covered = F.array_distinct(F.flatten(F.transform("repeated", lambda x: F.array(x, x + 1, x + 2))))
    found = F.filter(F.transform("words", lambda w: F.array_position("common", F.lower(w))), lambda x: x > 0)
    rows = rows.withColumn("found", found)
    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size(covered).cast("bigint").alias("n_repeat_words"),
        F.char_length("text").alias("n_chars"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count("text", F.lit("[0-9]")).alias("digits"),
        F.regexp_count("text", F.lit("[.,;:!?'\"()-]")).alias("punctuation"),
        F.array(*(F.size(F.array_remove("found", i)) for i in range(1, WORD_BINS + 1))).alias("others"),
        F.size("found").alias("n_common"),
    )


def quality_rules(
    docs: DataFrame, min_words: int = 50, repeat_percent: int = 50, char_limit: float = 0.175, word_limit: float = 0.22, sure_words: int = 100
) -> DataFrame:
    """Counts, distances and the verdict for every row of `docs` (doc_id, text, lang).

    base_failed: fewer than `min_words` words, or more than `repeat_percent`
    percent of them in three-word windows that occur twice or more.
    char_distance and word_distance: Jensen-Shannon distance between the
    document's histogram of character classes, or of common words, and that of
    all documents in its language. A document is rejected when base_failed
    holds or a distance exceeds its limit. The common-word test needs
    `sure_words` words, since short texts scatter.

    Null and empty texts have no words and fail. Null and unknown languages are
    compared by character classes among themselves and skip the word test. Equal
    rows get equal results. Extra columns are ignored.
    """
    counts = text_counts(docs)
    letters = F.greatest(F.col("word_chars") - F.col("capitals") - F.col("digits") - F.col("punctuation") - F.col("n_symbols"), F.lit(0))
    classes = [letters, F.col("capitals"), F.col("digits"), F.col("n_chars") - F.col("word_chars"), F.col("punctuation"), F.col("n_symbols")]
    rare = F.col("n_words") - F.col("n_common")
    counts = counts.withColumns(
        {
            "chars": F.array(*(c.cast("double") for c in classes)),
            "common": F.concat(F.array(rare.cast("double")), F.transform("others", lambda x: (F.col("n_common") - x).cast("double"))),
        }
    ).checkpoint()
    # Each document weighs the same, so that a few long ones don't set the reference.
    shares = [F.col("chars")[i] / F.greatest("n_chars", F.lit(1)) for i in range(len(classes))]
    words = [F.col("common")[i] / F.greatest("n_words", F.lit(1)) for i in range(WORD_BINS + 1)]
    references = (
        counts.groupBy(F.col("lang").alias("of"))
        .agg(F.array(*map(F.sum, shares)).alias("ref_chars"), F.array(*map(F.sum, words)).alias("ref_words"))
        .checkpoint()
    )
    references = F.broadcast(references) if references.count() <= BROADCAST_LANGUAGES else references
    distance = {
        "char_distance": divergence(F.col("chars"), F.col("ref_chars")),
        "word_distance": F.when(F.col("lang").isin(*COMMON_WORDS), divergence(F.col("common"), F.col("ref_words"))),
    }
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    strange = (F.col("char_distance") > char_limit) | ((F.col("n_words") >= sure_words) & (F.col("word_distance") > word_limit))
    return (
        counts.join(references, F.col("lang").eqNullSafe(F.col("of")))
        .withColumns(distance)
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"), "char_distance", "word_distance",
        )
    )


def corpus_quality_rules(spark, sf_dir: str) -> DataFrame:
    """The quality rules over the documents table."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
