"""Repeated passages: windows of words counted exactly in minimiser buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import span_hashes, text_slices, window_hashes, word_hashes, word_spans

MINIMISER_WORDS = 8
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every `span` neighbouring values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[: len(values) - step], values[step:])
        width += step
    return values


class Stretches:
    """The longest runs of windows with one minimiser in a slice of texts.

    A window's minimiser is the smallest hash among its runs of eight words, the
    first of equal ones. Fields hold one value a stretch: its `row`, its `first`
    and `last` window as word numbers of the slice, the number `offset` of its
    text's first word, and its `minimiser`, which starts at word `place` of the text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        self.starts, self.ends, words = word_spans(data, bounds)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
        n = max(len(owner) - window + 1, 0)
        whole = np.flatnonzero(owner[:n] == owner[len(owner) - n :])
        size = min(MINIMISER_WORDS, window)
        short = window_hashes(span_hashes(data, self.starts, self.ends), size)
        ranked = (short & _HIGH) | np.arange(len(short), dtype=np.uint64)
        place = (_sliding_min(ranked, window - size + 1)[whole] & ~_HIGH).astype(np.int64) if n else whole
        begin = np.flatnonzero(np.diff(place, prepend=-1))
        self.first, self.last = whole[begin], whole[np.append(begin[1:], len(whole))[: len(begin)] - 1]
        self.row = owner[self.first]
        self.offset = words[self.row]
        self.minimiser = short[place[begin]].view(np.int64)
        self.place = place[begin] - self.offset


def repeated_minimisers(docs: DataFrame, window: int) -> DataFrame:
    """(marked_id, places): where each document has minimisers that occur more than once in `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch["text"]):
                s = Stretches(data, bounds, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.minimiser), batch["doc_id"].take(pa.array(row + s.row)), pa.array(s.place, pa.int32())],
                    ["minimiser", "marked_id", "place"],
                )

    found = docs.mapInArrow(run, "minimiser bigint, marked_id bigint, place int")
    repeated = found.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(repeated, "minimiser", "left_semi").groupBy("marked_id").agg(F.collect_set("place").alias("places"))


def _pack(docs: DataFrame, window: int) -> DataFrame:
    """(minimiser, doc_id, start, words) rows; consecutive windows with one repeated minimiser share a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["places"]
            at_row, at = listed.value_parent_indices().to_numpy(), listed.flatten().to_numpy().astype(np.int64)
            nameless = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            for row, data, bounds in text_slices(batch["text"]):
                s = Stretches(data, bounds, window)
                here = (at_row >= row) & (at_row < row + len(bounds) - 1)
                travels = np.isin((s.row << 32) | s.place, ((at_row[here] - row) << 32) | at[here]) | nameless[row + s.row]
                first, last = s.first[travels], s.last[travels]
                text = data.tobytes()
                packed = [text[a:b] for a, b in zip(s.starts[first].tolist(), s.ends[last + window - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(s.minimiser[travels]),
                        batch["doc_id"].take(pa.array(row + s.row[travels])),
                        pa.array(first - s.offset[travels]),
                        pa.array(packed, pa.binary()).cast(pa.string()),
                    ],
                    ["minimiser", "doc_id", "start", "words"],
                )

    # An outer join, as in `_cut`, so that Spark shuffles the texts once for both.
    marked = docs.join(repeated_minimisers(docs, window), F.col("doc_id") == F.col("marked_id"), "left")
    return marked.select("doc_id", "text", "places").mapInArrow(run, "minimiser bigint, doc_id bigint, start bigint, words string")


def _repeats(packed: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, end) word ranges of the windows that an earlier window equals.

    Within a partition the rows come by minimiser, then in document order, so
    the first of equal windows is the earliest. A task holds the distinct
    windows of one minimiser at a time; copies add nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            # Rows without doc_id come first; a range under the smallest number cuts nothing.
            keys, docs, starts = (batch[c].fill_null(-(2**63)).to_numpy() for c in ("minimiser", "doc_id", "start"))
            for row, hashes, bounds in word_hashes(batch["words"]):
                n = len(bounds) - 1
                wins = window_hashes(hashes, window)
                owner = np.repeat(np.arange(n), np.diff(bounds))[: len(wins)]
                at = np.arange(len(wins)) - bounds[owner]
                inside = np.arange(len(wins)) + window <= bounds[owner + 1]
                wins, owner, at = wins[inside], owner[inside], at[inside]
                key = keys[row : row + n][owner]
                order = np.lexsort((wins, key))
                same = np.zeros(len(wins), dtype=bool)
                same[order[1:]] = (wins[order[1:]] == wins[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
                if current is not None and len(key):
                    head = key == current
                    same[head] |= np.isin(wins[head], seen)
                if len(key):
                    tail = wins[(key == key[-1]) & ~same]
                    seen = np.concatenate([seen, tail]) if key[-1] == current else tail
                    current = key[-1]
                hit = np.flatnonzero(same)
                if len(hit):
                    begin = np.append(True, (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]]))
                    a, b = hit[begin], hit[np.append(begin[1:], True)]
                    offset = starts[row : row + n][owner[a]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[row : row + n][owner[a]]), pa.array(offset + at[a]), pa.array(offset + at[b] + window)],
                        ["doc_id", "start", "end"],
                    )

    # A repeated row is no earlier copy of itself, so it counts once.
    ordered = packed.repartition("minimiser").dropDuplicates().sortWithinPartitions("minimiser", "doc_id", "start")
    return ordered.mapInArrow(run, "doc_id bigint, start bigint, end bigint")


def _cut(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every document without the words that its ranges cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, cuts in zip(batch["text"], batch["cuts"]):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                total.append(len(words))
                if cuts.is_valid:
                    keep = np.ones(len(words), dtype=bool)
                    for cut in cuts.as_py():
                        keep[cut["start"] : cut["end"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    cuts = ranges.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    return (
        docs.join(cuts, F.col("doc_id") == F.col("cut_id"), "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of `docs` (doc_id, text) without repeated passages.

    A window is `window` consecutive words of one document. Every word that a
    window covers is removed when the same words also start earlier, in a
    smaller doc_id or further up in the same document. Windows are judged on
    the input texts, so a passage loses all its copies but the first.

    Windows go to the bucket of their minimiser, the smallest hash among their
    runs of eight words. Neighbouring windows mostly share it and travel as one
    string. Equal windows have equal minimisers, so only those whose minimiser
    occurs more than once in the corpus travel. Buckets are sorted, and the
    windows in them are told apart by minimiser and window hash, 128 bits together.

    The kept words are joined by one space. A null text has no words and comes
    back empty. Texts shorter than the window are never cut. Rows without
    doc_id count as the earliest and are not cut themselves; rows repeating a
    doc_id lose the same word places. Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _cut(docs, _repeats(_pack(docs, window), window))


def corpus_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of each document of the documents table, with a digest of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
