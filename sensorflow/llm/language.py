"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import SLICE_BYTES, row_slices, string_column, sum_runs, utf8
from sensorflow.sources.tables import read_table

BUCKETS = 1 << 16
#: About so many documents of each language are learned from; a larger corpus adds nothing to trigram counts.
ROWS_PER_LANGUAGE = 2_000

_SPACE = 32


def _letters(cache: list = []) -> np.ndarray:
    """For each code point of the basic plane: itself if a letter, else a space."""
    if not cache:
        cache.append(np.array([c if chr(c).isalpha() else _SPACE for c in range(0x10000)], np.uint32))
    return cache[0]


def hashed_trigrams(texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the texts in order: the first one's index, the buckets of all
    trigrams, and each text's place among them (one more for the end).

    Letters are in lower case; whatever else stands between them counts as
    spaces, with one before and after each text. Bucket 0 holds three spaces.
    """
    _, offsets = utf8(texts)
    for a, b in row_slices(offsets, SLICE_BYTES // 2):
        rows = [t.lower() for t in texts.slice(a, b - a).to_pylist()]
        codes = np.frombuffer(("  ".join(["", *rows, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _letters()[np.where(codes < 0x10000, codes, _SPACE)]
        c0, c1, c2 = codes[:-2], codes[1:-1], codes[2:]
        mixed = (c0 * np.uint32(0x9E3779B1) ^ c1 * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) ^ c2 * np.uint32(0x27D4EB2F)
        grams = (mixed * np.uint32(0x165667B1)) >> np.uint32(16)
        grams[(c0 == _SPACE) & (c1 == _SPACE) & (c2 == _SPACE)] = 0
        yield a, grams, np.concatenate([[0], np.cumsum([len(r) + 2 for r in rows])])


class LanguageModel:
    """Log-probabilities of the buckets in each language: languages x 65,536 numbers."""

    def __init__(self, languages: list[str], rows: np.ndarray, counts: np.ndarray):
        """rows: documents of each language; counts: their trigrams by language and bucket."""
        self.languages = languages
        smooth = counts + 0.5
        self.weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
        self.weights[:, 0] = 0
        self.prior = np.log(rows / rows.sum())

    def predict(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability; `und` and 0 without letters."""
        names, scores = [], []
        for a, grams, places in hashed_trigrams(texts):
            logs = np.stack([sum_runs(w[grams], places) for w in self.weights], axis=1) + self.prior
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best = logs.argmax(axis=1)
            known = [any(map(str.isalpha, t)) for t in texts.slice(a, len(places) - 1).to_pylist()]
            names += [self.languages[i] if k else "und" for i, k in zip(best, known)]
            scores.append(np.where(known, odds[np.arange(len(best)), best] / odds.sum(axis=1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def fit_language_model(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from `docs` (doc_id, text, lang); rows without text or lang are
    left out. The languages must be few: the model is kept in memory. None if
    nothing is labelled."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    found = known.groupBy("lang").count().collect()  # a row a language
    if not found:
        return None
    share = F.create_map(*(F.lit(x) for r in found for x in (r.lang, min(1.0, rows_per_language / r["count"]))))
    spread = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(2).dictionary_encode()
            lang, n = langs.indices.to_numpy(), len(langs.dictionary)
            sums = np.zeros((n, BUCKETS), np.int64)
            for a, grams, places in hashed_trigrams(string_column(batch, "text")):
                row = np.repeat(lang[a : a + len(places) - 1], np.diff(places))
                sums += np.bincount(row * BUCKETS + grams[: len(row)], minlength=n * BUCKETS).reshape(n, BUCKETS)
            sums[:, 0] = np.bincount(lang, minlength=n)  # the bucket of spaces carries the number of documents
            at = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pc.take(langs.dictionary, pa.array(at[0])), pa.array(at[1]), pa.array(sums[at])], ["lang", "bucket", "n"])

    sums = known.where(spread < share[F.col("lang")]).mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    if not sums.num_rows:
        return None
    languages = sorted(sums.column("lang").unique().to_pylist())
    counts = np.zeros((len(languages), BUCKETS))
    counts[pc.index_in(sums.column("lang"), pa.array(languages)).to_numpy(), sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    rows = counts[:, 0].copy()
    counts[:, 0] = 0
    return LanguageModel(languages, np.maximum(rows, 1), counts)


def identify_languages(docs: DataFrame, model: LanguageModel | None, *keep: Column) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, the columns `keep`,
    lang_pred, score (the posterior probability).

    lang_pred is `und`, with score 0, where the text is null or has no letter,
    and everywhere if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = string_column(batch, "text")
            names, scores = shared.value.predict(texts) if shared.value else (["und"] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, with a model that has not seen the
    quarter of them marked held_out, which measures its accuracy."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_languages(docs, fit_language_model(docs.where(~held_out)), held_out.alias("held_out"))
