"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and the first four to six bytes of words, so that inflected and
compound forms count. Besides a weight for each term, the machine learns a
short vector; the products of two terms' vectors tell what the two mean
together, such as an insult beside the mention of a group, which a sum of
weights misses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import free_name, hashed_words, small_batches, string_column, sum_runs
from sensorflow.sources.tables import read_table

BUCKETS = 1 << 22
PREFIXES = (4, 5, 6)
#: About so many labelled documents are learned from.
FIT_ROWS = 20_000
#: Documents whose gradients are worked out at once.
FIT_BLOCK = 1_000
#: New terms in each round of fitting: those that tell most about what the model does not know yet.
TERMS = 2_048
ROUNDS = 2
#: How much a term must tell, as chi-squared; beyond the first round also this variance at least, or rare terms of odd documents would pass.
LEAST_GAIN, LEAST_VARIANCE = 20, 1.0
FACTORS = 8
TOXIC_FROM = 0.7


def _terms(texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the texts: the first one's index, the buckets of all terms, and the text each is from."""
    for a, places, hashes in hashed_words(texts, PREFIXES):
        buckets = np.concatenate([(h + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42) for k, h in enumerate(hashes)]).astype(np.int64)
        yield a, buckets, np.tile(np.repeat(np.arange(a, a + len(places) - 1), np.diff(places)), len(hashes))


class FactorizationMachine:
    """A document's log-odds: bias + its terms' weights + products of their vectors, pair by pair."""

    def __init__(self, terms: np.ndarray, seed: int = 7):
        self.terms = np.sort(terms)
        rng = np.random.default_rng(seed)
        self.bias, self.weights = 0.0, np.zeros(len(terms))
        self.vectors = rng.normal(0, 0.02, (len(terms), FACTORS))

    def features(self, terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The known ones of each document's terms, end to end, and where each document's start (one more for the end)."""
        flat = terms.flatten().to_numpy()
        place = np.minimum(np.searchsorted(self.terms, flat), max(0, len(self.terms) - 1))
        known = self.terms[place] == flat if len(self.terms) else np.zeros(len(flat), bool)
        ends = np.concatenate([[0], np.cumsum(known)])
        offsets = terms.offsets.to_numpy()
        return place[known], ends[offsets - offsets[0]]

    def log_odds(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For documents whose distinct terms are features[starts[i]:starts[i + 1]]; also the sums of their vectors.

        The sum over pairs is half of (sum of vectors)^2 - sum of squares.
        """
        v = self.vectors[features]
        sums = sum_runs(v, starts)
        return self.bias + sum_runs(self.weights[features], starts) + 0.5 * (sums**2 - sum_runs(v**2, starts)).sum(axis=1), sums

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-5) -> FactorizationMachine:
        """Minimize the logistic loss by Adam over all documents in each step, in blocks that keep memory small."""
        n = len(self.terms)
        share = labels.mean()
        self.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        params = [self.weights, self.vectors]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, steps + 1):
            slope, grads = 0.0, [np.zeros_like(p) for p in params]
            for a in range(0, len(labels), FIT_BLOCK):
                places = starts[a : a + FIT_BLOCK + 1]
                known, row = features[places[0] : places[-1]], np.repeat(np.arange(len(places) - 1), np.diff(places))
                odds, sums = self.log_odds(known, places - places[0])
                error = (1 / (1 + np.exp(-odds)) - labels[a : a + FIT_BLOCK]) / len(labels)
                each = error[row]
                pull = each[:, None] * (sums[row] - self.vectors[known])
                slope += error.sum()
                grads[0] += np.bincount(known, each, n)
                grads[1] += np.stack([np.bincount(known, pull[:, k], n) for k in range(FACTORS)], axis=1)
            self.bias -= rate * slope * 10
            for p, g, (first, second) in zip(params, grads, moments):
                g += decay * p
                first += 0.1 * (g - first)
                second += 0.001 * (g**2 - second)
                p -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """The probability that each text is toxic; of one without known terms, that of the bias."""
        out = np.zeros(len(texts))
        known = np.full(BUCKETS, -1, np.int32)
        known[self.terms] = np.arange(len(self.terms))
        done = 0
        for a, buckets, row in _terms(texts):
            n = (int(row[-1]) + 1 if len(row) else a) - a
            features = known[buckets]
            hits = np.unique(row[features >= 0] * len(self.terms) + features[features >= 0])
            rows, features = np.divmod(hits, max(1, len(self.terms)))
            odds, _ = self.log_odds(features, np.searchsorted(rows, np.arange(a, a + n + 1)))
            out[done:a] = self.bias
            out[a : a + n] = odds
            done = a + n
        out[done:] = self.bias
        return 1 / (1 + np.exp(-out))


def fit_toxicity(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> FactorizationMachine | None:
    """Learn from `labelled` (doc_id, text, toxic 0 or 1), of which about
    `fit_rows` are taken at random; rows without text or label are left out.
    None if nothing is labelled.

    Terms come in rounds. The first takes those that tell about the label on
    their own. The next looks at what is then left unexplained: there, words
    that are harmless alone but toxic together stand out, since nothing else
    accounts for the documents that hold both.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("long"))
    n = rows.count()
    if not n:
        return None
    spread = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    rows = rows.where(spread < min(1.0, fit_rows / n))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(row * BUCKETS + buckets) for _, buckets, row in _terms(string_column(batch, "text"))]
            row, bucket = np.divmod(np.concatenate([np.zeros(0, np.int64), *found]), BUCKETS)
            each = np.split(bucket, np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(each, pa.list_(pa.int64()))], ["toxic", "terms"])

    sample = rows.mapInArrow(terms, "toxic long, terms array<long>").persist()
    try:
        total = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
        if not total.n:
            return None
        share, model = total.toxic / total.n, None
        for n_round in range(ROUNDS):
            new = _telling_terms(sample, model, share)
            if n_round and not len(new):
                break
            model = FactorizationMachine(np.concatenate([model.terms, new]) if model else new)
            known = F.array(*(F.lit(int(t)) for t in model.terms)) if len(model.terms) else F.array().cast("array<long>")
            table = sample.select("toxic", F.array_intersect("terms", known).alias("terms")).toArrow()
            features, starts = model.features(table.column("terms").combine_chunks())
            model.fit(features, starts, table.column("toxic").to_numpy().astype(float))
        return model
    finally:
        sample.unpersist()


def _telling_terms(sample: DataFrame, model: FactorizationMachine | None, share: float) -> np.ndarray:
    """New terms whose documents are toxic more or less often than `model`
    expects, or without one than the `share` of all. Each task adds up its own
    documents by term."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(1)
            odds = model.log_odds(*model.features(terms))[0] if model else np.full(len(terms), np.log(share / (1 - share)) if 0 < share < 1 else 0.0)
            expected = 1 / (1 + np.exp(-odds))
            each = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
            term, place = np.unique(np.append(terms.flatten().to_numpy(), -1), return_inverse=True)  # -1: all documents
            sums = []
            for values in (np.ones(len(terms)), batch.column(0).to_numpy() - expected, expected * (1 - expected)):
                sums.append(np.bincount(place[:-1], values[each], len(term)))
                sums[-1][0] = values.sum()
            yield pa.RecordBatch.from_arrays([pa.array(term), *map(pa.array, sums)], ["term", "n", "surplus", "variance"])

    names = ("n", "surplus", "variance")
    sums = sample.mapInArrow(add_up, "term long, n double, surplus double, variance double").groupBy("term").agg(*(F.sum(c).alias(c) for c in names)).persist()
    try:
        total = sums.where("term = -1").first()
        # What a better bias would put right is no term's merit.
        surplus = F.col("surplus") - F.col("variance") * (total.surplus / max(total.variance, 1e-9))
        gain = F.pow(surplus, 2) / F.greatest("variance", F.lit(LEAST_VARIANCE if model else 1e-9))
        known = set(model.terms.tolist()) if model else set()
        found = sums.where("term >= 0 and n >= 3").select("term", gain.alias("gain")).where(F.col("gain") > LEAST_GAIN).orderBy(F.desc("gain"), "term").limit(TERMS + len(known)).collect()
    finally:
        sums.unpersist()
    return np.array([r.term for r in found if r.term not in known][:TERMS], np.int64)


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None, *keep: Column | str, name: str = "score") -> DataFrame:
    """The rows of `docs` (text, `keep`) with a column `name`, the probability that the
    text is toxic. A null text counts as empty; without a model, all score 0."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep).schema.add(name, "double")
    rows, width, scored_text = docs.select(*keep), len(schema) - 1, "text"
    if "text" not in rows.columns:
        scored_text = free_name(docs, "scored_text")
        rows = docs.select(*keep, F.col("text").alias(scored_text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(string_column(batch, scored_text)) if shared.value else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(scores)], [*batch.schema.names[:width], name])

    return rows.mapInArrow(score, schema)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _fit_on_labels(spark: SparkSession, base: str) -> FactorizationMachine | None:
    """From the labelled documents that are not held out; the labels must agree where a document has several."""
    labels = read_table(spark, base, "labels").where(~_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    return fit_toxicity(read_table(spark, base, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, with a model that has not seen the
    labels of the third marked held_out: doc_id, held_out, score, predicted
    (1 from a score of 0.7)."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    scored = score_toxicity(read_table(spark, base, "documents"), _fit_on_labels(spark, base), doc_id, _held_out(F.col("doc_id")).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(docs: DataFrame, base: str) -> DataFrame:
    """`docs` without the documents that score as toxic."""
    score = free_name(docs, "score")
    scored = score_toxicity(docs, _fit_on_labels(docs.sparkSession, base), *docs.columns, name=score)
    return scored.where(F.col(score) < TOXIC_FROM).select(*docs.columns)
