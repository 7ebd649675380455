"""N-gram Jaccard join of documents by MinHash LSH banding.

A document is the set of its five-word shingles. Its MinHash signature is cut
into labels, one for each of several trees, and documents are grouped by a hash
of each label's prefix. The prefix has one length for all: the longest that
pairs at the similarity threshold share in some tree with the wished
probability. What shares a prefix is then verified on the exact sets.

Documents with equal sets are joined as one. The pairs within a prefix are
compared where they are, in blocks, and leave it as counts and components
only, so a group of any size gives one row a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import free_name, hashed_words, mix, small_batches, string_column, sum_runs
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
TREES, LABEL = 16, 8
#: Members of a prefix compared at once.
BLOCK = 768

_RNG = np.random.default_rng(5)
_STEPS = _RNG.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_HASHES = _RNG.integers(1, 1 << 32, (TREES, LABEL, 3), np.uint64).astype(np.uint32) | np.uint32(1)

SETS = "doc_id long, text_hash long, node binary, size long, prefixes array<long>, shingles binary"


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix that two documents of this similarity share in at least one tree with probability `recall`."""
    length = LABEL
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted, end to end, and where each document's start.

    A document of fewer than five words has one shingle of them all.
    """
    n = np.diff(places)
    sizes = np.where(n > 0, np.maximum(n - WORDS + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), sizes)
    first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + places[:-1][row]
    words, end = np.append(words, np.zeros(WORDS, np.uint64)), places[1:][row]
    total = np.zeros(len(row), np.uint64)
    for k, step in enumerate(_STEPS):
        total += np.where(first + k < end, words[first + k], np.uint64(0)) * step
    keys = np.unique((row.astype(np.uint64) << np.uint64(32)) | (mix(total) >> np.uint64(32)))
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(n) + 1))


def forest_prefixes(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the first `length` MinHashes in each tree's label, for documents that all have shingles."""
    out = np.zeros((len(starts) - 1, TREES), np.uint64)
    for tree in range(TREES):
        for a, b, c in _HASHES[tree, :length]:
            values = shingles * a + b
            values ^= values >> np.uint32(16)
            values *= c
            out[:, tree] = mix(out[:, tree] + np.minimum.reduceat(values, starts[:-1]).astype(np.uint64) + np.uint64(tree + 1))
    return out.view(np.int64)


def document_sets(docs: DataFrame, length: int) -> DataFrame:
    """Each row's shingles, a 128-bit key of the set, and its prefixes in the forest; nulls where the text has no word."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, places, (words,) in hashed_words(string_column(batch, "text")):
                shingles, starts = shingle_sets(words, places)
                sizes = np.diff(starts)
                some = np.flatnonzero(sizes)
                prefixes = np.zeros((0, TREES), np.int64)
                if len(some):
                    prefixes = forest_prefixes(shingles, np.append(starts[some], len(shingles)), length)
                sums = [sum_runs(mix(shingles.astype(np.uint64) * s).view(np.int64), starts)[some] for s in _STEPS[:2]]
                nodes = np.stack(sums, axis=1).tobytes()
                found: list = [[None] * len(sizes) for _ in range(3)]
                for k, i in enumerate(some):
                    found[0][i], found[1][i], found[2][i] = nodes[16 * k : 16 * k + 16], prefixes[k], shingles[starts[i] : starts[i + 1]].tobytes()
                rows = batch.slice(a, len(sizes))
                columns = [rows.column(0), rows.column(1), pa.array(found[0], pa.binary()), pa.array(sizes), pa.array(found[1], pa.list_(pa.int64())), pa.array(found[2], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "node", "size", "prefixes", "shingles"])

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(build, SETS)


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are similar enough to which, as a matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float64)
    common = np.zeros((n, n))
    if n == 2:
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), sizes.astype(np.int64))
        shared = np.cumsum(times > 1) - 1
        use = times[column] > 1
        row, column = row[use], shared[column[use]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        width = 4096
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            part = slice(*np.searchsorted(column, [a, a + width]))
            dense = np.zeros((n, width), np.float32)
            dense[row[part], column[part] - a] = 1
            common += dense @ dense.T
    similar = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _verify(rows: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For the members of a prefix (or of two blocks of one): how many documents
    each is linked to here for the first time, and the first member that it hangs together with."""
    sets = [np.frombuffer(s, np.uint32) for s in rows.column("shingles").to_pylist()]
    similar = _similar(sets, similarity)
    block = rows.column("block").to_numpy()
    if rows.column("low")[0] != rows.column("high")[0]:  # pairs within a block have a cell of their own
        similar &= block[:, None] != block[None, :]
    labels = np.arange(len(sets))
    while True:
        lower = np.minimum(labels, np.where(similar, labels[None, :], len(sets)).min(axis=1))
        if (lower == labels).all():
            break
        labels = lower
    prefixes = rows.column("prefixes").combine_chunks().flatten().to_numpy().reshape(-1, TREES)
    new = similar.copy()
    for tree in range(rows.column("tree")[0].as_py()):  # a pair that shares a prefix in an earlier tree was counted there
        new &= prefixes[:, None, tree] != prefixes[None, :, tree]
    return new @ rows.column("copies").to_numpy(), labels


def _runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Rows of equal keys, which follow each other, as one table each."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys]
        edges = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1 if batch.num_rows else []
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if rest and key != last:
                yield pa.Table.from_batches(rest)
                rest = []
            last = key
            rest.append(batch.slice(a, b - a))
    if rest:
        yield pa.Table.from_batches(rest)


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """The smallest node of each node's component: node, root, for edges (a, b).

    Every round hangs each node's neighbours, and then its smaller ones, on the
    smallest of them, until nothing moves; the rounds grow with the logarithm
    of the longest chain. Edges are written under `path` after each round.
    """
    spark = edges.sparkSession
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(100):
        edges.write.parquet(f"{path}/{turn}")
        edges = spark.read.schema("a binary, b binary").parquet(f"{path}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = small.unionByName(least.select("a", F.col("root").alias("b"))).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def join_near_duplicates(docs: DataFrame, path: str, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, class_id, n_links,
    text_hash, class_text_hash.

    n_links counts the other rows whose shingles are similar enough, copies
    included. class_id is the smallest doc_id among the rows that links connect,
    and class_text_hash tells that row's text. Letter case and punctuation do not count. A null text, or
    one without words, is like no other: a class of its own with no links.
    `path` is a new shared folder for intermediate tables.
    """
    spark = docs.sparkSession
    document_sets(docs, prefix_length(similarity, recall)).write.parquet(f"{path}/sets")
    sets = spark.read.schema(SETS).parquet(f"{path}/sets")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    nodes = sets.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), first)

    members = sets.where("node is not null").select("node", "prefixes").distinct().select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    # two or more members; of prefixes with the same members, the first tree's
    groups = (
        members.groupBy("tree", "prefix").agg(F.count("*").alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where("members > 1")
        .groupBy("who", "members").agg(F.min(F.struct("tree", "prefix")).alias("g")).select("g.tree", "g.prefix", "members")
    )
    blocks = F.ceil(F.col("members") / BLOCK).cast("long")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = (
        members.join(groups, ["tree", "prefix"]).withColumn("blocks", blocks).withColumn("block", block).withColumn("other", other)
        .select("node", "tree", "prefix", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    chosen = sets.where("node is not null").join(members.join(groups, ["tree", "prefix"]).select("node").distinct(), "node", "left_semi")
    texts = chosen.groupBy("node").agg(F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"), F.first("shingles").alias("shingles"))
    keys = ("tree", "prefix", "low", "high")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, keys):
            if rows.num_rows > 1:
                links, labels = _verify(rows, similarity)
                node = rows.column("node").combine_chunks()
                linked = pa.array(np.flatnonzero((links > 0) | (labels != np.arange(len(labels)))))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([node.take(linked), node.take(pa.array(labels)).take(linked), pa.array(links).take(linked)], ["a", "b", "links"])

    schema = "a binary, b binary, links long"
    cells.join(texts, "node").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, schema).write.parquet(f"{path}/links")
    links = spark.read.schema(schema).parquet(f"{path}/links")
    roots = connected_components(links, f"{path}/components")

    classes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = classes.groupBy("root").agg(F.min("first").alias("class"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = classes.join(firsts, "root").join(counts, "node", "left").select("node", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.struct("doc_id", "text_hash")
    joined = sets.select("doc_id", "text_hash", "node").join(classes, "node", "left").withColumn("class", F.coalesce("class", own))
    return joined.select("doc_id", F.col("class.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_hash", F.col("class.text_hash").alias("class_text_hash"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return join_near_duplicates(read_table(spark, base, "documents"), run_dir(spark, "near_duplicates"))


def one_of_each(docs: DataFrame, path: str) -> DataFrame:
    """`docs` with one document of each near-duplicate class, the one with the smallest doc_id."""
    found = join_near_duplicates(docs, path)
    kept_id, kept_hash, text_hash = (free_name(docs, n) for n in ("kept_id", "kept_hash", "text_hash"))
    first = found.where("doc_id <=> class_id and text_hash = class_text_hash").select(F.col("doc_id").alias(kept_id), F.col("text_hash").alias(kept_hash)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash))
    return docs.withColumn(text_hash, F.xxhash64("text")).join(first, same, "left_semi").dropDuplicates(["doc_id", text_hash]).select(*docs.columns)
