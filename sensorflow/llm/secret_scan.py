"""Secrets in whole texts: known forms, and strings that look random.

Known forms are assignments to names such as `token`, access key ids and long
hexadecimal numbers. Beyond them, every run of 16 or more characters of an
encoding goes through a battery of randomness tests for the encoding it seems
to be in: chi-squared for an even use of the alphabet, the number of runs in one half of
it (or of one letter case, digits or signs), and the correlation of neighbours. How far a string may
stray and still count as random is set for each encoding and length by its
false discoveries: beside each string stand decoys of the same length, names
such as a programmer or a web site would make from the words nearby, with the
string's own separators, digits and letter cases. The limit is the highest at
which decoys make up at most a given share of what passes. There are so many
decoys for each string that a single one in a whole corpus can pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import SLICE_BYTES, row_slices, small_batches, string_column, sum_runs, utf8
from sensorflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

MIN_RANDOM = 16
FALSE_DISCOVERIES = 0.02
#: Decoys for each string; more than 1 / FALSE_DISCOVERIES, or a lone string could never pass.
DECOYS = 64
#: The longest decoy. Longer ordinary text strays even further from random.
DECOY_LENGTH = 1_024
#: Words for decoys where the texts have few of their own.
_PROSE = np.frombuffer(
    b" When the evening train came over the bridge, most of the people in the village had already closed their shops and gone home. "
    b"Only the baker still stood at his door, talking with a neighbour about the price of flour and the long dry summer. "
    b"Nobody knew how much water was left in the well behind the church, but everyone agreed that it would have to last until autumn. "
    b"A young woman stepped down from the last carriage, looked at the empty square and asked for the way to the old school. "
    b"He pointed up the hill, wished her a good night and wondered, as he swept the floor, what kind of work could bring anyone here.",
    np.uint8,
)
#: Steps of the batteries' statistic, of which the last holds all that are further from random.
BINS, BIN_WIDTH = 80, 0.5
#: What strays further is not random, whatever the decoys do; of random strings, one or two in a hundred do.
FARTHEST = 12.0

#: Groups of characters, one bit each: 0-1 and 8-9, 2-7, a-f, g-z, A-F, G-Z, others.
_GROUP = np.zeros(256, np.uint8)
for _bit, _chars in enumerate((b"0189", b"234567", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ", b"+/-_")):
    _GROUP[list(_chars)] = 1 << _bit
_LOWER, _UPPER, _LETTERS, _OTHERS = 0b0001100, 0b0110000, 0b0111100, 0b1000000
_DIGIT = np.zeros(256, bool)
_DIGIT[list(b"0123456789")] = True
#: Encodings from the narrowest to the widest: digits, lower and upper hexadecimal, lower-case letters, base 32, letters and digits, base 64.
_ENCODINGS = (
    (0b0000011, b"0123456789"),
    (0b0000111, b"0123456789abcdef"),
    (0b0010011, b"0123456789ABCDEF"),
    (0b0001100, b"abcdefghijklmnopqrstuvwxyz"),
    (0b0110010, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (0b0111111, b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (0b1111111, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
_SIZES = np.array([64 if len(a) == 66 else len(a) for _, a in _ENCODINGS])
_CODE = np.zeros((len(_ENCODINGS), 256), np.int64)
for _row, (_, _alphabet) in enumerate(_ENCODINGS):
    _CODE[_row] = np.arange(256) % _SIZES[_row]  # for a decoy's letters that the alphabet lacks
    _CODE[_row, list(_alphabet)] = np.arange(len(_alphabet)) % _SIZES[_row]
#: The sides between which a string of each encoding changes: the alphabet's halves, but in the last two its letter cases, digits and signs.
_SIDE = np.array([np.arange(64) * 2 >= n for n in _SIZES], np.int64)
_SIDE[5] = np.searchsorted([10, 36], np.arange(64), side="right")
_SIDE[6] = np.searchsorted([26, 52, 62], np.arange(64), side="right")
_SHARES = np.stack([np.bincount(side[:n], minlength=4) / n for side, n in zip(_SIDE, _SIZES)])
_CHANGE = 1 - (_SHARES**2).sum(axis=1)
_CHANGE_TWICE = (_SHARES * (1 - _SHARES) ** 2).sum(axis=1) - _CHANGE**2


def _strays(chars: np.ndarray, starts: np.ndarray, encoding: np.ndarray) -> np.ndarray:
    """How far strings stray from random symbols of their encodings: the sum of
    the three tests' squared deviations, each 1 or less on average for a random string."""
    n, of = np.diff(starts), np.repeat(np.arange(len(encoding)), np.diff(starts))
    sizes, each = _SIZES[encoding], encoding[of]
    codes = _CODE[each, chars]
    counts = np.bincount(of * 64 + codes, minlength=64 * len(sizes)).reshape(-1, 64)
    uneven = ((counts.astype(float) ** 2).sum(axis=1) * sizes / n - n - (sizes - 1)) / np.sqrt(2 * (sizes - 1) * (n - 1) / n)
    inner = np.ones(len(codes), bool)
    inner[starts[1:] - 1] = False  # the last symbol of each has no neighbour
    after = np.append(codes[1:], 0)
    side = _SIDE[each, codes]
    changes = sum_runs((inner & (side != np.append(side[1:], 0))).astype(np.int64), starts)
    share = _CHANGE[encoding]
    runs = (changes - (n - 1) * share) / np.sqrt((n - 1) * share * (1 - share) + 2 * (n - 2) * _CHANGE_TWICE[encoding])
    runs = np.where(encoding >= 5, np.minimum(runs, 0), runs)  # names change letter case too seldom, never too often
    mean, spread = (sizes[of] - 1) / 2, (sizes**2 - 1) / 12
    serial = sum_runs(np.where(inner, (codes - mean) * (after - mean), 0.0), starts) / spread / np.sqrt(n - 1)
    return np.maximum(uneven, 0) ** 2 + runs**2 + serial**2


class Names:
    """Makes names from ordinary words: for each string one of its length (or
    of `DECOY_LENGTH`), with words from near its place in the text.

    Words are joined by the string's separators if it has any. Where it mixes
    letter cases, they begin with capitals in every other turn. Its digits stand together at the end.
    """

    def __init__(self, data: np.ndarray, ordinary: np.ndarray, starts: np.ndarray, chars: np.ndarray, first: np.ndarray):
        if np.count_nonzero(ordinary) < len(_PROSE):
            data, ordinary = np.concatenate([data, _PROSE]), np.concatenate([ordinary, (_GROUP[_PROSE] & _LETTERS) != 0])
        begins = ordinary & ~np.insert(ordinary[:-1], 0, False)
        joints = np.append(begins[1:], False) & ~ordinary
        lower = data | np.uint8(0x20)
        lower[joints] = 0
        capital = lower & ~(begins * np.uint8(0x20))
        joined = ordinary | joints
        self._words = [np.concatenate([letters[ordinary], letters[joined]]) for letters in (lower, capital)]
        before = [np.cumsum(some, dtype=np.int32) for some in (ordinary, joined)]
        plain_near, joined_near = (b[starts] for b in before)
        n_plain, n_joined = (int(b[-1]) for b in before)

        group, digit = _GROUP[chars], _DIGIT[chars]
        count = lambda mask: sum_runs(mask.astype(np.int64), first)
        digits, self._n_joins = count(digit), count(group == _OTHERS)
        lower, upper = count((group & _LOWER) != 0) > 0, count((group & _UPPER) != 0) > 0
        self._mixed, self._upper = lower & upper, upper & ~lower
        self._joins, self._first_join = chars[group == _OTHERS], np.cumsum(self._n_joins) - self._n_joins

        self.sizes = np.minimum(np.diff(first), DECOY_LENGTH)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self._of = np.repeat(np.arange(len(starts)), self.sizes)
        self._place = np.arange(self.first[-1]) - self.first[self._of]
        after_words = self._place - (self.sizes - np.minimum(digits, self.sizes))[self._of]
        self._tail = np.flatnonzero(after_words >= 0)
        self._digits = chars[digit][((np.cumsum(digits) - digits)[self._of] + after_words)[self._tail]]
        joined_up = self._n_joins > 0
        self._from = np.where(joined_up, n_plain, 0)
        self._length = np.where(joined_up, n_joined, n_plain)
        self._near = np.where(joined_up, joined_near, plain_near).astype(np.int64)

    def make(self, turn: int) -> np.ndarray:
        """The names of one turn, end to end."""
        of = self._of
        at = self._from[of] + ((self._near + turn * self.sizes)[of] + self._place) % self._length[of]
        out = np.where(self._mixed[of] & bool(turn % 2), self._words[1][at], self._words[0][at])
        out = np.where(self._upper[of], out & 0xDF, out)
        gaps = np.flatnonzero(out == 0)
        out[gaps] = self._joins[self._first_join[of[gaps]] + self._place[gaps] % self._n_joins[of[gaps]]]
        out[self._tail] = self._digits
        return out


def random_candidates(data: np.ndarray, decoys: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of encoded characters in UTF-8 `data`: starts, ends, their class of
    encoding and length, how far they stray from random, and how far each of
    their `decoys` does, one row for every turn."""
    groups = _GROUP[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], groups != 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= MIN_RANDOM
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return starts, ends, starts, np.zeros(0), np.zeros((decoys, 0))
    n = ends - starts
    first = np.concatenate([[0], np.cumsum(n)])
    inside = np.repeat(starts - first[:-1], n) + np.arange(first[-1])
    has = np.bitwise_or.reduceat(groups[inside], first[:-1])
    encoding = np.argmax([(has & ~np.uint8(mask)) == 0 for mask, _ in _ENCODINGS], axis=0)
    kind = encoding * 16 + np.minimum(np.log2(n / MIN_RANDOM), 15).astype(np.int64)
    strays = _strays(data[inside], first, encoding)
    strays_of_decoys = np.zeros((decoys, len(n)))
    if decoys:
        ordinary = (groups & _LETTERS) != 0
        ordinary[inside] = False
        names = Names(data, ordinary, starts, data[inside], first)
        for turn in range(decoys):
            strays_of_decoys[turn] = _strays(names.make(turn), names.first, encoding)
    return starts, ends, kind, strays, strays_of_decoys


def random_limits(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> np.ndarray:
    """How far a string of each class may stray and still count as random, from all texts of `docs`."""
    classes = 16 * len(_ENCODINGS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, classes * BINS), np.int64)
        for batch in batches:
            data, offsets = utf8(string_column(batch, "text"))
            for a, b in row_slices(offsets, SLICE_BYTES // 2):
                rows = offsets[a : b + 1] - offsets[a]
                _, _, kind, *strays = random_candidates(np.insert(data[offsets[a] : offsets[b]], rows[1:], 10), DECOYS)
                for k, s in enumerate(strays):
                    sums[k] += np.bincount((kind * BINS + np.minimum(s / BIN_WIDTH, BINS - 1).astype(np.int64)).ravel(), minlength=classes * BINS)
        at = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0, at]), pa.array(sums[1, at])], ["bin", "strings", "decoys"])

    small_batches(docs.sparkSession)
    found = docs.select("text").mapInArrow(count, "bin long, strings long, decoys long").groupBy("bin").agg(F.sum("strings"), F.sum("decoys")).collect()
    sums = np.zeros((2, classes * BINS))
    for at, strings, decoys in found:  # at most classes x bins rows
        sums[:, at] = strings, decoys
    strings, decoys = np.cumsum(sums.reshape(2, classes, BINS)[:, :, :-1], axis=2)
    fine = (decoys + 1 <= false_discoveries * DECOYS * strings).astype(int)
    return np.minimum(np.where(fine.any(axis=1), BINS - 1 - np.argmax(fine[:, ::-1], axis=1), 0) * BIN_WIDTH, FARTHEST)


def scan(texts: pa.StringArray, limits: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The spans of each text as (start, number of its kind, end) in code points, sorted; random strings only where no known form is."""
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for kind, screen, pattern in ((0, "(?i)password|passwd|secret|token|api_?key", _ASSIGN), (1, "AKIA", _ACCESS), (2, "[0-9a-f]{24}", _HEX)):
        for i in np.flatnonzero(pc.match_substring_regex(texts, screen).to_numpy(zero_copy_only=False)):
            spans[i] += [(m.start(), kind, m.end()) for m in pattern.finditer(texts[int(i)].as_py()) if kind or len(m[2]) >= 6]
    data, offsets = utf8(texts)
    for a, b in row_slices(offsets, SLICE_BYTES // 2):
        rows = offsets[a : b + 1] - offsets[a] + np.arange(b - a + 1)
        part = np.insert(data[offsets[a] : offsets[b]], rows[1:] - np.arange(1, b - a + 1), 10)
        starts, ends, kind, strays, _ = random_candidates(part)
        found = np.flatnonzero(strays < limits[kind]) if len(kind) else []
        points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        for k in found:
            row = int(np.searchsorted(rows, starts[k], side="right")) - 1
            s, e = (int(points[x] - points[rows[row]]) for x in (starts[k], ends[k]))
            if all(kind == 3 or e <= s0 or e0 <= s for s0, kind, e0 in spans[a + row]):
                spans[a + row].append((s, 3, e))
    return [sorted(s) for s in spans]


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, limits: np.ndarray) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_assign, n_access,
    n_hex, base_sha256 (of the known forms' spans), spans (all, as
    kind:start:end in code points, comma-joined), n_random.

    A null text counts as empty, and a text without secrets has empty spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scan(string_column(batch, "text"), limits)
            n = [[sum(kind == k for _, kind, _ in s) for s in found] for k in range(4)]
            base = [hashlib.sha256(_written([x for x in s if x[1] < 3]).encode()).hexdigest() for s in found]
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in n[:3]), pa.array(base, pa.string()), pa.array(map(_written, found), pa.string()), pa.array(n[3], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    small_batches(docs.sparkSession)
    return rows.mapInArrow(find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")


def redact_secrets(docs: DataFrame, limits: np.ndarray, mark: str = "[SECRET]") -> DataFrame:
    """`docs` with each secret in text replaced by `mark`; null texts stay null."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            rows = batch.column(at).to_pylist()
            for i, spans in enumerate(scan(string_column(batch, "text"), limits)):
                parts, done = [], 0
                for start, _, end in spans:
                    if end > done:
                        parts += [rows[i][done:start], mark if start >= done else ""]
                        done = end
                if parts:
                    rows[i] = "".join(parts) + rows[i][done:]
            yield batch.set_column(at, "text", pa.array(rows, pa.string()))

    small_batches(docs.sparkSession)
    return docs.mapInArrow(redact, docs.schema)


def without_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with all secrets in text replaced by a mark, and n_chars, if there, as it then is."""
    clean = redact_secrets(docs, random_limits(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    docs = read_table(spark, base, "documents")
    return find_secrets(docs, random_limits(docs))
