"""Whole texts to token ids, exactly as the `tokenizers` library gives them.

A byte-pair tokenizer first splits a text by a pattern and then merges bytes
within each piece. Some positions always end a piece whatever surrounds them
(see `safe_cuts`), so the ids of a text are the ids of its stretches between
such positions. Most stretches are words that come back again and again:
each task encodes a distinct one once and remembers it.
"""

from __future__ import annotations

import json
import os
import re
from array import array as pack
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sensorflow.llm.texts import SLICE_BYTES, release_memory, row_slices, utf8

#: Distinct stretches remembered by a worker process, about 60 MB at most.
MEMO_ENTRIES = 200_000
#: Longer stretches are encoded each time.
MEMO_CHARS = 48

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True
#: A word of letters up to U+024F, with the space before it if there is one; not U+0130, whose lower case is two characters.
_PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch


def load_tokenizer_json(path: str) -> str:
    """The tokenizer file's text, which tasks get with their code (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 `data` at which a piece starts in every context.

    True for white space after anything else, for one of .,;:!? after an ASCII
    letter, and for anything but white space after a single line break: no
    piece of the word or byte-level split patterns crosses those. A byte that
    may end a white-space character outside ASCII is left uncut.
    """
    white = _WHITE[data]
    cut = np.zeros(len(data), bool)
    if len(data) < 2:
        return cut
    dark = ~white  # not white space, nor perhaps the end of such a character
    high = np.flatnonzero(data >= 0x80)
    two, three = data[high - 1], data[high - 2]
    dark[high[(two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)) | (high < 2)]] = False
    cut[1:] = (white[1:] & dark[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
    plain = ~white & ((data < 0x80) | ((data >= 0xC3) & (data < 0xCA)))
    cut[2:] |= plain[2:] & (data[1:-1] == 10) & dark[:-2]
    return cut


class TextEncoder:
    """Encodes Arrow batches of texts, without added begin, end or other special tokens.

    Special tokens written out in a text become their ids, as the library does
    by default. `memo` outlives a task where Spark reuses its worker process.
    """

    _shared: dict[int, TextEncoder] = {}

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.memo: dict[str, bytes] = {}
        added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.cuttable = not any(safe_cuts(np.frombuffer(f"a{t}a".encode(), np.uint8)).any() for t in added)
        self._probe()

    @classmethod
    def shared(cls, tokenizer_json: str) -> TextEncoder:
        """One encoder a process for each tokenizer."""
        key = hash(tokenizer_json)
        if key not in cls._shared:
            cls._shared[key] = cls(tokenizer_json)
        return cls._shared[key]

    def _probe(self) -> None:
        """How the library writes a plain word for its merges: the bytes'
        letters, whether lower case, whether with the space before. Words are
        handed to its model directly if the probe shows one of these ways."""
        from tokenizers.pre_tokenizers import ByteLevel

        letters = {}
        for byte in range(256):
            if byte < 0x80:
                letters[byte] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(byte))[0][0]
        for code in range(0x80, 0x800, 0x40):  # the lead bytes and, once, the bytes that follow
            for char in (chr(code + k) for k in range(0x40 if code == 0x80 else 1)):
                written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0]
                letters.update(zip(char.encode(), written))
        self._letters = str.maketrans({chr(k): v for k, v in letters.items()})

        def written(text: str) -> list[str]:
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else []

        self._ways = next(
            ((lower, space) for lower in (False, True) for space in (False, True) if all(written(w) == [self._spell(w, lower, space)] for w in (" AbÉ", "xY", " zē"))),
            None,
        )

    def _spell(self, word: str, lower: bool, space: bool) -> str:
        word = word.lower() if lower else word
        word = word if space else word.lstrip(" ")
        return word.replace(" ", self._letters[32]) if word.isascii() else word.encode().decode("latin-1").translate(self._letters)

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        out: list[bytes | None] = [None] * len(pieces)
        code = "H" if self.dtype.itemsize == 2 else "I"
        if self._ways:
            tokenize = self.tokenizer.model.tokenize
            for i, piece in enumerate(pieces):
                if len(piece) <= MEMO_CHARS and _PLAIN(piece):
                    out[i] = pack(code, [t.id for t in tokenize(self._spell(piece, *self._ways))]).tobytes()
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, got in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = pack(code, got.ids).tobytes()
        return out

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.memo.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            if len(self.memo) + len(new) > MEMO_ENTRIES:
                self.memo.clear()
            for i, ids in zip(new, self._encode_new([pieces[i] for i in new])):
                found[i] = ids
                if len(pieces[i]) <= MEMO_CHARS:
                    self.memo[pieces[i]] = ids
        return found

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of one slice: ids of its distinct pieces, their starts and lengths, the pieces' order, and the
        number of pieces before each text."""
        cut = safe_cuts(data) if self.cuttable else np.zeros(len(data), bool)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        at = np.append(np.flatnonzero(cut), len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        ids = self._lookup(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        return np.frombuffer(b"".join(ids), self.dtype), lengths, pieces.indices.to_numpy(), np.searchsorted(at, offsets)

    def counts(self, texts: pa.StringArray) -> np.ndarray:
        """Tokens of each text."""
        data, offsets = utf8(texts)
        out = [np.zeros(0, np.int64)]
        for a, b in row_slices(offsets):
            _, lengths, order, first = self._pieces(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            out.append(np.diff(np.concatenate([[0], np.cumsum(lengths[order])])[first]))
        return np.concatenate(out)

    def encode(self, texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of the texts in order: the first one's index, all their ids end to end, and each one's start (one more for the end)."""
        data, offsets = utf8(texts)
        for a, b in row_slices(offsets, SLICE_BYTES // 2):
            flat, lengths, order, first = self._pieces(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
            ends = np.cumsum(sizes)
            ids = flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            yield a, ids, np.concatenate([[0], ends])[first]
        release_memory()
