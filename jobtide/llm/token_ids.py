"""Byte-pair encoding and decoding with a public vocabulary file, by dynamic programming over prefixes.

A byte-pair encoding has one last token for every prefix of a word. It is found from
the shorter prefixes: of all tokens that end at the prefix (an automaton over the
vocabulary gives them), it is the one that may follow the last token of what is left before it.
Two tokens may stand side by side when undoing their merges, latest first, never shows
a pair across their border that would have been merged earlier. Following the last
tokens back from the end of the word gives exactly the ids that merging step by step gives.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases, drops white
space, splits words by a pattern and marks word ends.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers, twice: when as many new ones have come, older ones not met again are forgotten.
REMEMBERED_WORDS = 500_000
REMEMBERED_PAIRS = 1_000_000
_SPACES = regex.compile(r"\s+")
_PRIVATE = ""


def _byte_letters() -> dict[str, str]:
    """The character of each byte, by the printable letter that stands for it in the vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {chr(b) if b in shown else chr(next(hidden)): chr(b) for b in range(256)}


def _newer_letters() -> frozenset[str]:
    """Letters and digits of a later Unicode version than the one that splits words here."""
    alike = regex.compile(r"[\p{L}\p{N}]")
    return frozenset(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and alike.match(c))


class Vocabulary:
    """Tokens, merges and splitting rules of one vocabulary file."""

    def __init__(self, text: str) -> None:
        data = json.loads(text)
        model = data["model"]
        ending = model["end_of_word_suffix"]
        self.ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: t for t, i in (self.ids | self.special).items()}
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.pattern = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.newer = _newer_letters()
        letters = _byte_letters()
        self.symbols = {}  # each token as one character a byte, 256 higher at the end of a word
        for token, i in self.ids.items():
            inner = token.removesuffix(ending) or token
            if all(x in letters for x in inner):
                word = "".join(letters[x] for x in inner)
                self.symbols[i] = word if inner == token else word[:-1] + chr(256 + ord(word[-1]))


class PrefixEncoder:
    """Ids of texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids, symbols = vocabulary.ids, vocabulary.symbols
        self.special = vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(vocabulary.pattern)
        self.newer = vocabulary.newer
        #: (merge rank, left part, right part) of each merged token, and the rank of each pair that merges.
        self.made = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(vocabulary.merges)}
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.tokens = {t: i for i, t in symbols.items() if i in self.made or len(t) == 1}
        self.beginnings = {t[:n] for t in self.tokens for n in range(len(t) + 1)}
        #: By state and next character: the next state, and the tokens that end there with their lengths.
        self.steps: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _step(self, seen: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """The automaton's state is the longest end of the word so far that begins a token."""
        state = seen
        while state not in self.beginnings:
            state = state[1:]
        ends = tuple((self.tokens[state[n:]], len(state) - n) for n in range(len(state)) if state[n:] in self.tokens)
        if len(self.steps) >= REMEMBERED_PAIRS:
            self.steps.clear()
        self.steps[seen] = state, ends
        return state, ends

    def may_follow(self, left: int, right: int) -> bool:
        """Whether step-by-step merging can leave ``left`` and ``right`` side by side."""
        pair = left, right
        if pair in self.fits:
            return self.fits[pair]
        # The merge that comes next, going forward in time, and whether it lies right of the border.
        next_rank, next_is_right = len(self.rank), False
        fits = True
        while True:
            across = self.rank.get((left, right))
            if across is not None and (across < next_rank or across == next_rank and next_is_right):
                fits = False
                break
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                break
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                next_rank, next_is_right, left = made_left[0], False, made_left[2]
            else:
                next_rank, next_is_right, right = made_right[0], True, made_right[1]
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[pair] = fits
        return fits

    def _word(self, piece: str) -> list[int]:
        word = piece.encode("utf-8", "replace").decode("latin-1")
        word = word[:-1] + chr(256 + ord(word[-1]))
        last: list[int] = []  # the last token of each prefix
        start: list[int] = []  # where that token begins
        fits, steps, state = self.fits, self.steps, ""
        for end, letter in enumerate(word, 1):
            seen = state + letter
            state, ends = steps.get(seen) or self._step(seen)
            for token, length in ends:
                at = end - length
                if not at:
                    break
                pair = last[at - 1], token
                good = fits.get(pair)
                if good or good is None and self.may_follow(*pair):
                    break
            last.append(token)
            start.append(at)
        out, end = [], len(word)
        while end:
            out.append(last[end - 1])
            end = start[end - 1]
        out.reverse()
        return out

    def _split(self, text: str) -> list[str]:
        if not text.isascii() and not self.newer.isdisjoint(text):
            shown = "".join(_PRIVATE if c in self.newer else c for c in text)
            return [text[slice(*m.span())] for m in self.pieces.finditer(shown)]
        return self.pieces.findall(text)

    def _looked_up(self, piece: str) -> tuple[int, ...]:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.older.get(piece) or tuple(self._word(piece))
            if len(self.known) >= REMEMBERED_WORDS:
                self.known, self.older = {}, self.known
            self.known[piece] = ids
        return ids

    def _plain(self, text: str, out: list[int]) -> None:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        for word in _SPACES.sub(" ", text).lower().split(" "):
            ids = self.known.get(word)
            if ids is None:
                for piece in self._split(word):
                    out += self._looked_up(piece)
            else:
                out += ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens count as those tokens."""
        out: list[int] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                self._plain(part, out)
        return out


#: The encoder of the last vocabulary, which a Python worker keeps from task to task.
_kept: dict[str, PrefixEncoder] = {}


def _encoder(key: str, vocabulary: Broadcast) -> PrefixEncoder:
    if key not in _kept:
        _kept.clear()
        _kept[key] = PrefixEncoder(vocabulary.value)
    return _kept[key]


def read_vocabulary(folder: str | None = None, file: str = VOCABULARY_FILE) -> Vocabulary:
    """The vocabulary ``file`` of ``folder`` (by default the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return Vocabulary(f.read())


def _encoding(spark: SparkSession, vocabulary: Vocabulary):
    """A step from doc_id, text to doc_id, ids. The vocabulary (some ten thousand tokens, whatever the input) goes to the tasks once."""
    shared = spark.sparkContext.broadcast(vocabulary)
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                each = [np.array(encoder.encode(text.as_py() or ""), np.int32) for text in part.column("text")]
                offsets = np.cumsum([0, *map(len, each)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(each)))
                yield pa.record_batch([part.column("doc_id"), ids], ["doc_id", "ids"])

    return run


def _decoding(spark: SparkSession, vocabulary: Vocabulary):
    """A step from doc_id, ids to doc_id, ids, text."""
    shared = spark.sparkContext.broadcast([vocabulary.strings.get(i, "") for i in range(max(vocabulary.strings) + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(shared.value, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = part.column("ids")
                tokens = strings.take(ids.flatten())
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()], dtype=np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")
                yield pa.record_batch([part.column("doc_id"), ids, texts], ["doc_id", "ids", "text"])

    return run


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row's ids: doc_id, ids. A null or empty text has none; repeated rows stay; other columns are ignored."""
    return documents.select("doc_id", "text").mapInArrow(_encoding(documents.sparkSession, vocabulary), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The text of each row's ids: doc_id, ids, text. Tokens are joined by a space and keep their end marks."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoding(encoded.sparkSession, vocabulary), "doc_id long, ids array<int>, text string")


def with_token_text(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Documents encoded and decoded again: doc_id, ids, text. One Python worker of a task does both."""
    encode, decode = _encoding(documents.sparkSession, vocabulary), _decoding(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from decode(encode(batches))

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids joined by a space, SHA-256 of the decoded text."""
    texts = with_token_text(read_table(spark, base_dir, "documents"), read_vocabulary())
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
