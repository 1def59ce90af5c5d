"""SentencePiece models run by the tokenizers library.

A model file is a protobuf message. Its pieces, scores and normaliser rules are read from
the wire format and rebuilt as a tokenizer: a character map, the marker that stands for a
space, a unigram or merge model, and bytes for characters without a piece. Batches of
texts are then encoded on all threads that a task may use.
"""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from ridership.llm import texts
from ridership.llm.storage import map_batches, read_table

MARKER = "▁"
UNIGRAM, MERGES = 1, 2
UNKNOWN, CONTROL, BYTE = 2, 3, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    """What a model file says: pieces as (text, score, type), and how texts are prepared."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze: bool

    @staticmethod
    def parse(data: bytes) -> PieceModel:
        """The model in the bytes of a ``.model`` file."""
        pieces, trainer, normaliser = [], {}, {}
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, 1)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normaliser = dict(fields(value))
        return PieceModel(
            pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""), bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        )


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, the pieces with the best scores first."""
    ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind not in (UNKNOWN, CONTROL, BYTE)}
    found = []
    for piece, i in ids.items():
        found += [(-pieces[i][1], i, k, piece) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
    return [(piece[:k], piece[k:]) for _, _, k, piece in sorted(found)]


def splits_at_words(model: PieceModel) -> bool:
    """Whether no piece spans the end of a word, so that words can be encoded, and remembered, one by one."""
    return not any(MARKER in p.lstrip(MARKER) for p, _, _ in model.pieces)


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizer that encodes as the model does; control pieces in a text are plain text."""
    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        scores = [(p, s if kind != CONTROL else -math.inf) for p, s, kind in model.pieces]
        tokenizer = Tokenizer(models.Unigram(scores, unknown, model.byte_fallback))
    elif model.kind == MERGES:
        tokenizer = Tokenizer(
            models.BPE(
                {p: i for i, (p, _, _) in enumerate(model.pieces)},
                merges(model.pieces),
                unk_token=model.pieces[unknown][0],
                fuse_unk=True,
                byte_fallback=model.byte_fallback,
            )
        )
    else:
        raise ValueError(f"models of type {model.kind} are not supported")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARKER)] if model.dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if splits_at_words(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])]
    )
    return tokenizer


class Codec:
    """Encodes columns of texts, each distinct word once if no piece spans the end of a word.

    Codes of words are kept between batches, up to ``MAX_WORDS`` of them.
    """

    MAX_WORDS = 400_000

    def __init__(self, data: bytes) -> None:
        self.model = model = PieceModel.parse(data)
        self.by_word = splits_at_words(model) and not model.charsmap and not model.squeeze
        self.prefix = b" " if model.dummy_prefix else b""
        self.words = build_tokenizer(PieceModel(model.pieces, model.kind, model.byte_fallback, b"", False, False)) if self.by_word else None
        self.forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer for whole texts, built once it is needed."""
        return build_tokenizer(self.model)

    def forget(self) -> None:
        """Drops all kept words."""
        self.hashes, self.ends, self.exact = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, bool)
        self.order, self.codes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encodes new words and keeps their codes, and whether they decode to themselves."""
        codes = []
        for i in range(0, len(words), 1000):  # an encoding holds far more than its codes
            codes += [np.array(e.ids, np.int32) for e in self.words.encode_batch_fast(words[i : i + 1000], add_special_tokens=False)]
        exact = [a == b for a, b in zip(self.words.decode_batch(codes), words, strict=True)]
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(c) for c in codes], dtype=np.int64)])
        self.codes = np.concatenate([self.codes, *codes])
        self.exact = np.concatenate([self.exact, np.array(exact, bool)])
        at = np.searchsorted(self.hashes, hashes)
        self.order = np.insert(self.order, at, np.arange(len(self.order), len(self.order) + len(hashes)))
        self.hashes = np.insert(self.hashes, at, hashes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All codes in turn, the offsets of the texts, and whether each text decodes to itself."""
        if not self.by_word:
            whole = column.fill_null("").to_pylist()
            codes = [e.ids for e in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
            exact = np.array([a == b for a, b in zip(self.tokenizer.decode_batch(codes), whole, strict=True)], bool)
            return np.array([i for c in codes for i in c], np.int32), np.cumsum([0, *map(len, codes)]), exact
        data, at = texts.text_bytes(column)
        lengths = np.diff(at)
        if self.prefix:  # a text starts like a word after a space
            data = np.insert(data, at[:-1][lengths > 0], 32)
            at = np.concatenate([[0], np.cumsum(lengths + (lengths > 0))])
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[at[:-1][lengths > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes, sample, word = np.unique(texts.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.MAX_WORDS:
            self.forget()
        known = np.isin(hashes, self.hashes, assume_unique=True)
        if not known.all():
            raw = data.tobytes()
            self.learn(hashes[~known], [raw[starts[i] : ends[i]].decode() for i in sample[~known]])
        number = self.order[np.searchsorted(self.hashes, hashes)][word]
        sizes = self.ends[number + 1] - self.ends[number]
        total = np.concatenate([[0], np.cumsum(sizes)])
        codes = self.codes[np.repeat(self.ends[number] - total[:-1], sizes) + np.arange(total[-1])]
        word_at = np.searchsorted(starts, at)
        wrong = np.concatenate([[0], np.cumsum(~self.exact[number])])
        return codes, total[word_at], wrong[word_at[1:]] == wrong[word_at[:-1]]


@cache
def codec(data: bytes) -> Codec:
    """The codec of a model, built once in each Python process."""
    return Codec(data)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file in any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``tokens``, the codes of ``text``, and ``exact``, whether they decode to it.

    All columns stay; columns that are called ``tokens`` or ``exact`` are replaced. A null
    or empty text has no codes. A text isn't ``exact`` if the model can't tell it from
    another one, for instance where it holds the marker character itself. Repeated rows are
    encoded alike; an empty table gives an empty table.
    """
    held = docs.drop("tokens", "exact")
    names = [*held.columns, "tokens", "exact"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in texts.chunks(batch):
                codes, at, exact = own.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(codes))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(exact)], names)
        own.forget()  # the Python process lives on for other tasks

    schema = StructType([*held.schema.fields]).add("tokens", ArrayType(IntegerType())).add("exact", "boolean")
    return map_batches(held, run, schema)


def decode_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``text`` decoded from the codes in ``tokens``; null codes give a null text."""
    held = docs.drop("text")
    names = [*held.columns, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model).tokenizer
        for batch in batches:
            codes = batch.column("tokens").to_pylist()
            decoded = own.decode_batch([c or [] for c in codes])
            column = pa.array([None if c is None else t for c, t in zip(codes, decoded, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names)

    return map_batches(held, run, StructType([*held.schema.fields]).add("text", "string"))


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """The codes of every document, and whether they decode to its text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, read_model(spark, model or default_model())).select("doc_id", "tokens", "exact")
