"""SentencePiece models run by the ``tokenizers`` library.

The model file is parsed here, so workers need neither the file nor the
``sentencepiece`` package: the driver turns the model into a ``tokenizers``
definition with the same normaliser, white-space marker, scores or merges and byte
fallback, and ships that as text.

Words repeat, so a worker encodes each distinct word once and puts texts together
from the known ones.  That is exact, because no piece reaches over a white-space
marker into the next word; models where one does are encoded text by text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from kestrel.llm.tables import read_table
from kestrel.session import ship_library

MARK = "▁"
#: Piece types and model types of the SentencePiece format.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
#: Words that a worker remembers at once, and texts that it puts together at once.
REMEMBERED, TEXTS = 1_000_000, 500


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """(number, value) of each field of a protobuf message: an int, float or bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        elif kind == 2:
            size = varint()
            yield number, data[at:at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield number, unpack("<d" if kind == 1 else "<f", data[at:at + size])[0]
            at += size
        else:
            raise ValueError(f"field {number} has the unknown wire type {kind}")


def parse_model(data: bytes) -> dict:
    """Pieces (text, score, type) and settings of a serialized SentencePiece model."""
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return {"pieces": pieces, "type": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0)),
            "unknown": trainer.get(40, 0), "charsmap": normalizer.get(2, b""),
            "prefix": bool(normalizer.get(3, 1)), "squeeze": bool(normalizer.get(4, 1)),
            "escape": bool(normalizer.get(5, 1))}


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """The merges that a piece model implies: every way to put a piece together from two
    others, best score first."""
    number = {p: i for i, (p, _, _) in enumerate(pieces)}
    parts = {p for p, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    found = [(-score, number[p[:i]], number[p[i:]]) for p, score, kind in pieces if kind == NORMAL
             for i in range(1, len(p)) if p[:i] in parts and p[i:] in parts]
    return [(pieces[a][0], pieces[b][0]) for _, a, b in sorted(found)]


def build_tokenizer(model: dict):
    """The ``tokenizers.Tokenizer`` that encodes as ``model`` does."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    pieces = model["pieces"]
    if model["type"] == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in pieces], model["unknown"], model["byte_fallback"])
    elif model["type"] == BPE:
        core = models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, _merges(pieces), fuse_unk=True,
                          unk_token=pieces[model["unknown"]][0], byte_fallback=model["byte_fallback"])
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["squeeze"]:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model["prefix"]:
        steps.append(normalizers.Prepend(" "))
    if model["escape"]:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer = Tokenizer(core)
    if steps:
        tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model["prefix"] else [])])
    return tokenizer


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return pool[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _bounds(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int64)


class Codec:
    """Encodes and decodes batches of texts as (bounds, values); remembers words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers

        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(spec["tokenizer"])
        self.by_word, self.prefix = spec["by_word"], spec["prefix"]
        if self.by_word:
            self.tokenizer.normalizer = normalizers.Sequence([])
        table = [bytes.fromhex(p) for p in spec["bytes"]]
        self.bytes, self.byte_bounds = np.frombuffer(b"".join(table), np.uint8), _bounds([*map(len, table)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.pool_bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words that come for the first time; each has a marker before it."""
        groups = [[MARK + w for w in words[i:i + 1000]] for i in range(0, len(words), 1000)]
        encoded = self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)
        lengths = [np.bincount(e.word_ids, minlength=len(g)) for e, g in zip(encoded, groups, strict=True)]
        self.pool = np.concatenate([self.pool, *[np.array(e.ids, np.int32) for e in encoded]])
        self.pool_bounds = np.concatenate([self.pool_bounds, self.pool_bounds[-1] + np.cumsum(np.concatenate(lengths))])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return _bounds([*map(len, ids)]), np.fromiter(chain.from_iterable(ids), np.int32)
        split = [words_after_marks(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        if new := list({w for words in split for w in words if w not in self.known}):
            self._learn(new)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.pool_bounds[codes + 1] - self.pool_bounds[codes]
        return (_bounds(lengths)[_bounds([*map(len, split)])],
                _gather(self.pool, self.pool_bounds[codes], lengths))

    def decode(self, bounds: np.ndarray, ids: np.ndarray) -> list[str]:
        lengths = self.byte_bounds[ids + 1] - self.byte_bounds[ids]
        data, ends = _gather(self.bytes, self.byte_bounds[ids], lengths).tobytes(), _bounds(lengths)[bounds]
        texts = [data[i:j].decode(errors="replace") for i, j in zip(ends[:-1], ends[1:], strict=True)]
        return [t[1:] if self.prefix and t[:1] == " " else t for t in texts]


def words_after_marks(text: str) -> list[str]:
    """What stands after each white-space marker of the normalised text, where a run of
    markers counts as one and gives all but its first to the word."""
    if not text:
        return []
    if "  " not in text and MARK not in text and text[0] != " ":
        return text.split(" ")
    return [w[1:] for w in re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))]


def definition_of(data: bytes) -> str:
    """What a worker needs to build a ``Codec``, as JSON text."""
    model = parse_model(data)
    ordinary = [p for p, _, kind in model["pieces"] if kind in (NORMAL, USER_DEFINED)]
    as_bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() if kind in (
        NORMAL, USER_DEFINED) else " ⁇ ".encode() if kind == UNKNOWN else b"" for p, _, kind in model["pieces"]]
    return json.dumps({
        "tokenizer": build_tokenizer(model).to_str(), "prefix": model["prefix"], "bytes": [b.hex() for b in as_bytes],
        "by_word": model["escape"] and model["prefix"] and not model["squeeze"] and not model["charsmap"]
        and not any(re.search(f"[^{MARK}]{MARK}", p) for p in ordinary)})


@lru_cache(maxsize=4)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def verify_parity(data: bytes, texts: list[str], bounds: np.ndarray, ids: np.ndarray) -> None:
    """Raise unless ``ids`` are those that the ``sentencepiece`` package gives to ``texts``."""
    from sentencepiece import SentencePieceProcessor

    ours = [ids[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    theirs = SentencePieceProcessor(model_proto=data).encode(texts)
    if wrong := [t[:80] for t, a, b in zip(texts, ours, theirs, strict=True) if a != b]:
        raise ValueError(f"{len(wrong)} of {len(texts)} texts are encoded differently, such as {wrong[0]!r}")


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", keep=("doc_id",),
                  verify_rows: int = 20, threads: int | None = None) -> DataFrame:
    """Return ``keep`` of every row with ids (array of int), n_tokens and restored.

    ``restored``: decoding the ids gives the text back.  Every task also encodes its first
    ``verify_rows`` texts with the ``sentencepiece`` package and fails if any differs; 0
    skips that.  Texts are encoded by ``threads`` threads in each task, by default as many
    as Spark gives to a task (``spark.task.cpus``).  Null and empty texts have no ids.  The
    file is read on the driver only.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(model_path, "rb") as f:
        data = f.read()
    threads = threads or int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))
    definition = spark.sparkContext.broadcast((definition_of(data), data))
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = StructType([*rows.drop("_text").schema, StructField("ids", ArrayType(IntegerType())),
                         StructField("n_tokens", LongType()), StructField("restored", BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        codec, unverified = _codec(definition.value[0]), verify_rows
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            texts = batch.column(batch.num_columns - 1).to_pylist()
            bounds, ids = codec.encode(texts)
            if some := texts[:unverified]:
                verify_parity(definition.value[1], some, bounds[:len(some) + 1], ids)
                unverified -= len(some)
            back = [a == b for a, b in zip(codec.decode(bounds, ids), texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                 pa.array(np.diff(bounds)), pa.array(back, pa.bool_())],
                names=schema.names)

    return rows.mapInArrow(encode, schema)


def piece_report(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of each document.  The model defaults to the one in ``TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, base_dir, "documents"), model_path)
