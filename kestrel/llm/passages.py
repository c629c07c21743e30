"""Remove passages that occur more than once, by a radix sort of suffixes cut to a depth.

Sorting every suffix of every text by its first ``length`` bytes puts repeated passages
side by side: groups that are equal to that depth are exactly the strings of that length
with several places.  The sort goes digit by digit, most significant first, and a suffix
that is alone after a digit leaves it:

1. The first digit is a piece of the suffix: of all pieces of ``length // 6`` bytes that
   begin in its first ``length`` bytes, the one with the smallest hash.  Equal suffixes
   have equal pieces at equal places, and neighbours share theirs, so one row stands for
   a run of some 80 neighbouring suffixes.
2. The second digit is all that the suffixes of a run cover.  Runs that are equal here
   are repeated as a whole.
3. What is left are the ends of repeated passages, where runs share their piece but not
   all the rest.  There the third digit is what a few neighbouring suffixes have in common,
   and only steps that share it, but not all they cover, are taken apart into single
   suffixes, which are compared to the full depth.

No group is ever gathered: digits are counted, and the counts joined back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm.tables import read_table, written
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.session import ship_library

LENGTH = 200
#: Bytes whose suffixes are hashed at once.
STRETCH = 1 << 18
#: Suffixes at the end of a repeated passage that are compared together first.
STEP = 8
#: An odd base, so its powers have inverses modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15

TEXT = ("text_a", "text_b")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SuffixRuns:
    """Finds runs of neighbouring suffixes that share their first digit."""

    def __init__(self, length: int):
        self.length, self.piece = length, max(length // 6, 1)
        size = STRETCH + length + 1
        self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        self.byte = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def find(self, data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
        """(digit, its place, first suffix, suffixes) of each run in ``data``; ``valid`` marks the
        suffixes that count, ``length - 1`` fewer than ``data`` has bytes."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.byte[data] * self.up[:len(data)])])
        pieces = _mixed((sums[self.piece:] - sums[:-self.piece]) * self.down[:len(data) - self.piece + 1])
        # The smallest piece of every suffix: of equal ones, the first.
        places = np.arange(len(pieces), dtype=np.uint64)
        ranked = (pieces & np.uint64(~(2**32 - 1) % 2**64)) | places
        width = self.length - self.piece + 1
        padded = np.full(-(-len(ranked) // width) * width, 2**64 - 1, np.uint64)
        padded[:len(ranked)] = ranked
        table = padded.reshape(-1, width)
        before = np.minimum.accumulate(table, axis=1).reshape(-1)
        after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        count = len(valid)
        least = np.minimum(after[:count], before[width - 1:width - 1 + count]) & np.uint64(2**32 - 1)
        least = np.where(valid, least, np.uint64(2**32))
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        sizes = np.diff(np.concatenate([first, [count]]))
        real = valid[first]
        first, sizes = first[real], sizes[real]
        piece = least[first].astype(np.int64)
        return pieces[piece], piece, first, sizes


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def _hashes(pieces: Iterable[bytes]) -> pa.Array:
    return pa.array(np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64).view(np.int64))


def _runs(length: int):
    """An Arrow function: the suffix runs of (text_a, text_b, text) rows."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SuffixRuns(length)
        for batch in batches:
            data, offsets = _texts(batch.column("text"))
            if not len(offsets) or offsets[-1] - offsets[0] < length:
                continue
            begin, end = int(offsets[0]), int(offsets[-1])
            while begin <= end - length:
                part = data[begin:min(begin + STRETCH + length - 1, end)]
                valid = np.ones(len(part) - length + 1, bool)
                for e in (offsets[np.searchsorted(offsets, begin, side="right"):np.searchsorted(offsets, begin + len(part))] - begin).tolist():
                    valid[max(e - length + 1, 0):e] = False
                digit, piece, first, sizes = finder.find(part, valid)
                start, begin = begin, begin + len(valid)
                if begin <= end - length and len(first) and first[-1] + sizes[-1] == len(valid):
                    # The last run may go on: the next stretch begins with it.
                    begin = start + int(first[-1])
                    digit, piece, first, sizes = digit[:-1], piece[:-1], first[:-1], sizes[:-1]
                if not len(first):
                    continue
                view, rows = memoryview(part), np.searchsorted(offsets, first + start, side="right") - 1
                covered = _hashes(view[i:j] for i, j in zip(first.tolist(), (first + sizes + length - 1).tolist(), strict=True))
                start = start - offsets[rows]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(pa.array(rows)) for c in TEXT], pa.array(digit.view(np.int64)), covered,
                     pa.array(first + start), pa.array(piece + start), pa.array(sizes.astype(np.int32))],
                    names=[*TEXT, "digit", "covered", "first", "piece", "suffixes"])

    return runs


def _run_ends(length: int):
    """An Arrow function: the suffixes in the ``runs`` of a text, in steps of up to ``STEP``.

    Steps are counted from the piece that the suffixes share, so equal suffixes lie in the
    same step.  ``core`` is a hash of the bytes that all suffixes of the step cover, ``hull``
    one of all bytes that any of them covers; it is null where the text ends before.
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                view, runs = memoryview(text.as_buffer()), batch.column("runs")[i].values
                sizes = runs.field("suffixes").to_numpy()
                which = np.repeat(np.arange(len(sizes)), sizes)
                at = runs.field("first").to_numpy()[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                piece = runs.field("piece").to_numpy()[which]
                step = (piece - at) // STEP
                new = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 0))
                for j in range(0, len(new), STRETCH // STEP):
                    own = new[j:j + STRETCH // STEP + 1]
                    ends = own if len(own) > STRETCH // STEP else np.append(own, len(at))
                    own = ends[:-1]
                    last = piece[own] - step[own] * STEP
                    whole = (last >= STEP - 1) & (last + length <= len(view))
                    hull = [xxh3_64_intdigest(view[k - STEP + 1:k + length]) if w else 0 for k, w in zip(last.tolist(), whole.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.repeat(batch.column(c)[i], len(own)) for c in TEXT],
                         *[runs.field(c).take(pa.array(which[own])) for c in ("digit", "alone")],
                         _hashes(view[k:k - STEP + 1 + length] for k in last.tolist()),
                         pa.array(np.array(hull, np.uint64).view(np.int64), mask=~whole), pa.array(at[own]),
                         pa.ListArray.from_arrays(pa.array((ends - own[0]).astype(np.int32)),
                                                  _hashes(view[k:k + length] for k in at[own[0]:ends[-1]].tolist()))],
                        names=[*TEXT, "digit", "alone", "core", "hull", "first", "suffixes"])

    return steps


def keyed_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a 128-bit hash of the text in text_a and text_b; null texts are empty."""
    filled = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumns({text: filled} | {name: F.xxhash64(F.lit(i), filled) for i, name in enumerate(TEXT)})


def joined_spans(runs: DataFrame, length: int) -> DataFrame:
    """(text_a, text_b, spans) from runs of suffixes, each of which covers ``length`` bytes."""
    by_place = Window.partitionBy(*TEXT).orderBy("first", "end")
    earlier = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.distinct().withColumn("end", F.col("first") + F.col("suffixes") + (length - 1))
            .withColumn("opens", F.coalesce(F.col("first") > earlier, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*TEXT, "span").agg(F.min("first").alias("start"), F.max("end").alias("end"))
            .groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """(text_a, text_b, spans): where each text holds bytes of a repeated passage.

    A passage is repeated if its ``length`` bytes also start anywhere else, in another row
    or the same one.  ``spans`` are (start, end) pairs in order that neither overlap nor
    touch; texts without any have no row.  ``text_a`` and ``text_b`` are the hash of the text
    (see ``keyed_texts``); equal texts share a row.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = keyed_texts(docs.select(F.col(text).alias("text"))).where(F.octet_length("text") >= length)
    key = "text_a bigint, text_b bigint, digit bigint"
    runs = written(texts.mapInArrow(_runs(length), f"{key}, covered bigint, first bigint, piece bigint, suffixes int"), "runs")
    shared = written(runs.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").select("digit"), "digits")
    runs = written(runs.join(broadcast_if_small(shared), "digit"), "shared-runs")
    covered = written(runs.groupBy("digit", "covered").agg(
        F.count("*").alias("n"), F.min(F.struct(*TEXT, "first", "piece", "suffixes")).alias("place")), "covered")
    whole = runs.join(broadcast_if_small(covered.where("n > 1").select("digit", "covered")), ["digit", "covered"]) \
        .select(*TEXT, "first", "suffixes")

    # Ends of repeated passages: runs that share their digit but not all that they cover.
    ends = covered.groupBy("digit").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    of_text = written(covered.join(broadcast_if_small(ends.select("digit")), "digit")
                      .groupBy("place.text_a", "place.text_b")
                      .agg(F.collect_list(F.struct("digit", "place.first", "place.piece", "place.suffixes",
                                                   (F.col("n") == 1).alias("alone"))).alias("runs")), "run-ends")
    steps = written(texts.join(broadcast_if_small(of_text), list(TEXT)).dropDuplicates(TEXT)
                    .select(*TEXT, F.col("text").cast("binary").alias("text"), "runs")
                    .mapInArrow(_run_ends(length), f"{key}, alone boolean, core bigint, hull bigint, first bigint, suffixes array<bigint>"), "steps")
    cores = written(steps.groupBy("digit", "core").agg(
        F.count("*").alias("n"), ((F.count("hull") == F.count("*")) & (F.min("hull") == F.max("hull"))).alias("even"))
        .where("n > 1").select("digit", "core", F.coalesce("even", F.lit(False)).alias("even")), "cores")
    even = steps.where("alone").select(*TEXT, "digit", "core", "first", F.size("suffixes").alias("suffixes")) \
        .join(broadcast_if_small(cores.where("even").drop("even")), ["digit", "core"]).select(*TEXT, "first", "suffixes")
    single = written(steps.join(broadcast_if_small(cores.where("not even").drop("even")), ["digit", "core"])
                     .select(*TEXT, "digit", "alone", "first", F.posexplode("suffixes").alias("place", "suffix")), "suffixes")
    several = single.groupBy("digit", "suffix").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = single.where("alone").join(several, ["digit", "suffix"]) \
        .select(*TEXT, (F.col("first") + F.col("place")).alias("first"), F.lit(1).alias("suffixes"))
    return joined_spans(whole.unionByName(even).unionByName(found), length)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ``spans`` out of the last column but one, the text as bytes."""
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1), strict=True):
            view, at, rest = memoryview(text.as_buffer()), 0, []
            for span in spans.as_py() or ():
                rest.append(view[at:span["start"]])
                at = span["end"]
            texts.append(b"".join([*rest, view[at:]]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.binary()), batch.column(batch.num_columns - 1)],
                                         names=batch.schema.names)


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` of every row with ``n_bytes`` of its text, the ``rest`` of it as bytes, and the removed ``spans``.

    Every byte of a repeated passage goes, wherever it stands, so of two equal texts of at
    least ``length`` bytes nothing is left.  Passages are found in the texts as given, not in
    what is left of them.  They are cut at bytes, so ``rest`` may hold parts of characters.
    Null texts are empty, ``spans`` is null where nothing is removed, and other columns are
    ignored.
    """
    spans = written(repeated_passages(docs, text, length), "spans")
    rows = keyed_texts(docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))) \
        .join(broadcast_if_small(spans), list(TEXT), "left") \
        .select("kept", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("rest"), "spans")
    cut = rows.mapInArrow(_without_spans, rows.schema)
    return cut.select("kept.*", "n_bytes", "rest", "spans")


def passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"),
                      F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
