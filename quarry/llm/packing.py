"""Packs tokenised documents into training sequences of a fixed size, as few as possible.

Minimum bin slack: each sequence takes the longest piece that is left, and a
subset-sum search over all available lengths, one bit per sum, finds what fills
the rest best. These pieces are removed, and the next sequence is filled. Short
pieces are worth keeping for the end, so a few unused tokens may be allowed where
they spare some; of several such allowances the one with the fewest sequences wins.

Only lengths matter for that, and there are no more lengths than tokens in a
sequence. So the search works on one count per length. A combination that was
found is used as often as the counts allow, which gives the same sequences as
searching again for each. The plan has a bounded size however many documents
there are, and every piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokenizing import byte_letters, tokenizer_config
from quarry.session import materialize
from quarry.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE, END = 1024, 2
#: Unused tokens allowed in a sequence that spares shorter pieces; all are tried.
SLACKS = (0, 1, 2, 4, 8, 16, 32, 64)
#: Characters of a text that are encoded at a time.
SEGMENT = 1 << 20
#: Byte-level pre-tokenisation: contractions, words, numbers, other marks, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word always starts at a single space between two other characters, so a text may be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
PIECES = "piece int, start long, length int, ids_crc32 long, task int, nth long"


@lru_cache(maxsize=2)
def encoding(config: str) -> tiktoken.Encoding:
    """An encoder for a byte-level vocabulary in the JSON format of the ``tokenizers`` library, with equal ids."""
    settings, values = json.loads(config), {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in settings["added_tokens"]}
    ranks = {bytes(values[c] for c in piece): i for piece, i in settings["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def segments(text: str) -> Iterator[str]:
    """A text in pieces of about ``SEGMENT`` characters that encode as they do in the whole text."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + SEGMENT)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def token_ids(codec: tiktoken.Encoding, text: str, end: int = END) -> np.ndarray:
    """All ids of a text and the id that ends a document."""
    return np.concatenate([*[codec.encode_to_numpy(s, allowed_special="all") for s in segments(text)], [end]]).astype("<u4")


def token_pieces(docs: DataFrame, config: str, size: int = SEQUENCE, end: int = END, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text and cuts it into pieces of ``size`` tokens, of which the first may be shorter.

    Gives ``doc_id, piece, start, length, ids_crc32``, and ``task, nth``: the
    task that cut the piece and how many of the same length it had cut before.
    A null or empty text has one piece with nothing but ``end``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(config)
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, {PIECES}"
    return docs.select(id_col, text_col).mapInArrow(partial(_cut, shared, size, end), schema)


def _cut(shared, size: int, end: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec, task, seen = encoding(shared.value), TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows = []
        for row, text in enumerate(batch.column(1)):
            ids = token_ids(codec, text.as_py() or "", end)
            first = (len(ids) - 1) % size + 1
            for piece, upto in enumerate(range(first, len(ids) + 1, size)):
                start = max(0, upto - size)
                rows.append((row, piece, start, upto - start, zlib.crc32(ids[start:upto].tobytes()), task, seen[upto - start]))
                seen[upto - start] += 1
        columns = [np.array(c, np.int64) for c in zip(*rows, strict=True)] or [np.zeros(0, np.int64)] * 7
        types = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(columns[0])), *[pa.array(c).cast(t) for c, t in zip(columns[1:], types, strict=True)]],
            ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
        )


def fullest(counts: Mapping[int, int], size: int, slack: int = 0) -> Counter[int]:
    """How many pieces of each length fill a sequence best, the longest available one among them.

    Bit ``s`` of ``reached`` says that some pieces have ``s`` tokens together.
    Equal lengths join in doubling bunches. Longer pieces are tried first, and
    a shorter one is only taken where no sum without it would do. The search ends
    once at most ``slack`` tokens are unused.
    """
    longest = max(counts)
    reached, tried = 1 << longest, []
    for length in sorted(counts, reverse=True):
        left, bunch = min(counts[length] - (length == longest), (size - longest) // length), 1
        while left > 0 and not reached >> size - slack:
            bunch = min(bunch, left)
            tried.append((length, bunch, reached))
            reached |= reached << bunch * length & (1 << size + 1) - 1
            left, bunch = left - bunch, 2 * bunch
    total, taken = reached.bit_length() - 1, Counter([longest])
    for length, bunch, before in reversed(tried):
        if not before >> total & 1:
            total -= bunch * length
            taken[length] += bunch
    return taken


@dataclass
class Plan:
    """Where pieces go: for each run of ranks of one length, the first sequence, pieces per sequence, and offset there.

    ``keys`` holds length * 2^40 + first rank in ascending order.
    """

    keys: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        run = np.searchsorted(self.keys, (length << 40) + rank, "right") - 1
        turn, slot = np.divmod(rank - (self.keys[run] & (1 << 40) - 1), self.each[run])
        return self.sequence[run] + turn, self.offset[run] + slot * length


def plan(counts: Mapping[int, int], size: int = SEQUENCE) -> Plan:
    """Fills sequences until no piece is left. ``counts`` tells how many pieces have each length."""
    runs, sequences = min((_fill(counts, size, slack) for slack in SLACKS if slack < size), key=lambda filled: filled[1])
    keys, sequence, each, offsets = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(keys, sequence, each, offsets, sequences)


def _fill(counts: Mapping[int, int], size: int, slack: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """The runs of a plan and its number of sequences."""
    left, used, runs, sequences = {k: n for k, n in counts.items() if n}, Counter(), [], 0
    while left:
        taken, offset = fullest(left, size, slack), 0
        times = min(left[length] // n for length, n in taken.items())
        for length, n in taken.items():
            runs.append(((length << 40) + used[length], sequences, n, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequences += times
    return runs, sequences


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Gives every piece its ``sequence_id`` and ``offset`` there.

    ``pieces`` comes from ``token_pieces`` and must give the same rows each
    time it is read. Other columns are kept. An empty table gives an empty
    result. Repeated rows are pieces of their own.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    counts = {r.length: r.pieces for r in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before")).drop("before")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema) + ", sequence_id long, offset long"
    return ranked.mapInArrow(partial(_place, pieces.sparkSession.sparkContext.broadcast(plan(counts, size))), schema).drop("task", "nth")


def _place(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "nth"))
        sequence, offset = shared.value.place(length, rank)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(offset)], [*batch.schema.names, "sequence_id", "offset"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = materialize(token_pieces(docs, tokenizer_config(name=TOKENIZER_FILE)), "pieces")
    return pack(pieces).select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
