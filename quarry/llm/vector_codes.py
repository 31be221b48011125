"""Compresses vectors to a few bytes: each part of a vector becomes the number of the nearest entry of a codebook.

All arithmetic is exact. Components are integers, and distances are compared
after a Walsh-Hadamard transform, which only adds and subtracts and scales every
squared distance by the padded size of a part. Squared differences are added up
coefficient by coefficient, from the slowest change of sign to the fastest. The
entry that is nearest after the first few gives a limit, and an entry is dropped
as soon as it exceeds that limit, which no further coefficient can undo.

Codebooks are learned in rounds over all vectors. A round is one aggregation;
only sums per entry, of a fixed size, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import all_finite
from quarry.llm.groups import with_group
from quarry.session import materialize
from quarry.sources.tables import read_table

#: Integer steps per unit, parts of a vector, entries of a codebook, and rounds of learning.
SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Coefficients compared with all entries before any is dropped.
FIRST = 2


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """The transform of the last axis, whose size is a power of two, slowest changes of sign first."""
    return _transform(values)[..., _sequency(values.shape[-1])]


def _transform(values: np.ndarray) -> np.ndarray:
    size, half = values.shape[-1], 1
    while half < size:
        pairs = values.reshape(-1, size // (2 * half), 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(values.shape)
        half *= 2
    return values


@lru_cache(maxsize=8)
def _sequency(size: int) -> np.ndarray:
    """The coefficients in ascending order of how often their pattern changes its sign."""
    return np.argsort(np.count_nonzero(np.diff(_transform(np.eye(size, dtype=np.int64)), axis=1), axis=1), kind="stable")


def padded(parts: np.ndarray) -> np.ndarray:
    """Zeros added to the last axis up to a power of two."""
    size = parts.shape[-1]
    return np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, (1 << max(0, size - 1).bit_length()) - size)])


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` its nearest row of ``entries``, ties to the first, and their squared distance."""
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points, centres = walsh_hadamard(padded(parts)), walsh_hadamard(padded(entries))
    size = points.shape[1]
    sums = sum((points[:, c, None] - centres[None, :, c]) ** 2 for c in range(min(FIRST, size)))
    limit = ((points - centres[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for c in range(FIRST, size):
        sums = sums + (points[row, c] - centres[entry, c]) ** 2
        near = sums <= limit[row]
        row, entry, sums = row[near], entry[near], sums[near]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, starts)
    best = np.flatnonzero(sums == least[row])
    best = best[np.diff(row[best], prepend=-1) != 0]
    return entry[best], least // size


def integer_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers in an array of rows, parts and components.

    Shorter vectors are filled up with zeros. Components whose squared distances
    would not fit into 64 bits count as the largest that do: beyond 2^15 for
    parts of eight.
    """
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    largest = (1 << 30) // padded(np.zeros((1, width))).shape[1]
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), parts * width), np.int64)
    out[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = np.clip(values, -largest, largest).astype(np.int64)
    return out.reshape(-1, parts, width)


def _sums(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every entry, how many parts are nearest to it and their sum, one row per number."""
    books = shared.value
    parts, entries, width = books.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        values = integer_parts(batch.column(0), parts, width)
        for p in range(parts):
            own, _ = nearest(values[:, p], books[p])
            np.add.at(totals[p], own, np.pad(values[:, p], [(0, 0), (0, 1)], constant_values=1))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["at", "total"])


def _codes(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    books = shared.value
    parts, _, width = books.shape
    for batch in batches:
        values = integer_parts(batch.column(0), parts, width)
        found = [nearest(values[:, p], books[p]) for p in range(parts)]
        codes = np.stack([own for own, _ in found], 1).astype(np.uint8)
        errors = np.sum([error for _, error in found], 0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"]
        )


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    return vectors.filter(F.col(vector_col).isNotNull() & all_finite(F.col(vector_col)))


def codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Learns a codebook for each part: an integer array of parts, entries and components.

    Entries start as the parts of the vectors with the smallest ids. In each
    round, every part goes to its nearest entry, and each entry becomes the mean
    of its parts, rounded down; an entry without parts stays. With fewer vectors
    than entries, the codebooks are smaller, and without any they are empty.
    """
    vectors = usable(vectors, vector_col).select(vector_col, id_col)
    width = -(-(vectors.agg(F.max(F.size(vector_col))).first()[0] or 0) // parts) or 1
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).toArrow()
    books = integer_parts(first.column(0).combine_chunks(), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)
        sums = vectors.select(vector_col).mapInArrow(partial(_sums, shared), "at long, total long")
        totals = np.zeros(books.size // width * (width + 1), np.int64)
        for row in sums.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            totals[row.at] = int(row.total)
        totals = totals.reshape(*books.shape[:2], width + 1)
        count = totals[..., -1:]
        books = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Codes of all usable vectors: ``vec_id, label, code, error``.

    ``code`` has two hexadecimal digits for each part, the number of its nearest
    entry; ``error`` is the sum of their squared distances. Null ids and labels
    and repeated rows are kept, other columns are not read.
    """
    types = [vectors.schema[c].dataType.simpleString() for c in (id_col, label_col)]
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    rows = usable(vectors, vector_col).select(vector_col, id_col, label_col)
    return rows.mapInArrow(partial(_codes, shared), "vec_id {}, label {}, code string, error long".format(*types))


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components of all codebooks as decimal numbers with commas between."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every usable embedding, and the error of all with its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = codebooks(vectors)
    # A null label is a group of its own.
    group = F.coalesce(F.concat(F.lit("."), F.col("label").cast("string")), F.lit(""))
    rows = materialize(encode(vectors, books).withColumn("group", group), "vector-codes")
    return with_group(rows, "group", "vec_id", label_error=("sum", F.col("error"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )
