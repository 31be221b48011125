"""Byte-pair encoding as a streaming transducer, and its decoder as a state machine.

How a word is tokenised can depend on what follows, but only so far: a merge
is stopped only by an earlier merge to its right, that one by a still earlier
one, and so on. One pass over the merge list gives, for every token, the number
of bytes behind it that can matter. A long word is read block by block; a token
is emitted once these bytes have been seen, and reading goes on behind it. Texts
are read in segments. So memory does not grow with the length of a word or of a
text. Inside a segment, the different words take their merges side by side in
NumPy arrays.

The decoder takes ids as they come, holds at most the unfinished bytes of one
character, and gives out text as soon as it is complete.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of text worked on at a time, and the bytes of a word read at once beyond the lookahead.
SEGMENT, BLOCK = 1 << 20, 256
#: No merge fits; and the part of a merge's number that is the id.
NONE, ID = 1 << 62, (1 << 32) - 1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def normalised(text: str) -> str:
    """Composed, lower-case text. Taken letter by letter, a capital sigma has only one small form."""
    return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()


class Encoder:
    """Encodes words with the merges of a byte-level vocabulary that marks word ends by a suffix."""

    def __init__(self, config: str):
        """``config`` is the tokenizer's JSON text."""
        settings = json.loads(config)
        model = settings["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.pieces = {i: piece for piece, i in (self.vocabulary | self.special).items()}
        self.letters = byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: For two neighbouring ids, the merge's rank and the id it makes in one number: rank * 2^32 + id.
        self.merges = {
            (self.vocabulary[a], self.vocabulary[b]): rank << 32 | self.vocabulary[a + b] for rank, (a, b) in reversed([*enumerate(pairs)])
        }
        self.inner = [self.vocabulary[letter] for letter in self.letters]
        self.last = [self.vocabulary[letter + self.suffix] for letter in self.letters]
        self.sizes = {i: len(p.removesuffix(self.suffix)) if p != self.suffix else len(p) for p, i in self.vocabulary.items()}
        self.reach = self._lookahead()
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # The tokenizer's \s is the Unicode property; Python's also holds four control characters.
        split = split.replace(r"[^\s", r"[^\p{White_Space}")
        self.word, self.word_or_line = regex.compile(split), regex.compile(split + r"|\n")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.table = PairTable(self.merges)

    def _lookahead(self) -> dict[int, int]:
        """For each token, how many bytes behind it can decide whether it stands.

        In rank order: a merge needs both its parts to stand at that time, and
        from then on its left part stands only where the right one did not.
        """
        reach = dict.fromkeys(self.sizes, 0)
        for (a, b), merge in sorted(self.merges.items(), key=lambda m: m[1]):
            made = merge & ID
            formed = max(reach[a] - self.sizes[b], reach[b], 0)
            reach[a] = max(reach[a], self.sizes[b] + reach[b])
            reach[made] = max(reach[made], formed)
        return reach

    def merge(self, ids: list[int]) -> list[int]:
        """Applies the lowest-ranked merge, leftmost first, until none fits."""
        fitting = self.merges.get
        found = [fitting(pair, NONE) for pair in zip(ids, ids[1:], strict=False)]
        while found and (best := min(found)) != NONE:
            i = found.index(best)
            ids[i : i + 2] = [best & ID]
            del found[i]
            if i < len(found):
                found[i] = fitting((ids[i], ids[i + 1]), NONE)
            if i:
                found[i - 1] = fitting((ids[i - 1], ids[i]), NONE)
        return ids

    def encode_word(self, word: str) -> Iterator[int]:
        """Token ids of one word, each as soon as no later byte can change it."""
        raw = word.encode()
        start, size = 0, BLOCK
        while start + size < len(raw):
            at, before = 0, start
            for token in self.merge([self.inner[b] for b in raw[start : start + size]]):
                at += self.sizes[token]
                if at + self.reach[token] > size:
                    break
                yield token
                start += self.sizes[token]
            size = BLOCK if start > before else 2 * size
        yield from self.merge([*[self.inner[b] for b in raw[start:-1]], self.last[raw[-1]]])

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a text."""
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                yield self.special[part]
            else:
                for word in self.word.findall(normalised(part)):
                    yield from self.encode_word(word)

    def encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in one array, and how many each word has.

        In each round, every word that still has a merge takes its lowest one.
        """
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        raws = [w.encode() for w in found]
        sizes = np.fromiter(map(len, raws), np.int64, len(raws))
        long = {int(i): [*self.encode_word(found[i])] for i in np.flatnonzero(sizes > BLOCK)}
        if long:
            raws, sizes = [b"?" if i in long else r for i, r in enumerate(raws)], np.where(sizes > BLOCK, 1, sizes)
        raw, ends = np.frombuffer(b"".join(raws), np.uint8), np.cumsum(sizes)
        ids = np.array(self.inner)[raw]
        ids[ends - 1] = np.array(self.last)[raw[ends - 1]]
        word = np.repeat(np.arange(len(raws)), sizes)
        done = []
        rank = self.table.find(ids, np.append(ids[1:], 0))
        rank[ends - 1] = NONE
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            going = lowest != NONE
            done.append((word[~going], ids[~going]))
            word, ids, rank, lowest = word[going], ids[going], rank[going], lowest[going]
            at = np.flatnonzero(rank == lowest)
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = rank[at] & ID
            rank[at] = rank[at + 1]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            at, word, ids, rank = place[at], word[stay], ids[stay], rank[stay]
            for left in (at, at[at > 0] - 1):
                left = left[left + 1 < len(ids)]
                left = left[word[left] == word[left + 1]]
                rank[left] = self.table.find(ids[left], ids[left + 1])
            last = at[(at + 1 == len(ids)) | (word[np.minimum(at + 1, len(ids) - 1)] != word[at])]
            rank[last] = NONE
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        ids, counts = ids[order], np.bincount(word, minlength=len(raws))
        if long:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [np.array(long.get(i, part), np.int64) for i, part in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([*map(len, parts)])
        return ids, counts

    def encode_chunks(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for many texts without line breaks: all ids, and how many each text has."""
        joined = "\n".join(chunks)
        specials = []
        if self.specials and self.specials.search(joined):
            specials = [i for i, chunk in enumerate(chunks) if self.specials.search(chunk)]
            joined = "\n".join("" if self.specials.search(chunk) else chunk for chunk in chunks)
        found = self.word_or_line.findall(normalised(joined))
        breaks = np.fromiter(map("\n".__eq__, found), bool, len(found))
        ids, counts = self.encode_words([w for w in found if w != "\n"])
        totals = np.bincount(np.cumsum(breaks)[~breaks], counts, len(chunks)).astype(np.int64)
        if specials:
            parts = np.split(ids, np.cumsum(totals)[:-1])
            for i in specials:
                parts[i] = np.array([*self.encode(chunks[i])], np.int64)
            ids, totals = np.concatenate(parts), np.array([*map(len, parts)])
        return ids, totals

    @cached_property
    def numbers(self) -> np.ndarray:
        """Each id as decimal text."""
        return np.array([str(i) for i in range(max(self.pieces) + 1)], object)

    @cached_property
    def spelled(self) -> np.ndarray:
        """Each id's piece as it stands in the vocabulary."""
        return np.array([self.pieces.get(i, "").encode() for i in range(max(self.pieces) + 1)], object)

    @cached_property
    def plain(self) -> np.ndarray:
        """Each id's bytes of text, with a space where a word ends."""
        values, special = {letter: bytes([b]) for b, letter in enumerate(self.letters)}, {*self.special.values()}

        def spell(token: int) -> bytes:
            piece = self.pieces.get(token, "")
            if token in special:
                return piece.encode() + b" "
            body = piece.removesuffix(self.suffix)
            return b"".join(values[c] for c in body) + (b" " if body != piece else b"")

        return np.array([spell(i) for i in range(max(self.pieces) + 1)], object)


class PairTable:
    """Finds the merges of many id pairs at once: two hash tables, the second for what the first has no room for."""

    SLOTS = 1 << 20

    def __init__(self, merges: dict[tuple[int, int], int]):
        pairs = np.array([*merges], np.int64).reshape(-1, 2)
        keys, values = pairs[:, 0] << 32 | pairs[:, 1], np.array([*merges.values()], np.int64)
        self.tables = []
        factor = 0x9E3779B1
        while len(keys) or not self.tables:
            slot = self._slot(keys, factor)
            _, first = np.unique(slot, return_index=True)
            at, held = np.full(self.SLOTS, -1, np.int64), np.full(self.SLOTS, NONE, np.int64)
            at[slot[first]], held[slot[first]] = keys[first], values[first]
            self.tables.append((factor, at, held))
            keys, values, factor = np.delete(keys, first), np.delete(values, first), factor + 0x3C6EF372

    def _slot(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return ((keys >> 32) * factor + (keys & ID) * 0x85EBCA6B >> 11) & (self.SLOTS - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        found = np.full(len(keys), NONE, np.int64)
        for factor, at, held in self.tables:
            slot = self._slot(keys, factor)
            found = np.where(at[slot] == keys, held[slot], found)
        return found


class Decoder:
    """Turns ids into text as they come.

    Its state is whether anything came before and the bytes of a character
    that is not complete. ``spelling`` holds the bytes of each id, ``between``
    separates two of them. Bytes that are no valid text become U+FFFD.
    """

    def __init__(self, spelling: np.ndarray, between: bytes = b""):
        self.spelling, self.between, self.begun = spelling, between, False
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        raw = self.between.join(self.spelling[ids].tolist())
        raw, self.begun = self.between + raw if self.begun else raw, True
        return self.text.decode(raw)

    def end(self) -> str:
        return self.text.decode(b"", final=True)


class Digest:
    """Running digests of one document's ids and of the text they decode to.

    The tokenizer names no decoder, so its text is the ids' pieces joined by one space.
    """

    def __init__(self, codec: Encoder):
        self.codec, self.n, self.ids, self.decoded = codec, 0, hashlib.sha256(), hashlib.sha256()
        self.decoder = Decoder(codec.spelled, b" ")

    def feed(self, ids: np.ndarray) -> None:
        if len(ids):
            self.ids.update(((" " if self.n else "") + " ".join(self.codec.numbers[ids].tolist())).encode())
            self.decoded.update(self.decoder.feed(ids).encode())
            self.n += len(ids)

    def result(self) -> tuple[int, str, str]:
        self.decoded.update(self.decoder.end().encode())
        return self.n, self.ids.hexdigest(), self.decoded.hexdigest()


def segments(text: str) -> Iterator[str]:
    """A text in pieces of about ``SEGMENT`` characters, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SEGMENT) if start + SEGMENT < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def encoder(config: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(config)


def digests(codec: Encoder, texts: Sequence[str]) -> list[tuple[int, str, str]]:
    """For each text its number of tokens, the SHA-256 of its ids joined by spaces, and that of the decoded text."""
    running = [Digest(codec) for _ in texts]
    group: list[tuple[int, str]] = []
    held = 0
    for i, text in enumerate(texts):
        for segment in segments(text):
            group.append((i, segment))
            held += len(segment)
            if held >= SEGMENT:
                _feed(codec, running, group)
                group, held = [], 0
    _feed(codec, running, group)
    return [r.result() for r in running]


def _feed(codec: Encoder, running: list[Digest], group: list[tuple[int, str]]) -> None:
    """Encodes the different chunks between spaces once and hands each document its ids."""
    known: dict[str, int] = {}
    codes, ends = [], []
    for _, segment in group:
        codes += [known.setdefault(chunk, len(known)) for chunk in segment.replace("\n", " ").split(" ")]
        ends.append(len(codes))
    if not codes:
        return
    ids, counts = codec.encode_chunks([*known])
    starts, code = np.cumsum(counts) - counts, np.array(codes)
    sizes = counts[code]
    upto = np.cumsum(sizes)
    ids = ids[np.repeat(starts[code] - upto + sizes, sizes) + np.arange(upto[-1])]
    begin = 0
    for (i, _), end in zip(group, ends, strict=True):
        running[i].feed(ids[begin : upto[end - 1]])
        begin = upto[end - 1]


def token_digests(docs: DataFrame, config: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``config`` is the JSON text of a tokenizer; its size is fixed, and each
    task gets a copy. One row per input row, repeated ones too. A null or empty
    text has no tokens. Other columns are not read. No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(config)
    schema = StructType([
        StructField("doc_id", docs.schema[id_col].dataType), StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()),
    ])
    return docs.select(id_col, text_col).mapInArrow(partial(_digests, shared), schema)


def _digests(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = encoder(shared.value)
    for batch in batches:
        rows = digests(codec, [text or "" for text in batch.column(1).to_pylist()])
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = (pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def tokenizer_config(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """JSON text of a tokenizer in ``folder``, by default the one ``TOKENIZER_DIR`` names. Read on the driver only."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_config())
