"""Sequence packing against the tokenizer library, and its search against trying all combinations; texts are made up."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.session import materialize

ODD = [None, "", " ", "a", "it's 12 o'clock\n\n  now", "é漢字 🙂\u0085x", "<|endoftext|> a<|endoftext|>", "word " * 5000, "x" * 3000, " " * 2000]


@pytest.fixture(scope="module")
def config():
    return packing.tokenizer_config(name=packing.TOKENIZER_FILE)


@pytest.mark.parametrize("size", [16, 1024])
def test_pieces_hold_every_token_once(spark, config, size):
    r = random.Random(1)
    texts = ODD + [" ".join(r.choices(["one", "two", "three", "Ünique", "12"], k=r.randrange(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumns({"piece": F.lit("x"), "nth": F.lit(1)}).repartition(5)
    pieces = materialize(packing.token_pieces(docs, config, size))
    got = packing.pack(pieces, size).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in got:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, packing.END], 0
        own = sorted(by_doc[i], key=lambda p: p.piece)
        for k, p in enumerate(own):
            assert (p.piece, p.start) == (k, at) and (p.length == size or k == 0)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids) and len(own) == -(-len(ids) // size)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    least = -(-sum(p.length for p in got) // size)
    assert least <= len(by_sequence) <= least * 1.03 + 1


def test_text_is_cut_where_encoding_does_not_change(config, monkeypatch):
    codec = packing.encoding(config)
    r = random.Random(2)
    texts = ["".join(r.choices(["a", " ", "  ", "\n", "'s", "1", "!", "é", " ", "<|endoftext|>"], k=300)) for _ in range(50)]
    whole = [packing.token_ids(codec, t).tolist() for t in texts]
    monkeypatch.setattr(packing, "SEGMENT", 7)
    assert [packing.token_ids(codec, t).tolist() for t in texts] == whole


def test_the_fullest_combination_equals_trying_all():
    r = random.Random(3)
    for _ in range(200):
        size = r.randrange(5, 40)
        lengths = [r.randrange(1, size + 1) for _ in range(r.randrange(1, 9))]
        taken, longest = packing.fullest(Counter(lengths), size), max(lengths)
        rest = [*lengths]
        rest.remove(longest)
        sums = {longest + sum(c) for k in range(len(rest) + 1) for c in itertools.combinations(rest, k)}
        assert taken <= Counter(lengths) and taken[longest]
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= size)


def test_few_sequences():
    # 2 + 2 + 6 and 3 + 7 fill every sequence; taking the longest fitting pieces first does not.
    assert packing.plan({6: 1000, 2: 2000, 7: 500, 3: 500}, 10).sequences == 1500
    assert packing.plan({}, 10).sequences == 0


def test_empty_table(spark, config):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, config)).count() == 0
