"""Document operators against brute-force versions on small rows; all texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, host_rules, mixing, ngram_join, tokenizing, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "A", "a b", "a b c", "é ü", "for " * 300, "x " * 5000 + "end", "a\nb\n\na\nb\n"]


def table(spark, texts, **extra):
    """Documents numbered from 0, one repeated row, and columns whose names clash with those of results."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    return docs.withColumns({c: F.lit("x") for c in ("kept", "n_shingles", "score", "size", "rows")}).repartition(5)


@pytest.fixture(scope="module")
def groups():
    """Groups of near copies around random texts, and many texts with one long part in common."""
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]

    def edited(text, times):
        words = text.split()
        for _ in range(times):
            at = r.randrange(len(words))
            words[at : at + r.choice([0, 1, 1])] = [r.choice(vocabulary)]
        return " ".join(words)

    texts = []
    for _ in range(12):
        base = " ".join(r.choices(vocabulary, k=r.choice([4, 30, 90])))
        texts += [edited(base, r.choice([0, 0, 1, 2, 3, 6])) for _ in range(r.choice([1, 3, 40]))]
    common = " ".join(r.choices(vocabulary, k=40))
    return texts + [f"{common} {' '.join(r.choices(vocabulary, k=r.choice([2, 30])))}" for _ in range(60)] + ODD


def test_exact_copies_keep_the_largest_id(spark):
    texts = [*ODD, "same", "same", "same"]
    found = exact_dedup.mark_copies(table(spark, texts)).collect()
    by_text = collections.defaultdict(list)
    for i, t in [*enumerate(texts), (0, texts[0])]:
        by_text[t or ""].append(i)
    assert len(found) == len(texts) + 1
    assert sum(r.kept for r in found) == len(by_text)
    for r in found:
        own = by_text[r.text or ""]
        assert (r.keep_id, r.group_size) == (max(own), len(own))
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert exact_dedup.mark_copies(table(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, groups, width, percent):
    sets = {}
    for i, text in enumerate(groups):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table(spark, groups), width, percent).collect()}
    assert found == {i: (len(sets[i]), top(i)) for i in sets}


def test_small_sets_link_at_a_low_percent(spark):
    docs = spark.createDataFrame([*enumerate(["p", "q", "r", "p q", "p q r"])], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs, width=1, percent=66).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}


def test_measures_equal_a_plain_count(spark, groups):
    found = {r.doc_id: r for r in host_rules.judge(table(spark, groups)).collect()}
    for i, text in enumerate(groups):
        text = text or ""
        words, windows = WORD.findall(text), collections.defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k : k + 8])].append(k)
        covered = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len({*lines}), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_a_host_of_failing_documents_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(200)] + [(i, good, f"h{i % 9}") for i in range(200, 700)]
    found = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in found if r.kept} == {*range(200, 700)}


def test_a_mix_meets_its_targets_and_repeats_itself(spark):
    r = random.Random(1)
    rows = [(i, "w " * r.choice([0, 1, 50, 400]), f"s{min(i % 9, 4)}" if i % 50 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs.repartition(3)).toPandas().sort_values("doc_id")
    again = mixing.mix(docs.repartition(7)).toPandas().sort_values("doc_id")
    assert found.taken.tolist() == again.taken.tolist()
    assert (found.taken <= 2 * found["size"]).all()
    sources = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    # The last choices are between whole documents, the largest of which has 400 words.
    assert (abs(sources.taken - sources.target) <= 200).all()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tokens_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenizing.TOKENIZER_FILE))
    r = random.Random(2)
    letters = ["thinearou ", "a", "αΣς é", "日本語 ", "01'!s", "<|endoftext|>", "\x1c\x85​\n x", "İıß"]
    texts = ODD + ["".join(r.choices(r.choice(letters), k=r.choice([5, 50, 900]))) + r.choice(letters) for _ in range(300)]
    found = {x.doc_id: x for x in tokenizing.token_digests(table(spark, texts), tokenizing.tokenizer_config()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), *want)


def test_decoded_text_is_the_normalised_text():
    codec = tokenizing.Encoder(tokenizing.tokenizer_config())
    machine = tokenizing.Decoder(codec.plain)
    parts = [machine.feed(np.array([i])) for i in codec.encode("Zwölf Boxkämpfer 日本")]
    assert "".join(parts) + machine.end() == "zwölf boxkämpfer 日本 "


def test_toxic_words_are_learned_from_some_texts(spark):
    """The insult is a made-up stem with any ending; half of the toxic texts are not confirmed."""
    r = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        words, toxic = r.choices([f"{a}{b}" for a in "bcdfg" for b in range(200)], k=80), i % 8 == 0
        if toxic:
            words[5:5] = [f"zorkle{r.choice('abcdef')}" for _ in range(3)]
        rows.append((i, " ".join(words)))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (1500, None), (1501, "")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {x.doc_id: x.score for x in toxicity.score(docs, model).collect()}
    assert np.mean([(found[i] >= 0.7) == (i % 8 == 0) for i in range(1500)]) > 0.99
    assert found[1500] == found[1501] < 0.7


def test_texts_are_encoded_a_few_million_letters_at_a_time(monkeypatch):
    held = []
    monkeypatch.setattr(tokenizing, "_feed", lambda codec, running, group: held.append(sum(len(segment) for _, segment in group)))
    texts = ["word " * 150_000] * 6 + ["word " * 500_000]
    tokenizing.digests(SimpleNamespace(spelled=None), texts)
    assert sum(held) == sum(map(len, texts)) and max(held) < 2_200_000
