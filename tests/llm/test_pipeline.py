"""The corpus pipeline, stage by stage, on the smallest tables."""

from collections import Counter

import corpus_pipeline
from quarry.session import materialize
from quarry.sources.tables import read_table


def test_each_stage_keeps_columns_and_takes_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, texts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf0001))
        assert docs.columns == columns and docs.schema == read_table(spark, sf0001, "documents").schema
        texts[name] = Counter((r.doc_id, r.text or "") for r in docs.collect())
    toxic, exact, near, mixed = texts.values()
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf0001, "labels").collect()}
    kept = {i for i, _ in toxic}
    # So few labels make a weak model; how well it does with more is tested with the model.
    clean, bad = ([i in kept for i, found in labels.items() if found == label] for label in (0, 1))
    assert sum(bad) / len(bad) < 0.5 < sum(clean) / len(clean)
    assert {t for _, t in exact} == {t for _, t in toxic} and len({t for _, t in exact}) == len(exact)
    assert near.keys() < exact.keys() or near == exact
    assert mixed.keys() <= near.keys() and max(mixed.values()) <= 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert Counter(r.doc_id for r in tokens) == Counter(r.doc_id for r in docs.select("doc_id").collect())
