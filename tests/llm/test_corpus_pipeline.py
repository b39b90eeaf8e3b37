"""The whole preparation of the small corpus: what goes, what stays, and that the ids stand for the texts."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from metermill.llm import byte_pairs


def words(text):
    return " ".join((text or "").lower().split())


def test_run(spark, tables_small):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id", "text").collect()}
    items = [words(r.text) for r in spark.read.parquet(f"{tables_small}/benchmark.parquet").collect() if len(words(r.text).split()) > 12]
    rows = corpus_pipeline.run(spark, tables_small).collect()
    coder = byte_pairs.codec(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    texts = {r.doc_id: coder.decode(np.frombuffer(r.ids, np.int32).tolist()).decode() for r in rows}
    assert len(texts) == len(rows) and texts.keys() <= documents.keys() and len(texts) > len(documents) / 2
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)

    kept = [words(documents[i]) for i in texts if words(documents[i])]
    assert len(kept) == len(set(kept))
    assert not [item for item in items if any(item in text for text in kept)]
    assert any(item in words(text) for item in items for text in documents.values())
    # Pseudonyms change only texts with digits or addresses.
    plain = [i for i in texts if not any(c.isdigit() or c == "@" for c in documents[i] or "")]
    assert plain and all(texts[i] == (documents[i] or "") for i in plain)
    assert any(texts[i] != documents[i] for i in texts)


def test_stages_keep_the_columns_of_documents(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "near duplicates", "benchmark decontamination", "personal data", "encoding"]
    for name, stage in corpus_pipeline.STAGES[2:4]:
        assert stage(spark, docs, tables_small).columns == docs.columns, name
