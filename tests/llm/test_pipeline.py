"""All stages from raw documents to training sequences."""

import os
from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from sensorflow.llm.packing import training_sequences


def test_sequences_decode_to_clean_documents(spark, small):
    packed = corpus_pipeline.run(spark, small)
    pieces, documents = packed.collect(), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        documents[p.doc_id] += p.ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: tokenizer.decode(ids[:-1], skip_special_tokens=False) for i, ids in documents.items()}
    given = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    masked = {i for i, t in texts.items() if "[SECRET]" in t}
    assert len(texts) > 0.4 * len(given)
    assert all(texts[i] == given[i] for i in texts.keys() - masked)
    assert all(part in given[i] for i in masked for part in texts[i].split("[SECRET]"))
    assert all(times == 1 for text, times in Counter(texts.values()).items() if text.strip())

    sequences = {r.sequence_id: r.ids for r in training_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 2_048
    assert all(sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids for p in pieces)

    toxic = {r.doc_id for r in spark.read.parquet(f"{small}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & texts.keys()) <= 0.5 * len(toxic)
