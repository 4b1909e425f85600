"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import os
import re

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_masks_the_rest(spark, small_dir):
    from tokenizers import Tokenizer

    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = corpus_pipeline.run(spark, small_dir).collect()
    decoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: decoder.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False) for r in got}
    assert 0.3 * len(docs) < len(texts) == len(got) and set(texts) <= set(docs)
    assert all(r.n_tokens * 4 == len(r.ids) for r in got)
    assert len(set(texts.values())) == len(texts)  # no copy stays
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for i, text in texts.items():
        assert not mail.search(text)
        assert text == docs[i] or re.search(r"\[(EMAIL|IP|CARD|PHONE|SECRET)\]", text)
