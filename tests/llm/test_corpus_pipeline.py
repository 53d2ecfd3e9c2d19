from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from tests.llm.rows import documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="the last stage needs a tokenizer file")
def test_stages_run_on_odd_rows_and_keep_columns(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset", "length", "ids"} <= set(packed.columns)
    rows = packed.collect()
    assert rows and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
