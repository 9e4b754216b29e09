import os

import pytest

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source) rows, with extra columns whose names clash."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", 1, "x", 1.5, "y") for r in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                           "spans string, score double, key string")

    return build
