import base64
import os
import random

import pytest
import tiktoken

from contrail.llm.tokens import PATTERN, decode_ids, encode_texts


@pytest.fixture(scope="module")
def ranks_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, ranks_path):
    rng = random.Random(8)
    parts = ["The", " theatre", "'ll", "'s", " ", "  ", "\n", "\t", "été", "Straße", "日本語", "العربية", "1234567", "!?…", "<|endoftext|>", "　", "\x1c",
             "\x85", "\xa0", "👩‍👩‍👧", "é", "▁", "Āā", "ĀāĂ", "xqzjv", "\x00", "aaaaaaaaaaaaaaaa", "<unk>", "<s>", "word", "​", "½", "ª"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)] + [None, "", " " * 3000 + "x", "ab" * 50000, "the end " * 20000]
    df = spark.createDataFrame([(None if i == 3 else i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    rows = decode_ids(encode_texts(df, ranks_path), ranks_path).collect()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks_path, "rb"))}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_no_rows(spark, ranks_path):
    assert encode_texts(spark.createDataFrame([], "text string"), ranks_path).count() == 0
