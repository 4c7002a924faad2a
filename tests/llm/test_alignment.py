import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from contrail.llm.alignment import _linked, align_texts, coalesced, link_documents, weigh_links
from contrail.llm.common import stored

SCHEMA = "id long, body string, groups int, pairs string"


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def documents():
    rng = random.Random(8)
    parts = ["The", " theatre", " unbelievable", "'ll", " ", "  ", "\n", "\t", "été", "Straße", "日本語", "1234567", "!?…", "<|endoftext|>", "</s>", "<unk>",
             "\x1c", "\x85", "\xa0", "　", "é", "<0x41>", "xqzjv", "👩‍👧", "=====", " of", " it"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "▁", "a ▁ b", "x▁", "ab" * 30000, "the end " * 9000, "twice", "twice", " " * 500]
    return [(None if i == 3 else i, t, 1, "x") for i, t in enumerate(texts)]


class Reference:
    """The definition, text by text, with the tokenizers' own calls."""

    def __init__(self, files):
        self.a, self.b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
        self.a.encode_special_tokens = True
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        self.bytes_a = lambda i: bytes(letters[c] for c in self.a.id_to_token(i))

    def bytes_b(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    def groups(self, text):
        a, b = self.a.encode(" " + (text or ""), add_special_tokens=False).ids, self.b.encode(text or "")
        x, y = [self.bytes_a(i) for i in a], [self.bytes_b(i) for i in b]
        if not text or not b"".join(x) == b"".join(y) == (" " + text).encode():
            return []
        out, left, right = [], [], []
        a, b, x, y, i, j = a[::-1], b[::-1], x[::-1], y[::-1], 0, 0
        while a or b:
            if i <= j and a:
                left.append(a.pop())
                i += len(x.pop())
            else:
                right.append(b.pop())
                j += len(y.pop())
            if i == j:
                out.append((left, right))
                left, right = [], []
        return out


def test_groups_links_and_weights_equal_the_definition(spark, files):
    rows, reference = documents(), Reference(files)
    aligned = stored(align_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), *files, "id", "body"), "aligned")
    size_b = reference.b.get_piece_size()
    want, links = {}, {}
    for i, text, *_ in rows:
        groups = reference.groups(text)
        want[i, text] = groups
        links[i, text] = Counter()
        for left, right in groups:
            for (a, m) in Counter(left).items():
                links[i, text].update({(a, b): m * n for b, n in Counter(right).items()})
    docs = Counter(pair for i, text, *_ in rows for pair in links[i, text])
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    assert {(r.pair // size_b, r.pair % size_b): r.docs for r in link_documents(aligned).collect()} == docs
    got = {r.id: r for r in weigh_links(aligned, size_b).collect()}
    assert len(got) == len(rows) and sum(not g for g in want.values()) > 5
    for (i, text), groups in want.items():
        r, own = got[i], links[i, text]
        assert [(g.a, g.b) for g in r.groups] == groups, text
        assert (r.n_a, r.n_b, r.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), own.total())
        assert r.count_sum == sum(n * docs[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if docs[p] == most[p[0]])


def test_a_long_group_without_common_cuts_stays_small():
    """60,000 tokens a side: 3.6 billion links, of 12 different pairs."""
    n = 60_000
    a, b = np.arange(n) % 3, np.arange(n) % 4
    group_a, group_b = coalesced(np.full(n, 2), np.array([1] + [2] * (n - 2) + [3]))
    assert group_a.max() == group_b.max() == 0
    _, pairs, times = _linked(group_a, a, group_b, b, 10)
    assert sorted(pairs.tolist()) == [10 * x + y for x in range(3) for y in range(4)] and times.sum() == n * n


def test_no_rows(spark, files):
    aligned = stored(align_texts(spark.createDataFrame([], SCHEMA), *files, "id", "body"), "aligned")
    assert weigh_links(aligned, 32000).count() == 0
