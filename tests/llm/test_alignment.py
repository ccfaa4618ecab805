"""Aligned tokens against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crmstar.llm import alignment, queries
from crmstar.llm.wordpiece import byte_of_letter

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


class Plain:
    """Tokens of a whole text with the bytes that each decodes to."""

    def __init__(self):
        tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
        self.a = tokenizers.Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
        self.letters = byte_of_letter()

    def tokens(self, text):
        if not text:
            return [], []
        a = [(i, bytes(self.letters[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode())
             for i in self.b.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])

    def aligned(self, text):
        """Groups as text, and the linked id pairs."""
        a, b = self.tokens(text)
        ends = lambda tokens: [sum(len(x) for _, x in tokens[:i + 1]) for i in range(len(tokens))]
        ends_a, ends_b = ends(a), ends(b)
        groups, i, j = [], 0, 0
        for cut in sorted({*ends_a} & {*ends_b}):
            m, n = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(",".join(str(x) for x, _ in a[i:m]) + "|" + ",".join(str(x) for x, _ in b[j:n]))
            i, j = m, n
        links = [(x, y) for (x, p), e in zip(a, ends_a) for (y, q), f in zip(b, ends_b) if e - len(p) < f and f - len(q) < e]
        return ";".join(groups), links, len(a), len(b)


@pytest.fixture(scope="module")
def plain():
    return Plain()


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model"))


#: Odd characters: control characters, several kinds of white space, accents, scripts beyond the vocabularies, the mark that stands for a space.
LETTERS = "ab 's.,1\n\t\r\x1c\x85\xa0᠎​ 　é日本𝄞ß́▁<|>"


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(LETTERS) | st.characters(codec="utf-8"), max_size=24), max_size=4))
def test_any_text_aligns_like_whole_texts(plain, aligner, texts):
    found = zip(*aligner.align([*texts, None, "It's <|endoftext|> here"]))
    for text, (groups, links, n_a, n_b) in zip([*texts, None, "It's <|endoftext|> here"], found):
        wanted, pairs, a, b = plain.aligned(text)
        assert (groups, n_a, n_b, len(links) // 8) == (wanted, a, b, len(pairs)), repr(text)


def test_link_counts_over_all_documents(spark, sf0001, odd_docs, no_docs, plain, aligner, monkeypatch):
    docs = odd_docs.select("doc_id", "text", "score").where("length(text) < 2000 or text is null").unionByName(
        spark.read.parquet(f"{sf0001}/documents.parquet").where("n_chars < 1500").limit(60).selectExpr("doc_id + 1000 doc_id", "text", "0D score"))
    rows = docs.collect()
    known = {r["text"]: plain.aligned(r["text"]) for r in rows}
    counts = Counter(pair for r in rows for pair in known[r["text"]][1])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    found = alignment.count_links(alignment.stored_alignment(alignment.align_tokens(docs.repartition(4), aligner))).collect()
    assert len(found) == len(rows)
    texts = {r["doc_id"]: r["text"] for r in rows}
    for r in found:
        groups, links, n_a, n_b = known[texts[r["doc_id"]]]
        assert (r["groups"], r["n_a"], r["n_b"], r["n_links"], r["n_groups"]) == (groups, n_a, n_b, len(links), groups.count(";") + bool(groups))
        assert r["count_sum"] == sum(counts[p] for p in links)
        assert r["n_best"] == sum(counts[p] == best[p[1]] for p in links)
    assert alignment.count_links(alignment.stored_alignment(alignment.align_tokens(no_docs, aligner))).count() == 0


def test_digests_of_stored_documents(spark, sf0001, plain):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = queries.document_alignment(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows[:80]:
        text = texts[r["doc_id"]]
        if text is None or len(text) < 1500:
            groups = plain.aligned(text)[0]
            assert r["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
