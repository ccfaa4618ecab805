"""Per-text operators against plain versions: languages, pseudonyms, tokens, fingerprints."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmstar.llm import bpe, common, language, merkle, privacy, queries, wordpiece

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.count() > 100
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count()


def test_phrases_are_the_longest_ones_in_the_sample():
    # The second text has many segments, and phrases that cross their borders.
    for sample, text in [("abracadabra", "cadabrazabra bra"), ("the cat sat on the mat while the dog ate " * 30, "on the mat the cat sat while " * 400 + "the dog " * 999)]:
        parser = language.CrossParser({"x": sample})
        texts = [text, text[7:], "", text[:5]]
        bits = parser.entropies(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
        for row, whole in enumerate(texts):
            phrases, at = 0, 0
            while at < len(whole):
                n = 1
                while at + n < len(whole) and whole[at:at + n + 1] in sample:
                    n += 1
                phrases, at = phrases + 1, at + n
            assert bits[row, 0] == pytest.approx(phrases * np.log2(len(sample) + 2) / max(len(whole), 1))


def test_excerpts_come_from_anywhere_in_a_text(spark):
    rows = [("en", "same header " * 80 + f"body {i} of the text " * 200) for i in range(40)]
    learned = language.sample_by_language(spark.createDataFrame(rows, "lang string, text string"))["en"]
    assert learned.count("body") > learned.count("header")


def test_languages_of_odd_texts(odd_docs, no_docs):
    found = language.identify_language(odd_docs, {"de": "über das wetter im norden", "en": "the cat sat on the mat"})
    assert found.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score", "bits_per_byte"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
        assert 0 <= r["score"] <= 1
    assert {r["lang_pred"] for r in language.identify_language(odd_docs, {}).collect()} == {"und"}
    assert language.sample_by_language(no_docs) == {}
    assert language.identify_language(no_docs, {"en": "a"}).count() == 0


@needs_tokenizers
def test_token_ids_equal_the_tokenizers_library(spark, odd_docs, sf001, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = queries.tokenizer_file("word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    docs = odd_docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"))
    docs = docs.unionByName(spark.createDataFrame([(1, "It's <|endoftext|>ΣΑΣ İ don't ½")], "doc_id long, text string"))
    for r in bpe.encode_documents(docs.withColumn("again", F.col("text")), bpe.WordBpe(path)).collect():
        ids = known.encode(r["again"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(no_docs, bpe.WordBpe(path)).count() == 0


def test_memory_stays_bounded_with_ever_new_words():
    asked = []
    memory = common.Memory(lambda new: asked.extend(new) or {w: w.upper() for w in new}, len, most=1 << 18)
    for k in range(40):
        words = [f"new{k}x{i}" for i in range(300)]
        known = memory.recall([words, ["common"], []])
        assert all(known[w] == w.upper() for w in [*words, "common"])
        assert sum(150 + 2 * len(w) for w in [*memory.recent, *memory.older]) < (1 << 18) + 2 * 300 * 170
    assert asked.count("common") == 1 and len(asked) == 40 * 300 + 1


@needs_tokenizers
def test_token_counts_equal_greedy_matching(odd_docs, no_docs):
    vocabulary = wordpiece.read_vocabulary(queries.tokenizer_file("byte_bpe_50k.json"))
    known, longest = set(vocabulary), max(map(len, vocabulary))

    def greedy(text: str | None) -> int:
        n = 0
        for word in re.split(rb"[\t-\r ]+", (text or "").encode()):
            rest = b" " + word if word else b""
            while rest:
                size = next(k for k in range(min(longest, len(rest)), 0, -1) if rest[:k] in known)
                n, rest = n + 1, rest[size:]
        return n

    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for r in wordpiece.count_tokens(odd_docs, vocabulary).collect():
        assert r["n_tokens"] == greedy(texts[r["doc_id"]])
    assert wordpiece.count_tokens(no_docs, vocabulary).count() == 0


#: All values are made up for this test.
PRIVATE = "card 4111 1111 1111 1111, +1 (778) 555-8933 or 69.228.100.194, a.b33@mail1.example.com, 2021-03-04, 123-45-6789, password=e3b3ed3cc8, DE89 3704 0044 0532 0130 00"


def test_pseudonyms_keep_formats_and_link_values(spark, odd_docs, no_docs):
    names = privacy.Pseudonyms(b"test key")
    new, counts = names.replace(PRIVATE)
    assert counts == dict.fromkeys(["card", "phone", "address", "email", "date", "social", "credential", "iban"], 1)
    assert not set(re.findall(r"[0-9]{4,}|[0-9]+\.[0-9]+", PRIVATE)) & set(re.findall(r"[0-9]{4,}|[0-9]+\.[0-9]+", new)) - {"1111"}
    card = re.search(r"card ([0-9]{4}(?: [0-9]{4}){3})", new)[1]
    digits = card.replace(" ", "")
    assert privacy.luhn_digit(digits[:-1]) == digits[-1]
    assert names.replace("4111111111111111")[0] == digits  # other punctuation, same value
    assert privacy.Pseudonyms(b"other key").replace(PRIVATE)[0] != new
    clean = "In 2021 we sold 1234567 units at 3.14159 each, 4111111111111112 in all; see 300.1.1.1 and 2021-13-45."
    assert names.replace(clean) == (clean, {})
    found = privacy.pseudonymize(odd_docs, "k")
    assert found.select("doc_id", "text").exceptAll(odd_docs.select("doc_id", "text")).count() == 0
    assert found.count() == odd_docs.count() and privacy.pseudonymize(no_docs, "k").count() == 0


def test_numbers_outside_the_usual_ranges_are_replaced():
    names = privacy.Pseudonyms(b"test key")
    # Made up for this test.
    for kind, value in [("phone", "+1 (017) 555-7713"), ("phone", "(212) 155-7713"), ("phone", "+298 123 456"), ("address", "239.12.7.44"), ("address", "255.1.2.3"), ("address", "0.12.7.44")]:
        new, counts = names.replace(f"see {value}, please")
        assert counts == {kind: 1} and value not in new
        assert re.sub("[0-9]+", "0", new) == re.sub("[0-9]+", "0", f"see {value}, please")
        if kind == "address":
            assert not 0 < int(new[4:].split(".")[0]) < 224
        elif "+298" not in value:
            digits = re.sub("[^0-9]", "", new)[-10:]
            assert digits[0] < "2" or digits[3] < "2"


def test_cards_are_found_beside_other_numbers():
    names = privacy.Pseudonyms(b"test key")
    # Made up for this test: expiry date, security code, short number, year, date, two cards, another issuer's groups.
    for text in ["4111 1111 1111 1111 12/27", "4111111111111111 123", "12 4111111111111111", "2024 4111 1111 1111 1111", "7 4111-1111-1111-1111 123",
                 "4111 1111 1111 1111 5500 0000 0000 0004", "3782 822463 10005 1234", "2021-03-04 4111 1111 1111 1111"]:
        new, counts = names.replace(text)
        cards = re.findall(r"4111(?:[ -]?1111){3}|5500(?: 0000){2} 0004|3782 822463 10005", text)
        assert counts.pop("card") == len(cards) and set(counts) <= {"date"}
        for card in cards:
            at = text.index(card)
            assert new[at:at + len(card)] == names.replace(card)[0] != card  # the same as without neighbours
    for row in ("10 20 30 40 50 60 70 80 90 10 20 30 40 50", " ".join(map(str, range(1, 90)))):
        assert names.replace(row) == (row, {})


def test_ibans_with_letters():
    names = privacy.Pseudonyms(b"test key")
    # Specimen numbers of the format's public documentation; none is an account.
    for value in ["GB82 WEST 1234 5698 7654 32", "NL91 ABNA 0417 1643 00", "IE29 AIBK 9311 5212 3456 78", "IT60 X054 2811 1010 0000 0123 456",
                  "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "BE68 5390 0754 7034", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]:
        shape = lambda text: re.sub("[0-9]", "0", re.sub("[A-Z]", "A", text))
        for after in ("", " EUR 20", " PLEASE PAY", ", thanks"):
            new, counts = names.replace(f"to {value}{after}")
            found = new[3:3 + len(value)]
            assert counts == {"iban": 1} and new == f"to {found}{after}" and found[5:] != value[5:]
            assert shape(found) == shape(value) and found[:2] == value[:2]
            packed = found.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1
            assert names.replace(value.replace(" ", ""))[0] == packed
    assert names.replace("GB83 WEST 1234 5698 7654 32")[1] == {}


def test_feistel_is_a_permutation():
    network = privacy.Feistel(b"k")
    assert sorted(network.permute("n", v, 1000) for v in range(1000)) == list(range(1000))


def test_fingerprints(spark, odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r["doc_id"]: r for r in merkle.compare_with_edits(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        cut = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - cut] + texts[after][:cut]
        assert found[i]["n_chars"] == len(texts[i])
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i]["near_edited"] == 1) == (edited == texts[i]) or found[i]["n_chars"] > 1000
        assert 0 <= found[i]["near_next"] <= 1
        for j in order:
            assert (found[i]["fingerprint"] == found[j]["fingerprint"]) == (texts[i] == texts[j])
    assert merkle.compare_with_edits(odd_docs).count() == odd_docs.count()
    assert merkle.compare_with_edits(no_docs).count() == 0


def test_next_document_is_the_same_for_any_number_of_ranges(spark):
    docs = spark.range(700).select((F.col("id") * F.col("id") - 900).alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    for ranges in (1, 2, 7, 90, 2000):
        found = dict(merkle.with_next_document(docs, ["text"], ranges).select("text", "next_text").collect())
        assert found == {f"t{i}": f"t{(i + 1) % 700}" for i in range(700)}


def test_differing_sections_locate_an_edit(spark):
    lines = [f"line {i} of a text that is long enough\n" for i in range(200)]
    ends = [i for i, line in enumerate(lines) if hashlib.sha256(line.encode()).hexdigest().startswith(merkle.LAST)]
    section = lambda i: sum(e < i for e in ends)
    plain = next(i for i in range(90, 200) if i not in ends)  # a line within a section
    edits = {"changed": (lines[:plain] + ["other\n"] + lines[plain + 1:], [section(plain)]), "put in": (["new first line\n"] + lines, [0]),
             "taken out": (lines[:plain] + lines[plain + 1:], [section(plain)]), "same": (lines, [])}
    rows = spark.createDataFrame([(k, "".join(lines), "".join(new)) for k, (new, _) in edits.items()], "kind string, a string, b string")
    found = rows.select("kind", merkle.differing_sections(merkle.merkle_fingerprint(F.col("a")), merkle.merkle_fingerprint(F.col("b"))).alias("at")).collect()
    assert len(ends) > 5 and {r["kind"]: r["at"] for r in found} == {k: at for k, (_, at) in edits.items()}


def test_credentials_are_replaced_to_their_end():
    names = privacy.Pseudonyms(b"test key")
    # Made up for this test.
    for value in ("correcthorsebattery", "Tr0ub4dor&3xyz", "a#b$c%d", "pass,word;x"):
        for text in (f"password={value}", f"PWD = '{value}' and more", f'"secret"="{value}", then', f"token={value}, then", f"api_key={value}"):
            new, counts = names.replace(text)
            assert counts == {"credential": 1} and len(new) == len(text)
            start = text.index(value)
            assert new[:start] == text[:start] and new[start + len(value):] == text[start + len(value):]
            assert not set(re.findall("[A-Za-z0-9]{3,}", value)) & set(re.findall("[A-Za-z0-9]{3,}", new))
    for prose in ("token: see below", "The secret: patience.", "a password is needed"):
        assert names.replace(prose) == (prose, {})


def test_texts_with_very_many_values():
    text = " ".join(f"10.{i >> 8 & 255}.{i & 255}.7" for i in range(30_000))  # made up for this test
    assert privacy.Pseudonyms(b"test key").replace(text)[1] == {"address": 30_000}
