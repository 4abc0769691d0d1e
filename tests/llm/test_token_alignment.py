"""Aligned tokens against a plain loop over every pair of tokens."""

import hashlib
import os
from collections import Counter

import pytest

from dimledger.llm.token_alignment import aligned_tokens, byte_of_character

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


def spans(tokens):
    """(id, first byte, end) of tokens given as (id, bytes)."""
    at, out = 0, []
    for i, b in tokens:
        out.append((i, at, at + len(b)))
        at += len(b)
    return out


def plain_alignment(texts, files):
    """Whole texts through both libraries, groups cut at shared ends, links by comparing all."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    to_byte = byte_of_character()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    rows, documents = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append(([], [], [], []))
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [([i for i, s, e in a if lo <= s < hi], [i for i, s, e in b if lo <= s < hi]) for lo, hi in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.update(set(links))
        rows.append((a, b, groups, links))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    out = []
    for a, b, groups, links in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        best = sum(documents[k] == most[k[0]] for k in links)
        out.append((len(a), len(b), len(groups), len(links), best, sum(documents[k] for k in links), digest))
    return out


def same(spark, docs, files):
    rows = docs.select("doc_id", "text").collect()
    want = sorted(zip([r["doc_id"] for r in rows], plain_alignment([r["text"] for r in rows], files)), key=repr)
    got = [(r["doc_id"], tuple(r)[1:]) for r in aligned_tokens(docs, *files).collect()]
    assert sorted(got, key=repr) == want


def test_equals_a_plain_loop(spark, files):
    # Made-up texts with odd spacing, special strings, letters outside the vocabularies and ties.
    texts = [
        "Tokenizers cut words differently, don't they?", "tokenizers  cut   words\n\n differently ", " leading", "trailing ", " ", "\n", "\t x \t",
        "<|endoftext|> and </s> are plain text", "Ωmega ünï café 漢字 🙂 é \x00 \x1c", "a ▁ mark that the pieces use", "123456 7,890.12 'tis ''", "x" * 3000,
        "the the the cat", "the cat", "The cat", None, "",
    ]
    rows = [((1 << 60) + i, t, "z") for i, t in enumerate(texts)] + [(None, "the cat sat", "z"), (3, "the cat", "z"), (3, "the cat", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `pair.block` string").repartition(3)
    same(spark, docs, files)


def test_odd_documents_and_empty_table(spark, odd_docs, files):
    same(spark, odd_docs.where("doc_id is null or doc_id < 5 or doc_id > 6"), files)
    assert aligned_tokens(odd_docs.limit(0), *files).count() == 0
    long = aligned_tokens(odd_docs.where("doc_id in (5, 6)"), *files).drop("doc_id").distinct().collect()
    assert len(long) == 1 and long[0]["n_a"] > 9000
