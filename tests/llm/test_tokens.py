"""Token files, packing and pieces round-trip against the tokenizer libraries."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimledger.llm import packed_tokens, piece_lattice
from dimledger.llm.best_fit_packing import Capacity, pack, pack_documents
from dimledger.llm.words import WordEncoder


def expected(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_bits_round_trip_from_any_place():
    rng = np.random.default_rng(0)
    for bits in (1, 7, 16, 17, 32):
        ids = rng.integers(0, 2**bits, 1000).astype(np.uint32)
        data = packed_tokens.pack(ids, bits)
        assert len(data) == -(-1000 * bits // 8)
        assert (packed_tokens.unpack(data, bits, 333, 101) == ids[333:434]).all()


def test_files_hold_every_document_in_order(spark, odd_docs, word_tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    packed_tokens.write_tokens(odd_docs, folder, word_tokenizer, end_id=2)
    found = packed_tokens.with_starts(packed_tokens.read_tokens(spark, folder)).orderBy("start").collect()
    library = Tokenizer.from_file(word_tokenizer)
    want = sorted(((r.doc_id or 0), expected(library, r.text, 2)) for r in odd_docs.collect())
    assert sorted(((r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found)][:-1]
    assert [r.doc_id or 0 for r in found] == sorted(r.doc_id or 0 for r in found)


def test_a_word_is_encoded_once_whatever_sign_follows(word_tokenizer):
    encoder, library = WordEncoder(word_tokenizer), Tokenizer.from_file(word_tokenizer)
    assert [e.tolist() for e in encoder.encode(["end end. end, end; end: end! end?"])] == [library.encode("end end. end, end; end: end! end?").ids]
    assert sorted(encoder.table) == sorted(["end", *".,;:!?"])
    # Made-up texts with signs in runs, after apostrophes, combining marks, underscores and digits.
    odd = ["it's. o'.x a.,b ...c", "e\u0301. x\u0301, _. a_! 3.14 \u00bd; \u00b2:", "a.b,c;d:e!f?g \u03a3. \u0130! <|endoftext|>. \u4e2d.\u6587,", "x.\u0338 y?\n\n.\t!", "", ". ,", "\u0958. \u00d7. \u00df. \u0416, \u01f0!"]
    assert [e.tolist() for e in encoder.encode(odd)] == [library.encode(t, add_special_tokens=False).ids for t in odd]


def test_capitals_and_signs_need_no_encoding_of_their_own(word_tokenizer):
    encoder, library = WordEncoder(word_tokenizer), Tokenizer.from_file(word_tokenizer)
    assert [e.tolist() for e in encoder.encode(["End END end### END-"])] == [library.encode("End END end### END-").ids]
    assert sorted(encoder.table) == ["###", "-", "end"]
    # Made-up texts with accents that only small letters take up, and with added tokens in capitals.
    odd = ["H\u0331 J\u030c T\u0308 W\u030a Y\u030a I\u0307\u0301 A\u030a\u0301 O\u031b\u0323", "<|ENDOFTEXT|> A<|endoftext|>B. x<|StartOfText|>", "A'S B'll_C-'D (E)/F=\u0338 G~^`H"]
    assert [e.tolist() for e in encoder.encode(odd)] == [library.encode(t, add_special_tokens=False).ids for t in odd]


def test_packing_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    for choose in ("norm", "dot"):
        capacity = Capacity(tokens=100, documents=4, attention=5000, choose=choose)
        sequence, offset = pack(lengths, capacity)
        for s in range(sequence.max() + 1):
            own = np.flatnonzero(sequence == s)
            own = own[np.argsort(offset[own])]
            assert len(own) <= 4 and lengths[own].sum() <= 100 and (lengths[own] ** 2).sum() <= 5000
            assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all()


def test_packed_pieces_make_up_the_documents(spark, odd_docs, word_tokenizer):
    pieces = pack_documents(odd_docs.where("doc_id in (1, 3, 4, 6, 7)"), word_tokenizer, 1).orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_file(word_tokenizer)
    for doc_id, text in odd_docs.where("doc_id in (1, 3, 4, 6, 7)").select("doc_id", "text").collect():
        own = [p for p in pieces if p.doc_id == doc_id]
        assert [i for p in own for i in np.frombuffer(p.ids, "<u4").tolist()] == expected(library, text, 1)
        assert all(p.length == 4096 for p in own[:-1])


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = odd_docs.where("doc_id in (1, 3, 4, 7)")
    encoded = piece_lattice.encode_texts(docs, path)
    found = {r.doc_id: r for r in encoded.withColumn("decoded", piece_lattice.decoded(F.col("ids"), path)).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        assert found[doc_id].ids == piece_lattice.processor(path).encode(text or "") and found[doc_id].decoded == (text or "")


def test_viterbi_equals_all_segmentations(spark):
    scores = {"a": -3.0, "b": -2.5, "ab": -4.0, "ba": -3.5, "aba": -8.0, "bb": -6.0}
    pieces = spark.createDataFrame([(i, p, s) for i, (p, s) in enumerate(scores.items())], "id int, piece string, score double")
    words = ["abab", "bba", "aabba", "b"]
    edges = piece_lattice.lattice(spark.createDataFrame([(w,) for w in words], "word string"), pieces, 3)
    for word, borders in edges.select("word", piece_lattice.best_path(F.col("word"), F.col("edges"))).collect():
        cuts = [c for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n)]
        parts = [[word[i:j] for i, j in zip((0, *c), (*c, len(word)))] for c in cuts]
        best = max(sum(scores[p] for p in x) for x in parts if all(p in scores for p in x))
        assert sum(scores[word[i - 1 : j - 1]] for i, j in zip(borders, borders[1:])) == best
