"""Deduplication against plain Python on small made-up documents."""

import random

from dimledger.llm.exact_dedup import distinct_documents, new_index
from dimledger.llm.jaccard_join import near_duplicates, one_of_each_group
from dimledger.llm.substring_dedup import remove_repeats


def test_exact_copies_keep_the_greatest_id_and_the_index_remembers(spark, odd_docs):
    index = new_index(spark)
    found = {(r.doc_id, r.text_sha256[:4]): r for r in index.add(odd_docs).collect()}
    by_id = {k[0]: r for k, r in found.items() if k[0] is not None}
    assert {i: r.keep_id for i, r in by_id.items()} == {1: 8, 2: 8, 8: 8, 3: 4, 4: 4, 5: 6, 6: 6, 7: 7}
    assert by_id[5].group_size == 3 and by_id[8].kept and not by_id[1].kept
    again = index.add(spark.createDataFrame([(99, "ONE two three"), (98, "new")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in again} == {99: (8, False), 98: (98, True)}


def test_distinct_documents_keep_all_columns(spark, odd_docs):
    kept = distinct_documents(odd_docs, new_index(spark))
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 4, 6, 7, 8]
    assert distinct_documents(odd_docs.limit(0), new_index(spark)).count() == 0


def test_repeated_passages_go_and_offsets_hold(spark):
    passage = "This made up passage has words enough to count. It even has a second sentence, to be sure of that! And then one more."
    texts = {1: f"First one. {passage} Own end.", 2: f"Second text.\n{passage}\nMore here.", 3: "This is clean. And then one more.", 4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert found[2].text == "Second text.\nMore here." and found[2].removed[0].text == f"{passage}\n"
    assert texts[2][found[2].removed[0].start : found[2].removed[0].end] == found[2].removed[0].text
    assert all(found[i].text == texts[i] and not found[i].removed for i in (1, 3, 4, 5))


def test_passages_go_whole_wherever_they_begin_and_end(spark):
    # Made-up words; the shared passage has no sentence end, or ends inside sentences.
    rng = random.Random(5)

    def words(count):
        return " ".join("".join(rng.choices("aeioulmnrst", k=7)) for _ in range(count))

    passage, ended = words(50), f"{words(15)}. {words(19)}. {words(16)}"
    parts = [f"{words(12)}." for _ in range(4)]
    texts = {
        1: f"{words(9)} {passage} {words(9)}", 2: f"{words(30)} {ended} {words(5)}", 3: " ".join(f"{p} {words(8)}." for p in parts),
        4: f"Own start {passage.upper()} own end", 5: f"Own start {ended}\nown end", 6: " ".join(parts), 7: "again " * 100, 8: f"{passage}\n{ended}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert found[4].text == found[5].text == "Own start own end" and found[4].removed[0].text == f"{passage.upper()} "
    # Sentences that occur earlier, but never one after the other, are no repeated passage.
    assert all(found[i].text == texts[i] and not found[i].removed for i in (1, 2, 3, 6))
    assert found[7].text == "again " * 20 and found[8].text == ""


def test_cut_passages_equal_brute_force(spark):
    rng = random.Random(7)
    base = [rng.choice("abcdefgh") for _ in range(300)]
    texts = {}
    for n in range(60):
        parts = [base[a : a + rng.randrange(3, 40)] for a in rng.choices(range(280), k=4)] + [["x", "y", "z"][: rng.randint(1, 3)] * rng.randrange(9)]
        texts[n] = [w for part in rng.sample(parts, 5) for w in part]
    first, kept = {}, {}
    for n, words in texts.items():
        cut = set()
        for i in range(len(words) - 7):
            doc, at = first.setdefault(tuple(words[i : i + 8]), (n, i))
            if doc < n or i >= at + 8:
                cut.update(range(i, i + 8))
        kept[n] = [w for i, w in enumerate(words) if i not in cut]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in remove_repeats(docs, min_words=8).collect()} == kept


def test_links_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(6)]
    texts = {}
    for n in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
        texts[n] = " ".join(words)

    def grams(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    sets = {n: grams(t) for n, t in texts.items()}
    linked = {a: sum(a != b and len(x & y) / len(x | y) >= 0.8 for b, y in sets.items()) for a, x in sets.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.n_links for r in found} == linked
    assert one_of_each_group(docs).count() == len({r.class_id for r in found})
    odd = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert odd[1].class_id == odd[8].class_id == 1 and odd[6].class_id == 5 and odd[3].copy_id == odd[4].copy_id == 3
    assert near_duplicates(odd_docs.limit(0)).count() == 0
