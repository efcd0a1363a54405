"""Passages of test items, against a search for every window."""

import random
import re

from tallyframe.llm.decontaminate import ItemAutomaton, decontaminate, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_match(text, items, window):
    def split(t):
        return WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))

    words, found = split(text), set()
    hit = [False] * len(words)
    for item_id, item in items:
        parts = split(item)
        size = min(window, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit[i : i + size] = [True] * size
                found.add(str(item_id))
    return len(words), sum(hit), found


def test_hits_are_those_of_a_plain_search():
    rng = random.Random(3)
    for vocabulary, window in ((2, 4), (3, 5), (12, 3)):
        for _ in range(150):
            text = lambda n: " ".join(rng.choice("abcdefghijkl"[:vocabulary]) for _ in range(rng.randrange(n)))
            items = [(i, text(14)) for i in range(4)]
            automaton = ItemAutomaton(items, window)
            doc = text(60)
            _, count, hit, found, _ = automaton.match(doc)
            assert (count, int(hit.sum()), {automaton.ids[i] for i in found}) == slow_match(doc, items, window)


def test_passages_are_cut_and_clean_texts_stay(spark, documents, words):
    item = "Which of these Éclairs, if any, was eaten by the seven dwarfs first?"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, words(12, 700)), (4, "Short one")], "item_id bigint, text string")
    texts = {1: f"{words(30)}; {item.upper()} {words(30, 50)}", 2: item, 3: None, 4: "", 5: words(9000), 6: f"a short, one {words(9)}", 8: f"{words(12, 700)} {words(30, 60)}"}
    docs = documents([*texts.items(), (5, texts[5])])
    got = {r.doc_id: r.found for r in decontaminate(docs, items, into="found").collect()}
    assert got[1].items == ["1"] and got[1].n_hit == 13 and got[1].longest == 13 and got[6].items == ["4"]
    assert got[1].clean == f"{words(30)}; ? {words(30, 50)}" and got[2].clean is None and got[3].clean is None
    assert got[8].n_hit == 12 and got[8].items == []  # the item has no id
    kept = remove_passages(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 5, 6, 8] and kept.columns == docs.columns
    assert decontaminate(docs, items.where("false"), into="found").where("found.n_hit > 0").count() == 0


def test_many_items_are_matched_in_blocks(spark, documents, words):
    items = spark.createDataFrame([(i, words(12, 100 * i)) for i in range(5)], "item_id bigint, text string")
    texts = {1: f"{words(20, 900)} {words(12, 100)} and {words(12, 300)} {words(30, 950)}", 2: words(12), 3: None, 4: "", 5: words(40, 2000)}
    docs = documents([*texts.items(), (2, texts[2])])
    whole, parts = (sorted(map(str, decontaminate(docs, items, max_block_words=n, into="found").collect())) for n in (1000, 25))
    assert whole == parts and "items=['1', '3']" in parts[0]
