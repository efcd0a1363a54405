"""Near-copies and repeated passages, against plain comparisons of all texts."""

import random

import numpy as np
import xxhash

from tallyframe.llm.components import connected_components
from tallyframe.llm.passages import drop_repeats, remove_repeats
from tallyframe.llm.simhash import fingerprint, fingerprint_links, keep_one_of_each_group, near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes(words):
    for text in ("", "One", "one TWO", "a b c", "É é\u00a0x y\tz\nq", words(500) + " a b c" * 50, None):
        assert fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for centre in rng.sample(sorted(prints), 12):  # balls and chains of near values
        for _ in range(25):
            centre ^= 1 << rng.randrange(64)
            prints.add(centre)
    prints = sorted(prints)
    rows = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "fingerprint bigint, node bigint")
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 3]
    want = slow_groups(range(len(prints)), pairs)
    for posting_rows in (8192, 10):  # whole lists, and lists that are cut into parts
        links = fingerprint_links(table, posting_rows=posting_rows)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert {n: got.get(n, n) for n in want} == want


def test_a_long_chain_is_one_component(spark):
    ids = np.random.default_rng(1).permutation(200).tolist()
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(200)}


def test_copies_share_a_group(documents, words):
    base = words(300)
    docs = documents([(5, base), (2, base.upper()), (9, base + " end"), (7, words(300, 1000)), (3, None), (8, ""), (8, "")])
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(2, 2), (3, 3), (5, 2), (7, 7), (8, 3), (8, 3), (9, 2)]
    kept = keep_one_of_each_group(docs.union(documents([(None, base)])))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, 7, None] and kept.columns == docs.columns
    assert near_duplicates(docs.where("false")).count() == 0


def test_rows_without_a_key_are_linked_too(documents, words):
    near = [words(300) + end for end in ("", " end", " stop")]
    assert len({fingerprint(t) for t in near}) > 1
    docs = documents([(None, near[0]), (4, near[1]), (6, near[2]), (None, words(300, 900)), (5, words(300, 2000))])
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4), (5, 5), (6, 4), (None, 4), (None, None)]


def test_later_copies_of_a_passage_go(documents, words):
    shared = "Here is a passage, of many words. It stands in several documents! Nobody needs it twice, or does one?"
    texts = {
        4: f"{words(20)}. {shared} {words(20, 100)}.",
        1: f"{words(20, 200)}\n{shared.upper()}\n{words(5, 300)}.",
        6: f"Ä {words(20, 400)}. {shared}",
        7: "It is. It is. It is so.",
        3: None,
        8: "",
    }
    docs = documents([*texts.items(), (None, shared)])
    got = {r.doc_id: r for r in remove_repeats(docs, into="cuts").collect()}
    assert got[1].text == texts[1] and got[7].text == texts[7] and got[3].text is None and got[8].text == ""
    assert got[None].text == shared
    assert got[4].text == texts[4].replace(shared, "") and got[6].text == texts[6].replace(shared, "")
    (span,) = got[6].cuts.spans
    assert texts[6].encode()[span.start : span.end].decode() == shared
    assert remove_repeats(docs.where("false")).count() == 0


def test_repeated_rows_stay_equal(documents, words):
    docs = documents([(1, words(40)), (1, words(40)), (2, words(40)), (5, words(30, 500))])
    kept = drop_repeats(docs)
    assert [r.text for r in kept.collect() if r.doc_id == 1] == [words(40)] * 2
    assert {r.doc_id: r.n_chars for r in kept.collect()}[5] == len(words(30, 500)) and kept.columns == docs.columns
    assert 2 not in {r.doc_id for r in kept.collect()}


def test_what_stands_between_repeated_units_stays(documents, words):
    header, footer = f"{words(8)}.", f"{words(8, 50)}."
    lists = ["\n".join(f"{c}{i}" for i in range(30)) for c in "ab"] + ["这是第一段没有空格的文字。\n这是第二段。", "* * *"]
    docs = documents([(i, f"{header}\n{own}\n{footer}") for i, own in enumerate(lists)])
    got = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert all(own in got[i] for i, own in enumerate(lists))


def test_later_copies_of_a_line_go_whatever_their_length(documents, words):
    texts = [f"{words(9, 100 * i)}\nShare this.\n{words(9, 100 * i + 50)}\nYes! Call us. Now\nlast {i}" for i in range(3)]
    docs = documents([*enumerate(texts), (7, "Yes!\nNow, share this. Or not"), (8, "one\ntwo"), (8, "six\none")])
    got = sorted((r.doc_id, r.text) for r in remove_repeats(docs).collect())
    cut = [t.replace("Share this.", "").replace("Yes! Call us. Now", "") for t in texts]
    assert got == [(0, texts[0]), (1, cut[1]), (2, cut[2]), (7, "Yes!\nNow, share this. Or not"), (8, "one\ntwo"), (8, "six\n")]
