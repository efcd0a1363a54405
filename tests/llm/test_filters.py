"""URL rules and host trust, quality and toxicity classifiers, license notices."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.common import table
from tallyframe.llm.decontaminate import normalise
from tallyframe.llm.licenses import NOTICES, NoticeIndex, find_notices, known_templates
from tallyframe.llm.quality import document_quality, fit_quality, keep_good
from tallyframe.llm.toxicity import held_out, label_model, score_toxicity, toxic_documents
from tallyframe.llm.urls import judge_urls, spread

RULES = [("good.com/", "allow"), ("bad.com/", "block"), ("bad.com/ok/", "allow"), ("com/x/", "block")]


def test_longest_rule_wins_and_distrust_spreads(spark):
    link = '<a href="{}">x</a>'
    pages = [
        (1, "http://WWW.Bad.com/ok/a?b", None),
        (2, "http://bad.com/z#f", None),
        (3, "http://bad.com/y", None),
        (4, "https://good.com", link.format("https://friend.org/")),
        (5, "https://good.com/a", link.format("//friend.org/b")),
        (6, "http://spammy.org/1", link.format("http://bad.com/z") * 3),
        (7, "http://friend.org/", ""),
        (8, "http://other.com/x/", ""),
        (9, None, None),
        (10, "no url", "<a href=>"),
        (10, "no url", "<a href=>"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert got == {
        1: ("www.bad.com", "/ok/a", "bad.com/ok/", "allow"),
        2: ("bad.com", "/z", "bad.com/", "block"),
        3: ("bad.com", "/y", "bad.com/", "block"),
        4: ("good.com", "", None, "allow"),
        5: ("good.com", "/a", "good.com/", "allow"),
        6: ("spammy.org", "/1", None, "block"),
        7: ("friend.org", "/", None, "allow"),
        8: ("other.com", "/x/", "com/x/", "block"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
    }
    assert judge_urls(df.where("false"), RULES).count() == 0


def test_distrust_reaches_any_number_of_hosts(spark):
    hosts = spark.range(150_000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.org/", "id").alias("url"), F.lit("<a href=http://bad.com/>").alias("html"))
    pages = hosts.union(spark.createDataFrame([(-1, "http://bad.com/", "")], hosts.schema))
    assert judge_urls(pages, RULES).where("verdict <> 'block'").count() == 0


def test_spread_is_personalised_pagerank(spark):
    rng = random.Random(2)
    hosts = [f"h{i}" for i in range(12)]
    links = {(rng.choice(hosts), rng.choice(hosts)): rng.randint(1, 5) for _ in range(40)}
    seeds = {"h1": 1.0, "h2": 3.0}
    got = spread(
        spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, links bigint"),
        spark.createDataFrame([(h, "trust", m) for h, m in seeds.items()], "host string, kind string, mass double"),
    )
    start = np.array([seeds.get(h, 0) / 4 for h in hosts])
    ways = np.array([[links.get((a, b), 0) for b in hosts] for a in hosts], float)
    ways /= np.maximum(ways.sum(axis=1), 1)[:, None]
    mass = start
    for _ in range(20):
        mass = 0.15 * start + 0.85 * mass @ ways
    want = {h: m for h, m in zip(hosts, mass) if m > 0}
    assert {r.host: r.trust for r in got.collect() if r.trust} == pytest.approx(want)


def held_out_hits(scored, labels, flag, label):
    """Shares of true and of false flags among rows with labels."""
    rows = scored.join(labels, "doc_id").where(F.col(label).isNotNull()).select(flag, label).collect()
    hit = [bool(r[0]) for r in rows if r[1]]
    false = [bool(r[0]) for r in rows if not r[1]]
    return sum(hit) / len(hit), sum(false) / len(false)


def test_quality_is_learnt(spark, data_dir, documents):
    root = str(data_dir / "sf0.01")
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    seen = labels.where("doc_id % 3 <> 0")
    kept = keep_good(docs, seen).select("doc_id", F.lit(True).alias("keep"))
    good, bad = held_out_hits(docs.select("doc_id").join(kept, "doc_id", "left"), labels.where("doc_id % 3 = 0"), "keep", "quality")
    assert good >= 0.97 and bad <= 0.05
    assert document_quality(spark, root).count() == docs.count()
    odd = documents([(1, None), (2, ""), (2, ""), (None, "a b"), (3, "x " * 50_000)]).withColumn("quality", F.lit(9))
    assert keep_good(odd, labels.where("false")).count() == odd.count()
    assert keep_good(odd.where("false"), labels).count() == 0
    one = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    assert fit_quality(odd, one) is not None


def test_toxicity_is_learnt_from_other_documents(spark, data_dir, documents):
    root = str(data_dir / "sf0.1")
    docs, labels = toxic_documents(spark, root), table(spark, root, "labels")
    scored = docs.where("held_out").join(table(spark, root, "documents").select("doc_id", "lang"), "doc_id").cache()
    assert held_out_hits(scored, labels, "predicted", "toxic")[1] <= 0.01
    least = {"en": 0.88, "fr": 0.9, "de": 0.8, "es": 0.8}
    caught = {lang: held_out_hits(scored.where(F.col("lang") == lang), labels, "predicted", "toxic") for lang in least}
    assert all(caught[lang][0] >= share for lang, share in least.items())
    assert caught["en"][1] <= 0.01
    odd = documents([(1, None), (2, ""), (2, ""), (None, "a b"), (3, "you stupid idiot and pathetic loser, moron")])
    known = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(odd, known).collect()}
    assert scores[3] > scores[1] == scores[2] == scores[None]
    assert score_toxicity(odd.where("false"), known).count() == 0
    assert docs.where(held_out("doc_id") != F.col("held_out")).count() == 0


def test_label_model_finds_accurate_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    rate = np.array([[0.02, 0.05, 0.1, 0.5], [0.8, 0.7, 0.6, 0.5]])  # the last one only guesses
    votes = rng.random((len(truth), 4)) < rate[truth.astype(int)]
    votes = np.column_stack([votes, votes[:, 2]])  # and one copies another
    patterns, place = np.unique(votes, axis=0, return_inverse=True)
    counts = np.column_stack([np.zeros((len(patterns), 2)), np.bincount(place.ravel())])
    belief = label_model(patterns.astype(float), counts)[place.ravel()]
    assert ((belief > 0.5) == truth).mean() > 0.93


def test_notices_are_found_in_place(documents, words):
    notice = NOTICES["GPL-3.0"]
    texts = {
        1: f"{words(400)} {notice.upper()} {words(300, 500)}",
        2: f"{words(50)} this work is licensed under the GNU General Public License version 2",
        7: f"{words(50)} That Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        3: None,
        4: "",
        5: "This work is licensed, under protest, to nobody. " * 300,
        6: "\n".join(NOTICES.values()),
    }
    docs = documents([*texts.items(), (4, "")])
    got = {r.doc_id: r.licenses for r in find_notices(docs).collect()}
    assert [(n.notice, n.first_word, n.contained) for n in got[1]] == [("GPL-3.0", 400, 1.0)]
    assert [n.notice for n in got[2]] == ["GPL-2.0"]
    assert [n.notice for n in got[7]] == ["MPL-2.0"] and 0.8 <= got[7][0].contained < 1
    assert got[3] == got[4] == got[5] == [] and [n.notice for n in got[6]] == sorted(NOTICES)


def test_each_license_is_told_from_its_siblings(words):
    known = known_templates()
    index = NoticeIndex(known, 0.8)
    for name, text in known.items():
        found = [(n, first) for n, first, _, _ in index.find(f"{words(50)} {text} {words(70, 100)}")]
        assert found == [(name, 50)]
    unknown = "This work is licensed under the GNU General Public License, version 4."
    assert list(index.find(unknown)) == []
    twice = f"{words(9)} {NOTICES['MIT']} {NOTICES['MIT']} {words(400, 20)} {NOTICES['MIT']}"
    assert [(name, first) for name, first, _, _ in index.find(twice)] == [("MIT", 9), ("MIT", 14), ("MIT", 419)]


def test_places_are_those_of_a_scan_of_every_window():
    notices = {name: NOTICES[name] for name in ("GPL-3.0", "CC-BY-4.0", "MPL-2.0")}
    index = NoticeIndex(notices, 0.8)
    rng = random.Random(8)
    for _ in range(300):
        text = []
        for _ in range(3):
            notice = normalise(rng.choice(list(notices.values()))).split()
            for _ in range(rng.randrange(3)):  # a word changed, or left out
                notice[rng.randrange(len(notice))] = rng.choice([b"x", b""])
            text += [b"y%d" % rng.randrange(99) for _ in range(rng.randrange(30))] + [w for w in notice if w]
        words = b" ".join(text).decode()
        found = {(name, first) for name, first, _, _ in index.find(words)}
        for name, notice in notices.items():
            wanted = normalise(notice).split()
            shingles = {tuple(wanted[i : i + 5]) for i in range(len(wanted) - 4)}
            numbers = {w for w in wanted if w.isdigit()}

            def places(length):
                """Starts of what stretches of ``length`` words hold of the notice, if it is enough."""
                for i in range(len(text)):
                    stretch = text[i : i + length]
                    held = [j for j in range(len(stretch) - 4) if tuple(stretch[j : j + 5]) in shingles]
                    if len({tuple(stretch[j : j + 5]) for j in held}) >= 0.8 * len(shingles) and numbers <= set(stretch[held[0] : held[-1] + 5]):
                        yield i + held[0]

            own = {first for other, first in found if other == name}
            # All that fits in the notice's length must be found, and what is found may have words put in.
            assert all(any(abs(at - first) < len(wanted) for first in own) for at in places(len(wanted)))
            assert own <= set(places(2 * len(wanted)))
