"""SimHash groups, components and benchmark windows against brute force on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quarry.llm import simhash
from quarry.llm.components import connected_components
from quarry.llm.decontaminate import contamination, drop_contaminated
from quarry.session import read_table

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    """Smallest reachable id for (id, fingerprint) pairs, comparing every pair."""
    ids, fps = [i for i, _ in prints], np.array([f for _, f in prints], np.uint64)
    label = np.array(ids)
    while True:
        new = np.array([label[np.bitwise_count(fps ^ f) <= bits].min() for f in fps])
        if (new == label).all():
            return dict(zip(ids, label.tolist(), strict=True))
        label = new


def test_fingerprints_and_groups_of_a_whole_table(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(spark, sf001).collect()}
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()]
    assert {i: f for i, (f, _) in got.items()} == dict(prints)
    assert {i: c for i, (_, c) in got.items()} == plain_groups(prints)


@pytest.mark.parametrize("block", [simhash.BLOCK, 40])
def test_links_connect_all_close_fingerprints(spark, block):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)]
    # A dense ball around one centre, chains of small steps, and pairs at exactly the limit and one beyond it.
    prints = {centres[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)}
    for c in centres:
        for bits in (4, 5):
            prints |= {c, c ^ sum(1 << b for b in rng.sample(range(64), bits))}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "fp bigint"), 4, block)
    assert links.selectExpr("max(bit_count(a ^ b))").first()[0] <= 4
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups([(i, p) for i, (p,) in enumerate([(s[0] % (1 << 64),) for s in signed])])
    groups = {}
    for i, (p,) in enumerate(signed):
        groups.setdefault(want[i], set()).add(roots.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_components_of_chains_hubs_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)]
    odd = [(1, 1), (None, 3), (5, 6), (6, 5), (5, 6)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + hub + odd, "x int, y int")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}, 5: 5, 6: 5}
    assert connected_components(spark.createDataFrame([], "x int, y int")).count() == 0


def odd_docs(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, long, "en", "a", 9), (2, long + " end", "en", "a", 9), (2, long + " end", "en", "a", 9), (3, None, None, None, None),
            (4, "", "en", None, 0), (5, " \n", None, "b", 2), (None, "alone here", "en", "a", 1), (None, None, None, None, None), (6, "One", "de", "a", 3)]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_of_odd_rows(spark):
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(odd_docs(spark)).where("doc_id is not null").collect())
    assert got == [(1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6)]
    left = simhash.keep_one_of_each_group(odd_docs(spark))
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 0, 1, 3, 6]
    assert left.columns == odd_docs(spark).columns
    assert simhash.near_duplicates(odd_docs(spark).limit(0)).count() == 0


def test_an_id_on_texts_of_two_groups_keeps_both(spark):
    # Made-up rows: id 2 is a copy of row 1 and also, twice, a text that nothing else is like.
    copy, other = (" ".join(f"{p}{i}" for i in range(50)) for p in "ab")
    rows = [(1, copy), (2, copy), (2, other), (2, other), (3, other)]
    left = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, left.collect())) == [(1, copy), (2, other)]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        for window in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def test_benchmark_windows_in_made_up_texts(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "zwölf", "a1", "x", "Über", "and"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25, 40])]
    items += [(8, items[7][1]), (9, None), (10, ""), (11, "?!"), (12, "quite rare words")]
    texts = [" ".join(rng.choices(vocabulary, k=n)) for n in (0, 1, 5, 30, 80)]
    texts += [f"{t} -- {items[k][1].upper()}. {t}" for t in texts[1:3] for k in (5, 6, 7)] + [None, "Quite rare; words", "clean text only"]
    docs = spark.createDataFrame([(i, t, "anchor", 1) for i, t in enumerate(texts)] + [(0, texts[0], "anchor", 1)],
                                 "doc_id int, text string, anchor string, places int")
    table = spark.createDataFrame(items, "item_id int, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in contamination(docs, table).collect())
    assert got == sorted((i, *plain_overlap(t, items)) for i, t in [*enumerate(texts), (0, texts[0])])
    clean = {i for i, t in enumerate(texts) if not plain_overlap(t, items)[1]}
    assert {r.doc_id for r in drop_contaminated(docs, table).collect()} == clean
    assert contamination(docs.limit(0), table).count() == 0
    assert {r.n_hit for r in contamination(docs, table.limit(0)).collect()} == {0}


def test_digest_of_no_items(spark, sf0001):
    from quarry.llm.decontaminate import benchmark_overlap
    rows = benchmark_overlap(spark, sf0001).where("n_items = 0").select("items_sha256").distinct().collect()
    assert [r[0] for r in rows] == [hashlib.sha256(b"").hexdigest()]
