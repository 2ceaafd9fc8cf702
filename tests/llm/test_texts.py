"""Toxicity, personal data, page text, quality, licences and mixing on rows made up for the tests."""

import collections
import math
import random
import re
import textwrap
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.llm import licenses, mixing, pii, quality, toxicity
from quarry.llm.html import main_text, page_texts
from quarry.llm.license_texts import LICENSE_TEXTS
from quarry.session import read_table

COMMON_LICENSES = Path("/usr/share/common-licenses")


def test_folding_undoes_disguises():
    assert toxicity.fold("1D10T, ｓｔｕｐｉｄ ѕtuріd $tupid l0ser m0r0n5") == "idiot, stupid stupid stupid loser morons"
    assert toxicity.fold("in 2010 we had 13 cases, $$$ 50%") == "in 2010 we had 13 cases, $$$ 50%"


def test_entries_count_at_word_starts_outside_exceptions():
    lexicon = toxicity.Lexicon({"clown": 5.0, "trash*": 5.0}, calibration=[5.0, 0.0, -5.0])
    assert lexicon.evidence("a clown") > (0, 0)
    assert lexicon.evidence("aclown clowns, put it in the trash can") == (0, 0)
    assert lexicon.evidence("trashy")[0] > 0
    assert lexicon.evidence(None) == lexicon.evidence("") == (0, 0)


def test_an_entry_may_be_a_word_and_a_beginning():
    lexicon = toxicity.Lexicon({"clown": 5.0, "clown*": 2.0, "zut": 4.0}, exceptions=("zut",))
    assert lexicon.evidence("clown")[0] > lexicon.evidence("clowns")[0] > 0
    assert lexicon.evidence("zut") == (0, 0)


def test_matching_agrees_with_a_plain_search():
    rng = random.Random(9)
    words = ["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)]
    lexicon = toxicity.Lexicon({w + rng.choice(["", "*"]): float(i + 1) for i, w in enumerate(words)}, exceptions=("ab ca", "bb"))
    for _ in range(300):
        text = " ".join("".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(8))
        excused = {i for e in lexicon.exceptions for m in re.finditer(f"(?={e})", text) for i in range(m.start(), m.start() + len(e))}
        total = 0.0
        for m in re.finditer("[a-c]+", text):
            found = [v for k, v in lexicon.weights.items() if (m[0].startswith(k[:-1]) if k.endswith("*") else m[0] == k)]
            total += max(found, default=0.0) * (m.start() not in excused)
        assert lexicon.evidence(text)[0] == pytest.approx(math.log1p(total))


def test_short_insults_and_thousands_of_entries_are_learned(spark):
    # Made-up insults: one of three letters, and many words that occur in toxic texts only.
    rng = random.Random(10)

    def word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    rude = [word() for _ in range(2500)]
    plain = [word() for _ in range(300)]
    rows = [(i, " ".join(rng.sample(plain, 20) + (rng.sample(rude, 100) if i % 2 else []) + (["zut"] if i % 4 == 1 else [])), i % 2) for i in range(600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    assert "zut" in lexicon.weights and len(lexicon.weights) > 2000
    assert lexicon.score("zut " + " ".join(plain[:20])) > lexicon.score(" ".join(plain[:20]))


def test_held_out_toxicity(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, sf001)
    assert scored.count() == read_table(spark, sf001, "documents").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]
    assert counts[1, 1] >= 3 * counts.get((1, 0), 0)


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None), (3, "")], "doc_id int, text string")
    lexicon = toxicity.lexicon_from(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    assert toxicity.drop_toxic(docs, lexicon).count() == 3


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    def valid(kind, span):
        digits = re.sub("[^0-9]", "", span)
        return [True, kind != 1 or all(int(p) <= 255 for p in span.split(".")), 12 <= len(digits) <= 19 and pii.luhn(digits), 9 <= len(digits) <= 15][kind]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0]))


def test_fixed_spans_match_plain_patterns():
    # Made-up fragments that begin, break and join numbers and addresses.
    parts = ["a", "b@c", "@", ".", "com", "1.2.3.4", "256", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999", "+", " ", "-", "0", "é", "(", "\n", "x@y.de", "00012"]
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        assert pii.fixed_spans(text) == plain_spans(text), text
    assert pii.fixed_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_looser_spans_overlap_nothing_and_long_texts_take_linear_time():
    # Made-up numbers that look like national phone numbers, next to card and phone numbers.
    parts = ["020 7946 0958", "4111 1111 1111 1111", "+1 555 010 9999", "jo at site dot com", "a", " ", "-", "x "]
    rng = random.Random(3)
    for _ in range(1000):
        spans = pii.proposed_spans("".join(rng.choices(parts, k=rng.randrange(1, 10))))
        loose = [(s, e) for s, _, e, strict, _ in spans if not strict]
        assert not any(s < end and start < e for s, e in loose for start, _, end, *_ in spans if (start, end) != (s, e))
    assert len(pii.proposed_spans("020 7946 0958, " * 50_000)) == 50_000
    assert toxicity.Lexicon({"trash": 1.0}).evidence("trash can " * 50_000) == (0, 0)


def test_redaction_keeps_rows_and_other_columns(spark):
    rows = [(1, "Call phone +1 (555) 010-9999 or write to jo@site.example.com now", 60, "x"), (2, None, None, "y"), (3, "", 0, None), (3, "", 0, None), (None, "plain", 5, "z")]
    out = pii.redact(spark.createDataFrame(rows, "doc_id int, text string, n_chars int, spans string"))
    got = {tuple(r) for r in out.collect()}
    text = "Call phone <PHONE> or write to <EMAIL> now"
    assert got == {(1, text, len(text), "x"), *map(tuple, rows[1:])}
    assert out.count() == 5 and pii.redact(out.limit(0)).count() == 0


def test_labelers_outvote_an_unreliable_one():
    import numpy as np
    votes = np.array([[2, 2, 2], [0, 0, 0], [2, 2, 0], [0, 0, 2]])
    p = pii.label_probabilities(votes, np.array([500.0, 500.0, 480.0, 490.0]))
    assert p[2] > 0.9 > 0.1 > p[3]


# A made-up page with every kind of part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, a long notice that says nothing at all about the subject.</div><div id="main-content"><h1>A &amp; B</h1>
<p>First <b>bold</b>ly written para&shy;graph<br>of some length, so that it counts.<p>Short.<script>var x = "</p>";</script>
<ul><li>one<li>two</ul><div class="ad">Buy now</div></div><section class="comments"><p>A reader's long comment about the article, as long as the text.</p></section>
<form><input name=q><button>Go</button></form><aside>Related</aside><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A & B First boldly written para\xadgraph of some length, so that it counts. Short. one two"
    assert main_text(PAGE.replace("div id=\"main-content\"", "article")).startswith("A & B First")
    assert [main_text(p) for p in (None, "", "<p", "<html></html>", "plain  text", "a < b > c")][:5] == ["", "", "<p", "", "plain text"]
    assert main_text("<b>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"


def test_a_body_ends_an_open_head():
    assert main_text("<html><head><title>T</title><body><p>The article &amp; more.</p></body></html>") == "The article & more."


def test_all_sections_of_a_page_without_an_article_element():
    paragraphs = [f"{i} " + "word " * 48 for i in range(12)]
    first, second = ("".join(f"<p>{p}</p>" for p in part) for part in (paragraphs[:6], paragraphs[6:]))
    links = "<div><ul>" + "<li><a href=/x>Some other page</a></li>" * 12 + "</ul></div>"
    whole = " ".join(" ".join(paragraphs).split())
    assert main_text(f"<body>{links}<div id=content><section>{first}</section><section>{second}</section></div>{links}</body>") == whole
    assert main_text(f"<body>{links}<div>{first}</div>{links}<div><div>{second}</div></div>{links}</body>") == whole
    bare = "<br><br>".join(paragraphs[:6]).replace("word", "<i>word</i>", 1)
    assert main_text(f"<body>{links}<div><h2>One</h2>{bare}<h2>Two</h2><div>{second}</div></div></body>") == f"One {whole}".replace(" 6 word", " Two 6 word")


def test_names_that_only_contain_a_word_for_asides():
    text = "<p>" + "word " * 50 + "</p>"
    whole = " ".join(["word"] * 50)
    assert main_text(f'<body><div class="layout with-sidebar"><article>{text}</article></div></body>') == whole
    page = f'<body><article><h2 id="related">Work</h2>{text}<section id="search-and-form">More.</section><div class="site_footer">Us</div></article></body>'
    assert main_text(page) == f"Work {whole} More."
    assert main_text(f'<body><div class="sidebar"><article>{text}</article></div><div class="share">Share</div></body>') == whole
    assert main_text(f'<body><main><div class="form">{text}</div><div class="share">Share</div></main></body>') == whole
    assert main_text(f'<body><div class="form">{text * 3}</div><div class="related"><article><a href=/x>Other</a></article></div></body>') == " ".join([whole] * 3)
    assert main_text(f'<body><article>{text}</article><div class="comments">{"<p>A reader's opinion.</p>" * 90}</div></body>') == whole


def test_a_short_article_beside_links_and_comments():
    text = "One paragraph that is the whole article."
    links = "<div><ul>" + "".join(f'<li><a href="/{i}">Another story, number {i}</a>' for i in range(30)) + "</ul></div>"
    comments = "<p>A reader's opinion, made up for the test.</p>" * 40
    assert main_text(f"<body>{links}<article><p>{text}</p></article>{links}</body>") == text
    for name in ("user-comments", "comment-wrapper", "reader_comments", "post-comments-area"):
        assert main_text(f'<body>{links}<article><p>{text}</p><div class="{name}">{comments}</div></article></body>') == text
        paragraphs = f"<p>{text * 5}</p>" * 4
        assert main_text(f'<body>{links}<div>{paragraphs}</div><section id="{name}">{comments}</section></body>') == " ".join([text * 5] * 4)
        assert main_text(f'<body><div class="has-comments">{paragraphs}</div></body>') == " ".join([text * 5] * 4)


def test_values_in_quotes_may_hold_tag_ends():
    assert main_text("""<p title="a > b" id='x>y'>one</p><p title=it's>two</p><p data-x="open>three</p> four""") == "one two three four"


@pytest.mark.parametrize("part", ["<a", "<", "<a ", '<a b="', "<a b='\"", "<!", "<!-- ", "<p class=", "</", '<b x="y" ', "=  <a  "])
def test_broken_pages_take_time_in_proportion(part):
    start = time.perf_counter()
    main_text(part * 100_000)
    main_text("<p>text" + part * 100_000 + ">")
    assert time.perf_counter() - start < 10


def test_every_page_has_a_text(spark, sf0001):
    got = page_texts(spark, sf0001)
    assert got.count() == read_table(spark, sf0001, "pages").count()
    assert got.where("text is null or text = '' or n_chars != char_length(text)").count() == 0


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:], strict=False))
    often, inside = collections.Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(inside))


def test_text_statistics(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "a", "a b", "a a a a a", "x y z\n\nx y z\n", "a b c d a b c", "# a | b\n# a | b", " ".join(map(str, range(50_000))) * 2]
    texts += ["".join(rng.choices(["a", "b", " ", " ", "\n", "\t", "é", "#", "\x0b"], k=rng.randrange(60))) for _ in range(300)]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", quality.text_statistics(F.col("text")).alias("s")).collect()
    assert {r.i: tuple(r.s) for r in got} == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_quality_rejects_outliers_and_keeps_ordinary_texts(spark):
    rng = random.Random(4)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(60, 400))) for _ in range(400)]
    odd = [" ".join(w + "%%%" for w in t.split()) for t in plain[:10]]
    rows = [(i, t, "en", "a" if i % 3 else None, 1.0) for i, t in enumerate(plain + odd)] + [(900, None, None, None, None), (901, "short", "en", "a", None)]
    got = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, distance double")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i] for i in range(400)) >= 398
    assert not any(got[i] for i in [*range(400, 410), 900, 901])
    assert quality.judge_documents(spark.createDataFrame([], "doc_id int, text string, lang string, source string")).count() == 0


def test_quality_of_small_groups_changes_smoothly(spark):
    rng = random.Random(12)

    def texts(n, low, high):
        return [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(low, high))) for _ in range(rng.randint(60, 300))) for _ in range(n)]
    common = [(i, t, "en", "a") for i, t in enumerate(texts(500, 2, 9))]
    long_words = [(1000 + i, t, "fi", "b") for i, t in enumerate(texts(60, 14, 22))]
    distances = []
    for n in (3, 59, 60):  # a language of its own, whose ordinary documents have long words
        rows = spark.createDataFrame(common + long_words[:n], "doc_id int, text string, lang string, source string")
        judged = {r.doc_id: r for r in quality.judge_documents(rows).collect()}
        assert all(judged[1000 + i].kept for i in range(n))
        distances.append([judged[1000 + i].distance for i in range(3)])
    assert distances[1] == pytest.approx(distances[2], rel=0.3, abs=0.3)


def test_known_licences_in_other_spellings(spark):
    mit = LICENSE_TEXTS[0][1]
    rows = [(1, "Copyright (c) 2020 Some Person\n\n" + mit.upper().replace(",", " ,").replace("\n", "\n\n")), (2, "Text.\nReleased under the MIT Licence!\nMore."),
            (3, "Released under no licence at all."), (4, None), (5, ""), (6, mit + " And more."), (6, mit)]
    got = licenses.scan_licenses(spark.createDataFrame([(*r, "d") for r in rows], "doc_id int, text string, digest string"), licenses.known_digests(spark))
    assert sorted(map(tuple, got.collect())) == [(1, "MIT", "text"), (2, "MIT", "line"), (6, "MIT", "text")]


def test_known_licences_at_any_line_breaks(spark):
    rows = [(f"{i} {width} {len(notice)}", notice + textwrap.fill(text, width), name) for i, (name, text) in enumerate(LICENSE_TEXTS)
            for width in (30, 45, 60, 72, 79, 100) for notice in ("", "Copyright 2020 Some Person\n(c) The Others\nAll rights reserved.\n\n")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, name string")
    got = licenses.scan_licenses(docs, licenses.known_digests(spark)).where("scope = 'text'")
    assert sorted(map(tuple, got.select("doc_id", "license_id").collect())) == sorted((r[0], r[2]) for r in rows)


@pytest.mark.skipif(not COMMON_LICENSES.is_dir(), reason="needs the system's licence texts")
def test_long_licences_at_any_line_breaks(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = []
    for file, name in names.items():
        text = (COMMON_LICENSES / file).read_text("utf8")
        rows += [(f"{name} {i}", form, name) for i, form in enumerate([text, *(textwrap.fill(text, width) for width in (50, 72, 100))])]
    rows.append(("filled in", rows[0][1].replace("[yyyy] [name of copyright owner]", "2020 Some Person"), "Apache-2.0"))
    rows.append(("no appendix", rows[0][1].split("END OF TERMS")[0], "Apache-2.0"))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string, name string"), licenses.known_digests(spark))
    assert sorted(map(tuple, got.collect())) == sorted((r[0], r[2], "text") for r in rows)


def test_raking_meets_all_targets(spark):
    cells = [(s, lang, t, 10 + 7 * i % 90) for i, (s, lang, t) in enumerate((s, lang, t) for s in "abc" for lang in "xy" for t in "12")]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens bigint")
    targets = {"source": {"a": 0.6, "b": 0.3, "c": 0.1, "absent": 5.0}, "lang": {"x": 0.5, "y": 0.5}, "topic": {"1": 0.2, "2": 0.8}}
    frames = {k: spark.createDataFrame(list(v.items()), f"{k} string, target double") for k, v in targets.items()}
    rows = mixing.rake(table, frames, tolerance=1e-4).collect()
    total = sum(c[3] for c in cells)
    for name, goal in targets.items():
        for value, share in goal.items():
            if value != "absent":
                assert sum(r.tokens * r.weight for r in rows if r[name] == value) == pytest.approx(share * total, rel=1e-3)


@pytest.mark.parametrize("in_memory", [10_000, 0])
def test_raking_goes_on_until_reachable_targets_are_met(spark, monkeypatch, caplog, in_memory):
    monkeypatch.setattr(mixing, "BROADCAST_CELLS", in_memory)
    other = 0.01 if in_memory else 0.05  # the smaller, the more sweeps
    cells = [(s, lang, int(size * (1 - other if s == lang else other / 2))) for s, size in (("a", 900_000), ("b", 60_000), ("c", 40_000)) for lang in "abc"]
    table = spark.createDataFrame(cells, "source string, lang string, tokens bigint")
    goals = {"source": {"a": 0.6, "b": 0.2, "c": 0.2}, "lang": {"a": 0.55, "b": 0.25, "c": 0.2}}
    rows = mixing.rake(table, {k: spark.createDataFrame(list(v.items()), f"{k} string, target double") for k, v in goals.items()}).collect()
    for name, goal in goals.items():
        for value, share in goal.items():
            assert sum(r.tokens * r.weight for r in rows if r[name] == value) == pytest.approx(share * sum(c[2] for c in cells), rel=0.006)
    assert not caplog.records


def test_raking_reports_targets_that_contradict_each_other(spark, caplog):
    table = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens bigint")
    goals = {"source": [("a", 0.9), ("b", 0.1)], "lang": [("x", 0.5), ("y", 0.5)]}
    assert mixing.rake(table, {k: spark.createDataFrame(v, f"{k} string, target double") for k, v in goals.items()}).count() == 2
    assert "contradict" in caplog.text


def test_mix_draws_the_budget_and_repeats_itself(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["big"] * 9 + ["small", None]), rng.choice(["en", "de"]), rng.randrange(3), rng.randrange(50, 150), "c") for i in range(5000)]
    rows += [(None, None, None, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, lang string, topic int, n_tokens bigint, copies string")
    drawn = mixing.mix(docs, budget=0.4)
    tokens = drawn.agg(F.sum(F.col("copies") * F.col("n_tokens"))).first()[0]
    assert tokens == pytest.approx(0.4 * sum(r[4] for r in rows), rel=0.05)
    assert sorted(map(str, drawn.collect())) == sorted(map(str, mixing.mix(docs.repartition(5), budget=0.4).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_topics_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "en"), (2, None, None), (3, "", "xx"), (3, "", "xx")], "doc_id int, text string, lang string")
    got = mixing.with_topics(docs, topics=2).collect()
    assert sorted(r.n_tokens for r in got) == [0, 0, 0, 3] and all(0 <= r.topic < 2 for r in got)
    assert mixing.with_topics(docs.limit(0)).count() == 0


def test_topics_of_a_rare_language_do_not_repeat_the_language(spark):
    words = {"en": ["the sun sets", "a red car"], "xx": ["qo lem vat", "zu pir dok"]}
    rows = [(i, words["en"][i % 2], "en") for i in range(20_000)] + [(i, words["xx"][i % 2], "xx") for i in range(20_000, 20_004)]
    got = mixing.with_topics(spark.createDataFrame(rows, "doc_id int, text string, lang string"), topics=4).where("lang = 'xx'").collect()
    assert len({(r.text, r.topic) for r in got}) == len({r.topic for r in got}) == 2


def test_texts_are_searched_once_to_fit_the_personal_data_model(spark):
    docs = spark.range(3).select(F.lit("write to someone@example.com").alias("text"))  # a made-up address
    patterns = pii._patterns(docs.select(pii._proposals(F.col("text")).alias("spans")))
    assert patterns._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert patterns.agg(F.sum("n")).first()[0] == 3
