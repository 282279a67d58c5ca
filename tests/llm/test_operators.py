"""The other operators against slow versions written for the tests, on small rows with odd ones among them."""

import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartlake.llm import contamination, hamming, language, line_runs, mixing, pages, pii, quality
from tests.llm.corpus import SCHEMA, documents, with_repeats


def without_later_copies(rows, min_chars):
    """Texts by doc_id without the lines of any run of enough characters that starts earlier too; compares all pairs of places."""
    texts = {r[0]: r[1].split("\n") for r in rows if r[1] is not None}
    places = [(d, i) for d, lines in sorted(texts.items()) for i in range(len(lines)) if lines[i]]
    at = {}
    for d, i in places:
        at.setdefault(texts[d][i], []).append((d, i))
    gone = set()
    for d, i in places:
        for e, j in at[texts[d][i]]:
            if (e, j) >= (d, i):
                break
            n = 0
            while i + n < len(texts[d]) and j + n < len(texts[e]) and texts[d][i + n] == texts[e][j + n]:
                n += 1
            if len("".join(texts[d][i:i + n])) >= min_chars:
                gone |= {(d, x) for x in range(i, i + n)}
    expected = {r[0]: r[1] for r in rows}
    for d, lines in texts.items():
        if any((d, i) in gone for i in range(len(lines))):
            left, with_last = [], all((d, i) in gone for i in range(len(lines)) if lines[i] and not any(lines[:i]))
            for i, line in enumerate(lines):
                with_last = (d, i) in gone if line else with_last
                left += [] if with_last else [line]
            expected[d] = "\n".join(left)
    return expected


def test_later_copies_of_line_runs_go(spark):
    rng = random.Random(13)
    short = [(1000 + i, "\n".join(rng.choices(["a", "b", "cc", "", "ddd"], k=rng.randint(1, 12))), "en", "s1", 0, "x") for i in range(60)]
    rows = documents(1, n=80) + short
    docs = spark.createDataFrame(rows, SCHEMA)
    for min_chars in (3, 7, 12):
        found = line_runs.delete_repeated_runs(docs, min_chars).collect()
        assert {r.doc_id: r.text for r in found} == without_later_copies(rows, min_chars)
        assert sum(r.deleted_runs is not None for r in found) > 10
    odd = with_repeats(rows)
    assert line_runs.delete_repeated_runs(spark.createDataFrame(odd, SCHEMA), 1).count() == len(odd)
    assert line_runs.delete_repeated_runs(docs.limit(0)).count() == 0


def test_a_long_line_is_a_run_by_itself(spark):
    long = "one line that is long enough to count without any neighbour"
    texts = [long, long, f"before\n{long}\nafter", "short", "short"]
    found = line_runs.delete_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: long, 1: "", 2: "before\nafter", 3: "short", 4: "short"}


def test_short_lines_count_together(spark):
    items = [f"item {i}" for i in range(30)]
    texts = ["\n".join(items), "\n".join(["own", *items, "", "end"]), "\n".join(["\n", *items[:3], "else"])]
    found = line_runs.delete_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: texts[0], 1: "own\nend", 2: texts[2]}
    assert [tuple(x) for r in found if r.doc_id == 1 for x in r.deleted_runs] == [(1, 31)]


def test_long_documents_with_many_runs_take_seconds(spark):
    """Made-up text: every second line of the second document is in the first, too."""
    shared = [f"line number {i} that both of the documents have" for i in range(0, 10_000, 2)]
    own = [line if i % 2 else f"line number {i} of the second document by itself" for i, line in enumerate(x for x in shared for _ in "ab")]
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, "\n".join(own))], "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r for r in line_runs.delete_repeated_runs(docs).where(F.length("text") > 0).collect()}
    assert time.monotonic() - started < 30
    assert found[2].text == "\n".join(own[::2]) and len(found[2].deleted_runs) == 5000


def test_mixture_meets_its_targets(spark):
    rows = with_repeats(documents(2, n=400))
    sizes = mixing.measure(spark.createDataFrame(rows, SCHEMA).select("doc_id", "source", "text")).cache()
    total = Counter()
    for r in rows:
        total[r[3]] += len((r[1] or "").encode().split())
    weight = dict(zip(sorted(total, key=lambda s: (s is None, s)), [5, 2, 1, 5]))
    target, left, open_ = {}, 1.5 * sum(total.values()), set(total)
    while open_:  # share out, fill the sources that can't take more, and share the rest again
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * total[s]}
        target |= {s: 2 * total[s] for s in full} or share
        left -= sum(2 * total[s] for s in full)
        open_ = open_ - full if full else set()
    found = mixing.systematic_copies(sizes, mixing.mixture_targets(sizes)).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    for source, wanted in target.items():
        own = [r for r in found if r.source == source]
        assert abs(own[0].target - wanted) < 1e-6 and own[0].source_size == total[source]
        # A document is taken whole, so a source can miss its target by its longest one.
        assert abs(sum(r.copies * r["size"] for r in own) - wanted) < 0.1 * wanted + max(r["size"] for r in own)
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_words_are_found_like_by_search():
    rng = random.Random(4)
    for _ in range(2000):
        vocabulary = [b"a", b"b", b"c"][:rng.randint(1, 3)]
        items = [(str(i), rng.choices(vocabulary, k=rng.randint(0, 9))) for i in range(rng.randint(0, 4))]
        window, words = rng.randint(1, 5), rng.choices([*vocabulary, b"z"], k=rng.randint(0, 25))
        hit, names = set(), set()
        for name, item in items:
            size = min(window, len(item))
            for i in range(len(words) - size + 1) if size else ():
                if any(words[i:i + size] == item[j:j + size] for j in range(len(item) - size + 1)):
                    hit |= set(range(i, i + size))
                    names.add(name)
        spans, found = contamination.PassageAutomaton(items, window).find(words)
        assert ({i for s in spans for i in range(*s)}, found) == (hit, names)


def test_benchmark_passages_are_cut_out(spark, monkeypatch):
    items = spark.createDataFrame([(1, "One two three four."), (2, "é ß go home now"), (3, None), (4, "!!")], "item_id long, text string")
    texts = ["Before it, one TWO, three four! After it all is well and good.", "ich é ß GO home. Und noch viel mehr Text hier drin", "one two three four",
             "one two three", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    expected = {0: "Before it, ! After it all is well and good.", 1: "ich . Und noch viel mehr Text hier drin", 3: "one two three", 4: None, 5: ""}
    assert {r.doc_id: r.text for r in contamination.remove_passages(docs, items, 4).collect()} == expected
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", 4)  # an automaton for each item
    assert {r.doc_id: r.text for r in contamination.remove_passages(docs, items, 4).collect()} == expected


def test_checked_personal_data_is_what_the_patterns_define(spark):
    # Made-up data: none of these belongs to anyone.
    parts = ["a.b@c-d.org", "x@y", "x@y.z.@q.r", "1.2.3.4.5.6.7.8", "256.1.1.1", "0010.1.1.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (476) 555-6291", "+12", "+44 20 7946 0958 ", "🙂é", "word", "\n", ", ", "9" * 30]
    rng = random.Random(8)
    rows = [(i, rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(300)] + [(300, None), (301, "a" * 50000), (0, "x@y.zz")]
    digits = lambda m: re.sub(r"\D", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    expected = sorted((i, [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, t or "") if ok(m[0])])
                      for i, t in rows if i != 301) + [(301, [])]
    found = pii.find_personal_data(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.found if s.checked]) for r in found]
    assert len(got) == len(rows) + 1
    assert {(i, str(s)) for i, s in got} == {(i, str(s)) for i, s in expected}


def test_votes_outweigh_an_unreliable_labeler():
    counts = [("card", (1, 1, 1), 50), ("card", (1, 1, -1), 50), ("card", (-1, -1, 1), 50), ("card", (-1, -1, -1), 50)]
    beliefs = pii.labeler_beliefs(counts)
    assert beliefs[0] > 0.9 and beliefs[1] > 0.9 and beliefs[2] < 0.1 and beliefs[3] < 0.1
    assert pii.labeler_beliefs([]) == []


def test_language_by_profile(spark):
    rng = random.Random(9)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60))
    rows = [(i, text("abcdeé"), "one") if i % 2 else (i, text("efghiß"), "two") for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, None, "one"), (101, "12 !?", "two"), (102, "", None), (103, "abc", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40 or doc_id >= 100"))
    found = {r.doc_id: r for r in language.identify_language(docs.drop("lang"), profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "one"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_language(docs.drop("lang"), language.learn_profiles(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_quality_model_tells_shouting_from_prose(spark):
    rng = random.Random(10)
    words = lambda: ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    rows = [(i, " ".join(words()) + "." if i % 2 else "!! ".join(w.upper() for w in words()), i % 2) for i in range(400)]
    stats = quality.measure(spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, label int"))
    scores = {r.doc_id: r.score for r in quality.score_quality(stats.drop("label"), quality.train(stats.where("doc_id < 300"))).collect()}
    assert sum((scores[i] >= 0.5) == label for i, _, label in rows[300:]) >= 98
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert set(quality.isotonic(np.array([1, 0, 2.0]), np.ones(3))) == {0.5, 2.0}
    untaught = quality.score_quality(stats.drop("label"), quality.train(stats.limit(0)))
    assert {r.score for r in untaught.collect()} == {0.5}


def test_articles_without_what_is_around_them():
    prose = "This is a long sentence of the article, with enough words to count as text. " * 3
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><a href="/">Home</a></header>
      <nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div class="cookie-notice">We use cookies</div><div id=main>
      <h1>Fish &amp;  chips</h1><p>{prose}<p><b>{prose}<br>Short.<script>var x = "</p>";</script><ul><li>first<li>second</ul>
      <div class="comments"><p>{prose}</div></div><aside>{prose}</aside><footer>&copy; me</footer></body></html>"""
    line = " ".join(prose.split())
    assert pages.main_text(page.encode()) == "\n".join(["Fish & chips", line, line, "Short.", "first", "second"])
    assert [pages.main_text(p) for p in (b"", b"<<<>", b"<p", b"<b>" * 3000, b"</p></div>")] == ["", "<<<>", "<p", "", ""]


def test_names_that_only_contain_a_listed_word_keep_their_text():
    prose = "This is a long sentence of the article, with enough words to count as text. " * 3
    line = " ".join(prose.split())
    page = f"""<body><div class='layout has-sidebar'><div class='site-footer'>About us</div><h2 id='search'>Search</h2><p>{prose}
      <h2 id="related-work">Related work</h2><p>{prose}</div></body>"""
    assert pages.main_text(page.encode()) == "\n".join(["Search", line, "Related work", line])
    for around in ("<div class=widget>{}</div><p>Short.</p>", "<div id=notice><article>{}</article></div><div>" + prose * 2 + "</div>"):
        assert line in pages.main_text(around.format(f"<p>{prose}</p>").encode())
    assert pages.main_text(f"<main><p>{prose}</p><div class='ad box'>Buy</div></main>".encode()) == line
    assert pages.main_text(f"<article><p>{prose}</p></article><div id=comments>{f'<p>{prose}</p>' * 4}</div>".encode()) == line


def test_headings_and_short_paragraphs_around_the_core_stay():
    core = "<div><p>The longest part of this page, by far, has many words.</p><p>It has another paragraph, too.</p></div>"
    links = '<div><a href="/a">One</a> <a href="/b">Two</a> <a href="/c">Three</a></div>'
    page = f"<body>{links}<h1>Title</h1>{core}<p>Short end.</p>{links}</body>"
    assert pages.main_text(page.encode()) == (
        "Title\nThe longest part of this page, by far, has many words.\nIt has another paragraph, too.\nShort end.")


def test_markup_within_a_word_adds_no_space():
    assert pages.main_text(b"<p>foo<!--c-->bar<script>x</script>baz <b>q</b>ux, 5 > 4</p>") == "foobarbaz qux, 5 > 4"
    assert pages.main_text(b"<p>left open</p>at the end > here") == "left open\nat the end > here"


def test_malformed_pages_take_linear_time():
    started = time.monotonic()
    for part in ("<a", "<!", "<svg", '<a "', '<a ">" ', "<div ", "<!--", "<p><b>", "<header>", "< "):
        pages.main_text((part * (1_000_000 // len(part))).encode())
    assert time.monotonic() - started < 60
    assert pages.main_text(b"<p>first</p><p title=\"never closed>second</p><p>third</p>") == "first\nsecond\nthird"


def test_text_after_drawings_and_in_formulas_stays():
    prose = "This is a long sentence of the article, with enough words to count as text."
    page = f"""<p>{prose}<svg class="icon" /> After it.<p>{prose} <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math> holds.
      <math/><object data="a" /><p>{prose}<svg><text>Drawn</text></svg><p>{prose}"""
    assert pages.main_text(page.encode()) == "\n".join([f"{prose} After it.", f"{prose} x=2 holds.", prose, prose])


def test_nearest_codes_match_a_full_scan(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(400, 64))
    vectors[200:260] = vectors[0]  # many copies
    vectors[260:300] = vectors[1] * np.where(rng.random((40, 64)) < 0.05, -1, 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (500, None), (501, [1.0]), (502, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(3)
    found = hamming.nearest_codes(table, table.where(F.col("id") % 20 == 0), 7).orderBy("query_id", "rank").collect()
    ones = vectors > 0
    expected = []
    for q in range(0, 400, 20):
        near = sorted((int((ones[q] != ones[i]).sum()), i) for i in range(400) if i != q)[:7]
        expected += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    assert [tuple(r) for r in found] == expected


def test_codes_have_as_many_bits_as_most_vectors(spark):
    vectors = np.random.default_rng(12).normal(size=(120, 100))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500 + i, [1.0] * 64) for i in range(9)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = hamming.nearest_codes(table, table.where("id = 7"), 5).orderBy("rank").collect()
    ones = vectors > 0
    assert [(r.distance, r.id) for r in found] == sorted((int((ones[7] != ones[i]).sum()), i) for i in range(120) if i != 7)[:5]
    assert hamming.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_repeated_ids_take_one_place_among_the_nearest(spark):
    rng = np.random.default_rng(14)
    base = rng.normal(size=64)
    rows = [(1, base)] * 20 + [(i, base) for i in range(2, 6)]  # one row many times, and others with its code
    for i in range(6, 30):  # several vectors under each id
        rows += [(i, base * np.where(rng.random(64) < share, -1, 1)) for share in (0.02, 0.05, 0.1, 0.3)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "id long, vector array<double>").coalesce(1)
    found = hamming.nearest_codes(table, table.where("id = 2"), 10).orderBy("rank").collect()
    least = {}
    for i, v in rows:
        least[i] = min(least.get(i, 64), int(((v > 0) != (base > 0)).sum()))
    assert [(r.distance, r.id) for r in found] == sorted((d, i) for i, d in least.items() if i != 2)[:10]


def test_codes_that_share_a_segment_are_compared_some_at_a_time():
    """All codes meet in one segment, so every query has every row as a candidate: 20 million pairs."""
    codes = np.random.default_rng(15).integers(0, 1 << 16, (20_000, 4)).astype(np.uint16)
    codes[:, 0] = 7
    ids = np.arange(len(codes))
    index = hamming.SegmentIndex(ids, codes, 3)
    tracemalloc.start()
    query, row, distance = index.search(ids[:1000], codes[:1000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    bits = np.bitwise_count(codes[0] ^ codes).sum(axis=1)
    first = query == 0
    assert sorted(zip(distance[first].tolist(), row[first].tolist())) == sorted(zip(bits[1:].tolist(), ids[1:].tolist()))[:3]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(120))
    clean = [(i, text(), "en", f"s{i % 2}", 0) for i in range(40)]
    leaked = text()
    rows = [*clean, (50, clean[0][1], "en", "s0", 0), (51, f"{text()} {leaked} {text()}", "en", "s1", 0), (52, None, "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(40), 51} and leaked not in kept[51].text and all(kept[i].text == t for i, t, *_ in clean)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 40
