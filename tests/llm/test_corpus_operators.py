"""The corpus operators on small made-up rows: odd values, ties and brute-force results."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from vacancyscope.llm import (exact_dedup, jaccard_join, license_scan, line_quality, near_copies, packing, page_text,
                              piece_encoding, repeated_spans, secret_scan, vector_search)
from vacancyscope.llm.jobs import tokenizer_path
from vacancyscope.llm.shingles import shingles

SCHEMA = "doc_id long, text string, kept string, label int"
PROSE = "the quick brown fox jumps over the lazy dog and runs far away from every hunter in the old forest"


def documents(spark, *texts):
    """Texts with ids from 1, in a table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "extra", 0) for i, text in enumerate(texts, 1)], SCHEMA)


@pytest.fixture
def odd(spark):
    """Null, empty and blank texts, repeated rows, a null id and a very long text."""
    rows = [(1, None), (2, ""), (3, " \n "), (4, PROSE), (4, PROSE), (None, PROSE), (5, "word " * 50_000), (6, "Ünï ✓ 🙂")]
    return spark.createDataFrame([(i, text, "extra", None) for i, text in rows], SCHEMA)


def test_exact_copies(spark, odd):
    marks = {r.doc_id: r for r in exact_dedup.mark_copies(documents(spark, "Ab É", "aB É", "ab é", None, "")).collect()}
    assert [(marks[i].keep_id, marks[i].group_size, marks[i].kept) for i in range(1, 6)] == [
        (2, 2, False), (2, 2, True), (3, 1, True), (5, 2, False), (5, 2, True)]
    assert marks[1].text_sha256 == hashlib.sha256("ab É".encode()).hexdigest()
    assert exact_dedup.mark_copies(odd).count() == odd.count()
    assert exact_dedup.drop_copies(odd).columns == odd.columns
    assert exact_dedup.mark_copies(odd.limit(0)).count() == 0


def test_one_row_of_each_text_stays(spark, odd):
    rows = [(1, "A b"), (1, "alone"), (2, "a b"), (2, "a B"), (2, "other"), (3, "x"), (3, "x"), (None, "A B"), (None, "y"), (None, "Y"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "extra", 0) for i, text in rows], SCHEMA)
    left = exact_dedup.drop_copies(docs).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in left) == [
        (0, "y"), (1, "alone"), (2, "a b"), (2, "other"), (3, "x"), (5, "")]
    texts = {ascii_lowered(r.text) for r in odd.select("text").collect()}
    assert sorted(ascii_lowered(r.text) for r in exact_dedup.drop_copies(odd).select("text").collect()) == sorted(texts)


def ascii_lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_secrets_match_python_expressions(spark, odd):
    # Made-up credentials.
    texts = ['password = "hunter22x", token:abc', "API_KEY=secret=abcdef12 é AKIA" + "B2" * 9, "0123456789abcdef" * 3,
             "password=token = abcdefgh", "ghp_" + "x1" * 20, None]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secret_scan.find_secrets(documents(spark, *texts)).collect()}
    assign = re.compile(secret_scan.ASSIGN.pattern)
    for i, text in enumerate(texts, 1):
        want = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        assert [s for s in found[i] if s[0] == "assign"] == want
    assert ("access", 26, 48) in found[2] and found[3] == [("hex", 0, 48)] and found[5] == [("code_host", 0, 44)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents(spark, *texts)).collect()}
    assert masked[1] == '[SECRET]", token:abc' and masked[4] == texts[3] and masked[6] is None
    assert secret_scan.find_secrets(odd).count() == odd.count()
    assert secret_scan.find_secrets(odd.limit(0)).count() == 0


def test_trigram_queries_are_necessary_conditions():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("ab[xy]d") == [frozenset({"abx", "bxd"}), frozenset({"aby", "byd"})]
    assert secret_scan.trigram_query("ab?") == []


def test_similar_texts_match_brute_force(spark, odd):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(60)] for _ in range(5)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = "new"
        texts.append(" ".join(words))
    sets = {t: set(shingles(t.split()).tolist()) for t in texts}
    links = {t: sum(1 for u in sets if u != t and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u]) - 1e-9) for t in sets}
    found = jaccard_join.similar_texts(documents(spark, *texts), block=16).collect()
    assert {texts[r.doc_id - 1]: r.n_links for r in found} == links
    rows = {r.doc_id: r for r in jaccard_join.similar_texts(odd).collect()}
    assert rows[None].class_id is None and rows[2].class_id == rows[3].class_id == 1 and rows[4].class_id == 4
    assert jaccard_join.similar_texts(odd.limit(0)).count() == 0


def test_no_pair_at_the_threshold_is_missed(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(600):
        # 100 runs of five words, and the first 80 of them alone.
        words = [str(rng.getrandbits(60)) for _ in range(104)]
        texts += [" ".join(words), " ".join(words[:84])]
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_texts(documents(spark, *texts)).collect()}
    assert found == {i: (i - (i + 1) % 2, 1) for i in range(1, 1201)}


def test_only_sets_with_a_possible_partner_are_compared_whole(spark, monkeypatch):
    rng = random.Random(7)
    # Every text holds the same short passage, so nearly all meet in some bucket; the last two alone are similar.
    texts = [" ".join([PROSE] + [str(rng.getrandbits(60)) for _ in range(60)]) for _ in range(60)]
    texts.append(texts[-1] + " end")
    whole, build = [], jaccard_join._sets
    monkeypatch.setattr(jaccard_join, "_sets", lambda texts, nodes, width: whole.extend(
        r.node for r in nodes.collect()) or build(texts, nodes, width))
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_texts(documents(spark, *texts)).collect()}
    assert sorted(whole) == [60, 61]
    assert found == {i: (i, 0) for i in range(1, 60)} | {60: (60, 1), 61: (60, 1)}


def test_sketches_rule_out_no_similar_sets():
    rng = np.random.default_rng(8)
    for size in (1, 5, 40, 300, 5000):
        base = rng.integers(0, 2 ** 64, size, np.uint64)
        sets = [np.unique(base[:size - int(size * part)]) for part in (0, 0.05, 0.1, 0.2, 0.5)]
        rows = [(node, node % 2, [7], len(s), near_copies.sketches(np.zeros(len(s), np.int64), s, 1).tobytes())
                for node, s in enumerate(sets)]
        for low, high in ((0, 0), (0, 1)):
            similar = {a for a, s in enumerate(sets) for b, t in enumerate(sets) if a != b and (low == high or (a - b) % 2)
                       and len(np.intersect1d(s, t)) >= 0.8 * len(np.union1d(s, t))}
            assert similar <= {place[3] for place in jaccard_join._possible((7, low, high), rows, 0.8)}


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = piece_encoding.read_vocabulary(path)
    rng = random.Random(1)
    texts = ["", "  two  spaces ", "line\nfeeds\n\n", "日本語 🙂", "<s> <0x0A>", "aaaaaaa", *(
        "".join(rng.choice("abcdehinorst  \n.,é") for _ in range(50)) for _ in range(200))]
    encoded = piece_encoding.encode_texts(documents(spark, *texts), vocabulary)
    rows = piece_encoding.decode_ids(encoded, vocabulary).collect()
    assert all(r.ids == library.encode(texts[r.doc_id - 1]) and r.text == texts[r.doc_id - 1] for r in rows)
    assert piece_encoding.encode_texts(odd, vocabulary).count() == odd.count()


def test_automaton_finds_the_longest_known_runs():
    rng = random.Random(3)
    for _ in range(100):
        known = {k: [rng.choice("abc") for _ in range(rng.randint(1, 9))] for k in range(3)}
        text = [rng.choice("abcd") for _ in range(30)]
        runs = {tuple(v[a:b]) for v in known.values() for a in range(len(v)) for b in range(a + 2, len(v) + 1)}
        want = {i: max((n for n in range(2, i + 2) if tuple(text[i - n + 1:i + 1]) in runs), default=0) for i in range(30)}
        found = {place: length for place, _, length in license_scan.Automaton(known).matches(text)}
        assert found == {i: n for i, n in want.items() if n}


def test_licenses_with_changed_words(spark, odd):
    notice = license_scan.NOTICES["mit"].replace("free of charge", "at no cost")
    row = license_scan.find_licenses(documents(spark, f"x {notice} CC-BY; all rights reserved")).first()
    assert [(p.label, row.n_words - p.start) for p in row.places] == [("cc-by", 5), ("reserved", 3)]
    assert [s.label for s in row.spans] == ["mit"] and 0.9 < row.spans[0].covered < 1
    assert {r.n_words for r in license_scan.find_licenses(odd).filter("doc_id < 4").collect()} == {0}


def test_quality_learns_from_lines(spark, odd):
    good = [f"{PROSE} {i}.\n{PROSE[i:]}." for i in range(30)]
    bad = [f"{'BUY!! NOW!! ' * (i + 2)}\nzz zz zz zz {i}" for i in range(30)]
    docs = documents(spark, *good, *bad)
    labels = spark.createDataFrame([(i, int(i <= 30)) for i in range(1, 61) if i % 3], "doc_id long, quality int")
    field = line_quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in line_quality.score_documents(docs, field).collect()}
    assert min(scores[i] for i in range(1, 31)) > 0.5 > max(scores[i] for i in range(31, 61))
    assert all(0 <= r.score <= 1 for r in line_quality.score_documents(odd, field).collect())
    assert line_quality.train(docs, labels.limit(0)) is None
    assert line_quality.keep_good(odd, None).count() == odd.count()


def test_forward_backward_equals_enumeration():
    scores, pairs = np.array([[0.3, -1.2, 0.8]]), np.array([[0.5, -0.4], [-0.2, 0.9]])
    total, good = 0.0, np.zeros(3)
    for labels in np.ndindex(2, 2, 2):
        weight = np.exp(scores[0] @ labels + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    marginal, _ = line_quality._forward_backward(scores, np.array([3]), pairs)
    assert np.allclose(marginal[0], good / total)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.tolist() and vectors.astype(float))]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (None, [1.0])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(data.filter("vec_id % 50 = 0"), data, k=4, pivots=7, block=20).collect()
    want = {(q, rank, i, -s) for q in range(0, 300, 50) for rank, (s, i) in enumerate(
        sorted((-float(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:4], 1)}
    assert {tuple(r) for r in found} == want
    assert vector_search.nearest_vectors(data.limit(0), data.limit(0)).count() == 0


def test_repeated_spans_match_brute_force(spark, odd):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(3)]
    texts = ["".join(rng.choice("xyz") for _ in range(rng.randint(0, 30))) + rng.choice(passages)[rng.randint(0, 9):]
             + "".join(rng.choice("xyz") for _ in range(rng.randint(0, 30))) for _ in range(300)] + [None, "", "é" * 40]
    times = Counter((t or "").encode()[i:i + 40] for t in texts for i in range(len((t or "").encode()) - 39))
    rows = repeated_spans.repeated_spans(documents(spark, *texts), width=40, most_contexts=16, shard_bytes=2000).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data = (texts[row.doc_id - 1] or "").encode()
        gone = {p for i in range(len(data) - 39) if times[data[i:i + 40]] > 1 for p in range(i, i + 40)}
        assert row.kept == bytes(b for p, b in enumerate(data) if p not in gone)
    assert repeated_spans.repeated_spans(odd).count() == odd.count()
    assert repeated_spans.repeated_spans(odd.limit(0)).count() == 0


def shards_of_contexts(texts, width):
    """All different contexts of every anchor, as they are cut from the texts."""
    cuts = {(anchor, digest): text[start:start + windows + width - 1]
            for text in texts for anchor, digest, start, windows in repeated_spans.contexts(text, width)}
    return [(anchor, digest, 1, 0, cut) for (anchor, digest), cut in sorted(cuts.items())]


def test_windows_in_common_are_found_wherever_the_anchor_stands():
    rng = random.Random(3)
    base = bytes(rng.choices(b"abcd", k=400))
    texts = []
    for _ in range(60):   # each differs from the others in a few places
        text = bytearray(base)
        for at in rng.sample(range(400), rng.randint(1, 8)):
            text[at] = rng.choice(b"xyz")
        texts.append(bytes(text))
    cuts = shards_of_contexts(texts, 40)
    times = Counter(window for *_, cut in cuts for window in {cut[i:i + 40] for i in range(len(cut) - 39)})
    found = {(anchor, digest): {i for run in runs for i in range(run["first"], run["last"] + 1)}
             for anchor, digest, _, runs, _ in repeated_spans._in_shard(cuts, 40)}
    want = {(anchor, digest): {i for i in range(len(cut) - 39) if times[cut[i:i + 40]] > 1} for anchor, digest, _, _, cut in cuts}
    assert found == want
    assert any(want.values()) and not all(want.values())


def test_texts_with_only_a_short_phrase_in_common_are_not_sorted(monkeypatch):
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"abcdefgh", k=300)) + b"a phrase in all of them" + bytes(rng.choices(b"abcdefgh", k=300)) for _ in range(50)]
    cuts = shards_of_contexts(texts, 200)
    assert len({cut[0] for cut in cuts}) < len(cuts)
    monkeypatch.setattr(repeated_spans, "equal_windows", None)
    assert not any(runs for _, _, _, runs, _ in repeated_spans._in_shard(cuts, 200))


def test_packed_sequences_hold_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [PROSE * n for n in (1, 40, 3, 7, 200)] + ["<|endoftext|> a\tb  C", None, ""]
    rows = packing.pack_documents(documents(spark, *texts), path, size=256).collect()
    pieces, filled = {}, Counter()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(pieces.setdefault(row.doc_id, []))
        pieces[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        filled[row.sequence_id] += row.length
    assert pieces == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts, 1)}
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(odd, path).filter("start = 0").count() == odd.count()


def test_article_text_without_what_stands_beside_it(spark):
    def page(body, extra=""):
        return (f"<html><head><title>T</title><style>p{{}}</style></head><body><div class='cookie-notice'>ok?</div><nav><a>Home</a>"
                f"</nav><div class='post'><h1>Head &amp; line</h1>{body}<div id='comments'><p>Nice!</p></div></div>{extra}"
                "<footer>(c)</footer></body></html>")

    rows = [(1, "http://a.org/1", page("<p>One <b>bold</b>\n word<p>Two<br>lines")), (2, "http://a.org/2", page("<p>Three</p>", "<aside>x</aside>")),
            (3, None, None), (4, "http://b.org", ""), (5, "http://b.org", "plain &lt;text&gt;")]
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head & line\nOne bold word\nTwo lines", 2: "Head & line\nThree", 3: "", 4: "", 5: "plain <text>"}


@pytest.mark.parametrize("page", [
    "<body class='home right-sidebar'><nav>Menu</nav><div><p>{}</p></div></body>",
    "<body><article class='post has-sidebar'><p>{}</p></article><div class='sidebar'>Links</div></body>",
    "<body><div class='page sidebar'><article><p>{}</p></article><div class='related'><article>Card</article></div></div></body>",
    "<body><form id='page'><nav>Menu</nav><select><option>Pick</select><div><p>{}</p></div><button>Go</button></form></body>",
    "<body><form><main><p>{}</p></main></form><form>Your name <input></form></body>",
    "<body><div class='banner'><h1>{}</h1></div></body>",
    "<head><title>Title</title><body><p>{}</p>",
])
def test_elements_around_the_article_are_not_aside(page):
    html = page.format(PROSE)
    wrapper = page_text.with_slots(page_text.page_wrapper(html), set())
    assert page_text.extract(html, page_text.article_element(wrapper)) == [PROSE]


# Made-up pages in different layouts; the text is what a reader takes for the article.
@pytest.mark.parametrize("page, text", [
    ("<article><header><h1>Soup</h1><nav>Share</nav></header><h2 id='related-work'>Before</h2><p>{}</p></article>", "Soup\nBefore\n{}"),
    ("<main><article><h1>Court</h1><section id='notice-of-appeal'><p>{}</p></section></article></main>", "Court\n{}"),
    ("<article><p class='share-price'>{}</p><div class='related-posts'>More</div><ul class='share'><li>X</ul></article>", "{}"),
    ("<div class='post-body'><h1>News</h1><p>{}</p><div class='ad'>Buy</div></div><div class='comments'>No!</div>", "News\n{}"),
    ("<table><tr><td class='menu'>Home<td><div class='entry-content'>{}</div></table><footer>(c)</footer>", "{}"),
])
def test_articles_are_kept_whole(spark, page, text):
    # All pages of the host have the same headings.
    rows = [(i, f"http://a.org/{i}", f"<html><body>{page.format(f'Body {i}')}</body></html>") for i in range(5)]
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text.format(f"Body {i}") for i in range(5)}


def test_texts_that_a_host_repeats_on_every_page_are_left_out(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for i in range(40):
        host = "few" if i < 2 else "many"
        blocks = [f"Text {i} {n} of its own" for n in range(rng.randint(1, 9))]
        want[i] = "\n".join(blocks) if host == "many" else None
        blocks.insert(rng.randint(0, len(blocks)), "Read our <b>other</b> offers")
        want[i] = want[i] or "\n".join(blocks).replace("<b>", "").replace("</b>", "")
        rows.append((i, f"http://{host}.org/{i}", "<body><div class='text'><p>" + "</p><p>".join(blocks) + "</p></div><div>All prices in euros</div></body>"))
    rows.append((40, "http://many.org/empty", None))
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == want | {40: ""}
