"""Phrases, near copies and the manifest: what the jobs return, against plain Python versions on made-up documents."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle

from vacancyscope.llm import jobs, near_copies, phrase_mining

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, hash string, tree int"


def _sentence(rng, words=40):
    return " ".join(rng.choice(["Alpha", "beta", "gamma", "Ünï", "x,", "new york", "in new york city", "of\tthe", "end.\n"])
                    for _ in range(words))


def _rows():
    rng = random.Random(7)
    rows = [(i, _sentence(rng), rng.choice(["en", "de", None, "und"]), "s", i) for i in range(1, 300)]
    rare = [f"w{i}" for i in range(2000)]
    for group in range(12):   # near copies: some words of one text changed
        base = rng.sample(rare, 120)
        for copy in range(rng.randint(2, 30)):
            words = list(base)
            for at in rng.sample(range(120), rng.randint(0, 6)):
                words[at] = "new"
            rows.append((1000 + 100 * group + copy, " ".join(words), "en", None, None))
    rows += [(5000, None, None, None, None), (5001, "", "", "", 0), (5002, " \n\t", "en", "s", 3), (5003, "One two", "xx", "s", 7),
             (5004, "one TWO", "xx", "s", 7), (5005, "long " * 60_000, "en", "s", 300_000)]
    return [(*row, "a", "b", 1) for row in rows]


@pytest.fixture(scope="module", params=["full", "empty"])
def corpus(request, spark, tmp_path_factory):
    """A folder with documents, and their rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(_rows() if request.param == "full" else [], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, docs.collect()


def _lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def test_collocations(spark, corpus):
    folder, rows = corpus
    counts, words = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split("[.,;:!?\n-\r]", _lower(row.text)):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for k in range(1, 5):
                counts[lang].update(zip(*(piece[i:] for i in range(k))))
    want = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= 30}
        covered = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * n[p[i:i + k]]}
        best = []
        for p in often.keys() - covered:
            score, k = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        want += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(best)[:2000], 1)]
    assert sorted(map(tuple, jobs.collocations(spark, folder).collect())) == sorted(want)
    assert not rows or len(want) > 20


def test_collocations_do_not_depend_on_the_shards(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    one, five = (sorted(map(tuple, phrase_mining.collocations(docs, shards=n).collect())) for n in (1, 5))
    assert one == five


def test_code_that_counts_phrases_is_small_to_send():
    assert len(cloudpickle.dumps(phrase_mining._counter(0, True, None, None))) < 100_000
    assert len(cloudpickle.dumps(phrase_mining._speller(np.zeros(1 << 19, np.uint64)))) < 100_000


def test_near_copies(spark, corpus):
    folder, rows = corpus
    sets = {}
    for row in rows:
        found = re.findall("[^ \t-\r]+", _lower(row.text))
        sets[row.doc_id] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    want = sorted((i, len(s), root[i], root[i] == i) for i, s in sets.items())
    assert sorted(map(tuple, jobs.near_copies(spark, folder).collect())) == want


def test_near_copies_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (3, None)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.component_id, r.kept) for r in found) == [
        (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, at):
    for level in levels[:-1]:
        yield level[at ^ 1] if at ^ 1 < len(level) else "", at & 1
        at >>= 1


def _manifest(rows):
    def leaf(row, more=0):
        values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
        return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups[row.lang].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf(row) for row in groups[lang]]) for lang in langs]
    top = _tree([tree[-1][0] for tree in trees])
    for number, lang in enumerate(langs):
        for at, row in enumerate(groups[lang]):
            proof = [*_siblings(trees[number], at), *_siblings(top, number)]
            digest = leaf(row, 1 if zlib.crc32(str(row.doc_id).encode()) % 7 == 0 else 0)
            for sibling, left in proof:
                digest = _h(sibling, digest) if left else _h(digest, sibling)
            yield (row.doc_id, leaf(row), trees[number][-1][0], top[-1][0], _h(*[s for s, _ in proof]), digest, digest == top[-1][0])


def test_manifest(spark, corpus):
    folder, rows = corpus
    assert sorted(map(tuple, jobs.dataset_manifest(spark, folder).collect())) == sorted(_manifest(rows))


@pytest.mark.parametrize("n", [1, 2, 2500])
def test_manifest_of_one_group(spark, tmp_dir, n):
    docs = spark.range(n).selectExpr("id as doc_id", "string(id) as text", "'en' as lang", "'s' as source", "id as n_chars")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    assert sorted(map(tuple, jobs.dataset_manifest(spark, tmp_dir).collect())) == sorted(_manifest(docs.collect()))
