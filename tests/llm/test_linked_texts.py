"""Near-copy components, ranked search and tokenizer alignment against brute force.

All texts and items here are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import pytest

from feedlake.llm import align, odd_sketches, ranked_search
from feedlake.llm.bpe import byte_letters

DRAW = random.Random(7)
VOCABULARY = ["".join(DRAW.choices("abcdefgé", k=DRAW.randint(1, 7))) for _ in range(300)]


def drawn(n):
    return " ".join(DRAW.choices(VOCABULARY, k=n))


def edited(text, changes):
    words = text.split(" ")
    for i in DRAW.sample(range(len(words)), changes):
        words[i] = DRAW.choice(VOCABULARY)
    return " ".join(words)


LONG = drawn(300)
TEXTS = [None, "", " \t\n", "One", "one", "a\0b c", LONG, LONG, LONG.upper(), "a " * 3000, "¿?", "x▁y  z" + " " * 300 + "=" * 300,
         *(edited(LONG, DRAW.randint(1, 8)) for _ in range(60)), *(drawn(DRAW.randint(1, 90)) for _ in range(40))]
DOCS = [(i * 3, t, "x", i) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, block string, sketch int"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.mark.parametrize("block", [4096, 8])
def test_components_are_what_links_connect(docs, monkeypatch, block):
    monkeypatch.setattr(odd_sketches, "BLOCK_TEXTS", block)
    sets = {}
    for i, t, *_ in DOCS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, j in itertools.combinations(sets, 2):
            if root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: tuple(r)[1:] for r in odd_sketches.near_copy_components(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert 20 < Counter(root.values()).most_common(1)[0][1] < 63


def test_rows_with_repeated_or_missing_ids_are_compared_one_by_one(spark):
    other = drawn(60)
    rows = [(1, LONG), (1, LONG), (1, other), (2, edited(LONG, 1)), (3, other), (None, LONG)]
    got = odd_sketches.near_copy_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in got) == Counter(
        {(1, 1, True): 3, (2, 1, False): 1, (3, 1, False): 1, (None, None, True): 1})


def test_most_odd_bits_cover_nearly_all_pairs_that_are_similar_enough():
    samples, bits = 100, odd_sketches.most_odd_bits(0.85, 100, 0.01)
    apart = [2 * sum(DRAW.random() > 0.85 for _ in range(samples)) for _ in range(4000)]
    assert 0.98 < sum(a <= bits for a in apart) / len(apart) < 1


def test_search_ranks_as_scoring_every_document_does(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 3)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 16)
    items = [("a", drawn(12)), ("a", drawn(3)), ("b", "one one"), ("b", "one one"), ("c", None), ("d", "unheard-of"), (None, LONG), ("e", "a é")]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(terms(t)) for i, t, *_ in DOCS}
    n, total, having = sum(map(bool, counts.values())), sum(c.total() for c in counts.values()), Counter(k for c in counts.values() for k in c)
    want = []
    for key, text in set(items):
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * c.total() * n // total
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * having[k] + 1))) * (10 ** 9 * c[k] // (1000 * c[k] + 8 * m))
                                for k, times in Counter(terms(text)).items() if c[k]), i))
        want += [(key, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s]
    got = ranked_search.search(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert Counter(map(tuple, got)) == Counter(want) and len(want) > 30


def test_alignment_equals_the_libraries_and_all_links(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    linked, facts = {}, {}
    for i, text, *_ in DOCS:
        linked[i], facts[i] = Counter(), (0, 0, 0, "")
        if not text:
            continue
        a, b = one.encode(" " + text, add_special_tokens=False), two.encode(text)
        parts = ([bytes(letters[c] for c in t) for t in a.tokens],
                 [bytes([int(p[3:5], 16)]) if two.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, map(two.id_to_piece, b))])
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            continue
        ends = [{end: k for k, end in enumerate(itertools.accumulate(map(len, p)), 1)} for p in parts]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        groups = [(a.ids[p:r], b[q:s]) for (p, q), (r, s) in itertools.pairwise(cuts)]
        linked[i] = Counter(pair for x, y in groups for pair in itertools.product(x, y))
        printed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        facts[i] = len(a.ids), len(b), len(groups), hashlib.sha256(printed.encode()).hexdigest()
    having, most = Counter(pair for pairs in linked.values() for pair in pairs), {}
    for (x, _), n in having.items():
        most[x] = max(most.get(x, 0), n)
    want = {i: (*facts[i][:3], links.total(), sum(n for p, n in links.items() if having[p] == most[p[0]]),
                sum(n * having[p] for p, n in links.items()), facts[i][3]) for i, links in linked.items()}
    got = align.align_tokenizers(docs, *align.read_vocabularies()).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    assert sum(w[0] == 0 for w in want.values()) == 3


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    frames = [odd_sketches.near_copy_components(none), ranked_search.search(none, items), ranked_search.search(none, items.limit(0)),
              align.align_tokenizers(none, *align.read_vocabularies())]
    assert [f.count() for f in frames] == [0] * 4
