"""Corpus operators against brute-force versions and exact round trips.

All texts, pages and turns here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlake.llm import bpe, chat, decontaminate, hmm, langid, near_copies, repeats, shards, warc, winnow

random.seed(4)
VOCABULARY = ["".join(random.choices("abcdefgé", k=random.randint(2, 7))) for _ in range(300)]
LONG = " ".join(random.choices(VOCABULARY, k=400))
PASSAGE = " ".join(random.choices(VOCABULARY, k=30))
TEXTS = [None, "", "One", LONG, LONG, LONG.replace(" ", "  ", 3), LONG.rsplit(" ", 8)[0] + " an other end", "!!! 123 ???",
         "a " * 3000, "a " * 3000, f"Before. {PASSAGE} After.", f"{PASSAGE}", f"Then {PASSAGE}! <|end|> \\<|role|>",
         *(" ".join(random.choices(VOCABULARY, k=random.randint(1, 90))) for _ in range(40))]
DOCS = [(i * 3, t) for i, t in enumerate(TEXTS)]


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, bands string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("block", [512, 2])
def test_near_copies_have_all_links(docs, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in DOCS}
    alike = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.near_copy_classes(docs).collect()}
    assert {i: n for i, (_, n) in got.items()} == {i: len(a) for i, a in alike.items()}
    assert all(got[i][0] == got[j][0] <= i for i in alike for j in alike[i])


def test_one_row_of_each_class_stays_when_ids_repeat_or_are_missing(spark):
    other, third = (" ".join(random.choices(VOCABULARY, k=60)) for _ in range(2))
    rows = [(1, LONG), (1, LONG), (2, LONG), (2, other), (None, third), (None, third), (7, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert Counter(got) == Counter([(1, LONG), (2, other), (None, third)])


def test_benchmark_windows_are_found_with_their_place(spark, docs):
    items = spark.createDataFrame([("b", PASSAGE), ("a", "one"), ("c", None), ("d", "...")], "item_id string, text string")
    got = {r["doc_id"]: r for r in decontaminate.match_benchmark(docs, decontaminate.benchmark_windows(items)).collect()}
    assert got[6]["items"] == ["a"] and got[6]["hit_spans"] == [(0, 3)] and got[0]["n_words"] == 0
    start, end = got[30]["hit_spans"][0]
    assert TEXTS[10][start:end] == PASSAGE and got[30]["n_hit"] == 30 and got[30]["n_words"] == 32
    with pytest.raises(ValueError):
        decontaminate.benchmark_windows(items, most_bytes=10)


def test_tokens_equal_the_tokenizer_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_texts(docs, bpe.read_tokenizer(path)).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert memoryview(bytes(r["token_ids"])).cast("I").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_odd_characters_are_encoded_exactly():
    from tokenizers import Tokenizer

    pool = [*map(chr, range(0x180)), *"ΑΣσς的한あ̧́  ﬁ½²٣Ⅳ😀", "'s", "'ll", "<|endoftext|>", "<|", "</w>"]
    texts = ["".join(random.choices(pool, k=random.randint(0, 50))) for _ in range(2000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, _ = bpe.encoder(bpe.read_tokenizer()).encode(texts)
    assert [memoryview(i).cast("I").tolist() for i in ids] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_without_end_are_merged_in_one_go():
    """Made-up words of 200,000 letters; merging pair by pair over the whole word would take minutes."""
    from tokenizers import Tokenizer

    draw = random.Random(5)
    texts = ["".join(draw.choices("etaoinshrdlu", k=200_000)), "ab" * 100_000, "z" * 200_000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = bpe.encoder(bpe.read_tokenizer())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert memoryview(words.encode([text])[0][0]).cast("I").tolist() == ids == words.merge(text + bpe.END)


def test_repeats_are_removed_to_the_byte(docs):
    seen, want = {}, {}
    for i, t in DOCS:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        want[i] = bytes(c for c, g in zip(data, gone) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == want
    whole = repeats.remove_repeats(docs, whole_characters=True, carry=("bands",)).collect()
    assert all(bytes(r["kept"]).decode() is not None and r["bands"] == "x" for r in whole)


def test_scores_beat_the_base_and_sum_to_one(docs):
    rows = hmm.score_texts(docs.withColumn("trained", F.col("doc_id") % 2 == 0)).collect()
    counts = Counter(w for i, t in DOCS if i % 2 == 0 for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None])
    assert {r["train_tokens"] for r in rows} == {sum(counts.values())}
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    keys, sizes = hmm.symbols(pa.array(TEXTS))
    keys, tokens = np.unique(np.concatenate([np.arange(hmm.FIRST_WORD, dtype=np.uint64), keys]), return_inverse=True)
    tokens = tokens[hmm.FIRST_WORD:]
    seen = np.bincount(tokens, minlength=len(keys))
    known = hmm.Vocabulary(len(tokens), (seen > 0).sum(), 0.01)
    chain = hmm.estimated(hmm.counted(seen, hmm.first_counts(keys, seen)), known)
    chain = hmm.estimated(hmm.counted(seen, hmm.expected_counts(chain, tokens, sizes)), known)
    assert abs(chain.emits[seen > 0].sum(0) + known.unseen - 1).max() < 1e-9 and abs(chain.moves.sum(1) - 1).max() < 1e-9


def test_every_word_has_its_own_states_wherever_it_stands(spark):
    """Words of two topics never mix, so a text that mixes them is less likely, however many words there are."""
    draw = random.Random(5)
    topics = [[f"{t}{i}" for i in range(20000)] for t in "xy"]
    texts = [" ".join(["the"] * 800 * (i % 3 == 0) + draw.choices(topics[i % 2], k=1500)) for i in range(160)]
    pure = [" ".join(draw.choices(topics[i % 2], k=1500)) for i in range(10)]
    mixed = [" ".join(w for pair in zip(a.split(), b.split()) for w in pair) for a, b in zip(pure[::2], pure[1::2])]
    rows = [(i, t, i < len(texts)) for i, t in enumerate([*texts, *pure, *mixed])]
    got = {r["doc_id"]: (r["score"] - r["base_score"]) / r["n_tokens"]
           for r in hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, trained boolean")).collect()}
    at = len(texts)
    assert min(got[i] for i in range(at, at + 10)) > max(got[i] for i in range(at + 10, at + 15)) + 0.1


def test_expected_counts_are_those_of_all_paths_through_a_whole_text():
    draw = np.random.default_rng(3)
    k, sizes = hmm.STATES, np.array([2, 4, 1])
    tokens = draw.integers(hmm.FIRST_WORD, hmm.FIRST_WORD + 3, sizes.sum())
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(draw.random(shape))
    chain = hmm.Chain(share(k), share(k, k), draw.random((hmm.FIRST_WORD + 3, k)))
    want = np.zeros_like(chain.emits)
    for text in np.split(tokens, np.cumsum(sizes)[:-1]):
        paths = np.array(list(itertools.product(range(k), repeat=len(text))))
        chance = chain.start[paths[:, 0]] * chain.emits[text, paths].prod(1) * chain.moves[paths[:, :-1], paths[:, 1:]].prod(1)
        want[hmm.FIT, 0] -= np.log10(chance.sum())
        chance /= chance.sum()
        np.add.at(want, (hmm.START, paths[:, 0]), chance)
        np.add.at(want, (np.broadcast_to(text, paths.shape), paths), chance[:, None])
        np.add.at(want, (hmm.MOVES + paths[:, :-1], paths[:, 1:]), chance[:, None])
    assert np.allclose(hmm.expected_counts(chain, tokens, sizes), want, atol=1e-4)


def test_the_first_round_learns_while_it_reads():
    """Texts of eight topics: one pass must already tell them apart, where fixed leanings of the words hardly do."""
    draw = random.Random(5)
    topics = [[f"{t}{i}" for i in range(3000)] for t in "abcdefgh"]
    keys, sizes = hmm.symbols(pa.array([" ".join(draw.choices(topics[i % 8], k=500)) for i in range(1600)]))
    keys, tokens = np.unique(np.concatenate([np.arange(hmm.FIRST_WORD, dtype=np.uint64), keys]), return_inverse=True)
    tokens = tokens[hmm.FIRST_WORD:]
    seen = np.bincount(tokens, minlength=len(keys))
    known = hmm.Vocabulary(len(tokens), (seen > 0).sum(), 1e-6)
    counts = hmm.counted(seen, hmm.first_counts(keys, seen))
    misfit = lambda expected: hmm.expected_counts(hmm.estimated(hmm.counted(seen, expected), known), tokens, sizes)[hmm.FIT, 0] / len(tokens)
    learned = hmm.first_expected_counts(counts, known, tokens, sizes)
    words = np.r_[hmm.END, hmm.FIRST_WORD:len(keys)]
    assert np.allclose(learned[words].sum(1), seen[words], rtol=1e-3)
    assert misfit(learned) < misfit(hmm.expected_counts(hmm.estimated(counts, known), tokens, sizes)) - 0.2
    few = int(sizes[:100].sum())
    known.tokens = few
    assert np.allclose(hmm.first_expected_counts(counts, known, tokens[:few], sizes[:100])[words],
                       hmm.expected_counts(hmm.estimated(counts, known), tokens[:few], sizes[:100])[words], atol=1e-2)


def test_fingerprints_keep_the_rightmost_minimum_of_each_window(docs):
    got = docs.select("text", winnow.fingerprint(F.col("text")).alias("f"), winnow.printed(winnow.fingerprint(F.col("text"))).alias("p")).collect()
    same = {}
    for r in got:
        assert same.setdefault(r["text"] or "", r["p"]) == r["p"] and r["f"]
        at = sorted(int(x.split("@")[1]) for x in r["p"].split())
        runs = max(1, len(re.split("[ \n]", r["text"] or "")) - winnow.GRAM + 1)
        assert at[-1] < runs and all(b - a <= winnow.WINDOW for a, b in zip([-1, *at], [*at, runs]))


def test_chat_examples_train_on_each_reply_once(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "\\<|end|> <|"), (1, 2, "user", None), (1, 3, "assistant", "a<"), (1, 4, "user", "bye"),
             (2, 0, "user", "alone"), (None, 0, "assistant", "")]
    rows = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    parsed = rows.select("*", chat.parsed_turns(F.col("formatted")).alias("turns")).orderBy("conv_id", "example").collect()
    assert [(r["conv_id"], len(r["turns"]), r["loss_chars"] > 0) for r in parsed] == [
        (None, 1, False), (1, 2, True), (1, 4, True), (1, 5, False), (2, 1, False)]
    assert [tuple(t) for t in parsed[3]["turns"]] == [(r, t or "") for c, _, r, t in turns if c == 1]


def test_shards_are_as_even_as_possible(spark):
    groups = [(random.randint(-50, 50), random.randint(0, 900)) for _ in range(400)] + [(7, 5000)]
    rows = spark.createDataFrame([(i, k, s) for i, (k, s) in enumerate(groups)], "doc_id long, key long, size long")
    got = shards.shard_rows(rows, 4, ["doc_id"]).collect()
    sizes = Counter()
    for k, s in groups:
        sizes[k] += s
    load = Counter()
    for r in got:
        load[r["shard"]] += r["size"]
    assert max(load.values()) == shards.smallest_capacity([sizes[k] for k in sorted(sizes)], 4)
    for shard in load:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))


def test_archive_reads_back_and_files_roll(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 5000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, "http://example.com/a b", h) for i, h in enumerate(html)] + [(None, None, "y")],
                                  "page_id long, url string, html string")
    files = warc.write_archive(pages, str(tmp_path / "new"), file_bytes=200, shard_bytes=4000).collect()
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "new")).collect()}
    assert len(files) > 1 and sum(f["records"] for f in files) == len(got) == 7
    assert [got[i]["refers_to"] for i in range(6)] == [5, 5, 3, None, None, None]
    assert bytes(got[5]["payload"]).decode() == html[5] and got[0]["payload"] is None and got[0]["payload_bytes"] == 9


def test_languages_are_told_apart_on_held_out_texts(spark):
    kinds = {"aa": "abcdefgh", "bb": "ijklmnop"}
    rows = [(i, " ".join("".join(random.choices(kinds[k], k=5)) for _ in range(20)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "12 !", "aa"), (502, "abc", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in langid.predict_language(docs, langid.fit_on_documents(docs)).collect()}
    assert all(got[i]["lang_pred"] == k and 0.5 < got[i]["score"] <= 1 for i, _, k in rows)
    assert got[500]["lang_pred"] == got[501]["lang_pred"] == "und" and got[502]["lang_pred"] == "aa"


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    keyed = empty.select("doc_id", F.lit(1).cast("long").alias("key"), F.lit(1).cast("long").alias("size"))
    frames = [near_copies.near_copy_classes(empty), decontaminate.match_benchmark(empty, {}), bpe.encode_texts(empty, bpe.read_tokenizer()),
              repeats.remove_repeats(empty), hmm.score_texts(empty.withColumn("trained", F.lit(True))), shards.shard_rows(keyed, 3, ["doc_id"]),
              langid.predict_language(empty, ([], None, None)), chat.reply_examples(turns), warc.write_archive(pages, str(tmp_path / "none"))]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_digest_of_equal_texts_is_equal():
    assert warc.base32_sha1(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert hashlib.sha1(b"").hexdigest().startswith("da39a3ee")
