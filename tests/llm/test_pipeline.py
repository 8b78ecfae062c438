"""The whole corpus pipeline on documents made up for the test."""

import os
import random
import string

import corpus_pipeline
from feedlake.session import WORK_DIR_CONF

DRAW = random.Random(11)
WORDS = {"xx": ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 8))) for _ in range(400)],
         "yy": ["".join(DRAW.choices("ijklmnopq", k=DRAW.randint(2, 8))) for _ in range(400)]}


def prose(lang, n):
    return " ".join(DRAW.choices(WORDS[lang], k=n))


def test_every_stage_takes_effect_whatever_else_the_documents_hold(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = {i: (prose(lang, 80), lang) for i, lang in enumerate(["xx", "yy"] * 30)}
    item, passage, long = prose("xx", 20), prose("yy", 40), prose("xx", 300)
    texts |= {100: (long, "xx"), 101: (long, "xx"), 102: (long.replace(long.split()[9], "new", 1), "xx"),
              103: (f"{prose('yy', 50)} {passage} {prose('yy', 50)}", "yy"), 104: (f"{prose('yy', 50)} {passage} {prose('yy', 50)}", "yy"),
              105: (f"{prose('xx', 30)} {item} {prose('xx', 30)}", "xx"), 106: ("12 ?! 34", "xx"), 107: (None, "yy"), 108: ("", None)}
    # Columns named as those that the operators add or use themselves.
    clash = "block string, kept string, score string, items string, number string, lang_pred string"
    rows = [(i, t, lang, "web", len(t or ""), *"abcdef") for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {clash}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got.keys() == texts.keys() - {101, 102, 105, 106, 107, 108}
    assert all("".join(r[c] for c in ("block", "kept", "score", "items", "number", "lang_pred")) == "abcdef" for r in got.values())
    assert passage in got[103]["text"] and passage[5:-5] not in got[104]["text"] and got[104]["n_chars"] == len(got[104]["text"])
    assert all(got[i]["text"] == texts[i][0] for i in [*range(60), 100, 103])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in got.values():
        assert memoryview(bytes(r["token_ids"])).cast("I").tolist() == library.encode(r["text"], add_special_tokens=False).ids


def test_numbered_documents_hold_each_text_once(spark, tmp_path):
    # Random letters, made up for the test, which compression does not shrink.
    texts = ["".join(DRAW.choices(string.ascii_letters + " ", k=20_000)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    try:
        assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == len(texts)
    finally:
        spark.conf.unset(WORK_DIR_CONF)
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*.parquet")) < 1.5 * sum(map(len, texts))
