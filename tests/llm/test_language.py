"""Language prediction against plain parsing, and on languages made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from salesmart.llm import language


def plain_phrases(text, learned):
    """The phrases of ``text``, each read on while ``learned`` holds it."""
    count, phrase = 1, b""
    for n in range(len(text)):
        byte = text[n : n + 1]
        if phrase + byte in learned:
            phrase += byte
        else:
            count += 1
            phrase = byte if byte in learned else b""
    return count


def test_phrases_match_plain_search():
    rnd = random.Random(5)
    for letters in ("ab", "abcdeé ", "日本語文 x"):
        learned = ["".join(rnd.choices(letters, k=rnd.randint(1, 80))).strip() for _ in range(12)]
        table = pa.table({"lang": ["x"] * 12, "text": learned, "n": list(range(12))})
        row = language._build(table).to_pylist()[0]
        arrays = [np.frombuffer(row[a], np.int32) for a in language._ARRAYS]
        model = language.Language("x", *arrays, row["learned"])
        clean = b"\0".join(t.encode() for t in language._letters(pa.array(learned)).to_pylist() if t)
        for size in (1, 2, 30, 400):
            text = "".join(rnd.choices(letters + "q", k=size)).encode()[: language.STRETCH]
            got = language._phrases(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]), model)
            assert got.tolist() == [plain_phrases(text, clean)]


def sentences(rnd, syllables, count):
    word = lambda: "".join(rnd.choices(syllables, k=rnd.randint(1, 4)))
    return [" ".join(word() for _ in range(rnd.randint(6, 60))) + "." for _ in range(count)]


def test_held_out_texts_get_their_language(spark):
    rnd = random.Random(6)
    kinds = {"aa": ["ka", "lo", "mi", "ter", "an"], "bb": ["sch", "an", "lo", "und", "ei"],
             "cc": ["日", "本", "語", "文字"], "dd": ["ка", "ло", "ми"]}
    known = [(t, lang) for lang, s in kinds.items() for t in sentences(rnd, s, 60)]
    known += [(None, "aa"), ("12 34", "ee"), ("ka lo", None), known[0], known[0]]
    model = language.learn(spark.createDataFrame(known, "text string, lang string").repartition(5))
    assert [m.name for m in model] == ["aa", "bb", "cc", "dd"]
    held_out = [(t.upper(), lang) for lang, s in kinds.items() for t in sentences(rnd, s, 20)]
    held_out += [(" ".join(sentences(rnd, kinds["bb"], 3000)), "bb"), (None, "und"), ("", "und"), ("1,5 %", "und")]
    found = language.predict(spark.createDataFrame(held_out, "text string, score string"), model)
    assert found.columns == ["text", "lang_pred", "score"]
    want = dict(held_out)
    rows = found.collect()
    assert len(rows) == len(held_out)
    assert all(r.lang_pred == want[r.text] and 0 <= r.score <= 1 for r in rows)


def test_without_labels_every_language_is_unknown(spark):
    none = spark.createDataFrame([("a b", None)], "text string, lang string")
    model = language.learn(none)
    assert model == []
    assert [(r.lang_pred, r.score) for r in language.predict(none, model).collect()] == [("und", 0.0)]
    assert language.predict(none.limit(0), model).collect() == []
