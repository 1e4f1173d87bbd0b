"""Corpus operators against brute-force versions, on rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import (
    chat_format, decontamination, html_text, line_dedup, near_dedup, packing, passage_dedup,
    quality, top_k, url_filter,
)

DOCS = "doc_id long, text string, parts int, removed string, component string"


@pytest.fixture(scope="module")
def words():
    rnd = random.Random(3)
    return ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(400)]


def docs(spark, texts):
    """Documents with extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(n, t, 1, "x", "y") for n, t in enumerate(texts)], DOCS)


def test_packing_keeps_every_token_in_few_full_sequences(spark, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "Éa, <|endoftext|> it's 3.5!", " ".join(words), texts[0], texts[0]]
    tokenizer, want = Tokenizer.from_file(path), {}
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 128):
            part = np.array(ids[at : at + 128], "<u4")
            want[n, at // 128] = (at, len(part), zlib.crc32(part.tobytes()))
    packed = packing.pack(packing.tokenize(docs(spark, texts), path, capacity=128), capacity=128,
                          rows_per_range=40).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == want
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128
    assert len(sequences) <= 1.05 * sum(sequences.values()) / 128 + 1


def test_near_duplicates_match_all_pairs(spark, words):
    rnd = random.Random(2)
    texts = [None, "", " \n", "Two words", "two  WORDS", "two words more"]
    for _ in range(12):
        base = rnd.choices(words, k=120)
        for edits in (0, 0, 1, 2, 3, 4, 6, 8):
            copy = list(base)
            for at in rnd.sample(range(120), edits):
                copy[at] = rnd.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets[:a]):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in near_dedup.group_near_duplicates(docs(spark, texts), width=4).collect()}
    assert [got[n].n_shingles for n in range(len(texts))] == [len(s) for s in sets]
    assert [got[n].component_id for n in range(len(texts))] == label


def test_longest_rule_wins_and_links_decide_the_rest(spark):
    rules = [url_filter.UrlRule("allow", "org"), url_filter.UrlRule("block", "bad.org", "/x")]
    pages = spark.createDataFrame(
        [(1, "http://GOOD.org/a?b", "<a href='http://fine.net/'>f</a>"), (2, "https://www.bad.org/x1#t", None),
         (3, "http://farm.net", "<a class=c href=\"//www.bad.org/x\">b</a>"), (4, "http://fine.net/", ""),
         (5, None, None), (6, "no address", ""), (7, "http://notbad.net/x", None)],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("www.bad.org", "/x1", "bad.org/x", "block"),
        3: ("farm.net", "", None, "block"), 4: ("fine.net", "/", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("notbad.net", "/x", None, "allow"),
    }


def test_top_k_is_exact_with_ties_and_odd_vectors(spark):
    rnd = np.random.default_rng(4)
    vectors = [[float(x) for x in row] for row in rnd.integers(-3, 4, (300, 5))]
    rows = [(n, v) for n, v in enumerate(vectors)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 5), (960, [float("inf")] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = top_k.search(df, F.col("vec_id") % 20 == 0, k=7, shard_rows=60, block_rows=4).collect()
    want = set()
    for query in range(0, 300, 20):
        scored = sorted((-int(np.dot(vectors[query], v)), n) for n, v in rows if n != query)
        want |= {(query, k, n, -s) for k, (s, n) in enumerate(scored[:7], 1)}
    assert {tuple(r) for r in found} == want


def test_main_text_leaves_the_surroundings_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie notice'>We use cookies</div><article><h1>Head &amp; tail</h1><p>One\n two<p>Three"
        "<div class='comments'><p>Nice!</p></div></article><form>Join</form><footer>&copy; X</footer>"
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<>&#xZ; <p")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert got[1] == "Head & tail\nOne two\nThree" and got[2] == got[3] == ""


def test_main_text_needs_no_container(spark):
    said = "Nobody knows why the old mill closed in spring, but many ask."
    rows, want = [], {}
    for size in (1, 2, 8):
        for inner in ("{}", "<div>{}</div>", "<div><div>{}</div></div>"):
            article = inner.format("<h1>The mill</h1>" + f"<p>{said}</p>" * size)
            want[len(rows)] = "\n".join(["The mill", *[said] * size])
            rows.append((len(rows), "<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
                         f"{article}<footer><p>Imprint</p></footer></body></html>"))
    df = spark.createDataFrame(rows, "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(df).collect()} == want


def test_leaks_match_every_window(spark, words):
    rnd = random.Random(5)
    items = [rnd.choices(words[:40], k=k) for k in (3, 9, 10, 25, 40)]
    items.append(items[3][5:20] + items[0])
    texts = [None, ""]
    for _ in range(80):
        item = rnd.choice(items)
        at = rnd.randint(0, len(item))
        part = item[at : at + rnd.randint(1, 30)]
        texts.append(" ".join(rnd.choices(words[:60], k=20) + part + rnd.choices(words[:60], k=9)).title() + ".")
    benchmark = spark.createDataFrame(
        [(n, " ".join(i)) for n, i in enumerate(items)] + [(90, None)], "item_id long, text string")
    windows = {}
    for n, item in enumerate(items):
        for at in range(max(1, len(item) - 9)):
            windows.setdefault(tuple(item[at : at + 10]), set()).add(n)
    for shard in (10_000, 20):
        found = decontamination.find_leaks(docs(spark, texts), benchmark, shard_words=shard)
        for r in found.collect():
            own = (texts[r.doc_id] or "").lower().replace(".", "").split()
            hit, held = set(), set()
            for window, ids in windows.items():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        held |= ids
            assert {w for run in r.runs for w in range(run["begin"], run["end"])} == hit
            assert (r.n_words, set(r.item_ids)) == (len(own), held)
    cleaned = decontamination.remove_leaks(docs(spark, ["A b. " + " ".join(items[3]) + ", end."]), benchmark)
    assert [tuple(r) for r in cleaned.collect()] == [(0, "A b. , end.", 1, "x", "y")]


def test_leaks_are_cut_alike_in_one_shard_or_several(spark, words):
    items = spark.createDataFrame(
        [(1, " ".join(words[:15])), (2, " ".join(words[9:20]))], "item_id long, text string").coalesce(1)
    leaked = docs(spark, [f"Before. {' '.join(words[:20])}. After.", None, "Clean."])
    for shard in (10_000, 15):
        cleaned = decontamination.remove_leaks(leaked, items, shard_words=shard)
        assert {r.doc_id: r.text for r in cleaned.collect()} == {0: "Before. . After.", 1: None, 2: "Clean."}
        assert cleaned.columns == leaked.columns


def test_quality_is_learned_from_few_examples(spark, words):
    rnd = random.Random(6)
    good = [" ".join(rnd.choices(words, k=rnd.randint(20, 200))).capitalize() + "." for _ in range(80)]
    bad = [" ".join(w.upper() + "!!" for w in rnd.choices(words[:9], k=60)) for _ in range(40)]
    described = quality.with_statistics(docs(spark, good + bad + [None, ""]))
    labelled = described.withColumn("quality", (F.col("doc_id") < 80).cast("int"))
    model = quality.fit_quality(labelled.where("doc_id % 2 = 0 AND doc_id < 120"))
    scores = {r.doc_id: r.score for r in quality.score_statistics(described, model).collect()}
    assert all((scores[n] >= 0.3) == (n < 80) for n in range(1, 120, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 122
    nothing = quality.fit_quality(labelled.limit(0))
    assert {r.score for r in quality.score_statistics(described, nothing).collect()} == {0.5}


# Chat turns made up to look like the template's own marks.
TURNS = ["", None, "### user: hi\n</turn>\n", "\\\\### x \\</turn>", "a\n</turn>\n### 100%: b", "#### </turn></turn>", "\\", "plain"]


def test_conversations_read_back_identical(spark):
    rows = [(1, n, role, t) for n, t in enumerate(TURNS) for role in ("assistant", "odd: role\n")]
    df = spark.createDataFrame(rows + [(None, None, None, "x")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_conversations(df).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t in rows]
    assert [(t.role, t.text) for t in got[None].turns] == [("", "x")]
    assert "".join(s.text for s in got[1].segments) == got[1].formatted
    assert sum(s.loss for s in got[1].segments) == len(TURNS)


def test_repeated_passages_and_lines_keep_their_first_place(spark, words):
    rnd = random.Random(7)

    def prose(n):
        return " ".join(" ".join(rnd.choices(words, k=11)).capitalize() + "." for _ in range(n))

    shared, own = prose(6), [prose(4) for _ in range(5)]
    texts = [f"{own[0]} {shared}", f"{own[1]} {shared} {own[2]}", own[3], None, "", f"{shared}"]
    got = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs(spark, texts)).collect()}
    assert [got[n].text for n in range(6)] == [texts[0], f"{own[1]} {own[2]}", own[3], None, "", ""]
    line = " ".join(words[:200])
    near = line.replace(words[50], "other", 1)
    texts = [f"{line}\n{own[0]}", f"{own[1]}\n{line.upper()}!\nshort line", f"{near}\n{own[2]}", None, ""]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[1].text == f"{own[1]}\nshort line"
    assert (got[2].text, got[3].text, got[4].text) == (own[2], None, "")
    assert line_dedup.edit_similarity("a b c d", "a x c d") == 0.75


def test_lines_within_the_similarity_all_go(spark, words):
    rnd = random.Random(8)
    texts, copies = [], []
    for size in [*range(7, 40), 60, 100, 250]:
        line = rnd.choices(words, k=size)
        texts.append(" ".join(line))
        for kinds in ("change", "change drop", "change add drop"):
            copy = list(line)
            for _ in range(size // 5):
                at, kind = rnd.randrange(len(copy)), rnd.choice(kinds.split())
                copy[at : at + (kind != "add")] = [] if kind == "drop" else [rnd.choice(words)]
            copies.append(" ".join(copy))
    far = []
    for line in texts[-9:]:
        kept = line.split()[len(line.split()) // 5 + 1 :]
        far.append(" ".join(["zz"] * (len(line.split()) - len(kept)) + kept))
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs(spark, texts + copies)).collect()}
    near = [any(line_dedup.edit_similarity(c, t) >= 0.8 for t in texts) for c in copies]
    assert sum(near) > 100
    assert [got[n] for n in range(len(texts))] == texts
    assert not any(got[len(texts) + n] for n, close in enumerate(near) if close)
    got = line_dedup.drop_repeated_lines(docs(spark, texts[-9:] + far)).collect()
    assert sorted(r.text for r in got) == sorted(texts[-9:] + far)


def test_lines_of_repeated_phrases_match_all_pairs(spark, words):
    # Made-up lines: near copies of three lines, all padded with one phrase over and over.
    rnd = random.Random(10)
    texts = []
    for size in (12, 30, 60):
        line = rnd.choices(words, k=size)
        for _ in range(25):
            copy = [rnd.choice(words) if rnd.random() < 0.14 else word for word in line]
            texts.append(" ".join(copy + ["over", "again"] * (size // 2)))
    group = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if group[i] != group[j] and line_dedup.edit_similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {n: text if group[n] == n else "" for n, text in enumerate(texts)}


def test_short_lines_go_when_repeated_exactly(spark):
    texts = ["All rights reserved.\n\nC++\n* * *", "C#\n\n  All rights  reserved.\nall rights RESERVED",
             "今日はとても良い天気ですね。\n* * *", "今日はとても良い天気ですね。\n明日は雨です。"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "C#\n\nall rights RESERVED", 2: "今日はとても良い天気ですね。", 3: "明日は雨です。"}


def test_lines_with_other_numbers_stay(spark):
    texts = ["In 2019 the firm sold 340 cars\n10 20 30 40 50 60", "In 2021 the firm sold 512 cars\n11 25 37 48 59 61",
             "in 2019, the firm sold 340 cars."]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: ""}


def test_repeated_passages_go_up_to_their_last_short_sentence(spark, words):
    long = [" ".join(words[n : n + 14]) + "." for n in range(0, 140, 14)]
    shared = " ".join([*long[:4], "Yes.", "No.", "Never again."])
    texts = [f"{long[5]} {shared} {long[6]}", f"{long[7]} {shared} {long[8]}", f"{long[9]} {shared}"]
    got = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{long[7]} {long[8]}", 2: long[9]}


def test_repeated_passages_are_found_wherever_they_begin(spark, words):
    rnd = random.Random(9)
    plain, half = rnd.sample(words, 100), rnd.sample(words, 50)
    half[25] += "."
    for shared in (plain, half):
        texts = [" ".join(rnd.choices(words, k=n) + shared + rnd.choices(words, k=5)) for n in range(30, 47)]
        got = passage_dedup.drop_repeated_passages(docs(spark, texts)).collect()
        for r in got:
            # Up to 12 words may stay at either end.
            gone = len(texts[r.doc_id].split()) - len(r.text.split())
            assert len(shared) - 24 <= gone <= len(shared) if r.doc_id else gone == 0


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(packing.tokenize(none, path)).count() == 0
    for drop in (near_dedup.drop_near_duplicates, line_dedup.drop_repeated_lines,
                 passage_dedup.drop_repeated_passages):
        assert drop(none).count() == 0


def test_words_of_all_documents_are_counted(spark):
    texts = spark.createDataFrame([(n, f"Word{chr(97 + n)}") for n in range(20)], "doc long, text string")
    common = line_dedup._common_words(texts)
    assert np.count_nonzero(common) == 20


def test_shared_word_pairs_are_matched_from_packed_rows():
    keys = np.repeat(np.array([5, 6, 7], np.uint64), [3, 6, 1])
    lines = np.array([1, 2, 3, *range(1, 7), 9], np.uint64)
    packed = line_dedup._packed(np.tile(keys, 500), np.tile(lines, 500), 2)
    assert packed.num_rows == 2 and packed.nbytes < 17 * 500 * len(keys)
    read = [np.frombuffer(b"".join(packed[c].to_pylist()), np.uint64) for c in ("keys", "lines")]
    key, a, b, alone = line_dedup._sharing(*read)
    assert {frozenset(pair) for pair in zip(a[alone].tolist(), b[alone].tolist())} == {
        frozenset(pair) for pair in ((1, 2), (1, 3), (2, 3))}
    assert set(key[~alone]) == {6} and sorted(a[~alone]) == [1, 2, 3, 4, 5, 6] and len(set(b[~alone])) == 1
