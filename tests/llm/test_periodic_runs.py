"""Periodic runs against a comparison of all periods, on texts made up for the tests."""

import random
import re

import numpy as np

from salesmart.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words):
    """Every run by trying each period; of equal stretches the least period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            begin = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at > begin and at + period - begin >= max(12, 2 * period):
                found.setdefault((begin, at + period), period)
            at += 1
    return sorted((a, period, b) for (a, b), period in found.items())


def made_up_texts(rnd):
    few = [rnd.randint(0, 1) for _ in range(400)]
    loop = [rnd.randint(0, 9) for _ in range(47)]
    fibonacci, after = [0], [0, 1]
    while len(after) < 350:
        fibonacci, after = after, after + fibonacci
    nested = ([0] * rnd.randint(2, 30) + [1]) * 3 + [2]
    side = [0, 0, 1] * rnd.randint(5, 40)
    return [few, loop * 6, after, nested * 4, side + side[1:] + side[:20], [7] * 300, [], [1], loop]


def test_runs_match_all_periods():
    rnd = random.Random(4)
    for _ in range(12):
        texts = made_up_texts(rnd)
        rnd.shuffle(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = find_runs(np.array(sum(texts, []), np.int32), bounds)
        want = [(a + int(at), b + int(at), p) for at, t in zip(bounds, texts) for a, p, b in all_runs(t)]
        assert list(zip(*(v.tolist() for v in found))) == want


def test_repeats_collapse_to_one_period(spark):
    rnd = random.Random(9)
    texts = [" ".join(f"w{n}" for n in t) for t in made_up_texts(rnd)]
    texts += [None, "", " \n\t ", "a\x0bb\u00a0c  d", "é à " * 9, texts[1], "go on " * 30_000]
    df = spark.createDataFrame(
        [(n, t, "x", 1) for n, t in enumerate(texts)], "id int, text string, runs string, start int"
    )
    result = collapse_runs(df.repartition(3))
    assert result.columns == ["id", "text", "start", "runs", "collapsed"]
    got = {r.id: r for r in result.collect()}
    for n, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        assert [(r.start, r.period, r.start + r.length) for r in got[n].runs] == runs
        gone = {at for a, p, b in runs for at in range(a + p, b)}
        assert got[n].collapsed == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert got[len(texts) - 1].collapsed == "go on"


def test_empty_table_has_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "id int, text string")).collect() == []
