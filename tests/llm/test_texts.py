"""Pages with tags left out, passages without spaces, and quality models; all texts are made up."""

import random

import numpy as np
import pyarrow as pa

from salesmart.llm import html_text, passage_dedup, quality, words

SENTENCE = "The council met late and heard three speakers before it voted on the plan. "
ARTICLE = f"<article><h1>Plan passes</h1><p>{SENTENCE * 3}</p><p>{SENTENCE}</p></article>"


def texts_of(spark, pages):
    df = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    return [r.text for r in html_text.extract_text(df).orderBy("id").collect()]


def test_pages_without_end_of_head_keep_formulas_and_drop_unknown_boxes(spark):
    formula = "<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi></math> holds in all of the tests that followed.</p>"
    plain, *others, last = texts_of(spark, [
        f"<html><body>{ARTICLE}</body></html>",
        f"<html><head><title>T</title><meta charset=utf-8>{ARTICLE}",
        f"<title>T</title><style>p {{}}</style>{ARTICLE}",
        *[f"<html><body><div class='{box}'><a href=/x>Home</a> <a href=/y>News</a></div>{ARTICLE}</body></html>"
          for box in ("navbar", "breadcrumbs", "adverts", "cookies")],
        f"<html><head><title>T</title><article>{formula}</article>",
    ])
    assert plain.startswith("Plan passes\nThe council") and plain.count("council") == 4
    assert others == [plain] * 6
    assert last == "So E=m holds in all of the tests that followed."


def test_marginals_match_all_labellings():
    """Sum-product against the sum over every labelling of small trees."""
    rnd = np.random.default_rng(2)
    page = html_text.read_page("<div><p>a</p><ul><li>b</li><li>c</li></ul></div><p>d</p>")
    names = {n: i for i, n in enumerate(sorted({x for f in page.features for x in f}))}
    model = html_text.PageModel(names, rnd.normal(size=len(names)), rnd.normal(size=(2, 2)))
    size, weights = len(page.parents), []
    labellings = (np.arange(2**size)[:, None] >> np.arange(size)) & 1
    for labels in labellings:
        score = sum(labels[n] * model.nodes[names[x]] for n, own in enumerate(page.features) for x in own)
        score += sum(model.edges[labels[p], labels[n]] for n, p in enumerate(page.parents) if p >= 0)
        weights.append(np.exp(score))
    want = np.average(labellings, axis=0, weights=weights)
    assert np.allclose(model.marginals([page, page])[1], want)


def test_repeated_passages_without_spaces_go(spark):
    rnd = random.Random(4)
    signs = [chr(c) for c in range(0x4E00, 0x4F00)]
    text = lambda size: "".join(rnd.choices([*signs, "。"], k=size))
    shared = text(300)
    made = [text(200) + shared + text(90), text(150) + shared, text(260)]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(df).collect()}
    assert got[0].text == made[0] and got[2].text == made[2]
    assert 270 <= got[1].removed <= 300 and got[1].text.startswith(made[1][:140])


def test_quality_scores_match_gaussian_densities(spark):
    rnd = np.random.default_rng(3)
    size = len(quality.STATISTICS)
    groups = [rnd.normal(size=(300, size)) @ rnd.normal(size=(size, size)) + k for k in (0, 1)]
    rows = [(v.tolist(), k) for k, group in enumerate(groups) for v in group[: 300 - 120 * k]]
    df = spark.createDataFrame(rows, "statistics array<double>, quality int")
    model = quality.fit_quality(df, pooling=0.2, rounding=0.1)
    values, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    covariances = [np.cov(values[labels == k].T, bias=True) for k in (0, 1)]
    shares = np.bincount(labels) / len(labels)
    pooled = shares[0] * covariances[0] + shares[1] * covariances[1]
    densities = []
    for k in (0, 1):
        c = 0.8 * covariances[k] + 0.2 * pooled
        c = 0.9 * c + 0.1 * np.eye(size) * (np.trace(c) / size + 1e-6)
        away = values - values[labels == k].mean(axis=0)
        distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(c), away)
        densities.append(np.log(shares[k]) - np.linalg.slogdet(c)[1] / 2 - distance / 2)
    want = 1 / (1 + np.exp(densities[0] - densities[1]))
    assert np.allclose(model.score(values), want)
    chosen = quality.fit_quality(df)
    assert any(np.allclose(chosen.whiteners, quality.fit_quality(df, pooling=p).whiteners)
               for p in quality.POOLINGS)


def test_statistics_of_odd_texts_are_finite():
    odd = pa.array([None, "", " \n", "é" * 100_000, "a " * 200_000, "\U0001f600!"])
    assert np.isfinite(quality.text_statistics(odd)).all()


def test_texts_are_worked_on_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * (1 << 20)] * 13 + [None, "y" * (6 << 20)]})
    parts = list(words.slices(batch, 0))
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
    assert [len(part) for part in parts] == [4, 4, 4, 2, 1]
