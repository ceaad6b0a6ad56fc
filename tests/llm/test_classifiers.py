"""Held-out accuracy of the two classifiers on texts made up for the tests, and their behaviour on odd rows."""

import random

import pytest

from quarry.llm import quality, toxicity
from quarry.llm.sampling import labelled_sample

ORDINARY = "the river runs past old mills and quiet gardens where people read walk and talk about weather".split()


def made_up(n, marked, seed=1):
    """(text, label, lang): every other text goes through ``marked``."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(ORDINARY) for _ in range(rng.randint(20, 120))]
        rows.append((" ".join(marked(words, rng) if i % 2 else words), i % 2, "en"))
    return rows


def insult(words, rng):
    # Made-up mild insults for the test.
    at = rng.randrange(len(words))
    return [*words[:at], rng.choice(["blockhead", "blockheads", "nitwit", "nitwits"]), *words[at:]]


def tidy(words, rng):
    return words


def test_toxicity_finds_one_word_in_held_out_texts(spark):
    model = toxicity.train_toxicity(made_up(400, insult))
    test = made_up(200, insult, seed=2)
    docs = spark.createDataFrame([(i, t, "en", "x") for i, (t, _, _) in enumerate(test)], "doc_id long, text string, lang string, score string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.3) == bool(y) for i, (_, y, _) in enumerate(test))
    assert right >= 190


def test_toxicity_cuts_do_not_depend_on_the_size_of_the_sample(spark):
    # Made-up texts: a tenth is toxic, and half of the clean ones quote the same insult, so only the share of toxic texts can tell where to cut.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        words = [rng.choice(ORDINARY) for _ in range(30)]
        toxic = i % 10 == 0
        rows.append((i, " ".join([*words, "nitwit"] if toxic or i % 2 else words), "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), max_docs=200)
    flagged = toxicity.score_toxicity(docs, model).where("flagged").count()
    assert flagged < 300


def test_toxicity_scores_the_whole_of_a_long_text():
    model = toxicity.train_toxicity(made_up(400, insult))
    scorer = toxicity.ToxicityScorer(model, block=1000)
    words = [w.encode() for w in ORDINARY * 3000]
    clean, late = (model.probability(scorer.pooled(w)) for w in (words, [*words, b"blockhead"]))
    assert clean < 0.3 <= late


def test_quality_tells_debris_from_prose(spark):
    rows = [(t if y else " ".join(w + "%%" for w in t.split()), y, None) for t, y, _ in made_up(300, tidy)]
    model = quality.train_quality(rows[:200])
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(rows[200:])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert sum((scores[i] >= 0.3) == bool(y) for i, (_, y, _) in enumerate(rows[200:])) >= 95


def test_quality_blocks_do_not_change_the_features():
    model = quality.train_quality([("ab cd " * 50, 1, None), ("%% ## " * 50, 0, None)] * 10, epochs=1)
    data = quality.text_bytes("some words, äöü and more " * 400)
    whole, parts = quality.QualityScorer(model), quality.QualityScorer(model, block=2 * quality.CHUNK)
    assert whole.features(data) == pytest.approx(parts.features(data), rel=1e-4)


@pytest.mark.parametrize("rows", [[], [("only one kind", 1, None)] * 3])
def test_untrainable_samples_and_odd_texts(spark, rows):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (3, "x"), (4, "\U0001f600" * 3000)], "doc_id long, text string")
    for scored in (toxicity.score_toxicity(docs, toxicity.train_toxicity(rows)), quality.score_quality(docs, quality.train_quality(rows))):
        got = scored.collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
        assert scored.where("false").count() == 0


def test_sample_is_bounded_and_repeatable(spark):
    docs = spark.createDataFrame([(i, "t" * i, "en") for i in range(100)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(100)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", 10, 90)
    assert rows == labelled_sample(docs, labels, "toxic", 10, 90)
    assert all(sum(y == label for _, y, _ in rows) <= 10 for label in (0, 1)) and len(rows) > 10
    assert all(len(t) <= 90 and y == len(t) % 2 for t, y, _ in rows)
