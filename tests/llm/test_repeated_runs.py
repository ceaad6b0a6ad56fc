import random

from quarry.llm.repeated_runs import remove_repeated_runs


def cleaned_by_hand(texts, min_words):
    """Delete every line that lies in a run of min_words words found at an earlier place."""
    lines = {d: [x for x in enumerate((t or "").split("\n")) if x[1].split()] for d, t in texts.items()}
    seen, gone = {}, set()
    runs = [(d, s, e) for d in sorted(lines) for s in range(len(lines[d])) for e in range(s + 1, len(lines[d]) + 1)]
    for d, s, e in runs:
        key = tuple(x for _, x in lines[d][s:e])
        if sum(len(x.split()) for x in key) >= min_words:
            if seen.setdefault(key, (d, s)) < (d, s):
                gone.update((d, n) for n in range(lines[d][s][0], lines[d][e - 1][0] + 1))
    return {d: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone) for d, t in texts.items()}


def test_matches_a_search_of_all_runs(spark):
    rng = random.Random(4)
    pool = [" ".join(f"{c}{i}" for i in range(rng.randint(1, 6))) for c in "abcdefghijkl"] + ["", " "]
    texts = {0: None, 1: "", 2: "\n\n", 3: "one two three four five six seven eight nine ten eleven", 4: "one two three four five six seven eight nine ten eleven"}
    for _ in range(60):
        own = [rng.choice(pool) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.6 and texts[len(texts) - 1]:
            before = texts[len(texts) - 1].split("\n")
            at = rng.randrange(len(before))
            own[rng.randrange(len(own)):0] = before[at:at + rng.randint(1, 8)]
        texts[len(texts)] = "\n".join(own)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, ranges int")
    for min_words in (1, 7, 10):
        out = remove_repeated_runs(docs, min_words)
        assert out.columns == docs.columns
        left = lambda t: [x for x in (t or "").split("\n") if x.split()]
        expected = cleaned_by_hand(texts, min_words)
        assert {r.doc_id: left(r.text) for r in out.collect()} == {d: left(t) for d, t in expected.items()}


def test_short_repeats_stay_and_an_empty_table_works(spark):
    docs = spark.createDataFrame([(1, "same short line\nfirst"), (2, "same short line\nsecond")], "doc_id long, text string")
    assert remove_repeated_runs(docs).exceptAll(docs).isEmpty()
    assert remove_repeated_runs(docs.where("false")).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id long, text string")
    assert "Python" not in remove_repeated_runs(docs, 2)._jdf.queryExecution().toString()
