import random
import re

from quarry.llm.line_rules import clean_lines, quality_verdicts


def counted(text):
    """The statistics by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_loops(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "\x0b\x0c\r", " x y", "a b c d e f g h " * 3, "\U0001f600 & \U0001f600\n\U0001f600 & \U0001f600"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "\n", "é", "# ", "\t"]) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r, want = got[i], counted(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_failing_lines_go_and_a_gutted_text_is_rejected(spark):
    prose = "The mill stood by the river for two hundred years, and nobody remembered who had built it."
    texts = [f"Home | News | About | Contact\n{prose}\n\nAll rights reserved.", f"BUY!! NOW!! CHEAP!! BEST!! " * 20 + f"\n{prose}", None]
    rows = clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert rows[0].clean_text == f"{prose}\n" and rows[0].kept
    assert rows[1].clean_text == prose and not rows[1].kept
    assert rows[2].clean_text == "" and rows[2].kept


def test_plan_has_no_python_and_no_shuffle(spark):
    plan = quality_verdicts(spark.createDataFrame([], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
