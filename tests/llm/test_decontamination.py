import random

from quarry.llm.decontamination import find_benchmark_items


def test_finds_every_copied_item_and_nothing_else(spark):
    rng = random.Random(6)
    common, rare = [f"c{i}" for i in range(20)], [f"r{i}" for i in range(3000)]
    words = lambda n: [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]
    sentence = lambda n: " ".join(words(n)).capitalize() + "."
    items = {i: " ".join(sentence(rng.randint(4, 30)) for _ in range(rng.randint(1, 3))) for i in range(60)}
    docs, expected = [], set()
    for d in range(120):
        parts = [sentence(rng.randint(5, 40)) for _ in range(rng.randint(1, 30))]
        if d % 3 == 0:
            for i in rng.sample(sorted(items), 2):
                parts.insert(rng.randrange(len(parts) + 1), items[i].replace(" ", "\n", 1))
                expected.add((d, i))
        if d % 3 == 1:  # the question without its answer, and words of an item in another order
            item = items[rng.choice(sorted(items))].split()
            parts.append(" ".join(sorted(item)))
        docs.append((d, " ".join(parts), 0.5))
    docs += [(900, None, 0.5), (901, "", 0.5), (902, " ".join(words(50_000)) + " " + items[7], 0.5)]
    expected.add((902, 7))
    table = spark.createDataFrame(docs, "doc_id long, text string, score double")
    benchmark = spark.createDataFrame([*items.items(), (70, None), (71, ""), (7, items[7])], "item_id long, text string")
    for shard_items in (2000, 25):
        got = [(r.doc_id, r.item_id) for r in find_benchmark_items(table, benchmark, shard_items=shard_items).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_marks_and_one_changed_word_do_not_hide_an_item(spark):
    question = "Which river carries the grain barges from the northern hills down to the old harbour every autumn?"
    item = f"{question} The slow Aldwater."
    around = "people talked for hours about weather and bread " * 5
    copies = {
        1: f"&&&{item}&&&",
        2: f"\u201c{item}\u201d",
        3: "> " + item.replace(" ", " | "),  # as in a quoted table row
        4: f"{question} The slow Oldwater.",
        5: f"{question} Nobody could tell.",
        6: "The slow Aldwater.",
    }
    docs = spark.createDataFrame([(i, f"{around}{text} {around}") for i, text in copies.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Who built the mill by the bridge, and in which year was it sold to the miller's guild? Adam."), (3, "?!")],
                                      "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_benchmark_items(docs, items.where("false")).count() == 0
    assert find_benchmark_items(docs.where("false"), items).count() == 0
