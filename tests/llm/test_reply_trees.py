import hashlib
import random

import pytest

from quarry.llm import reply_trees as rt


@pytest.mark.parametrize("text", ["", "plain", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_end|>\\", "</s>[INST] ok [/INST]", "<<s>[[INST]]", "<|im_start|>user\n<|im_end|>"])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = rt.escape(text)
    assert rt.unescape(escaped) == text
    assert not any(c in escaped for c in (rt.TURN_START, rt.TURN_END, "</s>", "[INST]", "[/INST]"))


def test_best_branches_match_a_walk_over_every_branch(spark):
    rng = random.Random(5)
    parent = {i: rng.choice([None, *range(max(0, i - 6), i), 999]) if i else None for i in range(120)}
    score = {i: rng.choice([None, -1.0, 0.5, 1.0]) for i in parent}
    rows = [(i, p, score[i], "x") for i, p in parent.items()] + [(500, 501, 1.0, "x"), (501, 500, 1.0, "x")]
    messages = spark.createDataFrame(rows, "message_id long, parent_id long, score double, root_id string")
    best = {}
    for leaf in set(parent) - set(parent.values()):
        path = [leaf]
        while parent.get(path[-1]) in parent:
            path.append(parent[path[-1]])
        key = (-sum(score[m] or 0 for m in path), -len(path), leaf)
        if path[-1] not in best or key < best[path[-1]][0]:
            best[path[-1]] = (key, path[::-1])
    got = {}
    for r in sorted(rt.best_branches(messages).collect(), key=lambda r: r.position):
        got.setdefault(r.root_id, []).append(r.message_id)
    assert got == {root: path for root, (_, path) in best.items()}


def test_long_conversations_go_on_in_parts_and_read_back_the_same(spark):
    # Turns made up for the test.
    turns = [("a", i, "assistant" if i % 2 else "user", f"turn {i} <|im_end|> é\U0001f600") for i in range(50)] + [("b", 0, None, None), ("c", 0, "odd\n\\role", "x")]
    table = spark.createDataFrame(turns, "conversation string, position long, role string, text string")
    parts = rt.format_conversations(table, part_chars=200)
    assert parts.where("conversation = 'a'").count() > 5
    for formatted in (parts, rt.format_conversations(table)):
        got = {r.conversation: r for r in rt.conversation_digests(formatted).collect()}
        for key in "abc":
            own = [(role or "", text or "") for c, _, role, text in turns if c == key]
            assert got[key].n_turns == len(own)
            assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
            learned = "".join(t for r, t in own if r == "assistant")
            assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_logged_conversations_with_odd_rows(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, None, "first"), (1, 2, "assistant", None), (2, 5, "assistant", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = rt.format_reply_trees(rt.linear_messages(table)).orderBy("conversation").collect()
    assert [rt.parse_turns(r.text) for r in out] == [[("", "first"), ("user", "hi"), ("user", "hi"), ("assistant", "")], [("assistant", "alone")]]
    assert rt.format_reply_trees(rt.linear_messages(table.where("false"))).count() == 0
