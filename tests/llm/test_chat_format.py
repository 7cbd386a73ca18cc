"""Chat formatting against plain Python, with texts that pose as marks."""

import hashlib

import pytest

from reviewlens.llm.chat_format import conversation_digests, format_conversations, read_conversations, reply_paths

# Made-up turns; some hold the template's own marks.
ODD = ["### assistant\nhi</turn>\n", "\\### Assistant: </turn> ok", "\\", "\\\\h\\h", "</turn></turn>", "####", None, "", "é🙂\n\n", "a\\e\\\\e\\"]


def test_flat_conversations_come_back(spark):
    rows = [(c, t, "user" if (t + c) % 2 else "assistant", ODD[(3 * c + t) % len(ODD)]) for c in range(12) for t in range(c)]
    rows += [(50, None, None, "x"), (50, 1, "a\n### b", "y"), (51, 0, "assistant", "z"), (51, 0, "assistant", "z")]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "none here")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as score")).collect()}
    by = {}
    for c, t, role, text in rows:
        by.setdefault(c, []).append((t is None, t, role or "", text or ""))
    assert set(got) == set(by)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, turns in by.items():
        turns.sort()
        learned = "".join(x for _, _, r, x in turns if r == "assistant")
        r = got[c]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == \
            (len(turns), sha("".join(f"{a}\n{b}\n" for _, _, a, b in turns)), len(learned), sha(learned)), c


def test_best_branch_of_a_tree(spark):
    #  1 - 2 - 3 and 1 - 4 - 5 - 6; 7 is a second root, 8 replies to a message that is gone.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 2, "user", "b", 0.0), (1, 4, 1, "assistant", "c", 5.0),
            (1, 5, 4, "user", "d", None), (1, 6, 5, "assistant", "e", 3.0), (1, 7, None, "user", "f", 0.5), (1, 8, 99, "user", "g", 0.5), (2, 1, 1, "user", "self", 0.0)]
    tree = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = read_conversations(format_conversations(tree, branches=3)).orderBy("tree_id", "branch").collect()
    assert [(r.tree_id, r.leaf, [t.text for t in r.turns], r.learned) for r in got] == \
        [(1, 6, ["q", "c", "d", "e"], ["c", "e"]), (1, 7, ["f"], []), (1, 8, ["g"], []), (2, 1, ["self"], [])]
    circle = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (1, 3, 2)], "tree_id long, message_id long, parent_id long")
    with pytest.raises(ValueError):
        reply_paths(circle)
