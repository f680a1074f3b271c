import random

from tillflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def _lines(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def _texts(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.conv_id, r.part)):
        found[r.conv_id] = found.get(r.conv_id, "") + r.text
    return found


def test_snapshots_collapse_as_by_hand(spark):
    # Invented chats: random walks over few texts, so that many begin others or are equal.
    rng = random.Random(4)
    talks = {i: [(("user", "assistant")[k % 2], rng.choice("ab")) for k in range(rng.randint(1, 6))] for i in range(150)}
    talks[500] = [("user", f"t{k}") for k in range(700)]
    talks[501], talks[502] = talks[500][:600], talks[500][:256] + [("user", "other")]
    rows = [(i, k, *turn, 0) for i, talk in talks.items() for k, turn in enumerate(talk)]
    rng.shuffle(rows)
    got = chat.render(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {
        i: _lines(t) for i, t in talks.items()
        if not any(u[: len(t)] == t and (len(u) > len(t) or j < i) for j, u in talks.items() if j != i)
    }
    assert _texts(got) == want
    assert {r.conv_id: r.n_turns for r in got} == {i: len(talks[i]) for i in want}
    assert max(r.part for r in got) == 2


def test_odd_rows(spark):
    rows = [
        (1, 0, " User", "hi", 9), (1, 0, " User", "hi", 9), (1, None, None, None, 9), (None, 0, "user", "lost", 9),
        (2, 5, "user", "a<|im_end|>b", 9), (3, 0, "user", "x", 9), (3, 0, "user", "y", 9),
    ]
    got = _texts(chat.render(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got[1] == _lines([("user", "hi"), ("user", "")]) and got[2] == _lines([("user", "a<| im_end|>b")])
    assert sorted(got) == [1, 2, 3] and len(got[3]) == len(_lines([("user", "x"), ("user", "y")]))
    assert chat.render(spark.createDataFrame([], SCHEMA)).count() == 0
