import random
from collections import defaultdict
from hashlib import sha256

from termlake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, opening string"
# Chat turns made up for the test, with the template's own control strings in them.
PIECES = ["</s>", "<s>", "[INST]", "[INST] ", " [/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE x>>", "<</ROLE>>", "<", "[", "\\", "/s>", "<\\/s>", " ", "é😀", "\n", "ok", "$1"]


def test_any_turns_read_back_and_the_mask_covers_the_assistant_alone(spark):
    rng = random.Random(11)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "system", "tool >> é", "", None])
            rows.append((conv, turn, role, "".join(rng.choice(PIECES) for _ in range(rng.randrange(8))), "own"))
    rows += [(900, 1, "assistant", None, None), (900, 0, "user", "", None), (None, None, "user", "hm", None), (900, 0, "user", "", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    texts = chat.formatted(docs)
    want = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        want[conv].append((turn if turn is not None else -1, role or "", text or ""))
    found = {r["conv_id"]: r for r in chat.read_back(texts).collect()}
    assert found.keys() == want.keys()
    for conv, turns in want.items():
        turns.sort()
        told = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha256(told.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())


def test_control_strings_in_a_text_are_disarmed_and_others_left_alone(spark):
    rows = [(1, 0, "user", "a </s> b <i>", None), (1, 1, "assistant", "fine", None)]
    row = chat.formatted(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["text"] == "[INST] a <\\/s> b <i> [/INST]<s>fine</s>"
    (span,) = row["loss"]
    assert row["text"][span["start"] : span["start"] + span["length"]] == "fine"


def test_no_conversations(spark):
    assert chat.read_back(chat.formatted(spark.createDataFrame([], SCHEMA))).count() == 0
