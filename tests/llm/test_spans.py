import pyarrow as pa

from termlake.llm import quality
from termlake.llm.spans import runs


def thue_morse(letters: str, n: int = 1024) -> str:
    return "".join(letters[i.bit_count() % 2] for i in range(n))


def test_words_that_collide_modulo_a_power_of_two_are_told_apart():
    one, other = thue_morse("ab"), thue_morse("ba")  # made up to break weak hashes
    _, texts = next(runs(pa.array([f"{one}\n{other}\n{one}", None, "a aa"])))
    hashes = texts.span_hash()(texts.starts, texts.ends).tolist()
    assert hashes[0] == hashes[2] and len(set(hashes)) == 4
    assert quality.count_marks(texts)["n_dup_lines"].tolist() == [1, 0, 0]
