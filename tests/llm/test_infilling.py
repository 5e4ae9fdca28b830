import re
from hashlib import sha256

from termlake.llm import infilling
from termlake.llm.frames import framed

LONG = "Ab c1é " * 30_000 + "x" * 150_000 + " end." * 20_000
TEXTS = [None, "", "a", "one two", "with <S> mark", "<P", "é<M", "ab\r\ncd  \x00É あ" * 9, LONG]


def expected(doc_id, text):
    """The row that a text should give, from its list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def digest(text):
    return sha256((text or "").encode()).hexdigest()


def test_texts_are_cut_at_units_and_can_be_rebuilt(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "own") for i in range(90)] + [(None, "no id here", "own"), (7, TEXTS[7], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, frames string")
    wanted = sorted((expected(i, t) for i, t, _ in rows), key=repr)
    assert {w[2] for w in wanted} == {"plain", "psm", "spm"}
    texts = infilling.as_text(infilling.rearranged(framed(docs, infilling.MARKS)))
    assert sorted(map(tuple, texts.collect()), key=repr) == wanted
    report = sorted(map(tuple, infilling.infilling_report(docs).collect()), key=repr)
    sources = [(i, expected(i, t)[5], t) for i, t, _ in rows]
    assert sorted((r[0] is None, r[0], r[5], r[6]) for r in report if r[0] is not None) == sorted(
        (False, i, digest(out), digest(t)) for i, out, t in sources if i is not None
    )


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.infilling_report(docs).count() == 0
