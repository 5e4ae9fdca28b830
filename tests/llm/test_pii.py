import re

from pyspark.sql import functions as F

from termlake.llm import pii

SCHEMA = "doc_id long, text string, found string, n_chars long"

# Personal data made up for the test.
MAIL, CARD, TOKEN = "ann.bee@mail1.example.com", "4111 1111 1111 1111", 'token = "9f86d081884c7d659a2feaa0c55ad015"'


def luhn(digits):
    ds = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(ds)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "own", len(t or "")) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    out = pii.pseudonymised(docs, key)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(texts)
    assert all(r["n_chars"] == len(r["text"] or "") and r["found"] == "own" for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_surrogates_keep_kind_form_and_identity(spark):
    texts = [
        f"Write to {MAIL}, or {MAIL.upper()}.",
        f"again {MAIL} and {CARD} or {CARD.replace(' ', '')}",
        "call +1 (212) 555-0100 or 212-555-0100, not 212-555-0101",
        f"set {TOKEN} here",
        "Mrs Anna Smith met Mr Smith. Anna left; SMITH stayed.",
        "господин Иванов пришёл, Иванов ушёл",
        "at 10.1.2.3 and 10.1.2.4",
        "Nothing here, 12 of 1999 items. 1.2.3",
        None,
        "",
        "Nothing here, 12 of 1999 items. 1.2.3",
    ]
    new = replaced(spark, texts)
    first, second = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert first == second and first in new[1] and first.lower() != MAIL and re.fullmatch(r"[a-z]{3}\.[a-z]{3}@.+\.com", first)
    spaced, plain = re.search(r"and (.+) or (\d+)$", new[1]).groups()
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", spaced) and spaced.replace(" ", "") == plain != CARD.replace(" ", "") and luhn(plain)
    a, b, c = re.fullmatch(r"call \+1 \((\d{3}\) \d{3}-\d{4}) or ([\d-]{12}), not ([\d-]{12})", new[2]).groups()
    assert a.replace(") ", "-") == b != c and b != "212-555-0100"
    assert re.fullmatch(r'set token = "[0-9a-f]{32}" here', new[3]) and new[3] != texts[3]
    anna, smith = re.match(r"Mrs (\w+na) (\w+) met", new[4]).groups()
    assert new[4] == f"Mrs {anna} {smith} met Mr {smith}. {anna} left; {smith.upper()} stayed." and "Smith" not in new[4]
    name = new[5].split()[1]
    assert new[5] == f"господин {name} пришёл, {name} ушёл" and re.fullmatch("[А-Я][а-я]+", name) and name != "Иванов"
    assert len(set(re.findall(r"[\d.]{7,}", new[6])) - {"10.1.2.3", "10.1.2.4"}) == 2
    assert [new[i] for i in (7, 8, 9, 10)] == [texts[i] for i in (7, 8, 9, 10)]
    assert replaced(spark, texts) == new
    assert replaced(spark, texts, "another key")[0] != new[0]


def test_a_name_may_be_long_or_end_in_a_digit(spark):
    # Names made up for the test.
    texts = ["Mr Smith2 wrote this, says Smith.", f"Mrs Ann{'a' * 50} left", "Herr Maier"]
    new = replaced(spark, texts)
    name = re.fullmatch(r"Mr ([A-Z][a-z]+)2 wrote this, says \1\.", new[0])[1]
    assert name != "Smith" and re.fullmatch("Mrs [A-Z][a-z]+ left", new[1]) and "aaaa" not in new[1] and "Maier" not in new[2]


def test_no_two_entities_share_a_surrogate(spark):
    entities = spark.createDataFrame([("ip", f"10.0.{i // 250}.{i % 250}") for i in range(3000)] + [("male", f"name{i}") for i in range(3000)], "kind string, entity string")
    found = pii.surrogates(entities, "k").collect()
    assert len(found) == 6000 == len({(r["kind"], r["surrogate"]) for r in found})
    assert not {(r["kind"], r["surrogate"]) for r in found} & {(r["kind"], r["entity"]) for r in found}


def test_forms_with_fewer_surrogates_than_entities_get_longer_ones(spark):
    # Entities made up for the test: 900 addresses with one letter before the @, and all
    # secrets of one digit and seven lines.
    rows = [("email", f"a@host{i}.com") for i in range(900)] + [("secret", f"{i}_______") for i in range(10)]
    found = pii.surrogates(spark.createDataFrame(rows, "kind string, entity string"), "k").collect()
    assert {(r["kind"], r["entity"]) for r in found} == set(rows)
    new = {(r["kind"], r["surrogate"]) for r in found}
    assert len(new) == len(rows) and not new & set(rows)


def test_a_longer_surrogate_is_written_out_whole(spark):
    made_up = [("phone", "+1 212-555-0100", "98765432101"), ("card", "4111 1111 1111 1111", "41234567890123456")]
    rows = spark.createDataFrame(made_up, "kind string, raw string, new string")
    got = [r[0] for r in rows.select(pii._in_form(F.col("kind"), F.col("raw"), F.col("new"))).collect()]
    assert got == ["+1 987-654-32101", "4123 4567 8901 23456"]


def test_a_blank_in_a_form_is_no_secret(spark):
    assert replaced(spark, ["Password: ________"]) == {0: "Password: ________"}


def test_secrets_are_replaced_whole(spark):
    # Secrets made up for the test.
    web, long, phrase = "eyJhbGciOi.eyJzdWIi.SflKxw", "k3Y" * 30_000, "correct horse battery"
    texts = [f"token = {web}, then", f"api_key={long} end", f'password: "{phrase}" and "more"', f"(token: '{web}')", "secret: p@ss!w0rd#1$x."]
    new = replaced(spark, texts)
    first = re.fullmatch(r"token = (\w{10}\.\w{8}\.\w{6}), then", new[0])[1]
    assert not set(first.split(".")) & set(web.split(".")) and new[3] == f"(token: '{first}')"
    assert re.fullmatch(r"api_key=\w{90000} end", new[1]) and "k3Yk3Y" not in new[1]
    assert re.fullmatch(r'password: "[a-z]{7} [a-z]{5} [a-z]{7}" and "more"', new[2]) and not set(phrase.split()) & set(re.findall("[a-z]+", new[2]))
    assert re.fullmatch(r"secret: \w@\w\w!\w\d\w\w#\d\$\w\.", new[4]) and new[4] != texts[4]


def test_a_possessive_is_no_part_of_the_name(spark):
    # Names made up for the test.
    new = replaced(spark, ["Mr Smith's car. Smith left, Mr Smith’s too.", "Mrs O'Hara-Lee and Mr O'Hara; O'Hara-Lee left"])
    name = re.fullmatch(r"Mr (\w+)'s car\. \1 left, Mr \1’s too\.", new[0])[1]
    assert name != "Smith"
    both = re.fullmatch(r"Mrs (\w+) and Mr (\w+); \1 left", new[1]).groups()
    assert both[0] != both[1]


def test_part_of_the_data_gets_the_same_surrogates(spark):
    names = spark.createDataFrame([("family", f"name{i}") for i in range(6000)], "kind string, entity string")
    whole = {r["entity"]: r["surrogate"] for r in pii.surrogates(names, "k").collect()}
    half = {r["entity"]: r["surrogate"] for r in pii.surrogates(names.where("entity like '%7%'"), "k").collect()}
    assert len(half) > 1000 and half.items() <= whole.items()


def test_names_keep_script_and_gender_and_accounts_stay_valid(spark):
    # Names and accounts made up for the test.
    texts = ["Mr Παπαδόπουλος came", "госпожа Иванова и господин Иванов", "Dr Smith and Dr. Anna Lee", "to GB82 WEST 1234 5698 7654 32 today", "κυρία: Mrs Παππά"]
    new = replaced(spark, texts)
    assert re.fullmatch(r"Mr [Α-Ω][α-ωί]+ρίδης came", new[0])
    assert re.fullmatch(r"госпожа [А-Я][а-я]+рова и господин [А-Я][а-я]+ров", new[1])
    assert re.fullmatch(r"Dr [A-Z][a-z]+ler and Dr\. [A-Z][a-z]+na [A-Z][a-z]+ler", new[2]) and not set(new[2].split()) & {"Smith", "Anna", "Lee"}
    account = re.fullmatch(r"to (GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d) today", new[3])[1].replace(" ", "")
    assert account != "GB82WEST12345698765432" and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_no_documents(spark):
    assert pii.pseudonymised(spark.createDataFrame([], SCHEMA), "k").count() == 0
