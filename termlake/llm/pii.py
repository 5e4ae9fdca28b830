"""Personal data replaced by surrogates of the same kind and form.

Every detected entity gets a replacement derived from a secret key: the same entity gets the
same one in every document, however it is punctuated or cased, and two entities never share
one. Surrogates are drawn from so many that clashes hardly ever occur, so an entity keeps its
own whatever other data comes with it. Numbers keep their grouping, cards and bank accounts
their valid check digits, e-mail addresses and secrets their pattern of letters and digits,
names their gender, script and case.

Only documents that hold an entity are shuffled; the others pass through the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.tables import column, free_name, stored, with_new_text

_ALONE, _ENDS = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# A secret's value runs to its closing quote, or else to white space; signs that end a sentence
# or bracket are left out there. It has eight characters or more, and a letter or digit.
_CLOSING = r".,;:!?)\]}>"
_QUOTED = "|".join(
    rf"{q}(?=[^{q}\r\n]{{8}})(?=[^{q}\r\n\p{{L}}\d]*+[\p{{L}}\d])[^{q}\r\n]++{q}" for q in "\"'"
)
_PLAIN = (
    rf"[\"']?(?=[^\s\"']{{7,}}?[^\s\"'{_CLOSING}])(?=[^\s\"'\p{{L}}\d]*+[\p{{L}}\d])"
    rf"(?:[^\s\"'{_CLOSING}]|[{_CLOSING}]++(?=[^\s\"'])|(?<=[\p{{L}}\d])[\"'](?=[\p{{L}}\d]))++"
)

#: What is looked for, the first that matches at a place winning. Each begins with a cheap look
#: at the next character, and the search stays linear in texts without spaces.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?=[pPtTsSaA])" + _ALONE + r"(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}" + f"(?:{_QUOTED}|{_PLAIN})",
    "ip": r"(?=\d)" + _ALONE + rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)" + _ENDS,
    "iban": r"(?=[A-Z])" + _ALONE + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _ENDS,
    "card": r"(?=\d)" + _ALONE + r"\d{4}(?:[ -]?\d{4}){3}" + _ENDS,
    "phone": r"(?=[\d+(])(?<![\p{L}\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _ENDS,
    "phone_abroad": r"(?=\+)(?<![\p{L}\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}" + _ENDS,
    "national_id": r"(?=\d)" + _ALONE + r"\d{3}-\d{2}-\d{4}" + _ENDS,
}
_FOUND = "|".join(PATTERNS.values())

#: Titles before a name, most of which tell its gender.
TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "Господин"],
    "either": ["Dr", "Prof", "Professor"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "Госпожа"],
}
# Apostrophes and hyphens belong to a name between letters, but not the 's of a possessive.
_NAME = r"\p{Lu}(?:\p{L}|(?!['’][sS](?!\p{L}))['’-](?=\p{L}))++"
#: A digit may follow a name: a footnote's number, or that of a user.
_NAME_ENDS = r"(?!\p{L})"
_TITLED = rf"(?=[\p{{Lu}}г]){_ALONE}(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\.? {_NAME}(?: {_NAME})?"

# Surrogate names are put together from syllables, one consonant and one vowel each, so that
# there are billions of them; the ending shows gender in every script.
_LETTERS = {
    "latin": ("bdfghjklmnprstvz", "aeiou"),
    "cyrillic": ("бвгджзклмнпрстфх", "аеиоу"),
    "greek": ("βγδζθκλμνπρστφχψ", "αεηιο"),
}
_SYLLABLES = 5
_ENDINGS = {
    "latin": {"male": "n", "female": "na", "family": "ler", "her_family": "ler"},
    "cyrillic": {"male": "н", "female": "на", "family": "ров", "her_family": "рова"},
    "greek": {"male": "νος", "female": "να", "family": "ρίδης", "her_family": "ρίδου"},
}
#: Where surnames have a form of their own for women, it ends so.
_HER_FAMILY = r"\p{IsCyrillic}[ая]$|\p{IsGreek}(?:ου|[αη])$"


def _names(text: Column) -> Column:
    """The names after titles, as ``array<struct<raw, kind>>``: a first name is ``male`` or
    ``female``, a last name ``family``."""
    female, either = (rf"^(?:{'|'.join(TITLES[t])})\.? " for t in ("female", "either"))

    def parts(titled: Column) -> Column:
        words = F.split(F.regexp_replace(titled, r"^\p{L}+\.? ", ""), " ")
        hers = titled.rlike(female) | titled.rlike(either) & F.element_at(words, 1).rlike("[aая]$")
        gender = F.when(hers, F.lit("female")).otherwise(F.lit("male"))
        last = F.struct(F.element_at(words, -1).alias("raw"), F.lit("family").alias("kind"))
        first = F.struct(F.element_at(words, 1).alias("raw"), gender.alias("kind"))
        return F.when(F.size(words) > 1, F.array(first, last)).otherwise(F.array(last))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TITLED), F.lit(0)), parts)))


def _digits(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\D", "")


def _secret_lead(raw: Column) -> Column:
    return F.regexp_extract(raw, r"^[^=:]*[=:]\s*[\"']?", 0)


def _secret_end(raw: Column) -> Column:
    return F.regexp_extract(raw, r"[\"']?$", 0)


def _kind(raw: Column) -> Column:
    """Which pattern a match belongs to; null for a name."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(raw.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return F.when(kind == "phone_abroad", F.lit("phone")).otherwise(kind)


def _entity(kind: Column, raw: Column) -> Column:
    """What a match names, without its punctuation and case."""
    return (
        F.when(kind == "phone", F.right(_digits(raw), F.lit(10)))
        .when(kind.isin("card", "national_id"), _digits(raw))
        .when(kind == "iban", F.replace(raw, F.lit(" "), F.lit("")))
        .when(kind == "secret", F.substr(raw, F.length(_secret_lead(raw)) + 1, F.length(raw) - F.length(_secret_lead(raw)) - F.length(_secret_end(raw))))
        .when(kind == "ip", raw)
        .otherwise(F.lower(raw))
    )


def _candidate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity at its nth attempt, drawn from a keyed digest.

    Later attempts draw longer ones, since a short form may have fewer surrogates than entities.
    """
    more = attempt // 4
    longer = F.concat(entity, F.lit("0" * more))
    seed = F.concat_ws("\x1f", F.lit(key), kind, entity, F.lit(str(attempt)))
    digest = F.sha2(seed, 512)
    hexadecimal = entity.rlike("^[0-9a-f]+$")

    def drawn(i: Column) -> Column:  # a number below 65536 for each place
        at = F.pmod(i, F.lit(31)) * 4 + F.floor(i / F.lit(31)).cast("int") % 4 + 1
        return F.conv(F.substr(digest, at, F.lit(4)), 16, 10).cast("int")

    def pick(alphabet: str, i: Column) -> Column:
        return F.substr(F.lit(alphabet), drawn(i) % len(alphabet) + 1, F.lit(1))

    def disguise(text: Column) -> Column:
        """Letters for letters and digits for digits, all else as it is."""

        def one(c: Column, i: Column) -> Column:
            return (
                F.when(c.rlike("[0-9]"), pick("0123456789", i))
                .when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
                .when(hexadecimal, pick("abcdef", i))
                .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(text, ""), one), "")

    # Cards keep their first digit, which names the issuer, and end in a valid check digit.
    body = F.concat(F.left(entity, F.lit(1)), F.substr(disguise(longer), F.lit(2), F.length(longer) - 2))
    doubled = F.transform(
        F.split(F.reverse(body), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")),
    )
    check = (10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10

    form = F.when((kind == "family") & entity.rlike(_HER_FAMILY), F.lit("her_family")).otherwise(kind)

    def name(script: str) -> Column:
        parts = [pick(letters, F.lit(2 * i + k)) for i in range(_SYLLABLES + more) for k, letters in enumerate(_LETTERS[script])]
        ending = reduce(lambda c, kv: c.when(form == kv[0], F.lit(kv[1])), _ENDINGS[script].items(), F.when(F.lit(False), ""))
        return F.concat(*parts, ending)

    names = F.when(entity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(entity.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))
    # An account's check digits make the number 1 modulo 97, its country written at the end.
    country, account = F.left(entity, F.lit(2)), disguise(F.substr(longer, F.lit(5)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    )
    iban = F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)

    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3 + more)), lambda i: (drawn(i) % 254 + 1).cast("string")), ".")
    host = F.concat(*[pick("abcdefghijklmnopqrstuvwxyz", F.lit(70 + i)) for i in range(6 + more)])
    return (
        F.when(kind == "card", F.concat(body, check.cast("string")))
        .when(kind == "ip", octets)
        .when(kind == "iban", iban)
        .when(kind == "email", F.concat(disguise(F.substring_index(entity, "@", 1)), F.lit("@"), host, F.lit(".example.com")))
        .when(kind.isin("male", "female", "family"), names)
        .otherwise(disguise(longer))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)`` for the distinct rows of ``entities (kind, entity)``.

    A surrogate that is itself an entity of the data, or that another entity drew as well, is
    drawn anew until all differ; the smallest entity keeps a shared draw.
    """
    waiting = stored(entities.select("kind", "entity").distinct(), "entities")
    real = waiting.select("kind", F.col("entity").alias("surrogate"))
    settled: list[DataFrame] = []
    while True:
        drawn = waiting.withColumn("surrogate", _candidate(F.col("kind"), F.col("entity"), key, len(settled)))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        for taken in (real, *[s.select("kind", "surrogate") for s in settled]):
            first = first.join(taken, ["kind", "surrogate"], "left_anti")
        settled.append(stored(first.select("kind", "entity", "surrogate"), "surrogates"))
        left = waiting.join(settled[-1], ["kind", "entity"], "left_anti")
        if left.isEmpty():
            return reduce(DataFrame.union, settled)
        waiting = stored(left, "entities")


def _in_form(kind: Column, raw: Column, surrogate: Column) -> Column:
    """The surrogate with the punctuation, country code and case of the text it replaces."""
    country = F.left(_digits(raw), F.greatest(F.length(_digits(raw)) - 10, F.lit(0)))
    numbers = F.concat(F.when(kind == "phone", country).otherwise(F.lit("")), surrogate)

    def laid_out(filler: Column, holes: str) -> Column:
        def one(c: Column, i: Column) -> Column:
            before = F.regexp_replace(F.left(raw, i + 1), f"[^{holes}]", "")
            return F.when(c.rlike(f"[{holes}]"), F.substr(filler, F.length(before), F.lit(1))).otherwise(c)

        rest = F.substr(filler, F.length(F.regexp_replace(raw, f"[^{holes}]", "")) + 1)
        return F.concat(F.array_join(F.transform(F.split(raw, ""), one), ""), rest)

    cased = F.when(raw == F.upper(raw), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return (
        F.when(kind.isin("phone", "card", "national_id"), laid_out(numbers, "0-9"))
        .when(kind == "iban", laid_out(surrogate, "A-Z0-9"))
        .when(kind == "secret", F.concat(_secret_lead(raw), surrogate, _secret_end(raw)))
        .when(kind.isin("male", "female", "family"), cased)
        .otherwise(surrogate)
    )


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all rows and columns stay, and a
    column ``n_chars`` is brought up to date.

    Names are found by the title before them, and from then on wherever they stand alone in
    the same document. Texts without an entity, null and empty ones included, are unchanged.
    An empty table stays empty. Use one ``key`` for all data that shall stay linked.
    """
    names, pattern, found, digest, swaps = (
        free_name(docs.columns, c) for c in ("names", "pattern", "found", "digest", "swaps")
    )
    private = F.coalesce(column(text).rlike(f"{_FOUND}|{_TITLED}"), F.lit(False))
    clean = docs.where(~private)
    held = stored(docs.where(private).withColumn(names, _names(column(text))), "private-documents")
    known = F.flatten(F.transform(column(names), lambda n: F.array(n["raw"], F.upper(n["raw"]))))
    known = F.sort_array(known, asc=False)  # a longer name before the one it begins with
    with_names = F.concat(F.lit(f"{_FOUND}|{_ALONE}(?:"), F.array_join(known, "|"), F.lit(f"){_NAME_ENDS}"))
    held = held.withColumn(pattern, F.when(F.size(column(names)) > 0, with_names).otherwise(F.lit(_FOUND)))
    held = held.withColumn(found, F.regexp_extract_all(column(text), column(pattern), F.lit(0)))
    held = held.withColumn(digest, F.sha2(column(text), 256))

    texts = held.dropDuplicates([digest]).select(
        column(digest).alias("digest"), column(names).alias("names"), F.explode(F.array_distinct(column(found))).alias("raw")
    )
    kind = F.coalesce(_kind(F.col("raw")), F.filter("names", lambda n: F.upper(n["raw"]) == F.upper(F.col("raw")))[0]["kind"])
    texts = texts.select("digest", "raw", kind.alias("kind"))
    texts = stored(texts.withColumn("entity", _entity(F.col("kind"), F.col("raw"))), "private-mentions")
    replaced = texts.join(surrogates(texts, key), ["kind", "entity"]).select(
        "digest", F.struct("raw", _in_form(F.col("kind"), F.col("raw"), F.col("surrogate")).alias("new")).alias("swap")
    )
    by_text = replaced.groupBy(F.col("digest").alias(f"{digest}_of")).agg(F.map_from_entries(F.collect_list("swap")).alias(swaps))

    # Between n matches lie n + 1 pieces of text; each match but the last piece's follows one.
    # A match without a surrogate stays as it is.
    pieces = F.split(column(text), column(pattern), -1)
    woven = F.zip_with(
        pieces, column(found), lambda piece, raw: F.concat(piece, F.coalesce(F.element_at(column(swaps), raw), raw, F.lit("")))
    )
    replaced_docs = held.join(by_text, column(digest) == column(f"{digest}_of"), "left").withColumn(found, F.array_join(woven, ""))
    return clean.union(with_new_text(replaced_docs, text, found).select(*map(column, docs.columns)))
