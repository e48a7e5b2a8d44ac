"""Replace personal data by made-up data of the same kind, with built-in Spark functions only.

The replacement follows from a secret key and the entity itself, so an entity gets the same one
in every document and however it is punctuated. Phone and card numbers keep their layout, mail
addresses their shape, and names their script and the gender that a title tells. A name that
stands after a title is replaced wherever else its document mentions it. Two
entities never share a replacement, and none is itself an entity of the data: a table of all
distinct entities is checked, and whoever clashes gets the next replacement of its series.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import stored

TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña|Госпожа",
    "m": "Mr|Herr|Monsieur|Señor|Sr|Господин",
    "n": "Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesor|Доктор|Профессор",
}
# Names that are ordinary words too. Where they begin a sentence, only a title makes them names.
ORDINARY = (
    "bank banks bell bill bishop black bloom bond bright brook brown bush case chance church cook cross day dean early faith field fields fish flowers"
    " forest fox frank gold good grace grant gray green hand hill hope hunter king knight lane little long love mark may miles miller mills moon moore"
    " noble page park parker pope post potter powers price rice rich rivers rose sharp short silver small snow stone summer summers swift walker wall"
    " ward waters weeks white wild will winter wise wood woods young"
).split()
# What entities look like on their own.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ACCESS_KEY = r"(?=A[KS]IA)(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"
NUMBERS = r"(?=[0-9+(])(?:" + "|".join((
    r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\d|\.\d)",  # network address
    r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d(+.-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",  # phone
    r"(?<![A-Za-z\d.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![A-Za-z\d]|\.\d)",  # card
    r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",  # social security number
)) + ")"
# Entities told by what stands before them: values of secret settings, and names after a title.
# A value in quotes ends with them, whatever it holds; any other at white space or a separator.
# After a mere colon a plain word is ordinary text, as in "the secret: nobody knows".
_PLAIN_WORD = r"""(?:\p{L}\p{Ll}*[-.!?:'’)]*+)(?=[\s"'<>&,;\\]|\z)"""
SECRET = (
    r"""((?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)\\?["']?\s*+(?:(?=:*+=)[=:]++>?\s*+|:++\s*+(?!"""
    + _PLAIN_WORD
    + r"""))\\?["']?)"""
    r"""((?<=[^\\]")[^"\\]*+(?:\\.[^"\\]*+)*+(?=")|(?<=[^\\]')[^'\\]*+(?:\\.[^'\\]*+)*+(?=')|(?:[^\s"'<>&,;\\]|\\(?!["']))++)"""
)
TITLE = {gender: rf"(?<![\p{{L}}\p{{N}}])(?:{titles})\.?[\s\u00A0]{{1,9}}" for gender, titles in TITLES.items()}
ANY_TITLE = f"(?:{'|'.join(TITLE.values())})"
# Parts of a name may be joined, as in O'Brien and Smith-Jones. A family name may follow the first one.
NAME = r"\p{Lu}(?:\p{L}*(?:['’-]\p{Lu}\p{L}*)+|\p{L}+)"
NAMES = rf"({NAME})(?:[ \u00A0]+({NAME}))?"
_NUMBERS = ("phone", "card", "person")
# Syllables of invented names, by script.
SYLLABLES = {
    r"\p{IsCyrillic}": "ба ве ги до жу за ки ло ма не ри со ту фа хо ше",
    r"\p{IsGreek}": "βα γε δι ζο κα λε μι νο πα ρε σι το φα χε ψι ξο",
    r"\p{L}": "ba ce di fo gu ha je ki lo mu no pe ri so tu ve",
}
# How invented names end, by gender and script. No syllable is like them, so they tell names apart.
ENDINGS = {"f": ("на", "να", "na"), "m": ("н", "ν", "n")}
# What stands for a character of a secret, by what it is. Signs that may end a secret are not among them.
CHARACTERS = {
    "[0-9]": "0123456789",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"(?=\p{Lu})\p{IsCyrillic}": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"(?=\p{L})\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"(?=\p{Lu})\p{IsGreek}": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"(?=\p{L})\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
    r"\p{N}": "0123456789",
    r"(?s).": "!#$%*+?@^_~-./|",
}
_MARK = "\x01"
_NEVER = "(?!)"  # matches nowhere
# Control characters that mark entities are written otherwise meanwhile, should a text hold them.
ESCAPES = (("\x02", "\x02b"), ("\x01", "\x02a"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work out ``value`` once for an expression that needs it in many places."""
    return F.transform(F.array(value), use)[0]


def _names(text: Column, title: str) -> Column:
    """All names that follow such a title."""
    first, family = (F.regexp_extract_all(text, F.lit(title + NAMES), F.lit(k)) for k in (1, 2))
    return F.array_except(F.array_union(first, family), F.array(F.lit("")))


def _mentions(names: Column) -> Column:
    """The pattern of all mentions of these names."""

    def one_of(names: Column, before: str) -> Column:
        return F.when(F.size(names) > 0, F.concat(F.lit(rf"(?<![\p{{L}}\p{{N}}]){before}(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])")))

    words = F.filter(names, lambda n: F.lower(n).isin(ORDINARY))
    others = F.array_except(names, words)
    inside = rf"(?:(?<={ANY_TITLE})|(?<=[^.!?:\s\"'“«(][\s\u00A0]))"
    return F.concat_ws("|", one_of(F.array_union(others, F.transform(others, F.upper)), ""), one_of(words, inside))


def _parts(text: Column) -> Column:
    """The text cut at its entities: every second part is one."""
    plain = reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)
    # Most texts lack the characters that an entity needs, and skip the search for it.
    mentions = F.when(plain.rlike(ANY_TITLE + NAMES), _with(_names(plain, ANY_TITLE), _mentions))
    shapes = F.concat_ws("|", F.when(plain.contains("@"), MAIL), F.when(plain.rlike("[0-9]|A[KS]IA"), f"{ACCESS_KEY}|{NUMBERS}"), mentions, F.lit(_NEVER))
    secret = F.when(plain.rlike("[=:]"), SECRET).otherwise(f"{_NEVER}()()")
    # All in one search, so that a secret is one entity even if a part of it looks like another.
    found = F.regexp_replace(plain, F.concat(secret, F.lit("|("), shapes, F.lit(")")), F.lit(f"$1{_MARK}$2$3{_MARK}"))
    return F.split(found, _MARK)


def _joined(parts: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), F.array_join(parts, ""))


def _kind(entity: Column) -> Column:
    """Tell the kind by the shape alone; secrets after a keyword may look like anything."""
    shapes = {"mail": r"^[^@\s]+@[^@\s]+\.[^@\s]+$", "address": r"^\d{1,3}(\.\d{1,3}){3}$", "person": r"^\d{3}-\d{2}-\d{4}$", "phone": r"^(?=(\D*\d){6})(\+|\(?\d{3}\)?[ .-])[\d ().-]+$", "card": r"^(?=(\D*\d){12})[\d -]+$", "name": f"^{NAME}$"}
    return F.coalesce(*(F.when(entity.rlike(shape), F.lit(kind)) for kind, shape in shapes.items()), F.lit("secret"))


def _canonical(entity: Column, kind: Column) -> Column:
    """What makes two mentions the same entity."""
    return F.when(kind.isin(*_NUMBERS), F.regexp_replace(entity, r"\D", "")).when(kind.isin("mail", "name"), F.lower(entity)).otherwise(entity)


def _replacement(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """The canonical form of the made-up entity."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, canonical, attempt.cast("string")), 512)
    return _with(digest, lambda d: _drawn(kind, canonical, attempt, d))


def _drawn(kind: Column, canonical: Column, attempt: Column, digest: Column) -> Column:
    """Made up from the digest. Later attempts draw more characters, so that there is always room for one more."""

    def draw(place: Column | int, below: int) -> Column:
        at = (F.lit(place) if isinstance(place, int) else place) % 63
        return (F.conv(F.substring(digest, at * 2 + 1, F.lit(4)), 16, 10).cast("int") % below).cast("int")

    def character(place: Column, of: str) -> Column:
        return F.substring(F.lit(of), draw(place, len(of)) + 1, F.lit(1))

    def word_of(syllables: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda k: F.element_at(syllables, draw(5 * k, 16) + 1)), "")

    # Country codes, issuers, prefixes of keys and top-level domains belong to the format.
    kept = F.when(kind == "card", 1).when((kind == "secret") & canonical.rlike("^A[KS]IA"), 4).when((kind == "phone") & (F.length(canonical) > 10), F.length(canonical) - 10).otherwise(0)
    end = F.when(kind == "mail", F.length(F.regexp_extract(canonical, r"\.[^.]*$", 0))).otherwise(0)
    # Signs between letters and digits are the form of a secret; one without any has only signs to replace.
    sign = (kind != "secret") | canonical.rlike(r"[\p{L}\p{N}]")
    scrambled = F.array_join(
        F.transform(
            F.split(canonical, ""),
            lambda c, i: F.when((i < kept) | (i >= F.length(canonical) - end) | sign & c.rlike(r"^[-._:/@+%=\s]$"), c).otherwise(
                F.coalesce(*(F.when(c.rlike(f"^{kinds}$"), character(i, of)) for kinds, of in CHARACTERS.items()))
            ),
        ),
        "",
    )
    # The length belongs to the format of numbers, which grow only when few are left.
    more = F.when(kind.isin(*_NUMBERS), F.floor(attempt / 4)).otherwise(attempt).cast("int")
    added = F.array_join(F.transform(F.slice(F.sequence(F.lit(0), more), F.lit(2), more), lambda i: F.when(kind.isin(*_NUMBERS), character(62 - i, "0123456789")).otherwise(character(62 - i, CHARACTERS["[a-z]"]))), "")
    scrambled = F.when(kind == "mail", F.concat(added, scrambled)).otherwise(F.concat(scrambled, added))
    address = F.concat_ws(".", *((draw(4 * k, 254) + 1).cast("string") for k in range(4)))
    names = [(script, F.array(*map(F.lit, syllables.split()))) for script, syllables in SYLLABLES.items()]
    name = F.coalesce(*(F.when(canonical.rlike(f"^{script}"), word_of(s)) for script, s in names), F.lit("name"))
    return F.when(kind == "address", address).when(kind == "name", name).otherwise(scrambled)


def _rendered(entity: Column, kind: Column, gender: Column, replacement: Column) -> Column:
    """Put a replacement into the layout of the entity it stands for."""
    filled = F.aggregate(
        F.split(entity, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda at, c: F.when(c.between("0", "9"), F.struct(F.concat(at.text, F.substring(replacement, at.next, F.lit(1))).alias("text"), (at.next + 1).alias("next"))).otherwise(
            F.struct(F.concat(at.text, c).alias("text"), at.next.alias("next"))
        ),
        lambda at: F.concat(at.text, F.substring(replacement, at.next, F.length(replacement))),
    )
    endings = [F.when((gender == g) & replacement.rlike(f"^{script}"), e) for g, ends in ENDINGS.items() for script, e in zip(SYLLABLES, ends, strict=True)]
    name = F.concat(replacement, F.coalesce(*endings, F.lit("")))
    name = F.when(entity == F.upper(entity), F.upper(name)).otherwise(F.initcap(name))
    return F.when(kind.isin(*_NUMBERS), filled).when(kind == "name", name).otherwise(replacement)


def _described(parts: Column) -> Column:
    """Kind and canonical form of each part that is an entity, else NULL."""

    def describe(part: Column, i: Column) -> Column:
        entity = _with(_kind(part), lambda kind: F.struct(kind.alias("kind"), _canonical(part, kind).alias("canonical")))
        return F.when(i % 2 == 1, entity)

    return F.transform(parts, describe)


def _genders(parts: Column, text: Column) -> Column:
    """The gender of each part that is a name: that of its title, else the one that all titles of this name in the text tell."""

    def gender(part: Column, i: Column, titled: Column) -> Column:
        before = F.array_join(F.slice(parts, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), "")
        own = [F.when(before.rlike(rf"{title}(?:{NAME}[ \u00A0]+)?$"), g) for g, title in TITLE.items()]
        f, m = (F.array_contains(titled[k], F.lower(part)) for k in (0, 1))
        return F.when((i % 2 == 1) & part.rlike(f"^{NAME}$"), F.coalesce(*own, F.when(f & ~m, "f").when(m & ~f, "m"), F.lit("n")))

    titled = F.when(text.rlike(ANY_TITLE + NAMES), F.array(*(F.transform(_names(text, title), F.lower) for title in TITLE.values())))
    return _with(titled, lambda titled: F.transform(parts, lambda part, i: gender(part, i, titled)))


def find_clashes(entities: DataFrame, key: str) -> DataFrame:
    """For distinct entities (kind, canonical): those that need another replacement than their first, with its number."""
    entities = stored(entities.distinct(), "entities")
    spark = entities.sparkSession
    # An invented name may get an ending, and must not be a real one then either.
    real_forms = [F.regexp_replace("canonical", f"(?:{'|'.join(ends)})$", "") for ends in ENDINGS.values()]
    taken = entities.select("kind", F.explode(F.when(F.col("kind") == "name", F.array("canonical", *real_forms)).otherwise(F.array("canonical"))).alias("made"))
    settled = entities.withColumn("attempt", F.lit(0))
    for attempt in count(1):
        made = settled.withColumn("made", _replacement(F.col("kind"), F.col("canonical"), F.col("attempt"), key))
        # Of those that share a replacement the smallest keeps it, unless it is a real entity.
        shared = made.groupBy("kind", "made").agg(F.min("canonical").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
        real = made.join(taken, ["kind", "made"], "left_semi")
        moving = stored(
            made.join(shared, ["kind", "made"]).where("canonical > owner").select("kind", "canonical").unionAll(real.select("kind", "canonical")).distinct(), "clashing-entities"
        )
        if moving.isEmpty():
            break
        settled = stored(
            settled.join(moving.withColumn("moves", F.lit(1)), ["kind", "canonical"], "left").select("kind", "canonical", F.when(F.col("moves") == 1, attempt).otherwise(F.col("attempt")).alias("attempt")),
            "settled-entities",
        )
    return settled.where("attempt > 0") if attempt > 1 else spark.createDataFrame([], "kind string, canonical string, attempt int")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace all personal data in ``docs`` (doc_id, text): doc_id, text, n_replaced.

    Everything else in a text stays as it is. NULL texts stay NULL with nothing replaced, and
    rows that repeat a doc_id are rows of their own. The same key gives the same replacements
    for the same data.
    """
    # Each text is searched once. Its parts are the whole text, so only they are kept.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _parts(F.col("text")).alias("parts"))
    docs = stored(rows, "texts-in-parts").withColumn("entities", F.when(F.size("parts") > 1, _described(F.col("parts"))))
    mentions = docs.where("entities is not null").select("row", F.explode(F.filter("entities", lambda e: e.isNotNull())).alias("e")).select("row", "e.*")
    clashes = find_clashes(mentions.drop("row"), key)
    name = F.concat_ws(":", "kind", "canonical")
    if clashes.isEmpty():
        docs = docs.withColumn("attempts", F.lit(None).cast("map<string, int>"))
    else:
        # Only texts that mention a clashing entity look their replacements up.
        attempts = mentions.distinct().join(clashes, ["kind", "canonical"]).groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct(name, "attempt"))).alias("attempts"))
        docs = docs.join(attempts, "row", "left")

    def replaced(row: Column) -> Column:
        entity = row["entities"]
        attempt = F.coalesce(F.try_element_at("attempts", F.concat_ws(":", entity.kind, entity.canonical)), F.lit(0))
        made = _with(_replacement(entity.kind, entity.canonical, attempt, key), lambda made: _rendered(row["parts"], entity.kind, row["genders"], made))
        return F.when(entity.isNull(), row["parts"]).otherwise(made)

    genders = _genders(F.col("parts"), F.array_join("parts", "")).alias("genders")
    parts = F.when(F.col("entities").isNull(), F.col("parts")).otherwise(F.transform(F.arrays_zip("parts", "entities", genders), replaced))
    return docs.select("doc_id", _joined(parts).alias("text"), F.greatest(F.lit(0), F.floor(F.size("parts") / 2)).cast("long").alias("n_replaced"))
