"""Replaces personal data by surrogates of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and titled names are
found in every text.  What is drawn is a surrogate of the entity, not of its
spelling: an address in other letter case, a phone number with other blanks and a
surname with or without a given name stay recognisable as the same.  The result is
written as the entity was: letters keep their case and script, digits their
grouping; the top-level domain, country code and title stay, and a title's gender
picks the given name.

Surrogates are keyed, so the same entity gets the same one everywhere and nobody
without the key can redo the mapping.  Candidates that two entities share, or that
are real entities themselves, are drawn again, longer and longer if need be.
Everything runs as DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import let, narrow

# Titles and given names of one gender each.
TITLES = {"f": "Mrs|Ms|Frau|Señora|Sra|Mme|Madame", "m": "Mr|Herr|Señor|Sr|Monsieur"}
NAMES = {"f": "Anna Maria Julia Laura Clara Elena Sofia Nora Emma Alice Ines Marta".split(),
         "m": "Paul Martin Daniel Victor Hugo Leon Oscar Simon Adrian Felix Bruno Thomas".split()}
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)"
# International numbers have 7 to 15 digits in groups of any length; an address or a card behind one is no part of it.
PHONE = (rf"\+(?=(?:[ ().-]{{0,3}}\d){{7}})\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d(?:(?! (?:{IP}|{CARD}))[ .-]?\d){{2,13}}(?!\d)"
         r"|\(\d{3}\) ?\d{3}[ -]\d{4}(?!\d)|(?<![\d.-])\d{3}([ .-])\d{3}\1\d{4}(?![\d-])")
# Initials, and words such as Smith, O'Brien and Smith-Jones.
NAME_PART = r"(?:\p{Lu}\.(?= \p{Lu})|\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}+)+|\p{Lu}\p{L}+)"
TITLE = rf"\b(?:{TITLES['f']}|{TITLES['m']})\b\.?"
NAME = rf"{TITLE} {NAME_PART}(?: (?!{TITLE} ){NAME_PART})*"
ENTITY = "|".join((EMAIL, IP, CARD, PHONE, NAME))


# Calling codes of countries; all others have three digits.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Consonants and vowels of surrogate names, by script.
SCRIPTS = {"Cyrillic": ("бвгдклмнрст", "аеиоу"), "Greek": ("βγδκλμνπρτ", "αειοω"), "Latin": ("bdfglmnrst", "aeiou")}
# Turns in which surrogates are as long as the entity.
SAME_LENGTH = 3


def kind_of(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^(?:{IP})$"), "ip")
            .when(entity.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]"), "phone").when(entity.rlike(r"^\d"), "card").otherwise("name"))


def units(entity: Column, kind: Column) -> Column:
    """What an entity stands for, apart from its spelling: one (kind, unit), or two for a given name and a surname."""
    bare = F.regexp_replace(entity, rf"^{TITLE} ", "")
    given = F.regexp_replace(bare, r" ?\S+$", "")
    gender = F.when(entity.rlike(rf"^(?:{TITLES['f']})\b"), "f").otherwise("m")

    def unit(kind: Column, text: Column) -> Column:
        return F.struct(kind.alias("kind"), text.alias("unit"))

    plain = F.when(kind == "email", F.lower(entity)).when(kind == "ip", entity).otherwise(F.regexp_replace(entity, "[^+0-9]", ""))
    names = F.array(unit(F.lit("surname"), F.regexp_extract(bare, r"\S+$", 0)), unit(gender, given))
    return F.when(kind == "name", F.filter(names, lambda x: x["unit"] != "")).otherwise(F.array(unit(kind, plain)))


def drawn(unit: Column, kind: Column, key: str, turn: int) -> Column:
    """The candidate of one turn."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, unit, F.lit(str(turn))), 512)
    more = max(0, turn - SAME_LENGTH)

    def number(i: Column, most: int) -> Column:
        return F.pmod(F.xxhash64(seed, i), F.lit(most)).cast("int")

    def pick(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), number(i, len(letters)) + 1, F.lit(1))

    def scrambled(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), pick("0123456789", i))
                                        .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)), "")

    def word(size: int, end: str = "") -> Column:
        def of(letters: tuple[str, str]) -> Column:
            return F.initcap(F.concat(*[pick(letters[i % 2], F.lit(i)) for i in range(size + more)], F.lit(end)))

        return (F.when(unit.rlike(r"\p{IsCyrillic}"), of(SCRIPTS["Cyrillic"])).when(unit.rlike(r"\p{IsGreek}"), of(SCRIPTS["Greek"]))
                .otherwise(of(SCRIPTS["Latin"])))

    def given(gender: str) -> Column:
        known = F.element_at(F.array(*map(F.lit, NAMES[gender])), number(F.lit(99), len(NAMES[gender])) + 1)
        return F.when(F.lit(turn == 0) & ~unit.rlike(r"\p{IsCyrillic}|\p{IsGreek}"), known).otherwise(word(6))

    def kept(pattern: str, rest: str) -> Column:
        """What the pattern finds at the start stays; further digits make room if numbers of this length are used up."""
        return F.concat(F.regexp_extract(unit, pattern, 0), scrambled(F.concat(F.regexp_replace(unit, pattern, ""), F.lit(rest * more))))

    top = F.regexp_extract(unit, r"\.[a-z]+$", 0)
    address = F.array_join(F.transform(F.split(unit, r"\."), lambda part, i: number(i, 254) + 1), ".")
    return (F.when(kind == "email", F.concat(scrambled(F.concat(F.lit("a" * more), F.regexp_replace(unit, r"\.[a-z]+$", ""))), top))
            .when(kind == "ip", address).when(kind == "surname", word(8)).when(kind == "f", given("f")).when(kind == "m", given("m"))
            .when(kind == "phone", kept(COUNTRY, "0")).otherwise(kept("^.", "0")))


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``unit`` and ``surrogate``: distinct for distinct units of a kind, and no unit itself.

    entities: kind, unit; distinct.  Each turn keeps the free candidates and draws
    anew for the others, of which a turn leaves few.
    """
    left, done, turn = entities, None, 0
    while True:
        tried = left.withColumn("surrogate", drawn(F.col("unit"), F.col("kind"), key, turn))
        taken = entities.select("kind", F.col("unit").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        first = tried.groupBy("kind", "surrogate").agg(F.min("unit").alias("unit")).join(taken, ["kind", "surrogate"], "left_anti")
        free = stored(first.select("kind", "unit", "surrogate"), "surrogates")
        done = free if done is None else done.union(free)
        left = stored(left.join(free, ["kind", "unit"], "left_anti"), "entities-left")
        if left.isEmpty():
            return done
        turn += 1


def spelled(entity: Column, kind: Column, new: Column, given: Column) -> Column:
    """The surrogate written as the entity was."""
    longer = F.length(new) - F.length(entity)
    cased = F.array_join(F.transform(F.split(new, ""), lambda c, i: F.when(
        F.substring(entity, F.greatest(i - longer + 1, F.lit(1)), F.lit(1)).rlike("[A-Z]"), F.upper(c)).otherwise(c)), "")
    digits = F.regexp_replace(new, r"\D", "")

    def count(text: Column) -> Column:
        return F.length(F.regexp_replace(text, r"\D", ""))

    grouped = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, count(F.substring(entity, F.lit(1), i + 1)), F.lit(1))).otherwise(c)), "")
    rest = F.substring(digits, count(entity) + 1, F.length(digits))
    name = F.concat(F.regexp_extract(entity, rf"^{TITLE} ", 0), F.coalesce(F.concat(given, F.lit(" ")), F.lit("")), new)
    return F.when(kind == "email", cased).when(kind == "ip", new).when(kind == "name", name).otherwise(F.concat(grouped, rest))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, ``text`` with surrogates, and ``n_replaced``.

    docs: doc_id, text.  A null text stays null.  Rows that share an id and a
    text get the same result; an empty table gives an empty result.
    """
    docs = narrow(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    found = stored(docs.select("key", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("at", "entity"))
                   .distinct(), "entities")
    entities = found.select("entity").distinct().withColumn("as", kind_of(F.col("entity")))
    parts = stored(entities.select("entity", "as", F.inline(units(F.col("entity"), F.col("as")))), "entity-units")
    new = assign(parts.select("kind", "unit").distinct(), key)
    given = F.col("kind").isin("f", "m")
    mapping = (parts.join(new, ["kind", "unit"]).groupBy("entity", "as")
               .agg(F.max(F.when(~given, F.col("surrogate"))).alias("new"), F.max(F.when(given, F.col("surrogate"))).alias("given"))
               .select("entity", spelled(F.col("entity"), F.col("as"), F.col("new"), F.col("given")).alias("surrogate")))
    lists = (found.join(mapping, "entity").groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("new")))
    joined = let(F.split("text", ENTITY), lambda gaps: F.array_join(F.transform(
        gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col("new"), i)["surrogate"], F.lit("")))), ""))
    return (docs.join(lists, "key", "left")
            .select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(joined).alias("text"),
                    F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_replaced")))
