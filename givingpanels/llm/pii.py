"""Personal data replaced by surrogates of the same kind.

Entities are found by pattern. Each gets a replacement drawn from a keyed hash
of its normal form, so that one entity has one surrogate wherever it occurs. A
surrogate keeps the entity's format: digits stay digits, letters stay letters of
their case and script, a name keeps its gender. Surrogates that two entities
would share, or that occur as entities themselves, are drawn again. A surname has
one surrogate with any title or given name, a phone number with or without country code.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.storage import stored, without

# Given names by gender and script, to find names without a title and as surrogates.
GIVEN = {
    ("man", "latin"): """Adam Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carl Carlos Charles Christopher Daniel David Edward Erik
        Felix Francisco George Hans Henry Hugo Ivan Jack Jacques James Jean Jonas John José Joseph Juan Kevin Klaus Leon Louis Luis Martin
        Matthew Michael Miguel Mohammed Oscar Patrick Paul Peter Philippe Pierre Richard Robert Samuel Stefan Steven Thomas William Wolfgang""".split(),
    ("woman", "latin"): """Alice Amanda Amy Andrea Angela Anna Anne Barbara Carmen Catherine Christine Clara Deborah Diana Elena Elizabeth Emily
        Emma Fatima Flora Hannah Helena Ingrid Irene Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucy Margaret Maria
        Marie Mary Michelle Monika Nancy Nicole Olga Olivia Patricia Paula Rachel Rebecca Sarah Sophie Susan Teresa Ursula""".split(),
    ("man", "cyrillic"): "Александр Алексей Андрей Антон Борис Виктор Владимир Глеб Дмитрий Иван Михаил Николай Павел Пётр Роман Сергей Фёдор".split(),
    ("woman", "cyrillic"): "Александра Анастасия Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Нина Ольга Светлана Софья Татьяна".split(),
}
MAN, WOMAN = "Mr|Mister|Herr|Señor|Monsieur|Г-н", "Mrs|Ms|Miss|Frau|Señora|Madame|Г-жа"
TITLE = rf"(?:{MAN}|{WOMAN}|Dr|Prof|Doctor|Professor|Doktor|Docteur|Доктор|Профессор)(?!\p{{L}})\.? "
KNOWN = rf"(?:{'|'.join(n for names in GIVEN.values() for n in names)})(?!\p{{L}})"
NAME = r"\p{Lu}(?:\p{L}|['’]\p{L}{2})\p{L}*(?:['’-]\p{L}{2,})*"
BETWEEN = rf"(?: \p{{Lu}}\.| {KNOWN})*"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
CARD = r"(?<![\d-])\d{4}(?:[ -]?\d{4}){3}(?![\d-])"
CARD_OF_15 = r"(?<![\d-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\d-])"
IP6 = r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
LOCAL_PHONE = r"(?<![\d-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])"
# Digits of a phone number that do not begin the number after it. Of four groups and more in a row, the last four are the card.
DIGITS = rf"(?!{IP}|{SSN}|{CARD}(?! \d{{4}}(?!\d)))\d{{2,4}}"

# What is looked for, in order of precedence. Names are found by a title or a usual given name before them.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": IP,
    "ip6": IP6,
    "phone": rf"\+\d{{1,3}}[ .-]?\(?{DIGITS}\)?(?:[ .-]?{DIGITS}){{2}}(?:[ .-]?(?!{LOCAL_PHONE}){DIGITS}){{0,2}}(?!\d)|{LOCAL_PHONE}",
    "card": rf"{CARD}|{CARD_OF_15}",
    "ssn": SSN,
    "person": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{TITLE})+(?:\p{{Lu}}\. )*{NAME}(?:{BETWEEN} (?!{TITLE}){NAME})?|{KNOWN}{BETWEEN} (?!{TITLE}){NAME})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# No entity without one of these characters, titles or given names; a cheap first look at a text.
HINT = rf"[@+]|[0-9A-Fa-f]:[0-9A-Fa-f:]|\d[ .)-]?\d{{2}}|\d\.\d{{1,3}}\.|(?<!\p{{L}})(?=\p{{Lu}})(?:{TITLE}|{KNOWN} \p{{Lu}})"
# Country codes are no longer than needed to tell them apart.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"

# Vowels stay vowels, so that a new name can be spoken like the old one.
ALPHABETS = {
    "[aeiou]": "aeiou", "[a-z]": "bcdfghjklmnprstvwz", "[аеёиоуыэюя]": "аеиоуэюя", "[а-яё]": "бвгджзклмнпрстфхцчш",
    "[αεηιουω]": "αεηιουω", "[α-ω]": "βγδζθκλμνξπρστφχψ", r"\p{L}": "àáâäçèéêëìíîïòóôöùúûü", r"\p{N}": "0123456789",
}


def kind_of(entity: Column) -> Column:
    """The first pattern that the whole entity matches."""
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()])


def normal_form(entity: Column, kind: Column) -> Column:
    """What stays the same however an entity is written: a number's digits, a person's surname, lower-case letters."""
    national = F.regexp_replace(F.regexp_replace(F.regexp_replace(entity, COUNTRY, ""), r"\D", ""), "^0", "")
    return (F.when(kind == "phone", national).when(kind.isin("card", "ssn"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "person", F.lower(F.regexp_extract(entity, r"\S+$", 0))).otherwise(F.lower(entity)))


def _before_surname(entity: Column) -> Column:
    """Given names and initials of a person."""
    return F.regexp_replace(F.regexp_replace(entity, rf"^(?:{TITLE})+", ""), r"\S+$", "")


def _gender(entity: Column) -> Column:
    """By title, else by given name, else by its ending; the surer, the greater the number before it."""
    own = F.regexp_extract(_before_surname(entity), NAME, 0)
    lists = {g: [n for (gender, _), names in GIVEN.items() if gender == g for n in names] for g in ("man", "woman")}
    return (F.when(entity.rlike(rf"^(?:{MAN})(?!\p{{L}})"), "3man").when(entity.rlike(rf"^(?:{WOMAN})(?!\p{{L}})"), "3woman")
            .when(own.isin(lists["man"]), "2man").when(own.isin(lists["woman"]), "2woman")
            .when(own.rlike("[aeая]$"), "1woman").otherwise("1man"))


def _draw(seed: Column, place: Column | int, n: int) -> Column:
    return F.pmod(F.xxhash64(seed, place if isinstance(place, Column) else F.lit(place)), F.lit(n))


def _respelled(value: Column, seed: Column) -> Column:
    """``value`` with every letter and digit replaced by another of its class; the rest stays."""
    def other(char: Column, place: Column) -> Column:
        out = F.when(F.lit(False), char)
        for pattern, letters in ALPHABETS.items():
            out = out.when(char.rlike(pattern), F.substring(F.lit(letters), (_draw(seed, place, len(letters)) + 1).cast("int"), F.lit(1)))
        return out.otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _drawn(kind: Column, normal: Column, gender: Column, key: str, attempt: int) -> Column:
    """The normal form of an entity's surrogate, from ``key``, its own normal form and the number of earlier attempts."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, normal, F.lit(str(attempt))), 256)
    # Short names and numbers run out: from the fifth attempt on, surrogates get longer.
    longer = attempt // 4
    # An address keeps its top-level domain.
    host_end = F.regexp_extract(normal, r"\.[^.]*$", 0)
    email = F.concat(_respelled(F.substring(F.concat(F.lit("0" * longer), normal), F.lit(1), F.length(normal) + longer - F.length(host_end)), seed), host_end)
    ip = F.concat_ws(".", *[(_draw(seed, i, 254) + 1).cast("string") for i in range(4)])
    surname = F.concat(normal, F.substring(F.repeat(F.reverse(normal), longer), 1, longer))
    script = F.when(normal.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def name(place: int) -> Column:
        return F.coalesce(*[F.when((F.substring(gender, 2, 9) == g) & (script == s), F.element_at(F.array(*map(F.lit, n)), (_draw(seed, place, len(n)) + 1).cast("int")))
                            for (g, s), n in GIVEN.items()])
    # Relatives get two or more given names once single ones run short.
    given = F.lower(F.concat_ws(" ", *[name(-1 - i) for i in range(1 + attempt // 4)], F.regexp_extract(normal, r"\S+$", 0)))
    number = F.regexp_replace(_respelled(F.concat(F.lit("1" * longer), normal), seed), "^0", "1")
    # Groups of IPv6 in the range for documentation.
    ip6 = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.lower(F.hex(_draw(seed, i, 1 << 16)))) for i in range(6)])
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "ip6", ip6).when(kind == "given", given)
            .when(kind == "person", _respelled(surname, seed)).otherwise(number))


def _written(entity: Column, kind: Column, drawn: Column, given: Column) -> Column:
    """The surrogate in the format of ``entity``: its punctuation, capitals, title, initials and country code."""
    def cased(own: Column) -> Column:
        def letter(char: Column, place: Column) -> Column:
            new = F.substring(drawn, place + 1, F.lit(1))
            return F.when(char != F.lower(char), F.upper(new)).otherwise(new)
        rest = F.substring(drawn, F.length(own) + 1, F.length(drawn))
        return F.concat(F.array_join(F.transform(F.split(own, ""), letter), ""), F.when(own == F.upper(own), F.upper(rest)).otherwise(rest))

    country = F.when(kind == "phone", F.regexp_extract(entity, COUNTRY, 0)).otherwise("")
    number = F.substring(entity, F.length(country) + 1, F.length(entity))
    more = F.substring(drawn, F.lit(1), F.greatest(F.lit(0), F.length(drawn) - F.length(F.regexp_replace(number, r"\D", ""))))

    def digit(char: Column, place: Column) -> Column:
        # Counted from the end: a number may begin with a zero that is no part of it.
        left = F.length(F.regexp_replace(F.substring(number, place + 1, F.length(number)), r"\D", ""))
        return F.when(char.rlike(r"\d") & (left <= F.length(drawn)), F.substring(drawn, F.length(drawn) - left + 1, F.lit(1))).otherwise(char)

    title = F.regexp_extract(entity, rf"^(?:{TITLE})+", 0)
    before = F.regexp_replace(_before_surname(entity), F.lit(rf"{NAME}(?: {NAME})*"), F.coalesce(given, F.lit("")))
    return (F.when(kind.isin("ip", "ip6"), drawn).when(kind == "email", cased(entity))
            .when(kind == "person", F.concat(title, before, cased(F.regexp_extract(entity, r"\S+$", 0))))
            .otherwise(F.concat(country, more, F.array_join(F.transform(F.split(number, ""), digit), ""))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, replacement) for distinct ``entity`` texts.

    All spellings of one entity have one surrogate. Two entities never share
    one, and none is itself an entity in the table. Given names are drawn for
    each surname, so that relatives stay apart.
    """
    entity, kind = F.col("entity"), F.col("kind")
    given = F.array_join(F.regexp_extract_all(_before_surname(entity), F.lit(NAME), F.lit(0)), " ")
    known = entities.select("entity", kind_of(entity).alias("kind")).withColumn("normal", normal_form(entity, kind))
    known = stored(known.withColumn("full_name", F.when((kind == "person") & (given != ""), F.concat_ws(" ", F.lower(given), "normal"))), "entities")
    named = known.where("full_name IS NOT NULL").groupBy(F.lit("given").alias("kind"), F.col("full_name").alias("normal")).agg(F.max(_gender(entity)).alias("gender"))
    open_ = stored(known.select("kind", "normal", F.lit(None).cast("string").alias("gender")).distinct().union(named), "open-entities")
    taken, settled = open_.select("kind", F.col("normal").alias("drawn")), []
    for attempt in count():
        drawn = open_.withColumn("drawn", _drawn(kind, F.col("normal"), F.col("gender"), key, attempt))
        first = drawn.groupBy("kind", "drawn").agg(F.min("normal").alias("normal"))
        done = stored(first.join(taken, ["kind", "drawn"], "left_anti").select("kind", "normal", "drawn"), "surrogates")
        settled.append(done)
        taken = taken.union(done.select("kind", "drawn"))
        open_ = stored(open_.join(done, ["kind", "normal"], "left_anti"), "collisions")
        if open_.isEmpty():
            break
    new = reduce(DataFrame.union, settled)
    names = new.where("kind = 'given'").select(F.col("normal").alias("full_name"), F.initcap(F.regexp_replace("drawn", r" \S+$", "")).alias("given"))
    return known.join(new, ["kind", "normal"]).join(names, "full_name", "left").select(
        "entity", _written(entity, kind, F.col("drawn"), F.col("given")).alias("replacement"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and ``n_entities``, the number of replaced passages.

    The same ``key`` gives the same surrogates in another run over the same
    table. NULL and empty texts, and texts without personal data, stay as they
    are. A column named n_entities is replaced. Repeated rows stay.
    """
    docs = without(docs, "n_entities")
    names = docs.columns
    own = F.col(text)
    found = F.when(own.rlike(HINT), F.regexp_extract_all(own, F.lit(ANY), F.lit(0)))
    # Only texts with personal data are joined; equal texts share one row of replacements.
    texts = stored(docs.select(F.xxhash64(own).alias("_text_id"), F.array_distinct(found).alias("entities"))
                   .where(F.size("entities") > 0).distinct().select("_text_id", F.explode("entities").alias("entity")), "found-entities")
    table = stored(surrogate_table(texts.select("entity").distinct(), key), "surrogate-table")
    by_text = texts.join(table, "entity").groupBy("_text_id").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "replacement"))).alias("_new"))

    marked = docs.withColumn("_found", found)
    plain = marked.where(F.coalesce(F.size("_found"), F.lit(0)) <= 0).select(*[F.col(f"`{c}`") for c in names], F.lit(0).alias("n_entities"))
    between = F.split(own, ANY, -1)
    after = F.concat(F.transform("_found", lambda e: F.element_at(F.col("_new"), e)), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with(between, after, lambda a, b: F.concat(a, b)), "")
    personal = marked.where(F.size("_found") > 0).withColumn("_text_id", F.xxhash64(own)).join(by_text, "_text_id")
    return plain.unionByName(personal.select(
        *[replaced.alias(text) if c == text else F.col(f"`{c}`") for c in names], F.size("_found").alias("n_entities")))
