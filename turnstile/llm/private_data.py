"""Personal data and secrets replaced by surrogates of the same kind, in Spark expressions only.

Found are e-mail addresses, phone numbers (international, and national ones of common forms), card numbers with a
valid check digit, social security numbers, IP addresses, account numbers, access keys, assigned secrets
(``password=...``) and full names with a known given name. Where a text has a full name, its given name and surname
are also replaced where they stand alone; other forms of a name, such as Russian cases, stay. A surrogate is derived from a
secret key and the entity, so every mention of an entity gets the same one wherever it stands, and it looks
alike: digits, letters, script and separators stay in place, card numbers keep a valid check digit, and
given names keep their gender. All surrogates are checked against each other and against the real
entities; those that clash are drawn again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.words import column
from turnstile.sources.tables import new_folder, read_table

#: Given names by language (English, German, French, Spanish, Russian) and gender, women first. A name is replaced by
#: another of its group. Names that are also everyday words, such as Grace or Mark, are left out.
GIVEN_NAMES = [line.split() for line in (
    "Alice Amanda Amy Ashley Barbara Betty Caroline Carol Cynthia Deborah Donna Dorothy Elizabeth Emily Emma Helen Jennifer Jessica "
    "Karen Kathleen Kimberly Linda Lisa Margaret Mary Melissa Michelle Nancy Olivia Patricia Rebecca Sandra Sarah Sharon Stephanie Susan",
    "Andrew Anthony Brian Charles Christopher Daniel David Donald Edward Eric George Gregory James Jason Jeffrey John Joseph Joshua "
    "Kenneth Kevin Larry Matthew Michael Nicholas Patrick Paul Peter Richard Robert Ronald Ryan Steven Thomas Timothy Tyler William",
    "Andrea Anke Birgit Claudia Greta Heike Ingrid Katrin Monika Petra Sabine Silke Susanne Ulrike Ursula Ute",
    "Andreas Bernd Dieter Florian Hans Heinz Holger Jürgen Jens Klaus Lukas Manfred Matthias Stefan Uwe Wolfgang",
    "Amélie Brigitte Camille Cécile Chloé Élodie Françoise Hélène Isabelle Juliette Monique Nathalie Sophie Sylvie Valérie Véronique",
    "Antoine Benoît Christophe Étienne François Guillaume Henri Jacques Jean Julien Laurent Michel Nicolas Olivier Philippe Pierre",
    "Ana Beatriz Carmen Cristina Dolores Elena Isabel Juana Laura Lucía María Marta Mercedes Paula Raquel Teresa",
    "Alejandro Antonio Carlos Diego Fernando Francisco Javier Jorge José Juan Luis Manuel Miguel Pablo Pedro Rafael",
    "Анна Валентина Галина Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Павел Сергей Юрий",
)]
_ASSIGNED = r"(?:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
#: International calling codes, without leading zeros.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
_LATIN_NAME, _CYRILLIC_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{2,}", "[А-ЯЁ][а-яё]{2,}"
_SURNAME = f"(?:(?:Mc|O'|D')?{_LATIN_NAME}(?:-{_LATIN_NAME})?|{_CYRILLIC_NAME}(?:-{_CYRILLIC_NAME})?)"


def _any_of(names: list[str]) -> str:
    """A pattern for one of many names, by first letter, so that most words are ruled out at once."""
    return "(?:" + "|".join(f"{first}(?:{'|'.join(n[1:] for n in names if n[0] == first)})" for first in sorted({n[0] for n in names})) + ")"


PERSON = r"(?<![\p{L}\p{N}])" + _any_of([n for group in GIVEN_NAMES for n in group]) + f" {_SURNAME}"
_PATTERNS = [
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    r"\d{1,3}(?:\.\d{1,3}){3}(?![\d.]\d)",
    r"\d{3}-\d{2}-\d{4}(?!\d)",
    r"[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)",
    r"\+?(?:\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)",
    # +44 20 7946 0958, +33 1 23 45 67 89; then national forms: 01 23 45 67 89, 020 7946 0958, 030 901820, 8 (495) 123-45-67
    r"\+(?=(?:[ .()/-]{0,2}\d){9})" + _COUNTRY + r"(?:[ .-]?\(\d{1,5}\))?(?:[ ./-]?\d){6,11}(?!\d)",
    r"0[1-9](?:[ .-]\d{2}){4}(?!\d)",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{5,8})(?!\d)",
    r"8 ?\(?\d{3}\)? ?\d{3}-\d{2}-\d{2}(?!\d)",
    r"(?i:" + _ASSIGNED + r")[A-Za-z0-9_+/=-]{8,}",
    r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
    r"(?:gh[pousr]_|sk-|xox[abp]-)[A-Za-z0-9-]{16,}",
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    PERSON,
]
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(_PATTERNS) + ")"

#: Attempts to find a surrogate as long as its entity.
SAME_LENGTH = 8
#: Characters that stand in for each other, by kind of entity.
_CODE = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_HEX = ["0123456789", "abcdef"]
_NAME = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]


def kind_of(entity: Column) -> Column:
    """Kind of a found entity, from its form; ``other`` for what only looks like a card number."""
    digits = F.regexp_replace(entity, r"\D", "")
    valid = _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)
    return (F.when(entity.rlike("(?i)^" + _ASSIGNED), "secret").when(entity.contains("@"), "email")
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip").when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
            .when(entity.rlike(r"^[3-6](\D?\d){12,18}$"), F.when(valid, "card").otherwise("other")).when(entity.rlike(r"^[+(\d]"), "phone")
            .when(entity.isin([n for group in GIVEN_NAMES for n in group]), "given")
            .when(entity.rlike(rf"^(?:\p{{L}}+ )?{_SURNAME}$"), "name").otherwise("key"))


def people_in(text: Column) -> Column:
    """Given names and surnames of the full names in a text, as alternatives of a pattern; null if there are none."""
    found = F.regexp_extract_all(text, F.lit(PERSON), 0)
    return F.when(F.size(found) > 0, F.array_join(F.array_distinct(F.flatten(F.transform(found, lambda n: F.split(n, " ")))), "|"))


def entity_pattern(people: Column) -> Column:
    """The pattern of all entities of a text, its ``people`` included where only a part of their name stands."""
    return F.when(people.isNull(), F.lit(ENTITY)).otherwise(F.concat(
        F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), people, F.lit(r")(?![\p{L}\p{N}])")))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parts_of(entity: Column) -> Column:
    """(kind, head, body, tail): the body gets a surrogate, the rest says what it is."""
    def ends(x: Column) -> Column:
        kind, mention = x["kind"], x["mention"]
        head = (F.when(kind == "secret", F.regexp_extract(mention, "(?i)^" + _ASSIGNED, 0))
                .when(kind == "key", F.regexp_extract(mention, r"^(?:A[KS]IA|gh[a-z]_|sk-|xox[a-z]-|[A-Z]{2}(?=\d{2}))", 0))
                .when(kind == "phone", F.regexp_extract(mention, r"^(?:\+" + _COUNTRY + r"[ .-]?(?:\(0\) ?)?|\(?0|.*?(?=\(?(?:\d\D*){10}$))", 0))
                .when(kind.isin("given", "other"), mention)
                .when(kind == "name", F.regexp_extract(mention, r"^\p{L}+ ", 0)).otherwise(""))
        tail = F.when(kind == "email", F.regexp_extract(mention, r"\.[A-Za-z]+$", 0)).otherwise("")
        return F.struct(kind.alias("kind"), mention.alias("mention"), head.alias("head"), tail.alias("tail"))

    def cut(x: Column) -> Column:
        body = F.substring(x["mention"], F.length(x["head"]) + 1, F.length(x["mention"]) - F.length(x["head"]) - F.length(x["tail"]))
        return F.struct(x["kind"].alias("kind"), x["head"].alias("head"), body.alias("body"), x["tail"].alias("tail"))

    return let(let(F.struct(kind_of(entity).alias("kind"), entity.alias("mention")), ends), cut)


def identity(part: Column) -> Column:
    """What mentions of the same entity have in common: digits of a number, the name or address in lower case."""
    kind, body = part["kind"], part["body"]
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(body, r"\D", ""))
            .when(kind.isin("email", "name"), F.lower(body)).otherwise(body))


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The stand-in for an entity's identity, of the same length: each character replaced by one of its class.

    Short names and addresses have few stand-ins of their length. After ``SAME_LENGTH`` attempts they grow.
    """
    secret = F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), entity)
    stream = F.concat(F.sha2(secret, 256), F.sha2(F.concat(secret, F.lit("|more")), 256))
    return let(F.struct(kind.alias("kind"), entity.alias("entity"), stream.alias("stream"),
                        F.greatest(attempt - SAME_LENGTH, F.lit(0)).alias("longer")), _drawn)


def _drawn(x: Column) -> Column:
    """A surrogate from (kind, entity, stream, longer), the stream being random hexadecimal digits."""
    kind, entity = x["kind"], x["entity"]
    number = lambda i: F.conv(F.substring(x["stream"], 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")

    def scrambled(classes: list[str]) -> Column:
        def one(c: Column, i: Column) -> Column:
            out = F.when(F.lit(False), c)
            for chars in classes:
                out = out.when(F.lit(chars).contains(c), F.substring(F.lit(chars), number(i) % len(chars) + 1, F.lit(1)))
            return out.otherwise(c)
        return F.array_join(F.transform(F.split(entity, ""), one), "")

    ip = F.array_join(F.transform(F.split(entity, r"\."), lambda n, i: (
        F.when(x["longer"] > 0, 1 + number(i) % 254).when(F.length(n) == 3, 100 + number(i) % 156).when(F.length(n) == 2, 10 + number(i) % 90).otherwise(1 + number(i) % 9)).cast("string")), ".")
    phone = let(scrambled(_CODE[:1]), lambda d: F.concat(
        (2 + number(F.lit(40)) % 8).cast("string"), F.substring(d, 2, 2), (2 + number(F.lit(41)) % 8).cast("string"), F.substring(d, 5, 99)))
    card = let(scrambled(_CODE[:1]), lambda d: let(
        F.concat(F.substring(entity, 1, 1), F.substring(d, F.lit(2), F.length(entity) - 2)), lambda p: F.concat(p, _check_digit(p))))
    # a name keeps its ending, which in some languages says the gender
    more = F.substring(x["stream"], F.lit(90), x["longer"])
    more = F.when(entity.rlike("[а-яё]"), F.translate(more, "0123456789abcdef", "абвгдежзиклмнопр")).otherwise(
        F.translate(more, "0123456789", "ghiklmnopr"))
    name = F.concat(F.substring(scrambled(_NAME), F.lit(1), F.length(entity) - 2), more, F.substring(entity, -2, 2))
    return (F.when(kind == "ip", ip).when(kind == "phone", phone).when(kind == "card", card).when(kind == "name", name)
            .when(kind == "email", F.concat(scrambled(_CODE), more))
            .when(entity.rlike("^[0-9a-f]+$"), scrambled(_HEX)).otherwise(scrambled(_CODE)))


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid."""
    def worth(d: Column, i: Column) -> Column:
        n = F.coalesce(d.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 1, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))
    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), worth), F.lit(0), lambda a, n: a + n)
    return ((10 - total % 10) % 10).cast("string")


def given_name_map(key: str) -> dict[str, str]:
    """Each given name's stand-in: the next one of its group in an order that depends on the key."""
    out = {}
    for group in GIVEN_NAMES:
        order = sorted(group, key=lambda n: hashlib.sha256(f"{key}|{n}".encode()).digest())
        out |= dict(zip(order, order[1:] + order[:1], strict=True))
    return out


def written(part: Column, stand_in: Column, given: Column) -> Column:
    """A mention with its surrogate: separators and capitals as they were."""
    body = part["body"]
    cased = F.array_join(F.zip_with(F.split(body, ""), F.split(stand_in, ""), lambda o, s: F.when(
        (o == F.upper(o)) & (o != F.lower(o)), F.upper(s)).otherwise(s)), "")
    placed = F.aggregate(
        F.split(body, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("out")),
        lambda s, c: F.struct(F.when(c.rlike(r"\d"), s["at"] + 1).otherwise(s["at"]).alias("at"),
                              F.concat(s["out"], F.when(c.rlike(r"\d"), F.substring(stand_in, s["at"], F.lit(1))).otherwise(c)).alias("out")))["out"]
    first = F.trim(part["head"])
    head = F.when(part["kind"].isin("name", "given") & (first != ""),
                  F.replace(part["head"], first, F.coalesce(F.try_element_at(given, first), first))).otherwise(part["head"])
    return F.concat(head, F.when(body == "", "").when(part["kind"].isin("phone", "card"), placed).otherwise(cased), part["tail"])


def clashing(entities: DataFrame) -> DataFrame:
    """Entities whose surrogate is also that of an earlier one, or is itself a real entity (its own included)."""
    first = entities.groupBy("kind", "stand_in").agg(F.min(F.struct("attempt", "entity"))["entity"].alias("first"), F.count("*").alias("n"))
    shared = entities.join(first.where("n > 1"), ["kind", "stand_in"]).where("entity <> first").select("kind", "entity")
    real = entities.select("kind", F.col("entity").alias("stand_in")).join(entities.withColumnRenamed("entity", "own"), ["kind", "stand_in"]).select("kind", F.col("own").alias("entity"))
    return shared.union(real).distinct()


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """Entities (kind, entity) whose first surrogate clashes, with one that doesn't."""
    spark = entities.sparkSession
    current = entities.select("kind", "entity", F.lit(0).alias("attempt"), surrogate(F.col("kind"), F.col("entity"), F.lit(0), key).alias("stand_in"))
    while True:
        path = new_folder(spark, "surrogates")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        again = clashing(current).withColumn("again", F.lit(1))
        folder = new_folder(spark, "clashes")
        again.write.parquet(folder)
        again = spark.read.schema(again.schema).parquet(folder)
        if again.isEmpty():
            return current.where("attempt > 0").select("kind", "entity", "stand_in")
        attempt = F.col("attempt") + F.coalesce("again", F.lit(0))
        current = current.join(again, ["kind", "entity"], "left").select(
            "kind", "entity", attempt.alias("attempt"),
            F.when(F.col("again").isNull(), F.col("stand_in")).otherwise(surrogate(F.col("kind"), F.col("entity"), attempt, key)).alias("stand_in"))


def replace_private_data(docs: DataFrame, key: str, text: str = "text", counts: str | None = None) -> DataFrame:
    """The documents with every found entity in ``text`` replaced; all other columns as they were.

    ``key``: a secret; the same key gives the same surrogates for the same table. ``counts``: name of an
    added column with the number of entities found (a column of that name is replaced). Null texts stay
    null. The texts are read twice: entities are gathered first, so that clashing surrogates can be drawn again.
    Only the few redrawn ones are joined back, by checksum of the texts that mention them.
    """
    spark = docs.sparkSession
    found = (docs.select(column(docs, text).alias("text")).withColumn("people", people_in(F.col("text")))
             .withColumn("found", F.regexp_extract_all("text", entity_pattern(F.col("people")), 0)).where(F.size("found") > 0))
    mentions = (found.select(F.md5("text").alias("of"), F.explode(F.array_distinct("found")).alias("mention"))
                .select("of", parts_of(F.col("mention")).alias("part"))
                .where(~F.col("part.kind").isin("given", "other")).select("of", "part.kind", identity(F.col("part")).alias("entity")))
    path = new_folder(spark, "mentions")
    mentions.write.parquet(path)
    mentions = spark.read.parquet(path)
    others = redrawn(mentions.select("kind", "entity").distinct(), key)
    path = new_folder(spark, "redrawn")
    fixes = (mentions.join(others, ["kind", "entity"]).distinct().groupBy("of")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "entity"), "stand_in"))).alias("__redrawn")))
    fixes.write.parquet(path)
    fixes = spark.read.schema(fixes.schema).parquet(path).withColumnRenamed("of", "__of")

    given = F.create_map(*[F.lit(x) for pair in given_name_map(key).items() for x in pair])
    source = column(docs, text)

    def replaced(mention: Column) -> Column:
        return let(parts_of(mention), lambda part: let(identity(part), lambda entity: let(
            F.coalesce(F.try_element_at("__redrawn", F.concat_ws("|", part["kind"], entity)),
                       surrogate(part["kind"], entity, F.lit(0), key)), lambda stand_in: written(part, stand_in, given))))

    joined = (docs.withColumn("__people", people_in(source))
              .withColumn("__found", F.regexp_extract_all(source, entity_pattern(F.col("__people")), 0))
              .withColumn("__of", F.when(F.size("__found") > 0, F.md5(source))).join(fixes, "__of", "left"))
    between = F.split(column(joined, text), entity_pattern(F.col("__people")), -1)
    new = F.when(F.size("__found") > 0, F.array_join(F.flatten(F.zip_with(
        between, F.transform("__found", replaced), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")).otherwise(column(joined, text))
    out = [(new if c == text else column(joined, c)).alias(c) for c in docs.columns if counts is None or c.lower() != counts.lower()]
    if counts:
        out.append(F.greatest(F.size(F.filter("__found", lambda m: kind_of(m) != "other")), F.lit(0)).alias(counts))
    return joined.select(*out)


def documents_without_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets, and how many it had.

    The key comes from the setting ``turnstile.surrogates.key``; without one it is a fixed public text.
    """
    key = spark.conf.get("turnstile.surrogates.key", "not a secret")
    return replace_private_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"), key, counts="n_replaced")
