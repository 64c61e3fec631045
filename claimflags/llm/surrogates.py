"""Replacing personal data and credentials with keyed, consistent surrogates."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import stored

# Titles by gender; a name is known by its title first.
MALE_TITLES = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)"
FEMALE_TITLES = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)"
OTHER_TITLES = r"(?:Dr|Prof|Доктор)"
TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? "
# A capitalised word, without the ending of "Lee's".
NAME_WORD = rf"(?!{TITLE})\p{{Lu}}(?:\p{{L}}|(?!'s\b)['-](?=\p{{L}}))++"
TITLED_NAME = rf"(?<![\p{{L}}\p{{N}}_@+])(?:{TITLE})+{NAME_WORD}(?: {NAME_WORD})?"
CAPITALISED = rf"(?<![\p{{L}}\p{{N}}_]){NAME_WORD}(?: {NAME_WORD})*+"
MALE, FEMALE = 1, 2
# A secret's name may go on after the last such word, as in "secret_key", and be quoted.
SECRET_WORD = r"(?i:password|passwd|secret|token|api[_-]?key)"
SECRET_NAME = rf"{SECRET_WORD}(?:(?!{SECRET_WORD})[\w-])*+[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"']?"
# "The secret: everybody knows" and "max_tokens: 4096" name no secret.
PLAIN_WORDS = r"(?i:secret|token)(?:s:|\w*+:\s{0,2}[^\s\"'\d]++(?![^\s\"']))"
NAMED_SECRET = rf"(?!{PLAIN_WORDS}){SECRET_NAME}[^\s\"']{{6,}}+"

# What marks each kind of entity but names; the first that fits decides. An account is an
# IBAN, a US social security number or an address of IP version 6.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "secret": rf"{NAMED_SECRET}|AKIA[0-9A-Z]{{16}}(?![0-9A-Za-z])",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
               r"|\d{3}-\d{2}-\d{4}(?![\d-])|(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{2,4}[ .-]\d{2,5}(?!\d)"
             r"|\+\d{1,3}(?:[ .-]?\d{2,5}){2,5}(?![.-]?\d)|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
}
# A secret's word may also end a longer name, as in "DB_PASSWORD".
ENTITY = r"(?<![\p{L}\p{N}_@+])(?:" + "|".join(KINDS.values()) + ")|" + NAMED_SECRET
# The part of an entity that stays: country code, variable name or key prefix.
KEPT = rf"^(?:\+\d{{1,3}}(?=[ .(-])|(?:{SECRET_NAME})?(?:AKIA(?=[0-9A-Z]{{16}}$))?)"

LATIN_SYLLABLES = "bar den fal gor hol kem lin mor nad pel rin sol tam ver wil zan".split()
CYRILLIC_SYLLABLES = "бар вен гол дор зим кал лин мор нов пет рад сол тар фед хол яр".split()
DOCUMENT = ["doc_id", "checksum"]


def kind_of(entity: Column) -> Column:
    """Kind of an entity that ``ENTITY`` found."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def identity_of(kind: Column, entity: Column) -> Column:
    """What two spellings share: a number's digits, a secret's value, else the lower case; hashed if long."""
    digits = F.regexp_replace(entity, r"\D", "")
    value = F.regexp_replace(entity, f"^{SECRET_NAME}", "")
    plain = (F.when(kind.isin("phone", "card"), digits).when(kind == "secret", value)
             .when(kind == "account", F.lower(F.translate(entity, " ", ""))).otherwise(F.lower(entity)))
    return F.concat(kind, F.lit(":"), F.when(F.length(plain) > 64, F.sha2(plain, 256)).otherwise(plain))


def _number(stream: Column, place: Column, below: int) -> Column:
    """A number under ``below`` from four hexadecimal digits of the key stream."""
    return F.conv(F.substring(stream, (place * 4) % 60 + 1, F.lit(4)), 16, 10).cast("int") % below


def _pick(stream: Column, place: Column, choices: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), _number(stream, place, len(choices)) + 1)


def _woven(pieces: Column, between: Column) -> Column:
    """The text of ``pieces`` with one element of ``between`` after each but the last."""
    return F.array_join(F.zip_with(pieces, between, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")


def _same_format(text: Column, stream: Column) -> Column:
    """Replace letters by letters and digits by digits, each by its rank among them."""
    def replaced(letter: Column, place: Column) -> Column:
        value = _number(stream, place, 26)
        hexadecimal = F.char(value % 6 + F.ascii(F.when(letter < "a", "A").otherwise("a")))
        return (F.when(letter.rlike("[0-9]"), (_number(stream, place, 10)).cast("string"))
                .when(letter.rlike("[a-fA-F]"), hexadecimal)
                .when(letter.rlike("[g-z]"), F.char(value + 97))
                .when(letter.rlike("[G-Z]"), F.char(value + 65)).otherwise(letter))

    ranked = F.split(F.regexp_replace(text, "[^0-9A-Za-z]", ""), "")  # one element for each letter
    return _woven(F.split(text, "[0-9A-Za-z]", -1), F.transform(ranked, replaced))


def titled_words(text: Column) -> Column:
    """The words of all titled names in lower case, the first of each with its title's gender."""
    def words(name: Column) -> Column:
        gender = (F.when(name.rlike(f"^{FEMALE_TITLES}\\b"), FEMALE)
                  .when(name.rlike(f"^{MALE_TITLES}\\b"), MALE).otherwise(0))
        return F.transform(
            F.split(F.lower(F.regexp_replace(name, f"^(?:{TITLE})+", "")), " "),
            lambda word, at: F.struct(word.alias("entity"), F.when(at == 0, gender).otherwise(0).alias("gender")))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0)), words))


def _name(word: Column, stream: Column, attempt: Column, gender: Column) -> Column:
    """A name in the word's script, its ending matching the gender."""
    def built(syllables: list[str], male: str, female: str, other: str) -> Column:
        ending = F.when(gender == MALE, male).when(gender == FEMALE, female).otherwise(other)
        stem = F.transform(F.sequence(F.lit(1), attempt.cast("int") + 3), lambda at: _pick(stream, at, syllables))
        return F.initcap(F.concat(F.array_join(stem, ""), ending))

    return (F.when(word.rlike(r"\p{IsCyrillic}"), built(CYRILLIC_SYLLABLES, "ан", "ина", "и"))
            .otherwise(built(LATIN_SYLLABLES, "on", "ina", "y")))


def key_stream(identity: Column, attempt: Column, key: str) -> Column:
    """The digits that a surrogate is drawn from. Give them a column, as every letter reads them."""
    return F.sha2(F.concat_ws("|", F.lit(key), identity, attempt.cast("string")), 256)


def surrogate(kind: Column, entity: Column, stream: Column, gender: Column, attempt: Column) -> Column:
    """The replacement of ``entity``, decided by its key stream, gender and attempt alone.

    Later attempts are longer, so that there is always room for one more. Numbers
    keep their length for eight attempts. Nothing of a secret's value stays.
    """
    kept = F.regexp_extract(entity, KEPT, 0)
    rest = F.substring(entity, F.length(kept) + 1, F.length(entity))
    longer = F.substring(stream, F.lit(1), attempt.cast("int") * 4)
    more_digits = F.translate(F.substring(stream, F.lit(1), attempt.cast("int") - 7), "abcdef", "012345")
    like_it = _same_format(
        F.when(kind == "email", F.substring_index(F.lower(entity), "@", 1))
        .when(kind == "secret", F.regexp_replace(rest, "[^0-9A-Za-z]", "x")).otherwise(rest), stream)
    return (F.when(kind == "email", F.concat(like_it, longer, F.lit("@"), _pick(stream, F.lit(14), [
                "example.com", "example.net", "example.org"])))
            .when(kind == "address", F.concat(F.concat_ws(".", F.lit("10"), *[
                _number(stream, F.lit(i), 256).cast("string") for i in (1, 2, 3)]), more_digits))
            .when(kind == "name", _name(entity, stream, attempt, gender))
            .otherwise(F.concat(kept, like_it, F.when(kind == "secret", longer).otherwise(more_digits))))


def settle_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Find for each identity the first attempt whose surrogate is its own.

    ``entities`` has ``kind``, ``identity``, ``gender`` and a ``sample`` spelling. A
    surrogate is refused if it is itself a real entity of the corpus, or if
    another identity has it already or bids for it in the same attempt and
    sorts first. Surrogates grow with the attempts until all have their own.
    """
    settled, waiting = None, entities
    for attempt in count():
        bids = (waiting.withColumn("attempt", F.lit(attempt))
                .withColumn("stream", key_stream(F.col("identity"), F.col("attempt"), key))
                .withColumn("alias", surrogate(F.col("kind"), F.col("sample"), F.col("stream"), F.col("gender"),
                                               F.col("attempt")))
                .withColumn("alias", identity_of(F.col("kind"), F.col("alias"))).drop("stream"))
        first = (bids.groupBy("alias").agg(F.min("identity").alias("identity"))
                 .join(entities.select(F.col("identity").alias("alias")), "alias", "left_anti"))
        if settled is not None:
            first = first.join(settled.select("alias"), "alias", "left_anti")
        won = stored(bids.join(first, ["alias", "identity"]), "surrogates_settled")
        settled = won if settled is None else settled.unionByName(won)
        waiting = stored(waiting.join(won.select("identity"), "identity", "left_anti"),
                         "surrogates_waiting")
        if waiting.isEmpty():
            return settled


def _capitalised(piece: Column) -> Column:
    return F.regexp_extract_all(piece, F.lit(CAPITALISED), F.lit(0))


def _renamed(piece: Column, known: Column) -> Column:
    """``piece`` with a surrogate for every word that is part of a known name."""
    def words(run: Column) -> Column:
        return F.array_join(F.transform(F.split(run, " "), lambda w: F.coalesce(known[F.lower(w)], w)), " ")

    return _woven(F.split(piece, CAPITALISED, -1), F.transform(_capitalised(piece), words))


def replace_personal_data(documents: DataFrame, key: str, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, card, account and phone numbers, secrets and names.

    An entity gets the same surrogate wherever it occurs, also in another
    spelling, and two entities never share one. Surrogates are of the same
    kind, keep country codes, titles and separators, and follow the script and
    gender of names. They depend on ``key``; without it they cannot be traced.

    A name is found by a title before it. Each of its words has a surrogate of
    its own, which also replaces the capitalised word in the rest of the
    document, so that "Mr. Bo Lee", "Dr Lee" and "Lee" stay one person.

    Returns one row per input row: ``doc_id``, the clean ``text`` and
    ``n_replaced``, where adjacent words of names count once. A null text stays null and an empty one
    empty; time grows with a text's length only. Null and repeated ids are
    ordinary. Other columns are ignored; an empty table gives an empty result.
    """
    texts = (documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
             .withColumn("checksum", F.xxhash64("text")))
    matches = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    others = F.transform(matches, lambda m: F.struct(m.alias("entity"), F.lit(None).cast("int").alias("gender")))
    found = stored(texts.select(*DOCUMENT, F.explode(F.array_distinct(
        F.concat(others, titled_words(F.col("text"))))).alias("found")).select(*DOCUMENT, "found.*").distinct()
        .withColumn("kind", F.when(F.col("gender").isNull(), kind_of(F.col("entity"))).otherwise("name"))
        .withColumn("identity", identity_of(F.col("kind"), F.col("entity"))), "surrogates_found")
    entities = stored(found.groupBy("kind", "identity").agg(
        F.min("entity").alias("sample"), F.bit_or("gender").alias("gender")), "surrogates_entities")
    settled = stored(settle_surrogates(entities, key).select("identity", "gender", "attempt"), "surrogates")
    replaced = (found.drop("gender").join(settled, "identity")
                .withColumn("stream", key_stream(F.col("identity"), F.col("attempt"), key))
                .withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("stream"),
                                                   F.col("gender"), F.col("attempt")))
                .groupBy("doc_id", "checksum")
                .agg(F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("known"),
                     F.max(F.col("kind") == "name").alias("named")))
    # Merged at any size, so that a run's plan and cost do not jump as the table grows.
    joined = texts.join(replaced.hint("merge"), texts["doc_id"].eqNullSafe(replaced["doc_id"])
                        & (texts["checksum"] == replaced["checksum"]), "left")
    known, pieces = F.col("known"), F.split("text", ENTITY, -1)
    surrogates = F.transform(matches, lambda m: known[m])
    names = F.filter(F.flatten(F.transform(pieces, _capitalised)), lambda run: F.exists(
        F.split(run, " "), lambda w: known[F.lower(w)].isNotNull()))
    clean = (F.when(known.isNull(), F.col("text"))
             .when(F.col("named"), _woven(F.transform(pieces, lambda piece: _renamed(piece, known)), surrogates))
             .otherwise(_woven(pieces, surrogates)))
    n_replaced = (F.when(known.isNull(), 0).when(F.col("named"), F.size(matches) + F.size(names))
                  .otherwise(F.size(matches)))
    return joined.select(texts["doc_id"], clean.alias("text"), n_replaced.cast("long").alias("n_replaced"))
