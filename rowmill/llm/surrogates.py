"""Replacing personal data by surrogates of the same kind and form.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment card numbers,
social security numbers, secrets behind a word such as ``token`` or ``password``,
and names behind a title or ``my name is``, with all other mentions of them or of a part of them in the same document.
Every character is replaced by one of its class, chosen by a keyed digest of the
whole entity: mentions of one entity stay one entity in any spelling, card
numbers keep their issuer digit and a right check digit, addresses stay valid,
titles, and with them gender, stay, and names keep their script. Surrogates that
meet each other or a real entity are drawn again until all are distinct.

Defined results: a null text stays null; repeated rows change alike; a text
without personal data is returned as it is; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup
from rowmill.session import work_root

_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_CARD = r"(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\w-])"
_PHONE = r"(?<![\w+])\+?\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)"
# Without a country: (212) 555-0199, 212-555-0199, 030 1234567, 01 23 45 67 89.
_NATIONAL = (
    r"(?<![\w+])\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])|(?<![\w+.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])"
    r"|(?<![\w+.-])0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}(?![\w-])|(?<![\w+.-])0\d(?:[ .-]\d{2}){4}(?![\w-])"
)
_SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
# Looking back for a word tries every length at each place, so the cheap look ahead comes first here and in ``_NAME``.
_SECRET = r"(?<![\w/+-])(?=[A-Za-z0-9_/+-]{12})(?i:(?<=(?:token|secret|password|passwd|api_?key)[\"']? {0,2}[=:] {0,2}[\"']?)[A-Za-z0-9_/+-]{12,}+)"
_FULL_NAME = r"\A\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?\z"
_NAME = r"(?=\p{Lu}\p{Ll})(?<=\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Señor|Señora|Sra|Г-н|Г-жа|[Mm]y name is)\.? )\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
KINDS = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": f"{_PHONE}|{_NATIONAL}", "social": _SOCIAL, "secret": _SECRET, "name": _NAME}
# Most places in a text cannot start a number, so its forms are tried only where one can.
_NUMBER = r"(?=[\d+(])(?:" + "|".join(KINDS[kind] for kind in ("ip", "card", "phone", "social")) + ")"
PERSONAL = f"{_EMAIL}|{_NUMBER}|{_SECRET}|{_NAME}"
# A secret or a name stands behind one of these.
_SECRET_SIGNS = ["token", "secret", "passw", "api"]
_NAME_SIGNS = ["Mr", "Ms", "Dr", "Herr", "Frau", "Mme", "Señor", "Sra", "Г-н", "Г-жа", "y name is"]
MOST_ATTEMPTS = 200

# Characters of each class that a surrogate draws from.
_CONSONANTS, _VOWELS = "bdfgklmnprstvz", "aeiou"
_CYRILLIC_CONSONANTS, _CYRILLIC_VOWELS = "бвгдзклмнпрст", "аеиоу"


def _holds_personal_data(text: Column) -> Column:
    """Whether ``text`` has a match of ``PERSONAL``: each pattern runs only on texts with a sign of it."""
    low = F.lower(text)
    number = text.rlike("[0-9]") & text.rlike(_NUMBER)
    email = text.contains("@") & text.rlike(_EMAIL)
    secret = reduce(Column.__or__, [low.contains(s) for s in _SECRET_SIGNS]) & text.rlike(_SECRET)
    name = reduce(Column.__or__, [text.contains(s) for s in _NAME_SIGNS]) & text.rlike(_NAME)
    return F.coalesce(number | email | secret | name, F.lit(False))


def _valid_number(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _kind(value: Column) -> Column:
    """What ``value``, a match of ``PERSONAL``, is; null for a card number with a wrong check digit."""
    digits = F.regexp_replace(value, r"\D", "")
    card = value.rlike(rf"\A(?:{_CARD})\z")
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(rf"\A(?:{_IP})\z"), "ip")
        .when(card & _valid_number(digits), "card")
        .when(value.rlike(r"\A\+") | value.rlike(r"\A\d{1,3}[ .-]?\(") | value.rlike(rf"\A(?:{_NATIONAL})\z"), "phone")
        .when(value.rlike(rf"\A{_SOCIAL}\z"), "social")
        .when(card | value.rlike(r"\A\d{15,16}\z"), None)
        .when(value.rlike(_FULL_NAME), "name")
        .otherwise("secret")
    )


def _canonical(value: Column, kind: Column) -> Column:
    """The same text for all spellings of one entity."""
    return F.when(kind.isin("phone", "card", "social"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _draw(digest: Column, place: Column, count: int) -> Column:
    """A number below ``count`` from the two hex digits of ``digest`` at ``place``."""
    return F.pmod(F.conv(digest.substr(F.pmod(place * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int"), F.lit(count))


def _pick(chars: str, digest: Column, place: Column) -> Column:
    return F.lit(chars).substr(_draw(digest, place, len(chars)) + 1, F.lit(1))


def surrogate(canonical: Column, kind: Column, attempt: Column, secret_key: str) -> Column:
    """The surrogate of an entity, in its canonical spelling."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(secret_key), kind, canonical, attempt.cast("string")), 512)

    def replaced(c: Column, i: Column) -> Column:
        even = F.pmod(i, F.lit(2)) == 0
        return (
            F.when((kind == "secret") & c.rlike("[0-9a-f]"), _pick("0123456789abcdef", digest, i))
            .when(c.rlike("[0-9]"), _pick("0123456789", digest, i))
            .when(c.rlike(r"\p{IsCyrillic}"), F.when(even, _pick(_CYRILLIC_CONSONANTS, digest, i)).otherwise(_pick(_CYRILLIC_VOWELS, digest, i)))
            .when(c.rlike(r"\p{L}"), F.when(even, _pick(_CONSONANTS, digest, i)).otherwise(_pick(_VOWELS, digest, i)))
            .otherwise(c)
        )

    def spelled(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), replaced), "")

    # Each few attempts add a character where the length is free, so that short entities never run out of surrogates.
    more = F.when(kind.isin("email", "name", "secret"), F.floor(attempt / 4).cast("int")).otherwise(0)
    canonical = F.concat(F.repeat(F.when(kind == "name", F.left(canonical, F.lit(1))).otherwise("a"), more), canonical)
    ending = F.regexp_extract(canonical, r"\.[^.]*\z", 0)
    address = F.concat(spelled(F.regexp_replace(canonical, r"\.[^.]*\z", "")), ending)
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(digest, i, 223) + 1).cast("string")), ".")
    # The last digit is the one of ten that makes the whole number valid.
    body = F.concat(canonical.substr(F.lit(1), F.lit(1)), spelled(canonical.substr(F.lit(2), F.length(canonical) - 2)))
    card = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _valid_number)[0]
    return F.when(kind == "email", address).when(kind == "ip", octets).when(kind == "card", card).otherwise(spelled(canonical))


def distinct_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """``kind, canonical, surrogate`` for distinct ``kind, canonical``; no two alike and none a real entity.

    Fails if a kind of fixed length has more entities than its form has surrogates for.
    """
    made = entities.withColumn("attempt", F.lit(0))
    while True:
        made = made.withColumn("surrogate", surrogate(F.col("canonical"), F.col("kind"), F.col("attempt"), secret_key)).checkpoint()
        # The first entity of a colliding group keeps its surrogate, unless that is a real entity.
        owners = made.groupBy("kind", "surrogate").agg(F.min("canonical").alias("owner"), F.count(F.lit(1)).alias("n"))
        real = made.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
        clashes = owners.join(real, ["kind", "surrogate"], "left").where("n > 1 or real").checkpoint()
        if clashes.isEmpty():
            return made.select("kind", "canonical", "surrogate")
        clash = made.join(clashes, ["kind", "surrogate"], "left")
        again = F.coalesce("real", F.lit(False)) | F.coalesce(F.col("owner") != F.col("canonical"), F.lit(False))
        made = clash.select("kind", "canonical", (F.col("attempt") + again.cast("int")).alias("attempt"))
        if not made.where(F.col("attempt") > MOST_ATTEMPTS).isEmpty():
            raise ValueError("too many distinct entities of one form to give each a surrogate of its own")


def _respelled(value: Column, new: Column, kind: Column) -> Column:
    """``new`` with the punctuation and the capitals of ``value``."""
    numbered = F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda a, c: F.when(
            c.rlike(r"\d"), F.struct(F.concat(a["text"], new.substr(a["next"], F.lit(1))).alias("text"), (a["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["next"].alias("next"))),
    )["text"]
    cased = F.when(kind == "name", F.initcap(new)).when((F.upper(value) == value) & (F.lower(value) != value), F.upper(new)).otherwise(new)
    return F.when(kind.isin("phone", "card", "social"), numbered).otherwise(cased)


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; adds ``n_replaced``. An input column of that name is replaced.

    ``n_replaced`` counts every mention that was replaced. Rows are told apart by ``doc_id``
    and text, so different texts under one id do not mix.
    """
    work_root(docs.sparkSession)
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.lit(" "), F.sha2(F.col("text").cast("binary"), 256))
    # Only these texts are shuffled; all others stay where they are read.
    held = docs.where(_holds_personal_data(F.col("text")))
    texts = held.select(key.alias("_rm_key"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias("found"))
    found = texts.where(F.size("found") > 0).select("_rm_key", F.posexplode("found").alias("place", "value"))
    found = found.withColumn("kind", _kind(F.col("value"))).checkpoint()
    values = found.where("kind is not null").select("value", "kind").distinct()
    values = values.withColumn("canonical", _canonical(F.col("value"), F.col("kind")))
    # Each word of a name has its own surrogate, so that a part of the name gets the matching part.
    words = F.when(F.col("kind") == "name", F.split("canonical", " ")).otherwise(F.array("canonical"))
    parts = values.select("value", "kind", F.posexplode(words).alias("part", "canonical"))
    made = distinct_surrogates(parts.select("kind", "canonical").distinct(), secret_key)
    whole = parts.join(made, ["kind", "canonical"]).groupBy("value", "kind").agg(F.sort_array(F.collect_list(F.struct("part", "surrogate"))).alias("parts"))
    spelled = whole.withColumn("surrogate", F.array_join("parts.surrogate", " ")).select(
        "value", _respelled(F.col("value"), F.col("surrogate"), F.col("kind")).alias("new")
    )
    changed = join_lookup(found.select("_rm_key", "place", "value"), spelled.checkpoint(), "value", "left").distinct()
    pieces = changed.groupBy("_rm_key").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("new", "value").alias("new")))).alias("_rm_new"),
        F.count("new").alias("_rm_count"),
        F.collect_set(F.when(F.col("new").isNotNull() & F.col("value").rlike(_FULL_NAME), F.struct("value", "new"))).alias("_rm_names"),
    )
    # Names found once are replaced wherever the document has them, also without a title.
    pairs = F.transform("_rm_names", lambda n: F.arrays_zip(F.split(n["value"], " ").alias("old"), F.split(n["new"], " ").alias("new")))
    pieces = pieces.withColumn("_rm_names", F.array_distinct(F.flatten(pairs)))
    joined = held.withColumn("_rm_key", key).join(pieces.where("_rm_count > 0"), "_rm_key", "left")

    def mention(name: Column) -> Column:
        return F.concat(F.lit(r"(?<![\p{L}\p{N}_])"), name["old"], F.lit(r"(?![\p{L}\p{N}_])"))

    gaps = F.split("text", PERSONAL, -1)
    mentions = F.aggregate("_rm_names", F.lit(0), lambda n, name: n + F.regexp_count(F.array_join(gaps, "\n"), mention(name)))
    gaps = F.transform(gaps, lambda gap: F.aggregate("_rm_names", gap, lambda t, name: F.regexp_replace(t, mention(name), name["new"])))
    text = F.array_join(F.zip_with(gaps, "_rm_new", lambda gap, new: F.concat(gap, F.coalesce(new["new"], F.lit("")))), "")
    # Named apart from ``text``, which the count must read as it was.
    changed = F.when(F.col("_rm_new").isNull(), F.col("text")).otherwise(text)
    joined = joined.withColumns({"_rm_text": changed, "_rm_total": F.coalesce(F.col("_rm_count") + mentions, F.lit(0))})
    columns = [c for c in docs.columns if c != "n_replaced"]
    changed = joined.select(*[F.col("_rm_text").alias("text") if c == "text" else F.col(c) for c in columns], F.col("_rm_total").alias("n_replaced"))
    others = docs.where(~_holds_personal_data(F.col("text")))
    return changed.union(others.select(*columns, F.lit(0).cast("long").alias("n_replaced")))
