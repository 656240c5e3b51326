"""Personal data in documents replaced by surrogates of the same kind and format.

Found are e-mail addresses, phone and card numbers, IP addresses and names behind a
title. Each distinct one gets a replacement derived from a secret key: digits stay
digits, letters stay letters of the same script and case, titles and with them the
gender stay, and Latin given names are replaced by other given names of that gender. A name found behind a
title is replaced in the whole document, also without the title. The same name or
number gets the same surrogate everywhere, also in another notation. Surrogates that
meet each other, or a real value, are drawn again, so different values stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.native import filled, once, written
from hostlens.sources.tables import table

FEMALE = ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia")
MALE = ("Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Simon")
#: Letters to draw from for each script but the Latin one: capitals, and small letters where the script has them.
SCRIPTS = {
    "Cyrillic": ("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "абвгдежзиклмнопрстуфхцчшэюя"),
    "Greek": ("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "αβγδεζηθικλμνξοπρστυφχψω"),
    "Hebrew": ("אבגדהוזחטיכלמנסעפצקרשת",) * 2,
    "Arabic": ("ابتثجحخدذرزسشصضطظعغفقكلمنهوي",) * 2,
    "Devanagari": ("कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह",) * 2,
    "Hangul": ("가나다라마바사아자차하김이박최정강조윤장임한오서신권황안송류전홍",) * 2,
    "Hiragana": ("あいうえおかきくけこさしすせそたちつてとなにのはひふまみむもやゆよらりるれ",) * 2,
    "Katakana": ("アイウエオカキクケコサシスセソタチツテトナニノハヒフマミムモヤユヨラリルレ",) * 2,
    "Han": ("王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许邓冯韩曹田中山本木村小川文明华玉春秋",) * 2,
}
FEMALE_TITLES, MALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra", "Mr|Herrn|Herr|Monsieur|Señor|Sr"
TITLES = rf"\b(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof|Professor)\.? )+"
#: One given name or surname in any script, with inner capitals, hyphens and apostrophes, but no possessive s.
NAME = r"[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}]*+(?:['’-](?!s\b)[\p{L}\p{M}]++)*+"
_BETWEEN = r"(?:\p{Lu}\. ?)*(?:(?:von|van|zu|de|der|den|del|di|da|du|la|le|el|al|bin|ten|ter) )*"
TITLED = rf"{TITLES}{_BETWEEN}{NAME}(?: {_BETWEEN}{NAME}){{0,2}}"
#: Phone numbers: with a plus sign and 8 to 15 digits; three, three and four digits; or a leading zero and parts, but no date.
PHONE = "|".join([
    r"(?<![\w+])\+\d(?:[ ./-]?\(?\d\)?(?:(?<=\)) )?){7,14}(?!\d)",
    r"(?:(?<![\w.,/:+-])1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?<![\w.,/:+-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d]|[.,:/-]\d)",
    r"(?<![\w.,/:+-])(?!\d\d[ ./-]\d\d[ ./-](?:19|20)\d\d(?!\d))"
    r"(?:\(0\d{1,4}\) ?|0\d{2,4}[ ./-]|0\d[ .-](?=(?:[ .-]?\d){7}))\d(?:[ ./-]?\d){5,9}(?!\d)",
])
#: What stays of a phone number: the country code, and the zero or one dialled before national numbers.
PHONE_PREFIX = (r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ ./-]?(?:\(0\))?"
                r"|1[ .-]?(?=\(?\d{3}\)?[ .-])|(?!\(0\d\d\)[ .-]?\d{3}-\d{4}$)\(?0)")
#: One alternative per kind: e-mail, IP address, card number, phone number. Names differ by document.
PATTERN = "|".join([
    r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    PHONE,
])


def _people(text: Column) -> Column:
    """The names behind titles, longest first: size (negative), name, and role (family, female, male or given)."""
    def named(titled: Column) -> Column:
        title = F.regexp_extract(titled, TITLES, 0)
        role = (F.when(title.rlike(rf"\b(?:{FEMALE_TITLES})\b"), "female").when(title.rlike(rf"\b(?:{MALE_TITLES})\b"), "male")
                .otherwise("given"))
        names = F.regexp_extract_all(F.regexp_replace(F.regexp_replace(titled, TITLES, ""), r"\b\p{Lu}\. ?", ""), F.lit(NAME), F.lit(0))
        return once(names, lambda names: F.transform(names, lambda name, k: F.struct(
            (-F.length(name)).alias("size"), name.alias("name"), F.when(k == F.size(names) - 1, "family").otherwise(role).alias("role"))))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0))), named))))


def _pattern(names: Column, whole: bool = False) -> Column:
    """What to replace in a document with these ``names``, joined by bars; ``whole`` takes neighbouring names together."""
    one = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), names, F.lit(r")(?![\p{L}\p{M}])"))
    more = F.concat(F.lit("(?: "), one, F.lit(")*")) if whole else F.lit("")
    return F.when(names == "", F.lit(PATTERN)).otherwise(F.concat(F.lit(PATTERN + "|"), one, more))


def _found(text: Column) -> Column:
    """names (joined by bars), n_places, and all_found in order; names there have their role and a colon before them."""
    def search(people: Column) -> Column:
        def role(value: Column) -> Column:
            return F.get(F.filter(people, lambda p: p["name"] == value), F.lit(0))["role"]

        return once(F.array_join(F.array_distinct(people["name"]), "|"), lambda names: F.struct(
            names.alias("names"), F.size(F.regexp_extract_all(text, _pattern(names, True), F.lit(0))).alias("n_places"),
            F.transform(F.regexp_extract_all(text, _pattern(names), F.lit(0)),
                        lambda value: F.concat_ws(":", role(value), value)).alias("all_found")))

    return once(_people(text), search)


def _kind(found: Column) -> Column:
    return (F.when(found.contains(":"), F.substring_index(found, ":", 1)).when(found.contains("@"), "email").when(found.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "ip")
            .when(found.rlike(r"^(?:\d{4}[ -]?){4}$"), "card").otherwise("phone"))


def _identity(found: Column, kind: Column) -> Column:
    """What all notations of one value share."""
    digits = F.regexp_replace(found, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(found, PHONE_PREFIX, ""), r"\D", "")
    return (F.when(kind == "phone", national).when(kind == "card", digits).otherwise(F.lower(F.substring_index(found, ":", -1))))


def _surrogate(found: Column, kind: Column, identity: Column, key: str, attempt: Column) -> Column:
    """A replacement in the notation of ``found``, drawn from the key, the identity and the attempt."""
    def draw(place: Column, below: int | Column) -> Column:
        return F.pmod(F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), kind, identity, attempt, place), 256), 1, 12),
                             16, 10).cast("long"), F.lit(below)).cast("int")

    def letter(char: Column, place: Column) -> Column:
        drawn = F.when(char.rlike(r"\d"), draw(place, 10).cast("string"))
        for script, (upper, lower) in SCRIPTS.items():
            drawn = drawn.when(char.rlike(rf"\p{{Is{script}}}"), F.substring(
                F.when(char.rlike(r"\p{Lu}"), F.lit(upper)).otherwise(F.lit(lower)), draw(place, len(upper)) + 1, F.lit(1)))
        return (drawn.when(char.rlike(r"\p{Lu}"), F.char(draw(place, 26) + 65))
                .when(char.rlike(r"\p{L}"), F.char(draw(place, 26) + 97)).otherwise(char))

    def rewritten(text: Column) -> Column:
        """Each character by its place from the end, where notations of a number agree."""
        size = F.length(F.regexp_replace(text, r"[^\p{L}\d]", ""))
        chars = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: letter(
            F.substring(text, i, F.lit(1)), (F.length(F.regexp_replace(F.substring(text, i, F.length(text)), r"[^\p{L}\d]", ""))).cast("string")))
        return F.when(size > 0, F.array_join(chars, "")).otherwise(text)

    # Each further attempt joins one more given name, and every fourth makes letters longer, so that none run out.
    again, both = attempt.cast("int"), FEMALE + MALE
    longer = F.repeat(F.lit("a"), F.floor(again / 4).cast("int"))
    domain_end = F.regexp_extract(found, r"\.[^.]*$", 0)
    email = F.concat(rewritten(F.concat(longer, F.substring(found, F.lit(1), F.length(found) - F.length(domain_end)))), domain_end)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (draw(i.cast("string"), 254) + 1).cast("string")), ".")
    # Every 16th attempt makes a number one digit longer, in case all of its length are taken.
    phone = F.concat(F.regexp_extract(found, PHONE_PREFIX, 0), rewritten(F.concat(
        F.regexp_replace(found, PHONE_PREFIX, ""), F.repeat(F.lit("0"), F.floor(again / 16).cast("int")))))
    name = F.substring_index(found, ":", -1)
    others = F.filter(F.when(kind == "female", F.lit(list(FEMALE))).when(kind == "male", F.lit(list(MALE))).otherwise(F.lit(list(both))),
                      lambda other: F.lower(other) != identity)
    given = F.array_join(F.transform(F.sequence(F.lit(0), again), lambda k: F.element_at(
        others, draw(F.concat(F.lit("given"), k.cast("string")), F.size(others)) + 1)), "-")
    # Further letters repeat the last one, so they are of its script.
    family = rewritten(F.concat(name, F.repeat(F.right(name, F.lit(1)), F.floor(again / 4).cast("int"))))
    return (F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "phone", phone)
            .when(kind == "card", rewritten(found)).when((kind == "family") | ~name.rlike(r"^\p{IsLatin}"), family).otherwise(given))


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """found and surrogate for each distinct value of the column ``found``."""
    kind = _kind(F.col("found"))
    known = written(found.select("found").distinct().select(
        "found", kind.alias("kind"), _identity(F.col("found"), kind).alias("identity")), "personal-data")
    real = known.where(~F.col("kind").isin("female", "male", "given")).select("kind", F.col("identity").alias("drawn")).distinct()
    attempts = known.select("kind", "identity").distinct().withColumn("attempt", F.lit(0))
    while True:
        # Notations of a value differ in their format alone, so each is drawn the same.
        drawn = written(known.join(attempts, ["kind", "identity"]).withColumn("surrogate", _surrogate(
            F.col("found"), F.col("kind"), F.col("identity"), key, F.col("attempt").cast("string")))
            .withColumn("drawn", _identity(F.col("surrogate"), F.col("kind"))), "surrogates")
        owners = drawn.groupBy("kind", "drawn").agg(F.min("identity").alias("owner"), F.max("identity").alias("other"))
        again = (drawn.join(owners.where("owner <> other"), ["kind", "drawn"]).where("identity <> owner")
                 .select("kind", "identity")
                 .unionByName(drawn.join(real, ["kind", "drawn"], "left_semi").select("kind", "identity")).distinct())
        again = written(again.withColumn("more", F.lit(1)), "surrogates-to-redraw")
        if again.isEmpty():
            return drawn.select("found", "surrogate")
        attempts = drawn.select("kind", "identity", "attempt").distinct().join(again, ["kind", "identity"], "left").select(
            "kind", "identity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; __n_replaced counts the places.

    Text without any stays as it is, null included; equal texts stay equal. The
    searched documents are written once, so only those with personal data are shuffled.
    """
    text_key = F.md5(filled(F.col("text")))
    searched = written(docs.withColumn("__own", _found(F.col("text"))), "searched-documents")
    with_data = F.coalesce(F.size("__own.all_found") > 0, F.lit(False))
    places = written(
        searched.where(with_data).select(text_key.alias("text_key"), F.col("__own").alias("own")).distinct()
        .select("text_key", "own.names", "own.n_places", F.posexplode("own.all_found").alias("place", "found")), "personal-data-places")
    replaced = written(
        places.join(surrogate_table(places, key), "found").groupBy("text_key", "names", "n_places")
        .agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("sorted"))
        .select(F.col("text_key").alias("__text_key"), F.col("names").alias("__names"), F.col("n_places").alias("__n_places"),
                F.col("sorted.surrogate").alias("__surrogates")), "replacements")
    rebuilt = F.array_join(F.zip_with(F.split(F.col("text"), _pattern(F.col("__names")), -1), F.col("__surrogates"),
                                      lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    changed = (searched.where(with_data).join(replaced, text_key == F.col("__text_key"))
               .select(*(rebuilt.alias(c) if c == "text" else c for c in docs.columns), F.col("__n_places").alias("__n_replaced")))
    return searched.where(~with_data).select(*docs.columns, F.lit(0).alias("__n_replaced")).unionByName(changed)


def surrogates_job(spark: SparkSession, data_dir: str, key: str = "hostlens") -> DataFrame:
    """The documents table without personal data: doc_id, n_replaced and text. Pass a secret ``key`` of your own."""
    return with_surrogates(table(spark, data_dir, "documents").select("doc_id", "text"), key).select(
        "doc_id", F.greatest("__n_replaced", F.lit(0)).alias("n_replaced"), "text")
