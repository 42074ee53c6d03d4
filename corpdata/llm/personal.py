"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, IPv4 addresses, e-mail names and dates are found,
validated, and replaced by other values of the same format.  The replacement is
a permutation drawn from a secret key by a Feistel network: two halves of the
value take turns in shifting each other by a keyed hash.  Equal values get equal
pseudonyms in all documents, different values get different ones, and who holds
the key can undo it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import let
from corpdata.sources.tables import read_table

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
CARD = r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]|\.[0-9])"
IPV4 = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"
DATE = r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w/-]|\.[0-9])"
_DIGIT = "[ ().-]{0,2}[0-9]"  # written out for each digit below, as look-behinds take no repeated groups
_PHONE_START = r"(?<![\w+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})"
_KNOWN_LENGTHS = "|".join((
    "(?:45|47|65)" + _DIGIT * 8, "(?:27|31|33|34|41|48|61|351|420)" + _DIGIT * 9, "(?:1|7|30|44|52|90|91)" + _DIGIT * 10,
    "32[ ().-]{0,2}4[ ().-]{0,2}[5-9]" + _DIGIT * 7, "32(?![ ().-]{0,2}4[ ().-]{0,2}[5-9])" + _DIGIT * 8))
"""Country codes whose numbers have a fixed length, with that many digits."""
PHONE = (rf"(?:{_PHONE_START}(?:[ .-]?[0-9]{{2,4}}){{2,4}}(?![\w-])(?<=\+(?:{_KNOWN_LENGTHS}))"
         # others have 15 digits at most and end before an address or a date
         rf"|{_PHONE_START}(?:[ .-]?[0-9]{{2,4}}){{2}}(?:[ .-]?(?!{IPV4}|{DATE})[0-9]{{2,4}}){{0,2}}(?![\w-])"
         rf"(?<=\+[0-9]{_DIGIT * 5}{f'(?:{_DIGIT})?' * 9}))")
ANY = "|".join((EMAIL, IPV4, DATE, PHONE, CARD))

ROUNDS = 8
FIRST_DAY = "1900-01-01"
DAYS = 73049
"""Days from 1900 to 2099, the dates that are replaced."""


def _hash(key: str, half: Column, turn: int) -> Column:
    """A keyed number below 2**60."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}|{turn}|"), half.cast("string")), 256), 1, 15), 16, 10).cast("long")


def permute_number(value: Column, low: int | Column, high: int | Column, key: str) -> Column:
    """A keyed permutation of the numbers below ``low * high``."""
    def turn(v: Column, k: int) -> Column:
        # two numbers a, b with v = a * low + b take turns
        if k == ROUNDS:
            return v
        a, b = F.floor(v / low).cast("long"), v % low
        moved = (F.pmod(a + _hash(key, b, k), F.lit(high)) * low + b if k % 2 == 0
                 else a * low + F.pmod(b + _hash(key, a, k), F.lit(low)))
        return let(moved, lambda x: turn(x, k + 1))
    return turn(value, 0)


def permute_text(text: Column, key: str) -> Column:
    """A keyed permutation of texts of one format: digits stay digits, letters stay letters of their case."""
    def shift(half: Column, other: Column, k: int) -> Column:
        noise = F.sha2(F.concat(F.lit(f"{key}|{k}|"), F.length(half).cast("string"), F.lit("|"), other), 512)

        def moved(n: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                by = F.conv(F.substr(n, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
                code = F.ascii(c)

                def within(first: str, size: int) -> Column:
                    return F.char(F.lit(ord(first)) + (code - ord(first) + by) % size)
                return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                        .when(c.between("A", "Z"), within("A", 26)).otherwise(c))
            return F.array_join(F.transform(F.split(half, ""), one), "")
        return let(noise, moved)

    def turn(pair: Column, k: int) -> Column:
        if k == ROUNDS:
            return F.concat(pair["a"], pair["b"])
        nxt = (F.struct(shift(pair["a"], pair["b"], k).alias("a"), pair["b"].alias("b")) if k % 2 == 0
               else F.struct(pair["a"].alias("a"), shift(pair["b"], pair["a"], k).alias("b")))
        return let(nxt, lambda p: turn(p, k + 1))

    half = F.ceil(F.length(text) / 2).cast("int")
    return turn(F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b")), 0)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""
    chars = F.split(form, "")
    return F.aggregate(chars, F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.struct(
        F.concat(s["out"], F.when(c.between("0", "9"), F.substr(digits, s["next"], F.lit(1))).otherwise(c)).alias("out"),
        F.when(c.between("0", "9"), s["next"] + 1).otherwise(s["next"]).alias("next")), lambda s: s["out"])


def _check_digit(body: Column) -> Column:
    """The Luhn digit that makes ``body`` and it a valid card number."""
    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))),
        F.lit(0), lambda a, b: a + b)
    return ((F.lit(10) - total % 10) % 10).cast("string")


def _card(found: Column, key: str) -> Column:
    def valid(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        # the first digit names the card scheme and stays
        new = let(F.concat(F.substr(body, F.lit(1), F.lit(1)), permute_text(F.substr(body, F.lit(2)), key + "card")),
                  lambda b: F.concat(b, _check_digit(b)))
        good = (_check_digit(body) == F.right(digits, F.lit(1))) & (F.length(F.replace(digits, F.lit("0"))) > 0)
        return F.when(good, _refill(found, new)).otherwise(found)
    return let(_digits(found), valid)


def _phone(found: Column, key: str) -> Column:
    country = F.regexp_extract(found, r"^\+[0-9]{1,3}", 0)
    rest = F.substr(found, F.length(country) + 1)
    return F.concat(country, _refill(rest, permute_text(_digits(rest), key + "phone")))


def _ipv4(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    new = let(permute_number(number, 65536, 65536, key + "ip"), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.array_max(parts) < 256, new).otherwise(found)


def _email(found: Column, key: str) -> Column:
    return F.concat(permute_text(F.substring_index(found, "@", 1), key + "mail"), F.lit("@"), F.substring_index(found, "@", -1))


def _date(found: Column, key: str) -> Column:
    iso, mark = found.rlike("^[0-9]{4}-"), F.substr(found, F.lit(3), F.lit(1))
    day = F.when(iso, F.try_to_date(found, "yyyy-MM-dd")).otherwise(
        F.try_to_date(F.translate(found, "./", "--"), "dd-MM-yyyy"))
    low, high = 271, 270  # the smallest such product above DAYS

    def walk(n: Column) -> Column:
        # outside the range of days the permutation goes on until it is back inside
        return F.aggregate(F.sequence(F.lit(0), F.lit(low * high - DAYS)), permute_number(n, low, high, key + "date"),
                           lambda x, _: F.when(x < DAYS, x).otherwise(permute_number(x, low, high, key + "date")))

    def written(new: Column) -> Column:
        return F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(
            F.concat_ws("", F.date_format(new, "dd"), mark, F.date_format(new, "MM"), mark, F.date_format(new, "yyyy")))
    place = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    new_day = F.date_add(F.lit(FIRST_DAY).cast("date"), let(place, walk).cast("int"))
    return F.when(place.between(0, DAYS - 1), let(new_day, written)).otherwise(found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`ANY`; an invalid value stays as it is."""
    return (F.when(found.contains("@"), _email(found, key)).when(found.rlike(f"^(?:{IPV4})$"), _ipv4(found, key))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key)).when(found.startswith("+"), _phone(found, key))
            .otherwise(_card(found, key)))


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with its personal data replaced, as ``struct(text, n_found)``; null stays null.

    ``n_found`` counts the values that were replaced.
    """
    def replaced(found: Column) -> Column:
        return let(F.transform(found, lambda x: pseudonym(x, key)), lambda new: F.struct(
            F.array_join(F.transform(F.split(text, ANY, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))),
                         "").alias("text"),
            F.size(F.filter(new, lambda x, i: x != F.get(found, i))).alias("n_found")))

    untouched = F.struct(text.alias("text"), F.lit(0).alias("n_found"))
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    return let(found, lambda f: F.when(F.size(f) > 0, replaced(f)).otherwise(untouched))


def replace_personal(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, its text under pseudonyms, and how many values were replaced."""
    return (docs.select(F.col(id_col), pseudonymise(F.col(text_col), key).alias("_p"))
            .select(id_col, F.col("_p.text").alias("text"), F.col("_p.n_found").alias("n_replaced")))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in all documents.

    The session setting ``corpdata.pseudonym.key`` holds the secret key.  Without
    it each call draws a key of its own and forgets it: nobody can undo these
    pseudonyms, and those of another call differ.
    """
    key = spark.conf.get("corpdata.pseudonym.key", "") or secrets.token_hex(32)
    return replace_personal(read_table(spark, data_dir, "documents"), key)
