"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Card numbers, phone numbers, network addresses and dates are validated and
then permuted among the valid values of their format by a keyed Feistel
network. Equal values get equal pseudonyms in every document, whatever their
punctuation, so records stay linkable; without the key they cannot be undone.
The network alternates between two coordinates of Z_a x Z_b, so any domain
whose size is a product is permuted exactly.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.texts import documents, once, quoted

log = logging.getLogger(__name__)

ROUNDS = 8
DEFAULT_KEY = "starloader"

EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
ADDRESS = (r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
           r"(?![\d]|\.\d)")
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)"
# Numbers between single blanks or hyphens, up to the next other kind of match: any of
# them, or several in a row, can be a card number.
NUMBERS = (r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?!\w)"
           rf"(?:[ -](?!{EMAIL}|{ADDRESS}|{DATE}|{PHONE})\d++(?!\w))*+")
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, PHONE, NUMBERS])
CARD_DIGITS = (13, 19)
# How card numbers are usually written: in one piece, or in groups of 4-4-4-4 or 4-6-5.
CARD_SHAPE = r"^[ -]?(\d+|\d{4}([ -]\d{4}){3}([ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})$"

# Days from 1900-01-01 to 2099-12-31: 73,049 = 17 * 4,297.
_FIRST_DAY, _DAY_FACTORS = "1900-01-01", (17, 4297)


def permuted(x: Column, y: Column, a: Column | int, b: Column | int, tweak: str,
             key: str) -> Column:
    """A keyed permutation of the pairs (x, y) with 0 <= x < a and 0 <= y < b."""
    a, b = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (a, b))

    def mixed(i: Column, value: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), i.cast("string"),
                                    value.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (state.x + mixed(i, state.y) % a) % a).otherwise(state.x).alias("x"),
            F.when(even, state.y).otherwise((state.y + mixed(i, state.x) % b) % b).alias("y"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a digit string, which is 0 modulo 10 for valid ones."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, 1).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9)
                                                           .otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _embedded(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order, punctuation in place."""
    def one(i: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substring(found, F.lit(1), i), r"\D", ""))
        letter = F.substring(found, i, F.lit(1))
        return F.when(letter.rlike(r"\d"), F.substring(digits, seen, F.lit(1))).otherwise(letter)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), one), "")


def _card(found: Column, key: str) -> Column:
    """Keeps the first digit, permutes the others and sets the check digit anew."""
    def changed(digits: Column) -> Column:
        inner = F.length(digits) - 2
        half = F.floor(inner / 2).cast("int")
        rest = inner - half
        moved = permuted(F.substring(digits, F.lit(2), half),
                         F.substring(digits, half + 2, rest), _power(half), _power(rest),
                         "card", key)
        body = once(moved, lambda m: F.concat(F.substring(digits, 1, 1), _padded(m.x, half),
                                               _padded(m.y, rest)))
        return once(body, lambda p: F.concat(
            p, ((10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))

    return once(F.regexp_replace(found, r"\D", ""), lambda d: _embedded(found, changed(d)))


def _cards(found: Column, key: str) -> Column:
    """Replaces the card numbers among ``found``, one or more numbers in a row.

    Any numbers in a row that have a card's length and pass the Luhn check are
    one. Where such rows overlap, the usual ways to write a card go first, then
    the longest.
    """
    least, most = CARD_DIGITS

    def best_from(numbers: Column, i: Column) -> Column:
        """(rank, size, text) of the best card that begins with number i; rank 0 if none."""
        def ending(size: Column) -> Column:
            row = F.array_join(F.slice(numbers, i, size), "")
            return once(row, lambda text: once(F.regexp_replace(text, r"\D", ""), lambda d: F.struct(
                F.when(~F.length(d).between(least, most), 0).when(luhn_sum(d) % 10 != 0, 0)
                .otherwise(F.length(d) + F.when(text.rlike(CARD_SHAPE), 100).otherwise(0))
                .alias("rank"), size.alias("size"), text.alias("text"))))

        sizes = F.sequence(F.lit(1), F.least(F.lit(most), F.size(numbers) - i + 1))
        return F.array_max(F.transform(sizes, ending))

    def chosen(best: Column) -> Column:
        """The text of each number or card in turn."""
        def step(state: Column, i: Column) -> Column:
            one = best[i - 1]
            better = F.exists(F.slice(best, i + 1, one["size"] - 1),
                              lambda other: other["rank"] > one["rank"])
            card = (one["rank"] > 0) & ~better
            return F.when(i < state["next"], state).otherwise(F.struct(
                (i + F.when(card, one["size"]).otherwise(1)).alias("next"),
                F.concat(state["text"], F.when(card, _card(one["text"], key))
                         .otherwise(one["number"])).alias("text")))

        start = F.struct(F.lit(1).alias("next"), F.lit("").alias("text"))
        return F.aggregate(F.sequence(F.lit(1), F.size(best)), start, step)["text"]

    def replaced(numbers: Column) -> Column:
        return once(F.transform(F.sequence(F.lit(1), F.size(numbers)), lambda i: once(
            best_from(numbers, i), lambda b: F.struct(
                b["rank"].alias("rank"), b["size"].alias("size"), b["text"].alias("text"),
                numbers[i - 1].alias("number")))), chosen)

    return once(F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0)), replaced)


def _phone(found: Column, key: str) -> Column:
    """Permutes area, exchange and line numbers; a country code stays."""
    def changed(digits: Column) -> Column:
        area, exchange, line = (F.substring(digits, at, n).cast("long")
                                for at, n in ((-10, 3), (-7, 3), (-4, 4)))
        moved = permuted((area - 200) * 800 + exchange - 200, line, 640_000, 10_000, "phone", key)
        return once(moved, lambda m: F.concat(
            F.when(F.length(digits) > 10, "1").otherwise(""),
            (F.floor(m.x / 800) + 200).cast("string"), (m.x % 800 + 200).cast("string"),
            _padded(m.y, 4)))

    return once(F.regexp_replace(found, r"\D", ""), lambda d: _embedded(found, changed(d)))


def _address(found: Column, key: str) -> Column:
    def changed(parts: Column) -> Column:
        part = [parts[i].cast("long") for i in range(4)]
        moved = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], 65_536, 65_536,
                         "address", key)
        return once(moved, lambda m: F.concat_ws(
            ".", *[n.cast("string") for v in (m.x, m.y) for n in (F.floor(v / 256), v % 256)]))

    return once(F.split(found, r"\."), changed)


def _date(found: Column, key: str) -> Column:
    """Permutes the days of 1900 to 2099; an impossible day such as 2023-02-30 stays."""
    columns, rows = _DAY_FACTORS
    day = F.datediff(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"),
                     F.lit(_FIRST_DAY).cast("date"))
    return once(day, lambda n: F.when(n.isNull(), found).otherwise(once(
        permuted(F.floor(n / rows), n % rows, columns, rows, "date", key),
        lambda m: F.date_add(F.lit(_FIRST_DAY).cast("date"), (m.x * rows + m.y).cast("int"))
        .cast("string"))))


def _email(found: Column, key: str) -> Column:
    """A keyed name at a reserved domain, equal for equal addresses in any case."""
    return F.concat(F.lit("user-"), F.substring(
        F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 16),
        F.lit("@example.org"))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; what fails validation stays as it is."""
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(f"^{ADDRESS}$"), _address(found, key))
            .when(found.rlike(f"^{DATE}$"), _date(found, key))
            .when(found.rlike(f"^{PHONE}$"), _phone(found, key))
            .otherwise(_cards(found, key)))


def pseudonymise(docs: DataFrame, text: str = "text", key: str = DEFAULT_KEY) -> DataFrame:
    """``docs`` with personal data in whole texts replaced by pseudonyms.

    One pass without a shuffle: a text is cut at the matches, these are
    replaced, and the parts are joined again. Null texts stay null. ``key``
    must be secret and constant for as long as pseudonyms are to agree.
    """
    column = quoted(text)
    found = F.regexp_extract_all(column, F.lit(PERSONAL), F.lit(0))
    between = F.split(column, PERSONAL, -1)
    joined = F.array_join(F.zip_with(
        between, F.transform(found, lambda m: pseudonym(m, key)),
        lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), "")
    # Every kind of match has a digit or an at sign; most texts have neither.
    return docs.withColumn(text, F.when(column.rlike("[0-9@]"), joined).otherwise(column))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and text of every document, personal data replaced."""
    return pseudonymise(documents(spark, tables_dir)).select("doc_id", "text")


def pseudonymise_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced; ``n_chars`` follows the new text.

    The key is taken from the environment variable ``PSEUDONYM_KEY``. Without one,
    anyone who has this code can undo the pseudonyms.
    """
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        log.warning("PSEUDONYM_KEY is not set: pseudonyms can be undone with this library's key")
    return pseudonymise(docs, key=key or DEFAULT_KEY).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
