"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every value found is permuted by a keyed Feistel network within its own
format: a card number becomes another valid card number, a date another
date. Equal values get equal pseudonyms, however they are spelled, so they
stay linked across documents, and no table of values is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
#: Patterns of the values, in the order in which they are tried at each place.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": r"(?<![\d-])\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])|(?<![\d./-])(?:\d\d\.\d\d\.|\d\d/\d\d/)\d{4}(?![\d/-]|\.\d)",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
#: All but mail addresses start with a digit or a sign, which rules out most places at once.
ANY = "{0}|(?=[0-9+(])(?:{1}|{2}|{3}|{4}|{5})".format(*PATTERNS.values())
#: Days in 400 years of the calendar, after which it repeats, and their factors.
CALENDAR, WEEKS, REST = 146097, 27, 5411
#: Written forms of a date; the first that gives a possible date counts.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
#: International calling codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def digest(key: str, *parts: Column) -> Column:
    """A number that can't be foretold or reversed without the key."""
    code = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(code, 1, 15), 16, 10).cast("long")


def permute_pair(key: str, left: Column, right: Column, left_size: int, right_size: int) -> Column:
    """Feistel network on a pair of numbers below the given sizes; returns a struct (l, r)."""

    def turn(pair: Column, i: Column) -> Column:
        l = F.pmod(pair["l"] + F.pmod(digest(key, i, pair["r"]), F.lit(left_size)), F.lit(left_size))
        return F.struct(l.alias("l"), F.pmod(pair["r"] + F.pmod(digest(key, -i - 1, l), F.lit(right_size)), F.lit(right_size)).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS)), F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), turn)


def shift(key: str, text: Column, by: Column) -> Column:
    """Move every letter and digit within its kind, by amounts that follow from ``by``."""

    def moved(c: Column, i: Column) -> Column:
        code = F.ascii(c)
        within = lambda first, size: F.char(first + F.pmod(code - first + F.pmod(digest(key, by, i), F.lit(size)), F.lit(size)))
        return F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, 26)).when(c.between("A", "Z"), within(65, 26)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(key: str, text: Column) -> Column:
    """Feistel network on the halves of a text; punctuation stays where it is."""
    half = F.floor(F.length(text) / 2).cast("int")

    def turn(pair: Column, i: Column) -> Column:
        l = shift(key, pair["l"], F.concat(i.cast("string"), F.lit("<"), pair["r"]))
        return F.struct(l.alias("l"), shift(key, pair["r"], F.concat(i.cast("string"), F.lit(">"), l)).alias("r"))

    start = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))
    out = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS)), start, turn)
    return F.concat(out["l"], out["r"])


def check_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits, the last of which counts once."""

    def add(total: Column, pair: Column) -> Column:
        twice = pair["d"] * (1 + pair["i"] % 2)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    numbered = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(F.try_to_number(d, F.lit("9")).cast("int").alias("d"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), add)


def once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def spelled_like(value: Column, digits: Column) -> Column:
    """``value`` with its n-th digit replaced by the n-th of ``digits``."""
    place = lambda i: F.length(digits_of(F.substring(value, F.lit(1), i + 1)))
    spell = lambda x: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(x, place(i), F.lit(1))).otherwise(c)), "")
    return once(digits, spell)


def card_pseudonym(key: str, value: Column) -> Column:
    """Another valid number, with separators in the same places; invalid numbers stay as they are."""
    digits = digits_of(value)
    body = permute_text(key, F.substring(digits, F.lit(1), F.length(digits) - 1))
    new = once(body, lambda x: F.concat(x, F.pmod(-check_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(check_sum(digits) % 10 == 0, spelled_like(value, new)).otherwise(value)


def date_pseudonym(key: str, value: Column) -> Column:
    """Another date of the same 400 years, written alike; impossible dates stay as they are."""
    start = F.lit("0001-01-01").cast("date")
    read = [(F.datediff(F.try_to_date(value, form), start), form) for form in DATE_FORMATS]
    found = F.coalesce(*[F.when(days.isNotNull(), F.struct(days.alias("days"), F.lit(form).alias("form"))) for days, form in read])

    def moved(date: Column) -> Column:
        within = F.pmod(date["days"], F.lit(CALENDAR))
        pair = permute_pair(key, F.floor(within / REST), within % REST, WEEKS, REST)
        day = once(pair, lambda new: F.date_add(start, (date["days"] - within + new["l"] * REST + new["r"]).cast("int")))
        return F.call_function("date_format", day, date["form"])

    return F.coalesce(once(found, moved), value)


def address_pseudonym(key: str, value: Column) -> Column:
    part = lambda i: F.get(F.split(value, r"\."), F.lit(i)).cast("int")
    new = permute_pair(key, part(0) * 256 + part(1), part(2) * 256 + part(3), 1 << 16, 1 << 16)
    return F.concat_ws(".", *[x.cast("string") for side in ("l", "r") for x in (F.shiftright(new[side], 8), new[side] % 256)])


def mail_pseudonym(key: str, value: Column) -> Column:
    """The name before the @ is permuted, whatever its capitals, which stay in their places; the domain stays."""
    name = F.substring_index(value, "@", 1)
    letter = lambda new, i: F.substring(new, i + 1, F.lit(1))
    like_name = lambda new: F.array_join(F.transform(F.split(name, ""), lambda c, i: F.when(c.between("A", "Z"), F.upper(letter(new, i))).otherwise(letter(new, i))), "")
    return F.concat(once(permute_text(key, F.lower(name)), like_name), F.lit("@"), F.substring_index(value, "@", -1))


def phone_pseudonym(key: str, value: Column) -> Column:
    """The country code stays; with or without it, a number has one pseudonym."""
    digits, country = digits_of(value), digits_of(F.regexp_extract(value, COUNTRY, 0))
    return spelled_like(value, F.concat(country, permute_text(key, F.substring(digits, F.length(country) + 1, F.length(digits)))))


def social_pseudonym(key: str, value: Column) -> Column:
    """Another valid number: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("int") for i in range(3))
    pair = permute_pair(key, (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1, serial - 1, 898 * 99, 9999)

    def written(new: Column) -> Column:
        place = F.floor(new["l"] / 99)
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1), new["l"] % 99 + 1, new["r"] + 1)

    return once(pair, written)


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one value that matches one of the patterns."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(F.contains(value, F.lit("@")), mail_pseudonym(key, value))
        .when(whole("date"), date_pseudonym(key, value))
        .when(whole("address"), address_pseudonym(key, value))
        .when(whole("phone"), phone_pseudonym(key, value))
        .when(whole("social"), social_pseudonym(key, value))
        .otherwise(card_pseudonym(key, value))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and the number of values changed in ``pseudonyms``.

    ``key`` is the secret of the permutation, which must not be empty: the same
    key links values across runs. A column ``pseudonyms`` that ``docs`` already has is replaced. Values are found in whole texts; everything else is left as it is.
    Null texts stay null. Rows are independent and nothing is shuffled.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    new = F.transform(values, lambda v: pseudonym(key, v))
    rest = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(rest, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x))
    hit = F.col(text).rlike(ANY)
    columns = {text: F.when(hit, joined).otherwise(F.col(text)), "pseudonyms": F.when(hit, changed).otherwise(0)}
    return docs.drop("pseudonyms").withColumns(columns)
