"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A value is permuted by a keyed Feistel network over its own characters: one half
is shifted, character by character, by a keystream drawn from the other half.
So a pseudonym has the form and length of what it replaces, equal values get
equal pseudonyms in every document, and different values stay different.

- Payment card numbers (13 to 19 digits, Luhn-valid) stay Luhn-valid.
- Bank account numbers (IBAN) keep their country and get new check digits.
- US social security numbers stay in the ranges that are given out.
- Calendar dates stay dates, within 28 years.
- Phone numbers, with or without country code, which is kept; both ways of
  writing one get the same new digits. National numbers are found if their
  groups are set apart; others look like any number.
- IPv4 addresses, hexadecimal keys of 32 to 64 digits, and the local part of
  e-mail addresses.

Everything is DataFrame functions; no row leaves its task.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
HEX_KEY = r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])"
IPV4 = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
_GAP = r"(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?"
#: The usual groups, pairs of digits, or any groups of 8 to 15 digits in all that aren't a decimal number.
PHONE = (
    r"\+(?:[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])"
    r"|[1-9][0-9]{0,2}[ .-]?(?:\(0\) ?)?[0-9]{1,3}(?:[ .-][0-9]{2}){3,4}(?![0-9])"
    rf"|(?![0-9]+\.[0-9]+(?![0-9]|[ ./-][0-9]))[1-9](?:{_GAP}[0-9]){{6,13}}[0-9](?![0-9]))"
)
#: Country codes have one digit (1 and 7), two (those listed by their first) or three.
COUNTRY_CODE = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
_ALONE, _ENDS = r"(?<![0-9A-Za-z])(?<![0-9][.-])", r"(?![0-9A-Za-z]|[.-][0-9])"
_AREA = "[2-9](?!11)[0-9]{2}"
#: North American numbers, and those with a leading 0 in pairs or in two or three groups.
NATIONAL_PHONE = (
    rf"(?:(?:{_ALONE}1[ .-]?)?\({_AREA}\)[ .-]?{_AREA}[ .-]?[0-9]{{4}}"
    rf"|{_ALONE}(?:1[ .-])?{_AREA}[ .-]{_AREA}[.-][0-9]{{4}}"
    rf"|{_ALONE}(?<![0-9] )(?:1 )?{_AREA} {_AREA} [0-9]{{4}}(?! [0-9])"
    rf"|{_ALONE}0[1-9](?:[ .-][0-9]{{2}}){{4}}"
    rf"|{_ALONE}(?:0[1-9][0-9]{{1,3}}[ /-]|\(0[1-9][0-9]{{0,3}}\) ?)[0-9]{{3,4}}[ -]?[0-9]{{3,4}}"
    rf"|{_ALONE}0[1-9](?: [0-9]{{4}} |-[0-9]{{4}}-)[0-9]{{4}}){_ENDS}"
)
SOCIAL_SECURITY = rf"{_ALONE}(?!000|666|9)[0-9]{{3}}(?:-(?!00)[0-9]{{2}}-|(?<![0-9] [0-9]{{3}}) (?!00)[0-9]{{2}} )(?!0000)[0-9]{{4}}{_ENDS}"
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = (
    r"(?<![0-9A-Za-z])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{size - 4}}}" for size, countries in IBAN_COUNTRIES.items())
    + ")(?![0-9A-Za-z])"
)
DATE = (
    r"(?<![0-9/-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"
    r"|(?<![0-9]\.)[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?!\.[0-9]))(?![0-9/-])"
)
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
ANY = "|".join((EMAIL, HEX_KEY, IBAN, IPV4, PHONE, DATE, CARD, SOCIAL_SECURITY, NATIONAL_PHONE))

DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyz"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 8
#: Dates are permuted within spans of this many days (28 years), the product of the two factors.
DATE_SPAN = (21, 487)


def _stream(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _number(stream: Column, at: Column | int, digits: int) -> Column:
    """``digits`` hexadecimal digits of a keystream as a number."""
    return F.conv(F.substring(stream, at, digits), 16, 10).cast("long")


def permuted(value: Column, alphabet: str, key: str) -> Column:
    """A keyed permutation of the strings over ``alphabet`` that have the length of ``value``."""
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(side: Column, other: Column, turn: Column) -> Column:
        stream = _stream(key, F.lit(len(alphabet)), turn, F.length(side), other)
        moved = F.transform(
            F.split(side, ""),
            lambda c, i: F.substring(
                F.lit(alphabet),
                (F.pmod(F.instr(F.lit(alphabet), c) - 1 + _number(stream, F.pmod(i, F.lit(32)) * 2 + 1, 2), F.lit(len(alphabet))) + 1).cast("int"),
                1,
            ),
        )
        return F.when(F.length(side) == 0, side).otherwise(F.array_join(moved, ""))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b")),
        lambda s, turn: F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], turn).alias("b")),
        lambda s: F.concat(s["a"], s["b"]),
    )


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _walked(value: Column, step, fits, turns: Column | int) -> Column:
    """``value`` permuted by ``step`` until it fits, at most ``turns`` times more; different values that fit stay different."""
    return F.aggregate(F.array_repeat(F.lit(0), turns), step(value), lambda x, _: F.when(fits(x), x).otherwise(step(x)))


def _refilled(form: Column, drop: str, chars: Column) -> Column:
    """``form`` with its characters outside the class ``drop`` replaced, in order, by those of ``chars``."""
    filled = lambda chars: F.transform(
        F.split(form, ""),
        lambda c, i: F.when(c.rlike(drop), c).otherwise(
            F.substring(chars, F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), drop, "")), F.lit(1))
        ),
    )
    return F.array_join(_once(chars, filled), "")


def _luhn(digits: Column, doubled: int) -> Column:
    """Luhn sum; every second digit from the right counts double, from the last (``doubled`` 0) or the one before it (1)."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda c, i: F.when(i % 2 == doubled, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)).otherwise(c.cast("int")),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), DIGITS, key)
    new = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-_luhn(b, 0), F.lit(10)).cast("string")))[0]
    filled = F.when(F.length(value) == F.length(digits), new).otherwise(_refilled(value, "[^0-9]", new))
    return F.when(_luhn(digits, 1) % 10 == 0, filled).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    packed = F.array_join(F.transform(parts, lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    new = F.transform(
        F.array(permuted(packed, HEX, key)),
        lambda h: F.concat_ws(".", *(F.conv(F.substring(h, 2 * k + 1, 2), 16, 10) for k in range(4))),
    )[0]
    return F.when(F.array_max(parts) <= 255, new).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    kept = F.regexp_extract(value, rf"^\+(?:{COUNTRY_CODE})(?:[ .-]?\(0\))?|^\+|^1(?=[ (.-])|^\(?0", 0)
    rest = F.substring(value, F.length(kept) + 1, F.length(value))
    return F.concat(kept, _refilled(rest, "[^0-9]", permuted(F.regexp_replace(rest, "[^0-9]", ""), DIGITS, key)))


def _social_security(value: Column, key: str) -> Column:
    given_out = lambda x: x.rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}$")
    return _refilled(value, "[^0-9]", _walked(F.regexp_replace(value, "[^0-9]", ""), lambda x: permuted(x, DIGITS, key), given_out, 20))


def _mod_97(value: Column) -> Column:
    """The remainder by 97 of a number with letters as 10 to 35."""
    number = lambda c: F.instr(F.lit(DIGITS + CAPITALS), c) - 1
    return F.aggregate(F.split(value, ""), F.lit(0), lambda rest, c: ((rest * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97).cast("int"))


def _iban(value: Column, key: str) -> Column:
    country, body = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    new = body
    for drop, alphabet in (("[^0-9]", DIGITS), ("[^A-Z]", CAPITALS)):
        new = _refilled(new, drop, permuted(F.regexp_replace(body, drop, ""), alphabet, key))
    joined = lambda *parts: _mod_97(F.regexp_replace(F.concat(*parts), " ", ""))
    checked = _once(new, lambda x: F.concat(country, F.lpad((98 - joined(x, country, F.lit("00"))).cast("string"), 2, "0"), x))
    return F.when(joined(body, F.substring(value, 1, 4)) == 1, checked).otherwise(value)


def _email(value: Column, key: str) -> Column:
    local = F.lower(F.substring_index(value, "@", 1))
    new = _refilled(local, "[^a-z0-9]", permuted(F.regexp_replace(local, "[^a-z0-9]", ""), LETTERS, key))
    return F.concat(new, F.lit("@"), F.substring_index(value, "@", -1))


def _moved_day(day: Column, key: str) -> Column:
    """A keyed permutation of the days of each span."""
    a, b = DATE_SPAN
    number = F.datediff(day, F.lit("1970-01-01").cast("date"))
    within = F.pmod(number, F.lit(a * b))

    def turned(s: Column, turn: Column) -> Column:
        first = F.pmod(s["a"] + _number(_stream(key, F.lit("date"), turn, s["b"]), 1, 12), F.lit(a))
        return F.transform(
            F.array(first),
            lambda x: F.struct(x.alias("a"), F.pmod(s["b"] + _number(_stream(key, F.lit("date"), -turn, x), 1, 12), F.lit(b)).alias("b")),
        )[0]

    moved = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS // 2)),
        F.struct(F.floor(within / b).cast("long").alias("a"), F.pmod(within, F.lit(b)).cast("long").alias("b")),
        turned,
        lambda s: s["a"] * b + s["b"],
    )
    return F.date_add(F.lit("1970-01-01").cast("date"), (number - within + moved).cast("int"))


def _date(value: Column, key: str) -> Column:
    """A date in the same form; with dots the day is taken to come first, else the month, unless only the other way gives a date."""
    parts, dotted = F.split(value, "[/.-]"), value.contains(".")
    one, two, year = (parts[k] for k in range(3))
    iso = F.length(one) == 4
    dated = lambda *x: F.try_to_date(F.concat_ws("-", *(F.lpad(part, 2, "0") if k else part for k, part in enumerate(x))), "yyyy-MM-dd")
    by_month, by_day = dated(year, one, two), dated(year, two, one)
    usual = F.when(dotted, by_day).otherwise(by_month)
    month_first = usual.isNotNull() != dotted
    day = F.when(iso, dated(one, two, year)).otherwise(F.coalesce(usual, by_month, by_day))
    short = (F.length(one) == 1) | (F.length(two) == 1)

    def numbers(x: Column) -> tuple[Column, Column]:
        return F.when(month_first, F.month(x)).otherwise(F.dayofmonth(x)), F.when(month_first, F.dayofmonth(x)).otherwise(F.month(x))

    def fits(x: Column) -> Column:
        room = [(F.length(part) == 2) | (number < 10) for part, number in zip((one, two), numbers(x), strict=True)]
        return room[0] & room[1] & (usual.isNotNull() | (F.dayofmonth(x) > 12))

    def styled(x: Column) -> Column:
        first, second = (F.lpad(number.cast("string"), F.length(part), F.lit("0")) for part, number in zip((one, two), numbers(x), strict=True))
        mark = F.substring(value, F.length(one) + 1, F.lit(1))
        return F.when(iso, F.date_format(x, "yyyy-MM-dd")).otherwise(F.concat(first, mark, second, mark, F.date_format(x, "yyyy")))

    turns = F.when(iso, 0).when(short, 150).when(usual.isNull(), 40).otherwise(0)
    new = _once(_walked(day, lambda x: _moved_day(x, key), fits, turns), styled)
    return F.when(day.between("1800-01-01", "2199-12-31"), new).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its format's validation stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(whole(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole("[0-9a-f]{32,64}"), permuted(value, HEX, key))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(whole(SOCIAL_SECURITY), _social_security(value, key))
        .when(whole(NATIONAL_PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``column`` replaced by its pseudonym under ``key``.

    Rows, their other columns and the lengths of texts stay as they are; null and
    empty texts too. The same key gives the same pseudonyms in every run; without
    it they can't be traced back.
    """
    text = F.col(column).cast("string")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    # Bound once in a lambda, so that the matches are found once and not once for each gap.
    replaced = F.transform(
        F.array(F.struct(between.alias("gaps"), F.transform(found, lambda v: pseudonym(v, key)).alias("new"))),
        lambda s: F.array_join(F.transform(s["gaps"], lambda gap, i: F.concat(gap, F.coalesce(F.get(s["new"], i), F.lit("")))), ""),
    )[0]
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(ANY), replaced).otherwise(text))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.metermill.pseudonymKey``, or else a new one for this run."""
    return spark.conf.get("spark.metermill.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonymised(spark.read.parquet(f"{tables_dir}/documents.parquet"), pseudonym_key(spark))
