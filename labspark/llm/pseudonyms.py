"""Format-preserving pseudonyms for personal data in text, in Spark's own functions.

Numbers and dates that pass their format's check are replaced by another value of the
same format: a keyed Feistel network permutes the format's whole domain, so equal values
get equal pseudonyms in every document, different values never collide, and a holder of
the key could invert the mapping. Nothing is looked up or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java patterns of what is looked for. Only matches that also pass is_valid() are replaced.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
CARD = r"(?<![\p{L}\d])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?![\p{L}\d])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[.-])\d{3}[.-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3}(?!\d)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d-]|\.\d)"
SECRET = r"(?<![\p{L}\d])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\d])"
ANY = "|".join([EMAIL, SECRET, ADDRESS, CARD, SOCIAL, DATE, PHONE])

ROUNDS = 10


def keyed_number(key: str, *parts: Column) -> Column:
    """A 60-bit number drawn from SHA-256 over the key and the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, size_left: Column, size_right: Column, key: str, tweak: str) -> Column:
    """Permute the pairs (left, right) of ``[0, size_left) x [0, size_right)``.

    Each round adds a keyed function of one half to the other, modulo that half's size,
    which can be undone whatever the function is. Returns a struct with ``l`` and ``r``."""
    start = F.struct(
        left.cast("long").alias("l"), right.cast("long").alias("r"),
        size_left.cast("long").alias("n"), size_right.cast("long").alias("m"),
    )

    def turn(s: Column, i: Column) -> Column:
        moved = (s["l"] + keyed_number(key, F.lit(tweak), i, s["r"])) % s["n"]
        return F.struct(s["r"].alias("l"), moved.alias("r"), s["m"].alias("n"), s["n"].alias("m"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: str, tweak: str) -> Column:
    """A permutation of the digit strings of each length from 2 to 18."""
    n = F.length(digits)
    half = (n / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    # the length is part of the tweak through the halves' sizes
    out = feistel(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), power(half), power(n - half), key, tweak
    )
    return F.concat(F.lpad(out["l"].cast("string"), half, "0"), F.lpad(out["r"].cast("string"), n - half, "0"))


def filled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by those of ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    put = lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substring(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at")))
    return F.aggregate(F.split(template, ""), start, put)["out"]


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card_pseudonym(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the one that passes the Luhn check."""
    digits = only_digits(value)
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.filter(
        F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(body, c.cast("string")))
    )
    return filled(value, F.concat(body, F.get(check, F.lit(0)).cast("string")))


def phone_pseudonym(value: Column, key: str) -> Column:
    """A country code that is set apart by a space or sign stays; the other digits are permuted."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, filled(number, permuted_digits(only_digits(number), key, "phone")))


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address, from a permutation of all 2^32."""
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    out = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, "address")
    high, low = out["l"], out["r"]
    return F.concat_ws(".", *[F.floor(x).cast("string") for x in (high / 256, high % 256, low / 256, low % 256)])


def social_pseudonym(value: Column, key: str) -> Column:
    """Another valid number: area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    area = F.when(area > 666, area - 2).otherwise(area - 1)
    out = feistel(area * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")
    area = F.floor(out["l"] / 99)
    area = F.when(area >= 665, area + 2).otherwise(area + 1)
    return F.concat_ws(
        "-", F.lpad(area.cast("string"), 3, "0"), F.lpad((out["l"] % 99 + 1).cast("string"), 2, "0"), F.lpad((out["r"] + 1).cast("string"), 4, "0")
    )


def parsed_date(value: Column) -> Column:
    """The calendar date of a match, or null. Day and month may stand in either order."""
    return F.coalesce(*[F.try_to_date(value, f) for f in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")])


def permuted_day(day: Column, key: str) -> Column:
    """A permutation of the days since 1900-01-01 up to 2099, which are 73,049 = 17 x 4,297."""
    out = feistel(F.floor(day / 4297), day % 4297, F.lit(17), F.lit(4297), key, "date")
    return (out["l"] * 4297 + out["r"]).cast("int")


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of the years 1900 to 2099 in the same notation.

    With slashes, a date that can only have its month first becomes another such date (a day after the 12th), by permuting
    until one comes up. So it never meets a date with its day first."""
    start = F.lit("1900-01-01").cast("date")
    day = F.datediff(parsed_date(value), start)
    late = lambda d: F.dayofmonth(F.date_add(start, d)) > 12
    again = F.aggregate(F.sequence(F.lit(1), F.lit(60)), permuted_day(day, key), lambda d, _: F.when(late(d), d).otherwise(permuted_day(d, key)))
    month_first = value.contains("/") & F.try_to_date(value, "dd/MM/yyyy").isNull()
    new = F.date_add(start, F.when(month_first, again).otherwise(permuted_day(day, key)))
    return (
        F.when(value.contains("-"), F.date_format(new, "yyyy-MM-dd"))
        .when(value.contains("."), F.date_format(new, "dd.MM.yyyy"))
        .when(month_first, F.date_format(new, "MM/dd/yyyy"))
        .otherwise(F.date_format(new, "dd/MM/yyyy"))
    )


def email_pseudonym(value: Column, key: str) -> Column:
    """Addresses have no numeric domain to permute: name and host become keyed digests
    (equal hosts stay equal), and the last part of the host stays."""
    name, host = F.split(F.lower(value), "@")[0], F.split(F.lower(value), "@")[1]
    short = lambda kind, x, n: F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), x, F.lit(key)), 256), 1, n)
    return F.concat(
        F.lit("u"), short("name", F.concat(name, F.lit("@"), host), 16), F.lit("@h"), short("host", host, 12), F.lit("."), F.substring_index(host, ".", -1)
    )


def secret_pseudonym(value: Column, key: str) -> Column:
    """Another hexadecimal string of the same length and case."""
    half = lambda kind: F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lower(value), F.lit(key)), 256)
    new = F.substring(F.concat(half("first"), half("second")), F.lit(1), F.length(value))
    return F.when(value.rlike("[A-F]"), F.upper(new)).otherwise(new)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself when it fails its format's check."""
    octets = F.split(value, r"\.")
    is_address = value.rlike(f"^(?:{ADDRESS})$")
    in_range = F.forall(octets, lambda o: o.cast("long") <= 255)
    year = F.year(parsed_date(value))
    return (
        F.when(value.contains("@"), email_pseudonym(value, key))
        .when(value.rlike(f"^(?:{SECRET})$"), secret_pseudonym(value, key))
        .when(is_address, F.when(in_range, address_pseudonym(value, key)).otherwise(value))
        .when(
            value.rlike(f"^(?:{CARD})$"),
            F.when(F.call_function("luhn_check", only_digits(value)), card_pseudonym(value, key)).otherwise(value),
        )
        .when(
            value.rlike(f"^(?:{SOCIAL})$"),
            F.when(value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"), social_pseudonym(value, key)).otherwise(value),
        )
        .when(value.rlike(f"^(?:{DATE})$"), F.when(year.between(1900, 2099), date_pseudonym(value, key)).otherwise(value))
        .otherwise(phone_pseudonym(value, key))
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``df``."""
    while name.lower() in (c.lower() for c in df.columns):
        name = "_" + name
    return name


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_pseudonyms") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced by pseudonyms.

    Replaced are e-mail addresses, phone numbers, payment cards that pass the Luhn
    check, IPv4 addresses, social security numbers, dates of 1900 to 2099 and hexadecimal
    secrets of 32 to 128 digits. Every other character and column stays as it is; a null
    text stays null. ``count_col`` names a column for the number of replaced values; None
    leaves it out. Rows keep their order and number, and nothing is shuffled."""
    text = F.col(text_col)
    found, new = free_name(docs, "found"), free_name(docs, "new")
    out = docs.withColumn(found, F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    out = out.withColumn(new, F.when(F.size(found) > 0, F.transform(found, lambda m: pseudonym(m, key))))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.col(new), lambda g, p: F.array(g, F.coalesce(p, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(F.col(found), F.col(new), lambda a, b: a != b), lambda x: x))
    columns = {text_col: F.when(F.col(new).isNotNull(), joined).otherwise(text)}
    if count_col:
        columns[count_col] = F.when(F.col(new).isNotNull(), changed).otherwise(F.lit(0))
    return out.withColumns(columns).drop(found, new)
