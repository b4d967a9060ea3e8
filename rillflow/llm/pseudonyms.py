"""Personal data replaced by pseudonyms of the same format, in SQL expressions only.

Numbers and dates that pass validation go through a keyed Feistel permutation of
their own format: a card number becomes another card number with a right check
digit, a date another date, an address another address.  The permutation is
one to one, so equal values stay linked across documents and different values
stay apart, and whoever holds the key can turn it back with ``undo``.

| kind | validation | what is permuted |
|---|---|---|
| e-mail | shape | the whole address becomes a keyed token at its domain |
| payment card | 13 to 19 digits, Luhn check | all digits but the last, which is computed |
| telephone | + and 8 to 15 digits | digits after the country code, however they are grouped |
| telephone without + | three groups of 3, 3 and 4 digits | digits after the area code |
| social security number (US) | assigned areas, groups and serials | the whole number within these |
| bank account (IBAN) | 15 to 34 characters, remainder 1 by 97 | all digits after the check digits, which are computed |
| IPv4 | four numbers up to 255 | the address as a 32-bit number |
| date | a day from 1900 to 2099 | the day within these years |

Dates with slashes count as day first if they can; a date that can only be month first
becomes another such date.  IPv6 addresses aren't sought.  Text that fails validation stays as it is.  Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
LOCAL_PHONE = r"(?<![\d.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\d.-]*\d)"
SSN = r"(?<![\d.-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)"
IBAN = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\d])"
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7})(?!\d)"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-])"
ANY = "|".join((EMAIL, IBAN, PHONE, LOCAL_PHONE, SSN, CARD, IPV4, DATE))
# Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

ROUNDS = 10
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days up to the end of 2099


def luhn_valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def permuted(a: Column, b: Column, size_a: Column, size_b: Column, key: Column, undo: bool) -> Column:
    """A keyed one-to-one change of (a, b) with a < size_a and b < size_b, as a struct."""

    def shift(i: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, size_a, size_b, i, half), 256)
        value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size
        return size - value if undo else value

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((s["a"] + shift(i, s["b"], size_a)) % size_a).alias("a"), s["b"].alias("b"))
                      ).otherwise(F.struct(s["a"].alias("a"), ((s["b"] + shift(i, s["a"], size_b)) % size_b).alias("b")))

    rounds = list(range(ROUNDS))
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, rounds[::-1] if undo else rounds)), start, step)


def permuted_digits(digits: Column, key: Column, undo: bool) -> Column:
    """Another string of as many digits (2 to 19)."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    size = lambda k: F.pow(F.lit(10), k).cast("long")
    halves = permuted(F.substr(digits, F.lit(1), left), F.substr(digits, left + 1), size(left), size(n - left), key, undo)
    return F.concat(F.lpad(halves["a"].cast("string"), left, "0"), F.lpad(halves["b"].cast("string"), n - left, "0"))


def iban_remainder(characters: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters moved to the end and letters counted from 10."""
    moved = F.concat(F.substr(characters, F.lit(5)), F.substr(characters, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - ord("0")).otherwise(F.ascii(c) - ord("A") + 10)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step)


def permuted_date(day: Column, key: Column, undo: bool, month_first: bool) -> Column:
    """Another day of the same years; of those that can't be read day first, if ``month_first``."""
    def other(n: Column) -> Column:
        new = permuted(F.floor(n / DAYS[1]), n % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key, undo)
        return (new["a"] * DAYS[1] + new["b"]).cast("int")

    date = lambda n: F.date_add(F.lit(FIRST_DAY), n)
    start = F.datediff(day, F.lit(FIRST_DAY))
    if not month_first:
        return date(other(start))
    # Repeated until the result is such a day again, which keeps the change one to one.  Six in ten days are,
    # so that the last step is reached once in 10^25 dates.
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.struct(start.alias("n"), F.lit(False).alias("done")), lambda s, _: F.when(
        s["done"], s).otherwise(F.transform(F.array(other(s["n"])), lambda n: F.struct(
            n.alias("n"), (F.dayofmonth(date(n)) > 12).alias("done")))[0]))
    return date(walk["n"])


def laid_out(like: Column, digits: Column) -> Column:
    """``like`` with its digits replaced in turn by ``digits``."""
    place = lambda i: F.length(F.regexp_replace(F.substr(like, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(like, "(?!^)"), lambda c, i: F.when(
        c.between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c)), "")


def pseudonym(found: Column, key: Column, undo: bool = False) -> Column:
    """The pseudonym of one value that matches ``ANY``."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    is_kind = lambda pattern: F.regexp_like(found, F.lit(f"^(?:{pattern})$"))

    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws(":", key, F.lower(found)), 256), 1, 16),
                     F.regexp_extract(found, "@.*$", 0))

    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, undo)
    card = laid_out(found, F.element_at(F.filter(F.transform(
        F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), luhn_valid), 1))

    def after(n: Column) -> Column:
        """The value with all digits after the first ``n`` permuted."""
        return laid_out(found, F.concat(F.substr(digits, F.lit(1), n), permuted_digits(F.substr(digits, n + 1), key, undo)))

    phone = after(F.length(F.regexp_extract(digits, COUNTRY, 0)))

    area, group, serial = (F.substring(digits, *at).cast("int") for at in ((1, 3), (4, 2), (6, 4)))
    assigned = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    new = permuted(F.when(area > 666, area - 2).otherwise(area - 1), (group - 1) * 9999 + serial - 1,
                   F.lit(898), F.lit(99 * 9999), key, undo)
    ssn = F.format_string("%03d-%02d-%04d", F.when(new["a"] > 664, new["a"] + 2).otherwise(new["a"] + 1),
                          F.floor(new["b"] / 9999) + 1, new["b"] % 9999 + 1)

    account = F.replace(found, F.lit(" "), F.lit(""))
    inner = F.regexp_replace(F.substr(account, F.lit(5)), "[^0-9]", "")
    # Numbers of over 18 digits are permuted in two parts.
    cut = F.when(F.length(inner) > 18, F.floor(F.length(inner) / 2).cast("int")).otherwise(0)
    moved = F.concat(F.when(cut > 0, permuted_digits(F.substr(inner, F.lit(1), cut), key, undo)).otherwise(""),
                     permuted_digits(F.substr(inner, cut + 1), key, undo))
    unchecked = laid_out(account, F.concat(F.lit("00"), moved))
    check = F.lpad((98 - iban_remainder(unchecked)).cast("string"), 2, "0")
    iban = laid_out(found, F.concat(check, moved))

    part = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    word = F.lit(1 << 16)
    halves = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], word, word, key, undo)
    ip = F.concat_ws(".", *(x for h in ("a", "b") for x in (F.floor(halves[h] / 256), halves[h] % 256)))

    out = (F.when(F.contains(found, F.lit("@")), email)
           .when(is_kind(IBAN), F.when((F.length(account) <= 34) & (F.length(inner) > 1) & (iban_remainder(account) == 1), iban)
                 .otherwise(found))
           .when(is_kind(LOCAL_PHONE), after(F.lit(3)))
           .when(is_kind(SSN), F.when(assigned, ssn).otherwise(found))
           .when(is_kind(PHONE), F.when(F.length(digits).between(8, 15), phone).otherwise(found))
           .when(is_kind(IPV4), F.when(F.forall(part, lambda x: x <= 255), ip).otherwise(found))
           .when(is_kind(r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}"), F.when(luhn_valid(digits), card).otherwise(found)))
    for pattern in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"):
        day = F.try_to_timestamp(found, F.lit(pattern)).cast("date")
        new = permuted_date(day, key, undo, month_first=pattern.startswith("MM"))
        out = out.when(F.year(day).between(1900, 2099), F.date_format(new, pattern))
    return out.otherwise(found)


def with_pseudonyms(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """doc_id, text with pseudonyms, and how many values were replaced.

    ``undo`` turns the numbers and dates of such a text back; e-mail tokens can't be turned back.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    values = docs.select("doc_id", "text", F.when(F.regexp_like("text", F.lit("[0-9@]")), found).alias("old"))
    replaced = values.withColumn("new", F.transform("old", lambda x: pseudonym(x, F.lit(key), undo)))
    text = F.array_join(F.zip_with(F.split("text", ANY, -1), "new",
                                   lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))), "")
    changed = F.zip_with("old", "new", lambda a, b: (a != b).cast("int"))
    return replaced.select(
        "doc_id", F.when(F.size("old") > 0, text).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.aggregate(changed, F.lit(0), lambda s, x: s + x), F.lit(0)).alias("n_replaced"))
