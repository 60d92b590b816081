"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, IPv4 addresses, dates and e-mail names are validated and then
permuted by a keyed Feistel network over all values of their own format.  The result is a
valid value of that format, and equal values get equal pseudonyms in every document.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import secrets
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: What may be personal data; each match is validated before it is replaced.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\(?\d{1,3}\)?(?:[ .-]?\d\d){4})(?!\d)"
#: Numbers without a country: North American ones, and those that begin with a zero.
AMERICAN = r"(?:1[ .-]?)?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]?\d{4}"
NATIONAL = rf"(?<![\w.+/-])(?:{AMERICAN}|0\d(?:[ .-]\d\d){{4}}|(?:\(0\d{{1,4}}\) ?|0\d{{1,4}}[ /-])\d{{3,4}}[ -]?\d{{3,4}})(?!\w|[.-]\d)"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-])"
#: Digits in one piece, or in groups of which none begins a phone number.
CARD = rf"(?<![\w.-])(?:\d{{13,19}}(?!\w)|(?!(?:\d{{1,9}}[ -])+{AMERICAN}(?!\d))\d(?:[ -]?\d){{12,18}}(?![ -]?\d|\w))"
FOUND = "|".join((EMAIL, PHONE, NATIONAL, ADDRESS, DATE, CARD))
#: Formats by what marks them; the first that gives a valid date counts.
DATE_FORMATS = {r"^\d{4}-": ["yyyy-MM-dd"], r"/": ["dd/MM/yyyy", "MM/dd/yyyy"], r"^\d\d\.": ["dd.MM.yyyy"]}
#: Dates are permuted among the 270 x 270 days from this one, which end in 2099.
FIRST_DAY, DAYS = "1900-01-01", 270


def _digest(key: str, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def _feistel(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """Struct (l, r): the pair permuted among all pairs below ``sizes``, by adding hashes of one half to the other in turn."""

    def mixed(x: Column, other: Column, size, turn: Column) -> Column:
        added = F.conv(F.substring(_digest(key, kind, turn, other), 1, 12), 16, 10).cast("long")
        return F.pmod(x + added, size if isinstance(size, Column) else F.lit(size)).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, mixed(pair["l"], pair["r"], sizes[0], turn)).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise(mixed(pair["r"], pair["l"], sizes[1], turn)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)


def _padded(number: Column, width: Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``digits``."""
    step = lambda a, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(a["out"], F.substr(digits, a["at"], F.lit(1))).alias("out"), (a["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["at"].alias("at")))
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step)["out"]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of the digits, the last one counted once."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(d.cast("int"), i)), F.lit(0), lambda a, d: a + d)


def _card(value: Column, key: str) -> Column:
    """Another number that passes the Luhn check, with the same first digit; null if the value doesn't pass."""
    digits = _digits(value)
    inner = F.length(digits) - 2
    cut = F.floor(inner / 2).cast("int")
    half = lambda start, size: F.substr(digits, start, size).cast("long")
    size = lambda n: F.pow(F.lit(10), n).cast("long")
    pair = _feistel(half(F.lit(2), cut), half(cut + 2, inner - cut), (size(cut), size(inner - cut)), key, "card")
    body = F.transform(F.array(pair), lambda p: F.concat(F.left(digits, F.lit(1)), _padded(p["l"], cut), _padded(p["r"], inner - cut)))
    whole = F.transform(body, lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits) % 10 == 0, _in_format(value, whole[0]))


def _phone(value: Column, key: str) -> Column:
    """A number of the same country, the same for all ways to write it; area and exchange codes of +1 numbers stay between 200 and 999."""
    digits = _digits(value)
    part = lambda start, size: F.substr(digits, F.length(digits) - start + 1, F.lit(size)).cast("long")
    area, exchange, line = part(10, 3), part(7, 3), part(4, 4)
    american = F.concat(F.left(value, F.lit(1)), digits).rlike(r"^(?:\+1|[^+]1?)[2-9]\d\d[2-9]\d{6}$")
    pair = _feistel((area - 200) * 100 + F.floor(line / 100), (exchange - 200) * 100 + line % 100, (80_000, 80_000), key, "phone+1")
    joined = lambda p: F.concat(F.left(digits, F.length(digits) - 10), (200 + F.floor(p["l"] / 100)).cast("string"), (200 + F.floor(p["r"] / 100)).cast("string"),
                                _padded(p["l"] % 100, F.lit(2)), _padded(p["r"] % 100, F.lit(2)))
    other = _feistel(part(6, 3), part(3, 3), (1000, 1000), key, "phone")
    ending = lambda p: F.concat(F.substr(digits, F.lit(1), F.length(digits) - 6), _padded(p["l"], F.lit(3)), _padded(p["r"], F.lit(3)))
    new = F.when(american, F.transform(F.array(pair), joined)[0]).otherwise(F.transform(F.array(other), ending)[0])
    return F.when(F.length(digits) >= 8, _in_format(value, new))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    pair = _feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65_536, 65_536), key, "address")
    joined = lambda p: F.concat_ws(".", *(x.cast("string") for h in "lr" for x in (F.floor(p[h] / 256), p[h] % 256)))
    return F.when(F.forall(parts, lambda p: p < 256), F.transform(F.array(pair), joined)[0])


def _date(value: Column, key: str) -> Column:
    def of(form: str) -> Column:
        day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY))
        pair = _feistel(F.floor(day / DAYS), day % DAYS, (DAYS, DAYS), key, "date")
        moved = F.transform(F.array(pair), lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * DAYS + p["r"]).cast("int")), form))
        return F.when(day.between(0, DAYS * DAYS - 1), moved[0])

    return reduce(lambda rest, x: F.when(value.rlike(x[0]), F.coalesce(*map(of, x[1]))).otherwise(rest), DATE_FORMATS.items(), F.lit(None).cast("string"))


def _email(value: Column, key: str) -> Column:
    """The same domain with another name: letters stay letters and digits stay digits."""
    name = F.substring_index(value, "@", 1)

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(_digest(key, "email", turn, other), 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
            move = lambda first, size: F.char(F.pmod(F.ascii(c) - ord(first) + by, F.lit(size)) + ord(first))
            return F.when(c.rlike("^[0-9]$"), move("0", 10)).when(c.rlike("^[a-z]$"), move("a", 26)).when(c.rlike("^[A-Z]$"), move("A", 26)).otherwise(c)

        return F.array_join(F.transform(F.split(half, ""), one), "")

    cut = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substr(name, F.lit(1), cut).alias("l"), F.substr(name, cut + 1, F.length(name)).alias("r"))
    turned = lambda p, turn: F.when(turn % 2 == 0, F.struct(shifted(p["l"], p["r"], turn).alias("l"), p["r"].alias("r"))).otherwise(
        F.struct(p["l"].alias("l"), shifted(p["r"], p["l"], turn).alias("r")))
    new = F.transform(F.array(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)), lambda p: F.concat(p["l"], p["r"]))[0]
    return F.concat(new, F.substr(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``FOUND``; null if it isn't a valid value of its format."""
    whole = lambda pattern: f"^(?:{pattern})$"
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(F.startswith(value, F.lit("+")) | value.rlike(whole(NATIONAL)), _phone(value, key))
        .when(value.rlike(whole(ADDRESS)), _address(value, key)).when(value.rlike(whole(DATE)), _date(value, key)).otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, count: str | None = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and their number added as ``count``.

    Null and empty texts stay as they are.  All other columns pass through; an input column
    of the name ``count`` is replaced.  Without such a name no column is added.
    """
    columns = [c for c in docs.columns if c != count]
    found = docs.select(F.struct(*columns).alias("row"), F.regexp_extract_all("text", F.lit(FOUND), F.lit(0)).alias("found"))
    new = found.select("row", "found", F.transform("found", lambda v: pseudonym(v, key)).alias("new"))
    pieces = F.split("row.text", FOUND, -1)
    joined = F.array_join(F.zip_with(pieces, F.zip_with("found", "new", lambda old, v: F.coalesce(v, old)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.exists("new", F.isnotnull), joined).otherwise(F.col("row.text"))
    replaced = F.greatest(F.coalesce(F.size(F.filter("new", F.isnotnull)), F.lit(0)), F.lit(0))
    return new.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in columns), *([replaced.alias(count)] if count else []))


def session_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from ``spark.clientscope.pseudonymKey``.

    Without that setting each application draws its own, and equal values have equal
    pseudonyms only within what it writes.
    """
    return spark.conf.get("spark.clientscope.pseudonymKey", None) or _drawn_key(spark.conf.get("spark.app.id", ""))


@cache
def _drawn_key(application: str) -> str:
    return secrets.token_hex(16)


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms, and how many were."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
