r"""Format-preserving pseudonyms for personal data in texts.

Personal numbers, dates and addresses are found by pattern, validated, and replaced by
values of the same format: a keyed Feistel network permutes each format's values, so equal
values get equal pseudonyms in all documents and different values stay different. Without
the key the original cannot be told from the pseudonym.

* Payment cards (an issuer's prefix and length, and a right check digit) become other valid cards
  of that issuer. They are also found between other numbers, such as an expiry date or a security
  code, if they are written unbroken or in groups of 4-4-4-4, 4-6-5 or 4-6-4 digits.
* Telephone numbers keep their country code, or their leading zero.
* Cards and telephone numbers are permuted as digits alone and keep their punctuation, so one
  number has one pseudonym however it is written.
* IPv4 addresses become other IPv4 addresses.
* Dates (`YYYY-MM-DD`, `DD/MM/YYYY`, `DD.MM.YYYY`) become other calendar dates of the years
  1800 to 2199, a span of 146,097 days.
* Mail addresses keep their domain; letters stay letters and digits stay digits.
* Credentials assigned in a text (`token = "..."`) are permuted in the same way.

Numbers that fail their check (a wrong check digit, an octet above 255, 30 February) are
not personal data and stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.common import packed

ROUNDS = 8
MAIL = r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
WRITTEN_CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
# a telephone number ends where a card begins
PHONE = rf"(?<![\w+])\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?\d{{2,4}}){{2}}(?:[ .-]?(?!{WRITTEN_CARD})\d{{2,4}}){{0,2}}(?!\d)"
NATIONAL_PHONE = r"(?<![\w.+/-]|\d )(?:\(\d{2,5}\) ?|0\d{2,4}[ -])\d{3,4}[ -]?\d{3,4}(?![\w/-]|\.\d| \d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DAY = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!(?!T\d)[\w/-]|\.\d)"
CARD = r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
SECRET = r"(?i:\b(?:token|secret|password|passwd|api_key|apikey)) ?[=:] ?[\"'][\w+/=.-]{8,}+[\"']"
# numbers next to each other, up to a date or a mail address: any of them may belong to a card
_NUMBER = r"\d++(?:-\d++)*+(?![\w-]|\.\d)"
NUMBERS = rf"(?<![\w.+-])(?=(?:[ -]?\d){{13}}){_NUMBER}(?: (?!{DAY}|{MAIL}){_NUMBER})*+"
PERSONAL = "|".join((MAIL, PHONE, NATIONAL_PHONE, ADDRESS, DAY, NUMBERS, SECRET))
# issuers' prefixes and lengths
ISSUED = (r"^(?:4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)\d{12}|3[47]\d{13}"
          r"|3(?:0[0-5]|[689]\d)\d{11}|35\d{14}|6(?:011|4[4-9]\d|5\d\d)\d{12})$")
ISSUER_DIGITS = 4
# country codes of one and two digits; all others have three
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
FIRST_DAY, SPAN = "1800-01-01", (189, 773)


def _number(key: str, step: Column, *parts: Column) -> Column:
    """A number from 0 to 2^60 - 1 that the key, the step and the parts decide."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), *parts), 256), 1, 15), 16, 10).cast("long")


def permute_number(value: Column, radices: tuple[int, int], key: str) -> Column:
    """Permute the numbers below the product of the two radices."""
    a, b = radices
    start = F.struct(F.floor(value / b).cast("long").alias("left"), (value % b).cast("long").alias("right"))

    def mix(halves: Column, step: Column) -> Column:
        left = (halves["left"] + _number(key, step * 2, halves["right"].cast("string"))) % a
        right = (halves["right"] + _number(key, step * 2 + 1, left.cast("string"))) % b
        return F.struct(left.alias("left"), right.alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, mix, lambda h: h["left"] * b + h["right"])


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permute_text(value: Column, key: str) -> Column:
    """Permute the texts of one format: each letter and digit moves within its own class."""

    def shifted(half: Column, other: Column, step: Column) -> Column:
        def move(char: Column, place: Column, noise: Column) -> Column:
            by = F.conv(F.substring(noise, (place % 30) * 4 + 1, F.lit(4)), 16, 10).cast("int") + F.floor(place / 30).cast("int")
            code = F.ascii(char)

            def within(first: str, n: int) -> Column:
                return F.char((code - ord(first) + by) % n + ord(first))

            return (
                F.when(char.between("0", "9"), within("0", 10)).when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26)).otherwise(char)
            )

        noise = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other), 512)
        moved = _bound(noise, lambda n: F.array_join(F.transform(F.split(half, ""), lambda char, place: move(char, place, n)), ""))
        return F.when(half == "", half).otherwise(moved)

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("left"), F.substring(value, middle + 1, F.length(value)).alias("right"))

    def mix(halves: Column, step: Column) -> Column:
        left = shifted(halves["left"], halves["right"], step * 2)
        return _bound(left, lambda x: F.struct(x.alias("left"), shifted(halves["right"], x, step * 2 + 1).alias("right")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, mix, lambda h: F.concat(h["left"], h["right"]))


def check_sum(digits: Column) -> Column:
    """The card check sum (Luhn) of a number whose last digit is its check digit."""

    def weigh(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda total, x: total + x) % 10


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _laid_out(digits: Column, like: Column) -> Column:
    """The digits with the punctuation of `like`, which has as many."""

    def place(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substring(done["left"], 1, 1)).otherwise(char)).alias("text"),
                        F.when(is_digit, F.substring(done["left"], 2, 99)).otherwise(done["left"]).alias("left"))

    start = F.struct(F.lit("").alias("text"), digits.alias("left"))
    return F.aggregate(F.split(like, ""), start, place, lambda done: done["text"])


def is_card(value: Column) -> Column:
    """Whether the digits of a text are a card number."""
    return _bound(_digits(value), lambda digits: digits.rlike(ISSUED) & (check_sum(digits) == 0))


def _card(value: Column, key: str) -> Column:
    def other(digits: Column) -> Column:
        inner = F.substring(digits, F.lit(ISSUER_DIGITS + 1), F.length(digits) - ISSUER_DIGITS - 1)
        body = F.concat(F.substring(digits, 1, ISSUER_DIGITS), permute_text(inner, key))
        return _bound(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0")))) % 10).cast("string")))

    return F.when(is_card(value), _laid_out(_bound(_digits(value), other), value))


def _phone(value: Column, key: str) -> Column:
    def other(digits: Column) -> Column:
        kept = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise(F.regexp_extract(digits, "^0?", 0))
        return F.concat(kept, permute_text(F.substring(digits, F.length(kept) + 1, F.length(digits)), key))

    return _laid_out(_bound(_digits(value), other), value)


def _changed(old: Column, new: Column) -> Column:
    """A piece of text and how many pseudonyms it has: the old piece if there is no new one."""
    return F.struct(F.coalesce(new, old).alias("text"), new.isNotNull().cast("int").alias("n"))


def _cards(numbers: Column, key: str) -> Column:
    """Replace the cards among numbers that stand next to each other."""

    def replaced(text: Column, pattern: Column, rest: Callable[[Column], Column]) -> Column:
        pieces = F.flatten(F.zip_with(
            F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda plain, card: F.array(rest(plain), _changed(card, _card(card, key))),
        ))
        return _bound(pieces, lambda p: F.struct(
            F.array_join(p["text"], "").alias("text"), F.aggregate(p["n"], F.lit(0), lambda total, n: total + n).alias("n"),
        ))

    # a card can begin at every group of digits, so the candidates overlap
    written = F.regexp_extract_all(numbers, F.lit(f"(?=({WRITTEN_CARD}))"), F.lit(1))
    valid = F.filter(F.array_distinct(written), is_card)
    known = F.concat(F.lit(r"(?<!\d)(?:(?!)"), F.array_join(F.transform(valid, lambda card: F.concat(F.lit("|"), card)), ""), F.lit(r")(?!\d)"))
    # what is left may be a card in other groups
    return _bound(known, lambda pattern: replaced(numbers, pattern, lambda plain: replaced(plain, F.lit(CARD), lambda x: _changed(x, F.lit(None).cast("string")))))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    new = permute_number(number, (65536, 65536), key)
    text = F.aggregate(
        F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), F.struct(new.alias("n"), F.lit("").alias("t")),
        lambda done, s: F.struct(done["n"].alias("n"), F.concat(done["t"], F.lit("."), (F.floor(done["n"] / F.pow(F.lit(2.0), s)) % 256).cast("string")).alias("t")),
        lambda done: F.substring(done["t"], 2, 15),
    )
    return F.when(F.forall(octets, lambda x: x < 256), text)


def _day(value: Column, key: str) -> Column:
    style = F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy")
    parts = F.split(value, r"[-/.]")
    turned = F.when(value.contains("-"), value).otherwise(F.concat_ws("-", parts[2], parts[1], parts[0]))
    date = turned.try_cast("date")
    number = F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("long")
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(number, SPAN, key).cast("int"))
    iso = F.split(new.cast("string"), "-")
    text = (
        F.when(style == "yyyy-MM-dd", new.cast("string"))
        .when(style == "dd/MM/yyyy", F.concat_ws("/", iso[2], iso[1], iso[0]))
        .otherwise(F.concat_ws(".", iso[2], iso[1], iso[0]))
    )
    return F.when(number.between(0, SPAN[0] * SPAN[1] - 1), text)


def pseudonym(value: Column, key: str) -> Column:
    """One found value with its pseudonyms (`text`) and their number (`n`), 0 if the value fails its check."""

    def after(pattern: str, end: str = "") -> Column:
        """Permute what follows the part that the pattern matches, up to `end`."""
        start = F.regexp_extract(value, pattern, 0)
        rest = F.substring(value, F.length(start) + 1, F.length(value) - F.length(start) - len(end))
        return F.concat(start, permute_text(rest, key), F.substring(value, F.length(value) - len(end) + 1, F.lit(len(end))))

    name = F.regexp_extract(value, "^[^@]*", 0)
    single = (
        F.when(value.rlike(r"^(?:[^@\"']+)@"), F.concat(permute_text(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(value.rlike(r"[\"']$"), after(r"^[^\"']*[\"']", '"'))
        .when(value.rlike(f"^(?:{PHONE}|{NATIONAL_PHONE})$"), _phone(value, key))
        .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _address(value, key))
        .when(value.rlike(f"^{DAY}$"), _day(value, key))
    )
    numbers = value.rlike(r"^\d[\d -]{12,}$") & ~value.rlike(f"^{NATIONAL_PHONE}$")
    return F.when(numbers, _cards(value, key)).otherwise(_changed(value, single))


def pseudonymise(docs: DataFrame, text: Column, key: str) -> DataFrame:
    """Replace the personal data in every text.

    Returns one row per input row: `row` (the input row), `safe_text` and `n_replaced`. A text
    without personal data comes back unchanged; a NULL text stays NULL with 0 replaced.
    The plan has no shuffle: each text is rewritten where it is read.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda value: pseudonym(value, key))
    rows = packed(docs, text=text, found=F.when(text.rlike("[0-9@=:]"), found))
    between = F.split("text", PERSONAL, -1)
    rebuilt = F.array_join(
        F.zip_with(between, "found", lambda plain, value: F.concat(plain, F.coalesce(value["text"], F.lit("")))), ""
    )
    replaced = F.aggregate("found", F.lit(0), lambda total, value: total + value["n"])
    return rows.select(
        "row",
        F.when(F.size("found") > 0, rebuilt).otherwise(F.col("text")).alias("safe_text"),
        F.when(F.size("found") > 0, replaced).otherwise(0).cast("long").alias("n_replaced"),
    )
