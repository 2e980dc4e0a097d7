"""Replace personal data in texts by pseudonyms of the same format.

Card and account numbers, phone numbers, network addresses and dates in figures are checked, turned
into numbers and permuted by a keyed Feistel network over exactly the values their format
allows.  The permutation is one to one, so equal values stay equal, and different ones
different, in all documents, and the result is again a valid value.  Blanks and marks
between digits stay where they are.  Names in mail addresses have no fixed format and
become keyed digests.  Only column expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days that dates are permuted among: 300 times 300 of them from this one on.
FIRST_DAY, DAY_SIDE = "1880-01-01", 300

#: Country codes of phone numbers; those not listed have three digits.
COUNTRY = r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Dates with the year first or last, and any one mark between their parts.
DATES = (r"\d{4}(?<ymd>[-/.])\d{1,2}\k<ymd>\d{1,2}", r"\d{1,2}(?<dmy>[-/.])\d{1,2}\k<dmy>\d{4}")
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: International account numbers: country, two check digits, then groups of four with or without blanks.
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

#: What may be personal data, in the order in which the kinds are tried at a place.
PATTERNS = (
    # lengths are those that addresses may have, which also bounds the search in long runs of letters
    r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,63}",
    # with a country code: 8 to 15 digits
    r"\+\d(?:(?: ?\(|\) ?|[ ./-])?\d){7,14}(?!\d)",
    r"(?<!\d)\d{13,19}(?!\d)",
    # cards in groups of 4-4-4-4, with up to three digits more, 4-6-5 or 4-6-4
    r"(?<!\d)\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}(?:\k<gap>\d{1,3})?|\d{6}\k<gap>\d{4,5})(?!\d)",
    *[rf"(?<![\d-])(?<!\d[/.]){date}(?![\d-])(?![/.]\d)" for date in DATES],
    rf"(?<![\d.]){ADDRESS}(?!\d|\.\d)",
    # personal numbers in groups of 3-2-4
    r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # without one: area code and seven digits, or a leading zero and 8 to 10 digits in groups
    r"(?<!\d)(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)",
    r"(?<![\d.,])(?=\(?0(?:[ ()/.-]{0,2}\d){8,10}(?!\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ /.-])\d{2,8}(?:[ .-]\d{2,4}){0,3}(?!\d)",
)
#: All others start with a digit, a plus or a bracket, so other places are passed over at once.
PERSONAL = rf"{PATTERNS[0]}|(?<![A-Za-z0-9]){ACCOUNT}(?![A-Za-z0-9])|(?=[\d+(])(?:{'|'.join(PATTERNS[1:])})"


def permute(value: Column, left: int, right: int, key: str, kind: str) -> Column:
    """A keyed one-to-one map of the whole numbers below ``left * right`` onto themselves.

    The number is split into two halves; each round adds a keyed digest of one half to the
    other, modulo that half's size, and swaps them.
    """

    def round_of(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        size = F.when(even, F.lit(left)).otherwise(F.lit(right))
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), halves["b"].cast("string")).cast("binary"), 256)
        moved = F.pmod(halves["a"] + F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)
        return F.struct(halves["b"].alias("a"), moved.cast("bigint").alias("b"))

    start = F.struct(F.floor(value / F.lit(right)).cast("bigint").alias("a"), F.pmod(value, F.lit(right)).cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, round_of, lambda halves: halves["a"] * F.lit(right) + halves["b"])


def _digits(value: Column, width: int, key: str, kind: str) -> Column:
    """A string of ``width`` digits, permuted among all of them."""
    right = 10 ** (width // 2)
    return F.lpad(permute(value.cast("bigint"), 10 ** (width - width // 2), right, key, kind).cast("string"), width, "0")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _check_digit(body: Column) -> Column:
    return F.get(F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: _valid_card(F.concat(body, d.cast("string")))), 0)


def _only_digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _put_back(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, one by one, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def following(done: Column, c: Column) -> Column:
        digit = c.rlike(r"\d")
        return F.struct(F.concat(done["text"], F.when(digit, F.substr(digits, done["at"], F.lit(1))).otherwise(c)).alias("text"),
                        (done["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.split(found, ""), start, following, lambda done: done["text"])


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is read."""
    return F.get(F.transform(F.array(value), use), 0)


def _card_digits(found: Column) -> Column:
    """The card number in a match, or null; digits after a grouped number of 16 may be something else."""
    digits = _only_digits(found)
    return (F.when(_valid_card(digits), digits)
            .when(found.rlike(r"^(?:\d{4}[ -]){4}") & _valid_card(F.left(digits, F.lit(16))), F.left(digits, F.lit(16))))


def _card(found: Column, key: str) -> Column:
    """A number with a right check digit becomes another such number; others are no cards and stay."""

    def moved(card: Column) -> Column:
        body = F.substr(card, F.lit(1), F.length(card) - 1)
        digits = F.coalesce(*[F.when(F.length(card) == n, _digits(body, n - 1, key, f"card{n}")) for n in range(13, 20)])
        return _bound(digits, lambda m: F.concat(m, _check_digit(m).cast("string")))

    def replaced(card: Column) -> Column:
        rest = F.substr(_only_digits(found), F.length(card) + 1)
        return F.when(card.isNull(), found).otherwise(_bound(F.concat(moved(card), rest), lambda digits: F.when(
            found.rlike(r"\D"), _put_back(found, digits)).otherwise(digits)))

    return _bound(_card_digits(found), replaced)


def _remainder(text: Column) -> Column:
    """A string of digits and capital letters, which stand for 10 to 35, modulo 97."""
    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), lambda total, c: F.when(
        c.rlike(r"\d"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97)


def _valid_account(found: Column) -> Column:
    return _bound(F.replace(found, F.lit(" "), F.lit("")), lambda a: _remainder(F.concat(F.substr(a, F.lit(5)), F.left(a, F.lit(4)))) == 1)


def _account(found: Column, key: str) -> Column:
    """Country and bank stay; the last ten digits, or five of a short number, are permuted and the check digits follow."""

    def replaced(digits: Column) -> Column:
        tail = F.when(F.length(digits) >= 10, 10).otherwise(5)
        moved = F.coalesce(*[F.when(tail == n, _digits(F.right(digits, F.lit(n)), n, key, f"account{n}")) for n in (10, 5)])
        return F.concat(F.left(digits, F.length(digits) - tail), moved)

    def checked(rest: Column) -> Column:
        plain = F.concat(F.replace(rest, F.lit(" "), F.lit("")), F.left(found, F.lit(2)), F.lit("00"))
        return F.concat(F.left(found, F.lit(2)), F.lpad((98 - _remainder(plain)).cast("string"), 2, "0"), rest)

    rest = F.substr(found, F.lit(5))
    moved = _bound(_bound(_only_digits(rest), replaced), lambda digits: _put_back(rest, digits))
    return F.when(_valid_account(found) & (F.length(_only_digits(rest)) >= 5), _bound(moved, checked)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code, or the zero in its place, stays; the digits after it are permuted."""
    digits = _only_digits(found)
    code = F.when(found.startswith("+"), F.regexp_extract(F.concat(F.lit("+"), digits), COUNTRY, 1)).otherwise(
        F.regexp_extract(digits, "^0?", 0))
    rest = F.substr(digits, F.length(code) + 1)
    moved = F.coalesce(*[F.when(F.length(rest) == n, _digits(rest, n, key, f"phone{n}")) for n in range(5, 15)])
    return _bound(F.concat(code, moved), lambda m: _put_back(found, m))


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part.cast("bigint"))
    moved = permute(number, 1 << 16, 1 << 16, key, "address")
    return F.get(F.transform(F.array(moved), lambda m: F.concat_ws(
        ".", *[F.shiftright(m, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)])), 0)


def _date(found: Column, key: str) -> Column:
    """A day of the calendar within the permuted range, in the order it was written in; other strings stay.

    With the year last the day is taken to be first, or the month where only that is a date.
    """
    parts, mark = F.split(found, "[-/.]"), F.regexp_extract(found, "[-/.]", 0)
    year_first = F.length(parts[0]) == 4

    def day(*order: int) -> Column:
        text = F.concat_ws("-", *[parts[i] for i in order])
        return F.datediff(F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date"), F.lit(FIRST_DAY).cast("date"))

    def written(moved: Column) -> Column:
        width = F.when(F.length(found) == 10, 2).otherwise(1)
        year, month, of_month = F.year(moved).cast("string"), F.month(moved).cast("string"), F.dayofmonth(moved).cast("string")
        month, of_month = (F.lpad(part, F.greatest(width, F.length(part)), F.lit("0")) for part in (month, of_month))
        return (F.when(year_first, F.concat(year, mark, month, mark, of_month))
                .when(day(2, 1, 0).isNotNull(), F.concat(of_month, mark, month, mark, year))
                .otherwise(F.concat(month, mark, of_month, mark, year)))

    def replaced(number: Column) -> Column:
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number.cast("bigint"), DAY_SIDE, DAY_SIDE, key, "date").cast("int"))
        return F.when(number.between(0, DAY_SIDE * DAY_SIDE - 1), _bound(moved, written)).otherwise(found)

    return _bound(F.when(year_first, day(0, 1, 2)).otherwise(F.coalesce(day(2, 1, 0), day(2, 0, 1))), replaced)


def _mail(found: Column, key: str) -> Column:
    """A name made from a keyed digest, at a domain that belongs to nobody."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(found)).cast("binary"), 256)
    return F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@example.invalid"))


def _may_be_card(found: Column) -> Column:
    return found.rlike(r"^(?:\d{13,19}|\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}.*|\d{6}[ -]\d{4,5}))$")


def _pseudonym(found: Column, key: str) -> Column:
    return (F.when(found.contains("@"), _mail(found, key)).when(found.rlike("^[A-Z]"), _account(found, key)).when(found.startswith("+"), _phone(found, key))
            .when(_may_be_card(found), _card(found, key)).when(found.rlike(f"^(?:{'|'.join(DATES)})$"), _date(found, key))
            .when(found.rlike(f"^{ADDRESS}$"), _address(found, key)).otherwise(_phone(found, key)))


def _is_personal(found: Column) -> Column:
    """Whether a match counts: what may be a card or an account does only with right check digits."""
    return (F.when(_may_be_card(found), _card_digits(found).isNotNull())
            .when(found.rlike("^[A-Z]") & ~found.contains("@"), _valid_account(found)).otherwise(F.lit(True)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``n_replaced``, how many values that were.

    The same ``key`` gives the same pseudonyms everywhere.  Dates that are no calendar day,
    or lie outside the permuted range, stay; so do long numbers without a right check digit,
    such as time stamps, which don't count in ``n_replaced``.  A null text stays null; repeated rows get
    equal results; a column ``n_replaced`` of the input is replaced.
    """
    text = F.col("text")
    matches = F.when(text.rlike(PERSONAL), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    found_in = "_personal"
    while found_in in docs.columns:
        found_in = f"_{found_in}"
    marked = docs.withColumn(found_in, matches)
    pieces = F.zip_with(F.split(text, PERSONAL, -1), found_in, lambda gap, found: F.concat(
        gap, F.when(found.isNull(), F.lit("")).otherwise(_pseudonym(found, key))))
    replaced = F.when(F.col(found_in).isNull(), text).otherwise(F.array_join(pieces, ""))
    columns = [replaced.alias(c) if c == "text" else marked[c] for c in docs.columns if c != "n_replaced"]
    return marked.select(*columns, F.coalesce(F.size(F.filter(found_in, _is_personal)), F.lit(0)).alias("n_replaced"))
