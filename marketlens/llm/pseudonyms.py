"""Pseudonyms for personal data that keep its format.

Values are found by pattern and then validated, so that other digits stay as they are:
payment card numbers and IBANs by their check digits, IPv4 addresses by the range of their
parts, dates by the calendar. Phone numbers are those with a plus sign, North American ones by
their numbering rules, and other national forms only after a word such as "tel" or "call":
without one, such digits may as well be an amount or an order number.

Each value is run through a keyed Feistel network over exactly the values that its format
allows. That is a permutation: equal values get equal pseudonyms in all documents, different
ones get different ones, and whoever holds the key can invert it. To be found again, phone and
card numbers keep the digits that tell their kind: the country code or else the first digit.
Mail addresses have no such finite format; theirs is a keyed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import bind, whole

ROUNDS = 8

_START, _END = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
CARD = _START + r"\d(?:[ -]?\d){12,18}" + _END
# Forms of a known length come first: more digits may follow a number.
_GAP = r"(?:[ ./-]|[ -]?\(|\)[ -]?)?"
PHONE = _START + r"\+(?:" + "|".join(_form + _END for _form in (
    r"\d{1,3}[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{4}",
    rf"3[34](?:{_GAP}\d){{9}}", rf"44(?:{_GAP}\d){{10}}", rf"\d(?:{_GAP}\d){{6,14}}")) + ")"
# Area codes and exchanges of North America never begin with 0 or 1.
AMERICAN_PHONE = _START + r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}" + _END
# Words that announce a phone number, and what may stand between them and it.
_CUE = (r"\b(?i:t[eé]l(?:[eé](?:ph|f)on[eo]?)?|phone|mobile?|cell|fax|call|text|sms|whatsapp|appele[rz]|rufen|llam[ae]r?)\b"
        r"(?i:[ .:]{1,3}(?:me|us|at|on|no|number|nr|sie|unter|au|al))*[ .:]{1,3}")
NATIONAL_PHONE = _CUE + "(?:" + "|".join(_form + _END for _form in (
    r"0[1-9](?:[ .-]?\d\d){4}", r"0[1-9](?:[ .-]?\d){7,10}", r"00(?:[ .-]?\d){8,15}",
    r"\(0\d{1,5}\)[ -]?\d(?:[ .-]?\d){4,8}", r"0[1-9]\d{1,3} ?/ ?\d(?:[ -]?\d){4,8}",
    r"[6-9]\d\d(?:[ -]\d{3}){2}", r"[6-9]\d\d(?:[ -]\d\d){3}", r"[89]\d[ -]\d{3}(?:[ -]\d\d){2}")) + ")"
IBAN = _START + r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _END
# No country code begins another; those not listed have three digits.
_COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ADDRESS = _START + r"\d{1,3}(?:\.\d{1,3}){3}" + _END
DATE = _START + r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{4}[.]\d\d[.]\d\d|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}|\d\d[.]\d\d[.]\d{4})" + _END
MAIL = r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+"

# Dates are permuted among the 271 * 270 days from this one on, which end in May 2100.
_FIRST_DAY, _DAYS = "1900-01-01", (271, 270)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, secret: str,
            inverse: bool = False) -> Column:
    """Permute the pairs of a number below ``left_size`` and one below ``right_size``.

    In each round one half is shifted by a keyed hash of the other, then they change places.
    Returns a struct of ``a`` (below ``left_size``) and ``b``.
    """
    def state(a, b, size_a, size_b):
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"),
                        size_a.cast("bigint").alias("size_a"), size_b.cast("bigint").alias("size_b"))

    def shift(n: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), n.cast("string"), size.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)

    def forward(s: Column, n: Column) -> Column:
        return state(s["b"], F.pmod(s["a"] + shift(n, s["b"], s["size_a"]), s["size_a"]), s["size_b"], s["size_a"])

    def backward(s: Column, n: Column) -> Column:
        return state(F.pmod(s["b"] - shift(n, s["a"], s["size_b"]), s["size_b"]), s["a"], s["size_b"], s["size_a"])

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(F.reverse(rounds) if inverse else rounds,
                       state(left, right, left_size, right_size), backward if inverse else forward)


def permute_digits(digits: Column, secret: str, inverse: bool = False) -> Column:
    """A string of 2 to 36 digits as another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest),
                   secret, inverse)
    return bind(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))


def check_digit(payload: Column) -> Column:
    """The Luhn digit that makes ``payload`` a valid card number."""
    places = F.sequence(F.lit(1), F.length(payload))

    def part(i: Column) -> Column:
        digit = F.substring(payload, F.length(payload) - i + 1, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(places, part), F.lit(0), lambda a, x: a + x)
    return F.pmod(10 - total, F.lit(10)).cast("string")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``."""
    def character(i: Column) -> Column:
        own = F.substring(value, i, F.lit(1))
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"\D", ""))
        return F.when(own.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")


def _card(value: Column, secret: str, inverse: bool) -> Column:
    def valid_or_same(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        fresh = bind(F.concat(F.left(digits, F.lit(1)), permute_digits(
            F.substring(payload, F.lit(2), F.length(payload)), secret, inverse)), lambda p: F.concat(p, check_digit(p)))
        return F.when(F.right(digits, F.lit(1)) == check_digit(payload), _refill(value, fresh)).otherwise(value)

    return bind(F.regexp_replace(value, r"\D", ""), valid_or_same)


def _remainder_97(text: Column) -> Column:
    """What is left when ``text``, with letters from A as 10 on, is divided by 97."""
    def add(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c)))


def _iban(value: Column, secret: str, inverse: bool) -> Column:
    """Country, letters and spaces stay; the account's digits are permuted and the check number renewed."""
    country, account = F.left(value, F.lit(2)), F.substring(value, F.lit(5), F.length(value))
    plain = lambda text: F.regexp_replace(text, " ", "")

    def checked(fresh: Column) -> Column:
        check = 98 - _remainder_97(F.concat(plain(fresh), country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), fresh)

    fresh = bind(F.regexp_replace(account, r"\D", ""), lambda digits: F.when(
        F.length(digits) > 1, _refill(account, permute_digits(digits, secret, inverse))).otherwise(account))
    valid = _remainder_97(F.concat(plain(account), F.left(value, F.lit(4)))) == 1
    return F.when(valid, bind(fresh, checked)).otherwise(value)


def _phone(value: Column, secret: str, inverse: bool) -> Column:
    """The country code stays; without one, the first digit and a zero before it do."""
    def refilled(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.regexp_extract(digits, _COUNTRY_CODE, 0)).otherwise(
            F.regexp_extract(digits, r"^0?\d", 0))
        return bind(code, lambda c: _refill(value, F.concat(
            c, permute_digits(F.substring(digits, F.length(c) + 1, F.length(digits)), secret, inverse))))

    return bind(F.regexp_replace(value, r"\D", ""), refilled)


def _american_phone(value: Column, secret: str, inverse: bool) -> Column:
    """The first digits of area code and exchange stay, so the number remains a possible one."""
    def refilled(digits: Column) -> Column:
        part = lambda start, n: F.substring(digits, F.length(digits) - 10 + start, F.lit(n))
        fresh = permute_digits(F.concat(part(2, 2), part(5, 6)), secret, inverse)
        return bind(fresh, lambda p: _refill(value, F.concat(
            F.left(digits, F.length(digits) - 9), F.left(p, F.lit(2)), part(4, 1), F.right(p, F.lit(6)))))

    return bind(F.regexp_replace(value, r"\D", ""), refilled)


def _address(value: Column, secret: str, inverse: bool) -> Column:
    def permuted(parts: Column) -> Column:
        pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), secret, inverse)
        number = lambda x: F.concat_ws(".", F.floor(x / 256).cast("string"), (x % 256).cast("string"))
        return (F.when(F.exists(parts, lambda x: x > 255), value)
                .otherwise(bind(pair, lambda p: F.concat_ws(".", number(p["a"]), number(p["b"])))))

    return bind(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), permuted)


def _date(value: Column, secret: str, inverse: bool) -> Column:
    """A date keeps its order of parts; values that no calendar has stay."""
    first, split_at = F.lit(_FIRST_DAY).cast("date"), F.lit(_DAYS[1])

    def moved(day: Column) -> Column:
        return bind(feistel(F.floor(day / split_at), day % split_at, F.lit(_DAYS[0]), split_at, secret, inverse),
                    lambda p: (p["a"] * split_at + p["b"]).cast("int"))

    def day_beyond_12(day: Column) -> Column:
        # Month-first dates are only known by a day over 12, so theirs walk on to such a day.
        steps = F.sequence(F.lit(1), F.lit(80))
        return F.aggregate(steps, moved(day), lambda d, _: F.when(
            F.dayofmonth(F.date_add(first, d)) > 12, d).otherwise(moved(d)))

    def in_format(pattern: str, move) -> Column:
        day = F.datediff(F.try_to_date(F.regexp_replace(value, "[/.]", "-"), pattern), first)
        inside = day.between(0, _DAYS[0] * _DAYS[1] - 1)
        written = bind(day, lambda d: F.date_format(F.date_add(first, move(d)), pattern))
        return F.when(inside, _refill(value, F.regexp_replace(written, "-", "")))

    return F.coalesce(in_format("yyyy-MM-dd", moved), in_format("dd-MM-yyyy", moved),
                      in_format("MM-dd-yyyy", day_beyond_12), value)


def _mail(value: Column, secret: str) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(secret), F.lower(value)), 256)
    return F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.invalid"))


def pseudonymise(docs: DataFrame, secret: str, text: str = "text", inverse: bool = False) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced by their pseudonyms.

    All columns are returned; ``n_pseudonyms`` (values that were changed) is added, in place
    of a column of that name. A null text stays null, with none. ``inverse`` restores what
    the same ``secret`` changed, except for mail addresses.
    """
    pattern = "|".join((MAIL, PHONE, IBAN, ADDRESS, DATE, AMERICAN_PHONE, NATIONAL_PHONE, CARD))

    def pseudonym(value: Column) -> Column:
        whole_value = lambda p: value.rlike(f"^(?:{p})$")
        return (F.when(value.contains("@"), value if inverse else _mail(value, secret))
                .when(value.startswith("+"), _phone(value, secret, inverse))
                .when(value.rlike(r"^[A-Z]{2}\d"), _iban(value, secret, inverse))
                .when(value.rlike(r"^\p{L}"), _phone(value, secret, inverse))  # after its announcing word
                .when(whole_value(ADDRESS), _address(value, secret, inverse))
                .when(whole_value(DATE), _date(value, secret, inverse))
                .when(whole_value(AMERICAN_PHONE), _american_phone(value, secret, inverse))
                .otherwise(_card(value, secret, inverse)))

    def rebuilt(found: Column) -> Column:
        return bind(F.transform(found, pseudonym), lambda fresh: F.struct(
            F.array_join(F.transform(F.split(text_column, pattern, -1), lambda gap, i: F.concat(
                gap, F.coalesce(F.get(fresh, i), F.lit("")))), "").alias("text"),
            F.size(F.filter(fresh, lambda value, i: value != F.get(found, i))).cast("long").alias("changed")))

    text_column = F.col(text)
    unchanged = F.struct(text_column.alias("text"), F.lit(0).cast("long").alias("changed"))
    # Most texts have neither a digit nor an at sign; one quick search spares them the rest.
    result = F.when(whole(text).rlike("[0-9@]"), bind(F.regexp_extract_all(text_column, F.lit(pattern), F.lit(0)), rebuilt)
                    ).otherwise(unchanged)
    return (docs.withColumn("_result", result)
            .withColumns({text: F.col("_result.text"), "n_pseudonyms": F.col("_result.changed")}).drop("_result"))
