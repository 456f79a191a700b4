"""Format-preserving pseudonyms for personal data in texts.

Addresses, numbers and dates are replaced by others of the same form through a keyed
Feistel network, a permutation of all values of that form: equal values get equal
pseudonyms in every document, different values different ones, and a card number still
passes its check digit. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
_DAY_FIRST = (r"(?<![\d./])(?:0[1-9]|[12]\d|3[01])(?:\.(?:0[1-9]|1[0-2])\.|/(?:0[1-9]|1[0-2])/)"
              r"(?:19|20)\d\d(?![\d])")
_NATIONAL_ID = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_LOCAL_PHONE = r"\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
#: Cards in groups of four digits, one or several; a time, month and year, or decimal number.
_CARDS = r"(?:\d{4}(?:[ -]\d{4}(?!\d)){3}(?:[ -](?=\d))?+)++(?!\d{4}(?!\d))|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)"
_SHORT = r"\d{1,2}:\d\d(?!\d)|(?:0[1-9]|1[0-2])/\d\d(?!\d)|\d{1,3}[.,]\d{1,2}(?![.,-]?\d)"
#: After a space, a value of its own begins: a phone number does not go on there.
_NEW_VALUE = rf"(?! (?:[\p{{L}}\p{{N}}._%+-]++@|{_IPV4}|{_DATE}|{_DAY_FIRST}"
_ABROAD, _ABROAD_LONG = (
    rf"\+\d{{1,3}}{_NEW_VALUE}))[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:{_NEW_VALUE}{more}))[ .-]?\d{{2,4}}){{2,4}}(?!\d)"
    for more in (f"|{_NATIONAL_ID}|{_LOCAL_PHONE}|{_CARDS}|{_SHORT}", ""))
_16_DIGITS = "[ .()-]{0,2}".join([r"\d"] * 16)
#: Countries by the length of their account numbers. Other codes take what follows in groups of four.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{codes})\d\d(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}} ?[A-Z0-9]{{{n % 4}}}(?<! )(?![A-Za-z0-9])"
                 for n, codes in _IBAN_LENGTHS.items())

#: What is looked for, tried in this order at each position of a text. Phone numbers have ten
#: digits after +1 and up to 15 in all elsewhere, so a short plain number after one abroad counts
#: as its last part. If they can't end in that way, they are replaced up to the next value.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<=(?i:token|secret|password|passwd|api_key|apikey) ?[=:] ?[\"']?)[A-Za-z0-9_/+-]{16,}",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{_IBAN}|[A-Z]{{2}}\d{{2}}(?:{_NEW_VALUE})) ?[A-Z0-9]{{4}}){{2,7}}"
            rf"(?:{_NEW_VALUE})) ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9]))",
    "ipv4": _IPV4,
    "date": _DATE,
    "day_first": _DAY_FIRST,
    "national_id": _NATIONAL_ID,
    "phone": r"(?<![\d+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
             rf"|{_ABROAD}(?<!{_16_DIGITS})|{_ABROAD_LONG}"
             rf"|\(\d{{3}}\) ?\d{{3}}[ .-]?\d{{4}}(?!\d)|{_LOCAL_PHONE})",
    # All numbers in a row: which of them are a card shows in their check digits.
    "card": rf"(?<!\d)(?=\d(?:[ -]?\d){{12}})\d++(?:{_NEW_VALUE}|{_NATIONAL_ID}|{_LOCAL_PHONE}))[ -]\d++)*+",
}
#: The only group holds the secret, if it is one.
ANY = "|".join(f"({p})" if kind == "secret" else p for kind, p in PATTERNS.items())
#: Usual groups of a card's digits; none begins like a year.
CARD_FORM = (r"^[ -]?(?!19|20)(?:\d{13,19}|\d{8}[ -]\d{8}|\d{6}[ -]\d{13}|\d{4}[ -]\d{6}[ -]\d{4,5}"
             r"|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?)$")
#: Country codes of telephone numbers: these of one or two digits, all others of three.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ROUNDS = 8
_SEPARATORS = " -()+./"


def _let(value: Column, use) -> Column:
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _number(digest: Column, start: Column | int, digits: int) -> Column:
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("bigint")


def _digest(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 256)


def permute_characters(value: Column, key: str) -> Column:
    """Feistel network on a string: digits stay digits, letters stay letters of their case.

    Each round shifts the characters of one half, each within its own alphabet, by a keyed
    hash of the other half. Lower- or upper-case hexadecimal strings stay hexadecimal.
    """
    letters = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)

    def shifted(half: Column, digest: Column, alphabet: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(digest.substr((i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turn = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)
            return (F.when(c.between("0", "9"), turn("0", F.lit(10))).when(c.between("a", "z"), turn("a", alphabet))
                    .when(c.between("A", "Z"), turn("A", alphabet)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), middle).alias("a"), value.substr(middle + 1, F.length(value)).alias("b"))
    step = lambda s, n: F.struct(s["b"].alias("a"), shifted(s["a"], _digest(key, n, s["b"]), letters).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, half_bits: int, key: str) -> Column:
    """Feistel network on the integers below 4 ** ``half_bits``."""
    size = 1 << half_bits
    start = F.struct(F.floor(value / size).cast("bigint").alias("a"), (value % size).cast("bigint").alias("b"))
    step = lambda s, n: F.struct(s["b"].alias("a"), s["a"].bitwiseXOR(
        _number(_digest(key, n, s["b"]), 1, 8) % size).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * size + s["b"])


def _digits(value: Column) -> Column:
    return F.translate(value, _SEPARATORS, "")


def _refill(form: Column, digits: Column) -> Column:
    """The digits in the places where ``form`` has digits."""
    place = lambda i: F.length(_digits(form.substr(F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.between("0", "9"), digits.substr(place(i), F.lit(1))).otherwise(c)), "")


def _phone(value: Column, key: str) -> Column:
    """Permute the digits behind the country code, whichever way the number is written."""
    def made(digits: Column) -> Column:
        code = F.when(F.startswith(value, F.lit("+")), F.regexp_extract(digits, COUNTRY_CODE, 0)).otherwise("")
        return F.concat(code, permute_characters(digits.substr(F.length(code) + 1, F.length(digits)), key))

    return _let(_let(_digits(value), made), lambda digits: _refill(value, digits))


def _check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10: every second digit from the right counts double, less 9 above 9."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                         lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permute_characters(digits.substr(F.lit(1), F.length(digits) - 1), key)
    full = _let(body, lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0")))) % 10).cast("string")))
    return F.when(_check_sum(digits) == 0, _let(full, lambda f: _refill(value, f))).otherwise(value)


def _cards(value: Column, key: str) -> Column:
    """Replace the cards among numbers in a row; the numbers before and after them stay.

    From each number on, the shortest card in a usual form counts. If there is none, all
    digits together may be one in another form.
    """
    def card_at(numbers: Column, i: Column) -> Column:
        starts = F.transform(F.array(*map(F.lit, range(1, 6))), lambda n: F.struct(
            n.alias("size"), F.array_join(F.slice(numbers, i + 1, n), "").alias("text")))
        return F.get(F.filter(starts, lambda c: F.when(
            c["text"].rlike(CARD_FORM), _check_sum(_digits(c["text"])) == 0).otherwise(False)), F.lit(0))

    def replaced(numbers: Column) -> Column:
        state = lambda text, skip: F.struct(text.alias("text"), skip.cast("int").alias("skip"))
        step = lambda s, i: F.when(s["skip"] > 0, state(s["text"], s["skip"] - 1)).otherwise(_let(
            card_at(numbers, i), lambda c: F.when(c.isNull(), state(F.concat(s["text"], F.get(numbers, i)), F.lit(0)))
            .otherwise(state(F.concat(s["text"], _card(c["text"], key)), c["size"] - 1))))
        return F.aggregate(F.sequence(F.lit(0), F.size(numbers) - 1), state(F.lit(""), F.lit(0)), step, lambda s: s["text"])

    return _let(_let(F.regexp_extract_all(value, F.lit("[ -]?[^ -]+"), F.lit(0)), replaced), lambda made: F.when(
        (made == value) & value.rlike(r"^\d(?:[ -]?\d){12,18}$"), _card(value, key)).otherwise(made))


def _remainder_97(account: Column) -> Column:
    """IBAN check: the first four characters moved to the end, letters as 10 to 35, modulo 97."""
    turned = F.concat(account.substr(F.lit(5), F.length(account)), account.substr(F.lit(1), F.lit(4)))
    code = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), lambda r, c: (
        r * F.when(c.between("0", "9"), 10).otherwise(100) + code(c)) % 97)


def _iban(value: Column, key: str) -> Column:
    account = F.translate(value, " ", "")
    country, body = account.substr(F.lit(1), F.lit(2)), account.substr(F.lit(5), F.length(account))
    check = lambda b: F.lpad((98 - _remainder_97(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0")
    made = _let(permute_characters(body, key), lambda b: F.concat(country, check(b), b))
    spaced = lambda m: F.when(F.contains(value, F.lit(" ")), F.rtrim(F.regexp_replace(m, "(.{4})", "$1 "))).otherwise(m)
    return F.when(_remainder_97(account) == 1, _let(made, spaced)).otherwise(_cards(value, key))


def _ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, p: total * 256 + p)
    return _let(permute_number(number, 16, key), lambda n: F.concat_ws(".", *[
        (F.shiftright(n, bits) % 256).cast("string") for bits in (24, 16, 8, 0)]))


def _date(value: Column, form: str, key: str) -> Column:
    """Days from 1900 on are permuted in blocks of 65,536 days; impossible dates stay."""
    day = F.try_to_timestamp(value, F.lit(form)).cast("date")
    number = F.datediff(day, F.lit("1900-01-01").cast("date")).cast("bigint")
    moved = F.floor(number / 65536) * 65536 + permute_number(F.pmod(number, F.lit(65536)), 8, key)
    return F.coalesce(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), moved.cast("int")), form), value)


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one match of ``PATTERNS`` other than a secret; values that fail their check stay as they are."""
    is_a = lambda kind: value.rlike("^(?:" + PATTERNS[kind] + ")$")
    email_end = F.regexp_extract(value, r"\.[A-Za-z]{2,}$", 0)
    return (F.when(F.contains(value, F.lit("@")), F.concat(
        permute_characters(F.left(value, F.length(value) - F.length(email_end)), key), email_end))
        .when(is_a("iban"), _iban(value, key)).when(is_a("ipv4"), _ipv4(value, key))
        .when(is_a("date"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), _date(value, "dd/MM/yyyy", key))
        .when(is_a("national_id"), permute_characters(value, key))
        .when(is_a("phone"), _phone(value, key))
        .otherwise(_cards(value, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column; all other columns and texts stay as they are.

    Covers e-mail addresses, IPv4 addresses, phone numbers, national ids of the form
    123-45-6789, dates, card and account numbers that pass their checks, and credentials
    after a word such as token. Null and empty texts stay.
    """
    body = F.col(text)
    matches = lambda group: F.regexp_extract_all(body, F.lit(ANY), F.lit(group))
    found = F.zip_with(matches(0), matches(1), lambda value, secret: F.when(
        secret != "", permute_characters(value, key)).otherwise(pseudonym(value, key)))
    between = F.split(body, ANY)
    joined = F.array_join(F.flatten(F.zip_with(between, found, lambda gap, value: F.array(
        gap, F.coalesce(value, F.lit(""))))), "")
    return docs.withColumn(text, F.when(body.rlike(r"[0-9@]|(?i:secret|token|pass|key)") & body.rlike(ANY), joined).otherwise(body))
