"""Format-preserving pseudonyms for personal data, in Spark SQL expressions only.

Personal values are found by pattern, validated, and replaced by a keyed Feistel
permutation within their own format: a card number becomes another card number with a
right check digit, a date another date, an address another address. The permutation
depends on the key and the value alone, so equal values stay linked across documents
and different values stay apart, without any lookup table or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365

# Length of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN_FORMS = "|".join(rf"(?:{names})\d{{2}}(?: ?[A-Z0-9]){{{size - 4}}}\b" for size, names in IBAN_LENGTHS.items())
# Calling codes: one digit, two digits, else three.
CALLING_CODE = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SECRET_NAMES = "(?i:password|passwd|secret|token|api_key)"
# In order of precedence where several fit at the same place. No group repeats without a
# limit: the regex engine would need stack space for every repetition. Domains have at most
# 127 labels.
PATTERNS = {
    "secret": rf"\b{SECRET_NAMES}\s*[=:]\s*\"?[A-Za-z0-9+/_-]{{8,}}",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}+",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "iban": rf"\b(?=[A-Z]{{2}}\d{{2}})(?:{IBAN_FORMS}|[A-Z]{{2}}\d{{2}}(?: ?\d{{4}}){{3,6}}(?: ?\d{{1,3}})?\b)",
    "date": r"\b(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})\b",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}\b"
             r"|(?<![\w(])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d]|\.\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _keyed(key: str, *parts: Column) -> Column:
    """A 60-bit number that only the key's holder can predict from the parts."""
    joined = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(joined, 256), 1, 15), 16, 10).cast("long")


def permute_pair(left: Column, right: Column, left_size: Column | int, right_size: Column | int,
                 key: str, tag: str) -> Column:
    """Feistel permutation of a pair of numbers below the given sizes; fields ``l`` and ``r``."""
    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        l_next = F.when(even, (state["l"] + _keyed(key, F.lit(tag), i, state["r"])) % left_size).otherwise(state["l"])
        r_next = F.when(even, state["r"]).otherwise((state["r"] + _keyed(key, F.lit(tag), i, state["l"])) % right_size)
        return F.struct(l_next.cast("long").alias("l"), r_next.cast("long").alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _shift(text: Column, by: Column) -> Column:
    """Turn each letter and digit within its own alphabet, by the hex digits of ``by``."""
    def turn(char: Column, i: Column) -> Column:
        step = F.conv(F.substr(by, (i * 2) % 126 + 1, F.lit(3)), 16, 10).cast("int")
        out = char
        for letters in ALPHABETS:
            at = F.instr(F.lit(letters), char)
            out = F.when(at > 0, F.substr(F.lit(letters), (at - 1 + step) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), turn), "")


def permute_text(text: Column, key: str, tag: str) -> Column:
    """Feistel permutation of a string's letters and digits; other characters stay."""
    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tag), i.cast("string"), F.length(state["l"]).cast("string"),
                                    F.when(even, state["r"]).otherwise(state["l"]), F.lit(key)), 512)
        # The digest reads half the value, so it must not be computed again for every character.
        moved = let(digest, lambda by: _shift(F.when(even, state["l"]).otherwise(state["r"]), by))
        return let(moved, lambda half: F.struct(F.when(even, half).otherwise(state["l"]).alias("l"),
                                                F.when(even, state["r"]).otherwise(half).alias("r")))

    half = F.ceil(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("l"), F.substr(text, half + 1).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def luhn_sum(digits: Column) -> Column:
    """Check sum of a digit string; 0 modulo 10 for a valid card number."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def iban_rest(value: Column) -> Column:
    """Remainder modulo 97 of an IBAN's number; 1 for a valid one."""
    def add(rest: Column, char: Column) -> Column:
        number = F.instr(F.lit(ALPHABETS[0] + ALPHABETS[2]), char) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    chars = F.regexp_extract_all(value, F.lit("[A-Z0-9]"), F.lit(0))
    return F.aggregate(F.concat(F.slice(chars, 5, F.size(chars)), F.slice(chars, 1, 4)), F.lit(0), add)


def _refill(shape: Column, chars: Column, places: str = "[0-9]") -> Column:
    """``shape`` with the characters that match ``places`` replaced in order by ``chars``."""
    old = F.regexp_extract_all(shape, F.lit("(?s)."), F.lit(0))
    step = lambda s, c: F.when(c.rlike(places), F.struct(
        F.concat(s["out"], F.substr(chars, s["n"] + 1, F.lit(1))).alias("out"), (s["n"] + 1).alias("n"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["n"].alias("n")))
    return F.aggregate(old, F.struct(F.lit("").alias("out"), F.lit(0).alias("n")), step, lambda s: s["out"])


def _card(value: Column, key: str) -> Column:
    def swap(digits: Column) -> Column:
        body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        checked = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return _refill(value, checked)

    return let(F.regexp_replace(value, "[^0-9]", ""), swap)


def _iban(value: Column, key: str) -> Column:
    def swap(plain: Column) -> Column:
        def checked(account: Column) -> Column:
            country = F.substring(plain, 1, 2)
            check = 98 - iban_rest(F.concat(country, F.lit("00"), account))
            return F.concat(country, F.lpad(check.cast("string"), 2, "0"), account)

        return _refill(value, let(permute_text(F.substr(plain, F.lit(5)), key, "iban"), checked), "[A-Z0-9]")

    return let(F.replace(value, F.lit(" "), F.lit("")), swap)


def _phone(value: Column, key: str) -> Column:
    def swap(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.regexp_extract(digits, CALLING_CODE, 1)).otherwise("")
        return let(code, lambda c: _refill(value, F.concat(c, permute_text(F.substr(digits, F.length(c) + 1), key, "phone"))))

    return let(F.regexp_replace(value, "[^0-9]", ""), swap)


def _email(value: Column, key: str) -> Column:
    """All but the top-level domain permuted; capitals stay where they were."""
    end = F.regexp_extract(value, r"(\.[^.]*)$", 1)
    moved = permute_text(F.lower(F.substr(value, F.lit(1), F.length(value) - F.length(end))), key, "email")
    chars = lambda text: F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    cased = F.zip_with(chars(value), chars(moved), lambda old, new: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(F.filter(cased, lambda c: c.isNotNull()), ""), end)


def _ip(value: Column, key: str) -> Column:
    octet = lambda parts, i: F.element_at(parts, i).cast("long")
    return let(F.split(value, r"\."), lambda p: let(
        permute_pair(octet(p, 1) * 256 + octet(p, 2), octet(p, 3) * 256 + octet(p, 4), 65536, 65536, key, "ip"),
        lambda n: F.concat_ws(".", *[x.cast("string") for half in ("l", "r")
                                     for x in (F.floor(n[half] / 256), n[half] % 256)])))


def _as_date(value: Column) -> Column:
    return F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(F.translate(value, "/", "."), "dd.MM.yyyy"))


def _date(value: Column, key: str) -> Column:
    day = F.datediff(_as_date(value), F.lit(FIRST_DAY).cast("date"))
    pair = let(day, lambda d: permute_pair(F.floor(d / YEARS), d % YEARS, DAYS, YEARS, key, "date"))
    moved = let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * YEARS + p["r"]).cast("int")))
    return (F.when(value.contains("-"), F.date_format(moved, "yyyy-MM-dd"))
            .when(value.contains("/"), F.date_format(moved, "dd/MM/yyyy")).otherwise(F.date_format(moved, "dd.MM.yyyy")))


def kind_of(value: Column) -> Column:
    """The kind of a matched value, or null where validation finds it is nothing personal."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    day = F.datediff(_as_date(value), F.lit(FIRST_DAY).cast("date"))
    valid = {"ip": F.forall(octets, lambda o: o.cast("int") <= 255),
             "date": F.coalesce(day.between(0, YEARS * DAYS - 1), F.lit(False)),
             "card": luhn_sum(digits) % 10 == 0,
             "iban": iban_rest(value) == 1,
             "ssn": ~value.rlike(r"^(000|666|9)|-00-|-0000$")}
    out = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        fits = value.rlike(f"^(?:{PATTERNS[kind]})$")
        out = F.when(fits, F.when(valid[kind], kind) if kind in valid else F.lit(kind)).otherwise(out)
    return out


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The value's stand-in: same format, chosen by the key."""
    def keep(pattern: str, rest: str) -> Column:
        """Permute all but a leading or trailing part that belongs to the format."""
        head, tail = F.regexp_extract(value, pattern, 1), F.regexp_extract(value, pattern, 3)
        return F.concat(head, permute_text(F.regexp_extract(value, pattern, 2), key, rest), tail)

    return (F.when(kind.isNull(), value)
            .when(kind == "card", _card(value, key)).when(kind == "ip", _ip(value, key))
            .when(kind == "date", _date(value, key))
            .when(kind == "email", _email(value, key)).when(kind == "phone", _phone(value, key))
            .when(kind == "secret", keep(r"^([^=:]*[=:]\s*\"?)(.*)()$", "secret"))
            .when(kind == "access_key", keep(r"^(AKIA)(.*)()$", "access_key"))
            .when(kind == "iban", _iban(value, key))
            .otherwise(permute_text(value, key, "number")))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and ``text`` with personal values replaced, and ``replaced`` kinds in order.

    Texts without personal values come back unchanged, null as null. A value has one
    pseudonym however it is spaced, punctuated or capitalised. One pass over the text,
    no shuffle, whatever the number of values. ``key`` must be kept secret: whoever
    has it can turn the pseudonyms back.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col("body")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    # Every pattern needs a digit, an @, the name of a secret or the start of an access key; most texts have none.
    found = F.when(text.rlike(f"[0-9@]|AKIA|{SECRET_NAMES}"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    rows = rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    rows = rows.withColumn("swaps", F.transform("found", lambda v: let(
        kind_of(v), lambda kind: F.struct(kind.alias("kind"), pseudonym(v, kind, key).alias("value")))))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.col("swaps.value"), lambda a, b: F.array(
        a, F.coalesce(b, F.lit(""))))), "")
    return rows.select(F.col("id").alias(id_col), F.when(F.size("found") > 0, joined).otherwise(text).alias("text"),
                       F.filter("swaps.kind", lambda k: k.isNotNull()).alias("replaced"))
