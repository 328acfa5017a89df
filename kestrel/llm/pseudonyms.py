"""Keyed pseudonyms for personal data in texts, in the format of the values they replace.

Digits, addresses and dates go through a small Feistel network whose rounds are keyed hashes: a
permutation of all values of a format. Equal values get equal pseudonyms in every document, and
different values stay different. All work is done by Spark's own expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.names import unused
from kestrel.session import read_table

ROUNDS = 8
# The Gregorian calendar repeats after 400 years, which have 189 * 773 days.
CYCLE_DAYS, CYCLE_SIDES = 146_097, (189, 773)

# A number does not reach into the e-mail address, IP address, date, card or phone number behind it.
NO_MAIL = r"(?![\p{L}\p{N}._%+-]{0,64}+@)"
APART = (r"(?:[.-]| (?!(?:\d{1,3}\.){3}\d|\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}|\d{3}-\d\d-\d{4}|(?:\d{4}[ -]?){3}\d|"
         r"\(\d{3}\) ?\d{3}-))?")
# A labelled secret has a digit, an inner sign or an inner capital; a plain word behind a label is none.
LABEL = r"(?i:token|secret|password|api_?key)[\"']?"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9_/+-]{16})(?=[A-Za-z]*+(?:\d|[_/+-]++[A-Za-z0-9])|[A-Z]*+[a-z]++[A-Z])"
              rf"(?:(?:AKIA|ASIA)[A-Z0-9]{{16}}\b|(?<={LABEL} {{0,3}}[=:] {{0,3}}[\"']?)[A-Za-z0-9_/+-]{{16,}}+)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]|\.\d)",
    "phone": r"(?<![\d+])\+(?:1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|"
             rf"\d{{1,3}}[ .-]?\(?\d{{1,4}}\)?(?:{APART}\(?\d{{1,4}}\)?){{1,4}})(?!\d){NO_MAIL}|"
             r"(?<![\d(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])(?=\d(?:[ -]?\d){12})\d{3,19}(?:[ -]\d{3,16}){0,5}(?:[ -]\d{1,2})?(?!\d|\.\d)" + NO_MAIL,
}
ANY = "|".join(PATTERNS.values())
# The text before the first value, the value, and the value again if it is a secret.
FIRST = "(?s)^(.*?)(" + "|".join(f"({form})" if kind == "secret" else form for kind, form in PATTERNS.items()) + ")"
# Neighbouring words with a digit or an at sign, or with a label before them. No value reaches beyond them, nor over
# a comma, semicolon or bar.
LABELLED = rf"[^\s,;|]*?{LABEL} {{0,3}}[=:] {{0,3}}(?=[^\s,;|])"
WORD = r"[^\s0-9@,;|]*+[0-9@][^\s,;|]*+"
RUN = rf"(?<![^\s,;|])(?:{LABELLED}[^\s,;|]++|{WORD})(?: {{1,3}}(?:{WORD}|(?:[A-Z]{{1,4}}|[=:])(?![^\s,;|])))*+"
# Long runs are worked through in blocks of words. A value with spaces in it is shorter than ``REACH``, so one that
# ends this far before the end of a block doesn't depend on the next.
BLOCK, REACH = r"(?:[^ ]++ *+){1,64}+", 120
# Every value needs a digit, an at sign or a label; texts with none of them are passed over quickly.
NEEDED = rf"[0-9@]|{LABEL} {{0,3}}[=:]"
DATES = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{2}\.": "dd.MM.yyyy", r"^\d{2}/": "MM/dd/yyyy"}
DAY_FIRST = "dd/MM/yyyy"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _draw(key: str, turn: Column, half: Column, size: Column) -> Column:
    """A keyed number from 0 to below ``size``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string"), size.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size


def feistel(key: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs ``left`` < ``left_size``, ``right`` < ``right_size``.

    Each round adds a keyed hash of one side to the other, modulo that side's size.
    """
    def turned(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        moved_left = (pair["l"] + _draw(key, turn, pair["r"], left_size)) % left_size
        moved_right = (pair["r"] + _draw(key, turn, pair["l"], right_size)) % right_size
        return F.struct(F.when(even, moved_left).otherwise(pair["l"]).alias("l"),
                        F.when(even, pair["r"]).otherwise(moved_right).alias("r"))
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), start, turned)


def permuted_digits(key: str, digits: Column) -> Column:
    """``digits`` permuted among all digit strings of the same length (2 to 36)."""
    def size(half: Column) -> Column:
        return F.rpad(F.lit("1"), F.length(half) + 1, "0").cast("long")

    def halves(whole: Column) -> Column:
        middle = F.floor(F.length(whole) / 2).cast("int")
        left, right = F.substring(whole, F.lit(1), middle), F.substring(whole, middle + 1, F.length(whole))
        return F.struct(left.alias("l"), right.alias("r"), size(left).alias("l_size"), size(right).alias("r_size"))

    def permuted(old: Column) -> Column:
        return _with(feistel(key, old["l"], old["r"], old["l_size"], old["r_size"]), lambda new: F.concat(
            *(F.lpad(new[side].cast("string"), F.length(old[side]), "0") for side in ("l", "r"))))
    return _with(_with(digits, halves), permuted)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_shape(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one by ``digits``."""
    between = F.split(value, "[0-9]", -1)
    return F.array_join(F.zip_with(between, F.split(digits, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of ``digits`` followed by a check digit, without that check digit."""
    def weighed(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda total, n: total + n)


def _card(key: str, value: Column) -> Column:
    """A card number with another payload and the check digit that belongs to it, or null."""
    def changed(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        valid = (_luhn_sum(payload) + F.substring(digits, -1, 1).cast("int")) % 10 == 0
        checked = _with(permuted_digits(key, payload), lambda fresh: F.concat(fresh, ((10 - _luhn_sum(fresh) % 10) % 10).cast("string")))
        return F.when(F.length(digits).between(13, 19) & valid, _in_shape(value, checked))
    return _with(_digits(value), changed)


def _iban(key: str, value: Column) -> Column:
    """A bank account number of the same country and bank letters with new check digits, or null."""
    def modulo(signs: Column) -> Column:
        """The remainder by 97, with the letters A to Z as 10 to 35."""
        def longer(total: Column, sign: Column) -> Column:
            return F.when(sign.between("0", "9"), total * 10 + F.ascii(sign) - 48).otherwise(total * 100 + F.ascii(sign) - 55) % 97
        return F.aggregate(F.split(F.replace(signs, F.lit(" "), F.lit("")), ""), F.lit(0), longer)

    def behind(number: Column, check: Column) -> Column:
        return F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 2), check)

    def checked(fresh: Column) -> Column:
        check = F.lpad((98 - modulo(behind(_in_shape(value, F.concat(F.lit("00"), fresh)), F.lit("00")))).cast("string"), 2, "0")
        return _in_shape(value, F.concat(check, fresh))

    def changed(account: Column) -> Column:
        valid = (F.length(account) >= 2) & (modulo(behind(value, F.substring(value, 3, 2))) == 1)
        return F.when(valid, _with(permuted_digits(key, account), checked))
    return _with(F.substring(_digits(value), F.lit(3), F.length(value)), changed)


def _ip(key: str, value: Column) -> Column:
    side = F.lit(1 << 16)

    def joined(pair: Column) -> Column:
        return F.concat_ws(".", *((part.cast("int")).cast("string") for half in (pair["l"], pair["r"])
                                  for part in (F.floor(half / 256), half % 256)))

    def changed(parts: Column) -> Column:
        pair = feistel(key, parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], side, side)
        return F.when(F.array_max(parts) < 256, _with(pair, joined))
    return _with(F.transform(F.split(value, r"\."), lambda part: part.cast("int")), changed)


def _moved(key: str, date: Column) -> Column:
    """Another day of the same 400 years."""
    start = F.lit("2000-01-01").cast("date")
    left, right = (F.lit(side) for side in CYCLE_SIDES)

    def moved(day: Column) -> Column:
        place = F.pmod(day, F.lit(CYCLE_DAYS))
        return _with(feistel(key, F.floor(place / right), place % right, left, right), lambda pair: F.date_add(
            start, (day - place + pair["l"] * right + pair["r"]).cast("int")))
    return _with(F.datediff(date, start), moved)


def _date(key: str, value: Column) -> Column:
    """Another day of the same 400 years in the same notation, or null for no real day.

    Dates with slashes have the month first, or the day where that is no real day. The latter are moved
    on until the day is again over 12, so that no date with the month first gets the same pseudonym.
    """
    result = F.lit(None).cast("string")
    for start, form in DATES.items():
        result = F.when(value.rlike(start), F.date_format(_moved(key, F.try_to_date(value, form)), form)).otherwise(result)
    day_first = F.aggregate(F.sequence(F.lit(1), F.lit(100)), _moved(key, F.try_to_date(value, DAY_FIRST)),
                            lambda date, _: F.when(F.dayofmonth(date) > 12, date).otherwise(_moved(key, date)))
    return F.coalesce(result, F.when(value.rlike("^[0-9]{2}/"), F.date_format(day_first, DAY_FIRST)))


def _phone(key: str, value: Column) -> Column:
    """Another number behind the same country code, which North American numbers may have without a separator."""
    code = F.regexp_extract(value, r"^\+(?:1(?=\d{10}$)|\d{1,3}(?=\D))", 0)

    def changed(code: Column) -> Column:
        rest = F.substring(value, F.length(code) + 1, F.length(value))
        return F.concat(code, _in_shape(rest, permuted_digits(key, _digits(rest))))
    return F.when(F.length(_digits(value)).between(7, 15), _with(code, changed))


def _hashed(key: str, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), value), 256)


def pseudonym(key: str, value: Column, secret: Column) -> Column:
    """The pseudonym of one found value, or null if the value fails the checks of all its formats.

    Addresses and secrets have no finite format to permute; they become keyed hashes.
    """
    def whole(kind: str, fresh: Column) -> Column:
        return F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), fresh)
    hidden = F.substring(F.repeat(_hashed(key, value), F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))
    return (F.when(secret, hidden)
            .when(value.contains("@"), F.concat(F.lit("user-"), F.substring(_hashed(key, F.lower(value)), 1, 12), F.lit("@mail.invalid")))
            .otherwise(F.coalesce(
                whole("iban", _iban(key, value)), whole("ip", _ip(key, value)), whole("date", _date(key, value)),
                whole("phone", _phone(key, value)), whole("social", _in_shape(value, permuted_digits(key, _digits(value)))),
                whole("card", _card(key, value)))))


def _longest_part(key: str, value: Column, secret: Column) -> Column:
    """The longest beginning of ``value`` that ends with a group of signs and has a pseudonym: ``old`` and ``new``."""
    def tried(groups: Column) -> Column:
        def attempt(best: Column, size: Column) -> Column:
            part = F.array_join(F.slice(groups, 1, size), "")
            return F.when(best["new"].isNotNull(), best).otherwise(
                _with(part, lambda old: F.struct(old.alias("old"), pseudonym(key, old, secret).alias("new"))))
        none = F.struct(F.lit("").alias("old"), F.lit(None).cast("string").alias("new"))
        return F.aggregate(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), none, attempt)
    return _with(F.split(value, "(?=[ ./-])"), tried)


def _replaced(key: str, run: Column) -> Column:
    """``text`` of a run of words with all personal data replaced, and ``n``, how many values were.

    Where no part of a match is valid, the search goes on behind its first group of digits. What the end
    of a block leaves undecided is looked at again together with the next block.
    """
    def state(rest: Column, done: Column, n: Column, more: Column) -> Column:
        return F.struct(rest.alias("rest"), done.alias("text"), n.alias("n"), more.alias("more"))

    def step(last: Column) -> Callable[[Column, Column], Column]:
        def taken(now: Column, _: Column) -> Column:
            def moved(first: Column) -> Column:
                def after(part: Column) -> Column:
                    valid = part["new"].isNotNull()
                    old = F.when(valid, part["old"]).otherwise(F.regexp_extract(first["value"], r"^[^0-9]*[0-9]+[ ./-]?", 0))
                    rest = F.substring(now["rest"], F.length(first["gap"]) + F.length(old) + 1, F.length(now["rest"]))
                    return state(rest, F.concat(now["text"], first["gap"], F.coalesce(part["new"], old)),
                                 now["n"] + valid.cast("int"), F.lit(True))
                behind = F.length(now["rest"]) - F.length(first["gap"]) - F.length(first["value"])
                settled = F.regexp_extract(now["rest"], rf"(?s)^.* (?=.{{{REACH}}})", 0)
                tail = F.substring(now["rest"], F.length(settled) + 1, F.length(now["rest"]))
                return (F.when((first["value"] == "") & last, state(F.lit(""), F.concat(now["text"], now["rest"]), now["n"], F.lit(False)))
                        .when(first["value"] == "", state(tail, F.concat(now["text"], settled), now["n"], F.lit(False)))
                        .when(~last & (behind < REACH), state(now["rest"], now["text"], now["n"], F.lit(False)))
                        .otherwise(_with(_longest_part(key, first["value"], first["secret"] != ""), after)))
            first = F.struct(*(F.regexp_extract(now["rest"], FIRST, at).alias(name) for at, name in enumerate(("gap", "value", "secret"), 1)))
            return F.when(~now["more"] | (now["rest"] == ""), now).otherwise(_with(first, moved))
        return taken

    def block(now: Column, piece: Column) -> Column:
        def worked(rest: Column) -> Column:
            steps = F.regexp_extract_all(rest, F.lit("[0-9]+|[@=:]"), F.lit(0))
            return F.aggregate(steps, state(rest, F.lit(""), F.lit(0), F.lit(True)), step(piece["last"]))
        return _with(_with(F.concat(now["rest"], piece["words"]), worked), lambda end: F.struct(
            end["rest"].alias("rest"), F.concat(now["texts"], F.array(end["text"])).alias("texts"), (now["n"] + end["n"]).alias("n")))

    def all_blocks(pieces: Column) -> Column:
        marked = F.transform(pieces, lambda words, at: F.struct(words.alias("words"), (at == F.size(pieces) - 1).alias("last")))
        start = F.struct(F.lit("").alias("rest"), F.array().cast("array<string>").alias("texts"), F.lit(0).alias("n"))
        return F.aggregate(marked, start, block, lambda end: F.struct(
            F.concat(F.array_join(end["texts"], ""), end["rest"]).alias("text"), end["n"].alias("n")))
    return (F.when(run.rlike(ANY), _with(F.regexp_extract_all(run, F.lit(BLOCK), F.lit(0)), all_blocks))
            .otherwise(F.struct(run.alias("text"), F.lit(0).alias("n"))))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with personal data in whole texts replaced, and ``count_col``, how many values were.

    Covers e-mail and IPv4 addresses, phone, card, bank account and social security numbers, dates
    and labelled secrets of 16 signs or more. Numbers that fail their check digits and impossible dates stay as they are,
    but values that stand directly before or behind other numbers are found.
    A null text stays null, with count 0; other columns and repeated rows are kept.
    """
    text, own = F.col(text_col), unused(docs, "parts")
    found = F.transform(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), lambda run: _replaced(key, run))
    parts = F.struct(F.split(text, RUN, -1).alias("between"), found.alias("found"))
    rows = docs.withColumn(own, F.when(text.rlike(NEEDED) & text.rlike(ANY), parts))
    joined = F.array_join(F.zip_with(
        F.col(own)["between"], F.col(own)["found"], lambda gap, run: F.concat(gap, F.coalesce(run["text"], F.lit("")))), "")
    count = F.aggregate(F.col(own)["found"], F.lit(0), lambda total, run: total + run["n"])
    return (rows.withColumn(text_col, F.when(F.col(own).isNull(), text).otherwise(joined))
            .withColumn(count_col, F.when(F.col(own).isNull(), 0).otherwise(count)).drop(own))


@cache
def _passing_key() -> str:
    return secrets.token_hex(32)


def session_key(spark: SparkSession) -> str:
    """The session's ``kestrel.pseudonym.key``. Unset, it is a random key that lasts as long as the program, so that
    pseudonyms agree within a run and nobody can undo them, but other runs give other ones."""
    return spark.conf.get("kestrel.pseudonym.key", None) or _passing_key()


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced under the session's key."""
    return pseudonymise(read_table(spark, root, "documents"), session_key(spark))
