"""Format-preserving pseudonyms for personal data, by a keyed Feistel permutation.

Found in a text: e-mail addresses, payment card numbers (valid check digit), phone numbers, IPv4
addresses (valid octets), social security numbers (valid groups) and dates from 1901 to 2096. Each
is split into places with a radix of their own (digits, octets, days), and a Feistel network of
eight keyed rounds permutes the values within their format. So a card number stays a valid card
number and a date a date, two different values never meet in one pseudonym, and equal values stay
equal, across documents too. All other text is left as it is.

Numbers often stand side by side, such as a card and its expiry date. So digits are read group by
group, and a card is a run of groups with a valid check digit: a number that stands alone in any
grouping, and next to other numbers one group or groups of at least four digits, of which the last
may have three. Tables of small numbers would otherwise be full of cards by chance.

Cards keep their first digit, phone numbers their country code or leading zero, and e-mail addresses
their domain. National phone numbers are known with a leading zero or in the form 3-3-4; other groups of
digits look like any number and stay.
A null text stays null. Only functions of Spark SQL are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.sources.tables import load

ROUNDS = 8

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w/-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "international": r"(?<![\w+])\+\d{1,3}(?:(?:[ ()/-]{0,2}\d){6,12}|(?:\.?\d){6,12})(?!\w|[.-]\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "national": r"(?<![\w+./-])(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|0[1-9]\d{1,3}[ /-]\d{5,8})(?!\w|[.-]\d)",
}
GROUP = r"(?<!\w)\d+(?!\w)"
CARD = r"\d(?:[ -]?\d){12,18}"
_CARD_GROUPS = r"^(\d{13,19}|\d{4,}([ -]\d{4,})*[ -]\d{3,})$"
_COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
_FIRST_DAY, _DAYS, _PERIODS = "1901-01-01", 1461, 49  # periods of four years
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _draw(key: str, *parts: Column) -> Column:
    """A number of 60 bits that only the key's holder can tell from the parts."""
    text = F.to_json(F.struct(F.lit(key).alias("key"), *[p.alias(f"p{i}") for i, p in enumerate(parts)]))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(values: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of the vectors ``values`` with 0 <= values[i] < radices[i]."""
    half = F.floor(F.size(values) / 2).cast("int")

    def turned(moved: Column, fixed: Column, first: Column, step: Column) -> Column:
        return F.transform(moved, lambda x, i: F.pmod(
            x + F.pmod(_draw(key, step, i, fixed), F.get(radices, i + first)), F.get(radices, i + first)))

    start = F.struct(F.slice(values, 1, half).alias("l"), F.slice(values, half + 1, F.size(values)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, step: F.when(
        step % 2 == 0, F.struct(turned(s["l"], s["r"], F.lit(0), step).alias("l"), s["r"].alias("r"))).otherwise(
        F.struct(s["l"].alias("l"), turned(s["r"], s["l"], half, step).alias("r"))),
        lambda s: F.concat(s["l"], s["r"]))


def _longs(text: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).cast("array<long>")


def _luhn(digits: Column) -> Column:
    """The check sum of card digits, the check digit included; valid numbers give 0."""
    return F.aggregate(F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).otherwise(
        2 * d - F.when(d > 4, 9).otherwise(0))), F.lit(0).cast("long"), lambda a, b: a + b) % 10


def _alphabet(c: Column) -> Column:
    return F.when(c.rlike("[a-z]"), _LOWER).when(c.rlike("[A-Z]"), _UPPER).when(c.rlike("[0-9]"), _DIGITS).otherwise(c)


def _style(text: Column) -> Column:
    """How a date is written. With slashes the month comes first, unless it would be above 12."""
    return (F.when(text.rlike("-"), "yyyy-MM-dd").when(text.rlike(r"^(1[3-9]|[23]\d)/"), "dd/MM/yyyy")
            .when(text.rlike("/"), "MM/dd/yyyy").otherwise("dd.MM.yyyy"))


def _day(text: Column) -> Column:
    return F.datediff(F.try_to_timestamp(text, _style(text)).cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("long")


def _kind(m: Column) -> Column:
    return (F.when(F.contains(m, F.lit("@")), "email").when(m.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(m.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})$"), "date")
            .when(m.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
            .when(m.rlike(r"^([+(]|\d{3}[ .-]\d{3}[ .-]\d{4}$|0[1-9]([ .-]\d\d){4}$|0[1-9]\d{1,3}[ /-]\d{5,8}$)"), "phone")
            .when(m.rlike(f"^{CARD}$"), "card").otherwise("number"))


def _numbers(x: Column) -> Column:
    """The numbers that stand for a found value: days, digits, octets or letters."""
    m = x["m"]
    return (F.when(x["kind"] == "email", F.transform(
        F.split(F.substring_index(m, "@", 1), ""), lambda c: (F.instr(_alphabet(c), c) - 1).cast("long")))
        .when(x["kind"] == "date", F.array(_day(m)))
        .when(x["kind"].isin("ip", "ssn"), _longs(m, r"\d+")).otherwise(_longs(m)))


def _places(x: Column) -> Column:
    """``v, r``: the places to permute and their radices; null when the value is not valid."""
    v, kind = x["v"], x["kind"]

    def constant(*n: int) -> Column:
        return F.array(*[F.lit(i).cast("long") for i in n])

    def pair(values: Column, radices: Column) -> Column:
        return F.struct(values.alias("v"), radices.alias("r"))

    ssn = (v[0] > 0) & (v[0] < 900) & (v[0] != 666) & (v[1] > 0) & (v[2] > 0)
    country = F.length(F.regexp_extract(x["m"], _COUNTRY, 1)) + F.startswith(x["m"], F.lit("0")).cast("int")
    inner, local = F.slice(v, 2, F.size(v) - 2), F.slice(v, country + 1, F.size(v))
    return (F.when(kind == "email", pair(v, F.transform(
        F.split(F.substring_index(x["m"], "@", 1), ""), lambda c: F.length(_alphabet(c)).cast("long"))))
        .when(kind == "ip", F.when(F.forall(v, lambda o: o < 256), pair(v, constant(256, 256, 256, 256))))
        .when(kind == "date", F.when((v[0] >= 0) & (v[0] < _PERIODS * _DAYS), pair(
            F.array(F.floor(v[0] / _DAYS), v[0] % _DAYS), constant(_PERIODS, _DAYS))))
        .when(kind == "ssn", F.when(ssn, pair(F.array(
            v[0] - F.when(v[0] > 666, 2).otherwise(1), v[1] - 1, v[2] - 1), constant(898, 99, 9999))))
        .when(kind == "phone", pair(local, constant(*[10] * 15)))
        .when(kind == "card", F.when(_luhn(v) == 0, pair(inner, constant(*[10] * 19)))))


def _digits(x: Column) -> Column:
    """All digits of a phone or card number, from the permuted ones."""
    v, new = x["v"], x["new"]
    unchecked = F.concat(F.slice(v, 1, 1), new, F.array(F.lit(0).cast("long")))
    return F.when(x["kind"] == "phone", F.concat(F.slice(v, F.lit(1), F.size(v) - F.size(new)), new)).when(
        x["kind"] == "card", F.concat(F.slice(v, 1, 1), new, F.array(F.pmod(10 - _luhn(unchecked), F.lit(10)))))


def _written(x: Column) -> Column:
    """The pseudonym in the format of the found value."""
    m, new, digits = x["m"], x["new"], x["digits"]
    local = F.zip_with(F.split(F.substring_index(m, "@", 1), ""), new, lambda c, i: F.substring(
        _alphabet(c), (i + 1).cast("int"), F.lit(1)))
    day = F.date_add(F.lit(_FIRST_DAY).cast("date"), (new[0] * _DAYS + new[1]).cast("int"))
    refilled = F.aggregate(
        F.split(m, ""), F.struct(F.lit("").alias("t"), F.lit(0).alias("i")), lambda s, c: F.when(
            c.rlike("^[0-9]$"), F.struct(F.concat(s["t"], F.get(digits, s["i"]).cast("string")).alias("t"),
                                         (s["i"] + 1).alias("i")))
        .otherwise(F.struct(F.concat(s["t"], c).alias("t"), s["i"].alias("i"))), lambda s: s["t"])
    return (F.when(new.isNull(), m)
            .when(x["kind"] == "email", F.concat(F.array_join(local, ""), F.lit("@"), F.substring_index(m, "@", -1)))
            .when(x["kind"] == "ip", F.array_join(new.cast("array<string>"), "."))
            .when(x["kind"] == "date", F.when(_style(m) == "yyyy-MM-dd", F.date_format(day, "yyyy-MM-dd"))
                  .when(_style(m) == "dd/MM/yyyy", F.date_format(day, "dd/MM/yyyy"))
                  .when(_style(m) == "MM/dd/yyyy", F.date_format(day, "MM/dd/yyyy")).otherwise(F.date_format(day, "dd.MM.yyyy")))
            .when(x["kind"] == "ssn", F.format_string(
                "%03d-%02d-%04d", new[0] + F.when(new[0] >= 665, 2).otherwise(1), new[1] + 1, new[2] + 1))
            .otherwise(refilled))


def pseudonyms(found: Column, key: str) -> Column:
    """The pseudonyms of an array of found values; values that are not valid stay as they are."""
    def add(rows: Column, have: list[str], **new) -> Column:
        return F.transform(rows, lambda x: F.struct(
            *[x[n].alias(n) for n in have], *[make(x).alias(n) for n, make in new.items()]))

    rows = F.transform(found, lambda m: F.struct(m.alias("m"), _kind(m).alias("kind")))
    rows = add(rows, ["m", "kind"], v=_numbers)
    rows = add(rows, ["m", "kind", "v"], p=_places)
    rows = add(rows, ["m", "kind", "v"], new=lambda x: F.when(
        x["p"].isNotNull(), feistel(x["p"]["v"], x["p"]["r"], key)))
    rows = add(rows, ["m", "kind", "new"], digits=_digits)
    return F.transform(rows, _written)


def _join_cards(found: Column, gaps: Column) -> Column:
    """``m, gap``: the found values, each with the text before it, after joining the groups of cards."""
    rows = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))

    def runs(rows: Column) -> Column:
        """For every group of digits the most likely card that begins there, or null."""
        links = F.transform(rows, lambda x: F.concat(F.when(x["gap"].isin(" ", "-"), x["gap"]).otherwise("|"), x["m"]))

        def card(x: Column, i: Column) -> Column:
            ends = F.sequence(i + 1, F.least(i + 19, F.size(rows)))
            texts = F.transform(ends, lambda end: F.struct(end.alias("end"), F.substring(
                F.array_join(F.slice(links, i + 1, end - i), ""), F.lit(2), F.lit(1 << 20)).alias("m")))
            alone = lambda end: ~F.coalesce(F.get(links, end), F.lit("|")).rlike(r"^[ -]\d") & (
                F.get(links, i).startswith("|") | (i == 0))
            valid = F.filter(texts, lambda t: t["m"].rlike(f"^{CARD}$") & (
                t["m"].rlike(_CARD_GROUPS) | alone(t["end"])) & (_luhn(_longs(t["m"])) == 0))
            size = lambda t: F.size(_longs(t["m"]))
            return F.when(x["m"].rlike(r"^\d+$"), F.array_max(F.transform(valid, lambda t: F.struct(
                F.struct((t["end"] == i + 1).alias("whole"), (size(t) == 16).alias("usual"), size(t).alias("n")).alias("rank"),
                (i + 1).alias("start"), t["end"].alias("end"), t["m"].alias("m")))))

        return F.transform(rows, card)

    def chosen(runs: Column) -> Column:
        """The cards from left to right, each with the place after the card before it."""
        none = F.transform(F.slice(runs, 1, 0), lambda c: F.struct(
            F.lit(1).alias("after"), c["start"].alias("start"), c["end"].alias("end"), c["m"].alias("m")))
        return F.aggregate(
            F.filter(runs, lambda c: c.isNotNull()), F.struct(F.lit(1).alias("next"), none.alias("cards")),
            lambda s, c: F.when((c["start"] < s["next"]) | F.exists(
                F.slice(runs, c["start"] + 1, c["end"] - c["start"]),
                lambda other: F.coalesce(other["rank"] > c["rank"], F.lit(False))), s).otherwise(F.struct(
                    (c["end"] + 1).alias("next"), F.concat(s["cards"], F.array(F.struct(
                        s["next"].alias("after"), c["start"].alias("start"), c["end"].alias("end"),
                        c["m"].alias("m")))).alias("cards"))))

    def joined(x: Column) -> Column:
        before = F.transform(x["c"]["cards"], lambda c: F.concat(
            F.slice(x["rows"], c["after"], c["start"] - c["after"]),
            F.array(F.struct(c["m"].alias("m"), F.get(x["rows"], c["start"] - 1)["gap"].alias("gap")))))
        return F.concat(F.flatten(before), F.slice(x["rows"], x["c"]["next"], F.size(x["rows"])))

    # each step works on the array of the step before, so nothing is computed twice
    steps = F.transform(F.array(rows), lambda rows: F.struct(rows.alias("rows"), runs(rows).alias("runs")))
    steps = F.transform(steps, lambda x: F.struct(x["rows"].alias("rows"), chosen(x["runs"]).alias("c")))
    return F.flatten(F.transform(steps, joined))


def pseudonymise(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 key: str | None = None) -> DataFrame:
    """``id, n_replaced, text`` for every row, with all personal data in the text replaced.

    ``key`` is the caller's secret: the same key gives the same pseudonyms. Without one, a new key is drawn
    and forgotten, so that nobody can link the pseudonyms to values or to those of another run.
    """
    key = key or secrets.token_hex(32)
    # most texts lack an @ or digits, and then need not be searched for what has them
    numbers = rf"(?=[\d+(])(?:{'|'.join(p for kind, p in PATTERNS.items() if kind != 'email')})"
    pattern, text = f"{PATTERNS['email']}|{numbers}", F.col(text_col)
    grouped = f"{pattern}|{GROUP}"  # only texts with enough digits for a card are read by groups
    has_card = text.rlike(CARD)

    def find(what: str) -> Column:
        return F.regexp_extract_all(text, F.lit(what), F.lit(0))

    parts = documents.select(
        F.col(id_col), text.alias("_text"), has_card.alias("_has_card"),
        F.when(has_card, find(grouped)).when(F.contains(text, F.lit("@")), find(pattern))
        .when(text.rlike("[0-9]"), find(numbers)).otherwise(F.array().cast("array<string>")).alias("_found"))
    parts = parts.withColumn("_gaps", F.when(F.size("_found") > 0, F.when(
        F.col("_has_card"), F.split("_text", grouped, -1)).otherwise(F.split("_text", pattern, -1))))
    parts = parts.withColumn("_rows", F.when(F.col("_has_card"), _join_cards(F.col("_found"), F.col("_gaps"))).otherwise(
        F.zip_with("_found", F.slice("_gaps", 1, F.size("_found")), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))))
    parts = parts.withColumn("_new", pseudonyms(F.col("_rows.m"), key))
    changed = F.size(F.filter(F.zip_with("_rows", "_new", lambda x, new: x["m"] != new), lambda c: c))
    rest = F.zip_with("_rows", "_new", lambda x, new: F.concat(x["gap"], new))
    return parts.select(
        id_col, F.when(F.size("_found") > 0, changed).otherwise(0).alias("n_replaced"),
        F.when(F.size("_found") > 0, F.concat(F.array_join(rest, ""), F.element_at("_gaps", -1)))
        .otherwise(F.col("_text")).alias("text"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_replaced, text`` of every document."""
    return pseudonymise(load(spark, data_dir, "documents"))
