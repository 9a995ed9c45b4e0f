"""Find personal data in texts with Spark's own expressions.

Regular expressions propose spans; checksum and range validators confirm them;
words near a span raise its score.  Proposals that are weak by themselves, such
as telephone numbers without a country code, count only with such a word nearby.

The patterns use possessive quantifiers and anchors at the start of a run, so
that each text is read in linear time and without deep recursion, whatever it
holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
ACCEPTED = 0.5
BLOCK = 256  # matches placed together
# Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _digit_count(span: Column, least: int, most: int) -> Column:
    return F.length(_digits(span)).between(least, most)


def mod_97(account: Column) -> Column:
    """Whether an international bank account number has the remainder 1 that its check digits ensure."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)  # 0-9 stand for themselves, A-Z for 10 to 35
        return F.when(code <= 57, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def account_pattern() -> str:
    """Account numbers of each country's own length, so that a word or number after one is not taken for its end.

    Numbers of countries without a known length run as far as they can.
    """
    by_length = "|".join(f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                         for length, countries in ACCOUNT_LENGTHS.items())
    known = "|".join(" ".join(ACCOUNT_LENGTHS.values()).split())
    return (f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{by_length}|(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})"
            "(?![A-Za-z0-9])")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is proposed, confirmed and supported by nearby words."""

    name: str
    hint: str  # cheap pattern that every text with such a span matches
    pattern: str
    valid: object
    score: float
    context: str


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda s: F.lit(True), 0.9, "mail|contact|write to"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda s: s.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"), 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?+[0-9])++",
         lambda s: _digit_count(s, 13, 19) & F.call_function("luhn_check", _digits(s)), 0.7, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda s: _digit_count(s, 9, 15), 0.7, "phone|tel|call|mobile|fax"),
)
# Proposed beside the plain patterns above.
FURTHER_KINDS = (
    Kind("iban", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", account_pattern(),
         mod_97, 0.9, "iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", r"(?i)phone|tel\b|call|mobile|fax", r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{3,4}(?![0-9.-])",
         lambda s: _digit_count(s, 9, 11), 0.3, "phone|tel|call|mobile|fax"),
)


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of a kind: array of (kind, start, end, score), in code points, end exclusive.

    Matches run from left to right without overlap.  Their places follow from
    the lengths of the matches and of the pieces between them.  They are added up
    in blocks: appending to one long array, or reading the words around each match
    from the start of the text, would take time that grows with its square.
    """
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"), gaps.alias("gap"))

    def placed(matches: Column) -> Column:
        """Length of a block and its matches with their places in it."""
        start = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<match:string,start:int>>").alias("out"))
        return F.aggregate(F.filter(matches, lambda x: x["match"].isNotNull()), start, lambda done, x: F.struct(
            (done["size"] + x["gap"] + F.length(x["match"])).alias("size"),
            F.array_append(done["out"], F.struct(x["match"].alias("match"), (done["size"] + x["gap"]).alias("start"))).alias("out")))

    def scored(x: Column, block: Column) -> Column:
        start, end = x["start"] + block["lead"], x["start"] + block["lead"] + F.length(x["match"])
        left = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        near = F.concat(F.substring(block["text"], left + 1, start - left), F.lit(" "), F.substring(block["text"], end + 1, F.lit(CONTEXT_CHARS)))
        support = near.rlike(rf"(?i)(?<![a-z])(?:{kind.context})(?![a-z])")
        return F.struct(F.lit(kind.name).alias("kind"), (x["start"] + block["at"]).alias("start"),
                        (x["start"] + block["at"] + F.length(x["match"])).alias("end"),
                        (F.lit(kind.score) + F.when(support, 1 - kind.score).otherwise(0) * 0.6).alias("score"))

    def confirmed(block: Column) -> Column:
        lead = F.least(block["at"], F.lit(CONTEXT_CHARS))
        around = F.struct(block["at"].alias("at"), lead.alias("lead"),
                          F.substring(text, block["at"] - lead + 1, lead + block["size"] + CONTEXT_CHARS).alias("text"))
        valid = F.filter(block["out"], lambda x: kind.valid(x["match"]))
        # an array of one element is computed once, not for each match; so are all matches below
        return F.flatten(F.transform(F.array(around), lambda near: F.transform(valid, lambda x: scored(x, near))))

    def in_blocks(matches: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(matches) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: placed(F.slice(matches, i * BLOCK + 1, BLOCK)))

    blocks = F.flatten(F.transform(F.array(found), in_blocks))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<at:int,size:int,out:array<struct<match:string,start:int>>>>").alias("blocks"))
    blocks = F.aggregate(blocks, start, lambda done, b: F.struct((done["end"] + b["size"]).alias("end"), F.array_append(
        done["blocks"], F.struct(done["end"].alias("at"), b["size"].alias("size"), b["out"].alias("out"))).alias("blocks")))["blocks"]
    valid = F.flatten(F.transform(blocks, confirmed))
    return F.when(text.rlike(kind.hint), F.filter(valid, lambda x: x["score"] >= ACCEPTED)).otherwise(nothing)


def _listed(found: Column) -> Column:
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, the array of spans of every row's whole ``text``; null text is empty and holds none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", *[spans(text, k).alias(k.name) for k in KINDS + FURTHER_KINDS])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each row of ``documents``: counts and places by kind, and the highest score (0 without any)."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.concat(*[F.col(k.name) for k in KINDS])
    every = F.concat(*[F.col(k.name) for k in KINDS + FURTHER_KINDS])
    return found.select(
        "doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(every).alias("spans"),
        F.coalesce(F.array_max(F.transform(every, lambda s: s["score"])), F.lit(0.0)).alias("score"))
