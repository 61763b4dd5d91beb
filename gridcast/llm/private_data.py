"""Personal data found by labellers that vote.

Patterns propose spans: e-mail and network addresses, card and phone numbers that
pass their checks, which always count, and credentials and names, which are less
certain and give way where they overlap the former. Three labellers judge each span: its strict form, a gazetteer of what
such a value tends to contain, and the words before it. Nothing says how good they
are, so expectation-maximisation estimates that from how they agree over the whole
corpus. The estimated labels then train a small classifier on the votes and on what no
labeller looks at: the spans' length, their share of digits and whether they stand in
quotes or brackets. It decides on the uncertain ones.

Texts are searched with built-in column functions only. The estimates start from
counts of how often each combination of votes and forms occurs, of which there are
at most a few thousand."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import let, read_documents, stored

#: Common given names; credentials' usual beginnings; calling codes; card issuers' first digits; ends of mail domains.
GIVEN_NAMES = "James John Robert Michael William David Mary Patricia Jennifer Linda Elizabeth Barbara Susan Thomas Charles " \
    "Anna Peter Paul Maria Hans Klaus Ursula Pierre Jean Marie Claire Luis Carlos Jose Carmen Ana Juan Sarah Emma Laura Daniel"
CREDENTIALS = "AKIA|ghp|gho|xox|sk|pk|eyJ|AIza"
CALLING_CODES = "1|7|20|27|3[0-469]|4[0134-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"
MAIL_ENDS = "com|org|net|edu|gov|info|io|de|fr|es|uk|it|eu"
LOOK_BACK = 24


@dataclass(frozen=True)
class Kind:
    """A kind of span: the pattern that proposes it, a text that must be there for
    the pattern to be tried, and what each labeller looks for."""

    name: str
    pattern: str
    needs: str | None
    strict: str
    gazetteer: str
    context: str
    certain: bool = False


#: In the order in which spans with the same start are listed. Patterns begin and go on possessively, so no text takes more than linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", r"^[^.].*[^.]@",
         rf"\.(?:{MAIL_ENDS})$", r"(?i)mail|contact|write|reach|from|to:", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"^[1-9]", r"^(?:10|127|172|192)\.", r"(?i)\bip\b|host|server|address|from", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", None, r"^[0-9]{4}", rf"^(?:{ISSUERS})", r"(?i)card|visa|pay|account|credit", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", r"^\+[0-9]+[ (-]", rf"^\+(?:{CALLING_CODES})", r"(?i)phone|tel|call|mobile|fax|contact", True),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[0-9]{20}|[0-9]*+[A-Za-z])[A-Za-z]*+[0-9][A-Za-z0-9]{15,}+", None, r"^(?:[0-9a-f]+|(?=.*[a-z])(?=.*[A-Z]).*)$",
         rf"^(?:{CREDENTIALS})", r"(?i)(?:token|passw(?:or)?d|secret|key|credential)\w*[\x20:=\"']{1,6}$"),
    Kind("name", r"(?<![A-Za-z])[A-Z][a-z]++ [A-Z][a-z]++(?![A-Za-z])", None, r"^[A-Z][a-z]{2,11} [A-Z][a-z]{2,14}$",
         rf"^(?:{GIVEN_NAMES.replace(' ', '|')}) ", r"(?:Mr|Mrs|Ms|Dr|Prof)\.? $|(?i:name|author|signed|dear)[ :]{1,2}$"),
)
#: What the classifier sees beside the votes, and how many values each has.
LOOKS = {"size": 6, "digits": 4, "enclosed": 2}


def places(text: Column, kind: Kind) -> Column:
    """Start, end, value and the characters before each leftmost match of the kind's pattern."""
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, value: STRING, before: STRING>>)")

    def measure(values: Column, gaps: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))

        def add(acc: Column, i: Column) -> Column:
            value, gap = F.get(values, i), F.get(gaps, i)
            begin = acc["at"] + F.length(gap)
            return let(F.struct(begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"),
                                F.right(gap, F.lit(LOOK_BACK)).alias("before")),
                       lambda x: F.struct(x["end"].alias("at"), F.concat(acc["found"], F.array(x)).alias("found")))

        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), start, add, lambda acc: acc["found"])

    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = let(values, lambda v: F.when(F.size(v) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: measure(v, gaps))).otherwise(none))
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none) if kind.needs else found


def luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: Kind, value: Column) -> Column:
    """The checks that a match must pass; one that fails is dropped."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind.name == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind.name == "card":
        return let(digits, lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def candidates(text: Column) -> Column:
    """All spans proposed in a text, each with its votes and looks. Uncertain ones that
    overlap a certain one are left out."""
    def judged(number: int, kind: Kind) -> Column:
        def judge(x: Column) -> Column:
            value = x["value"]
            long = F.floor(F.log2(F.length(value))).cast("int")
            digits = F.floor(F.length(F.regexp_replace(value, "[^0-9]", "")) * LOOKS["digits"] / (F.length(value) + 1)).cast("int")
            return F.struct(
                x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"),
                value.rlike(kind.strict).cast("int").alias("form"), value.rlike(kind.gazetteer).cast("int").alias("listed"),
                x["before"].rlike(kind.context).cast("int").alias("context"), F.least(long, F.lit(LOOKS["size"] - 1)).alias("size"),
                digits.alias("digits"), x["before"].rlike(r"[\"'(\[<{]$").cast("int").alias("enclosed"))

        return F.transform(F.filter(places(text, kind), lambda x: valid(kind, x["value"])), judge)

    certain = F.concat(*(judged(k, kind) for k, kind in enumerate(KINDS) if kind.certain))
    others = F.concat(*(judged(k, kind) for k, kind in enumerate(KINDS) if not kind.certain))

    def free(x: Column, taken: Column) -> Column:
        return ~F.exists(taken, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))

    return let(certain, lambda taken: F.array_sort(F.concat(taken, F.filter(others, lambda x: free(x, taken)))))


VOTES = ("form", "listed", "context")


def estimate_labels(votes: dict[tuple[int, ...], int], steps: int = 100) -> dict[tuple[int, ...], float]:
    """The chance that spans with a kind and votes (kind, form, listed, context) are
    personal data, given how often each combination occurs. Each kind has a share of
    its own, and each labeller a rate of votes for true and for false spans of the
    kind. Priors worth a fifth of the spans say that labellers beat chance; without
    them, a kind whose spans all get the same votes would teach nothing."""
    belief: dict[tuple[int, ...], float] = {}
    for k, kind in enumerate(KINDS):
        own = {key[1:]: n for key, n in votes.items() if key[0] == k}
        total = sum(own.values())
        prior, typical = 10 + total / 5, 0.9 if kind.certain else 0.4
        share, rates = typical, ([0.8] * len(VOTES), [0.1] * len(VOTES))
        for _ in range(steps):
            for key in own:
                odds = share / (1 - share)
                for vote, true, false in zip(key, *rates):
                    odds *= true / false if vote else (1 - true) / (1 - false)
                belief[(k, *key)] = odds / (1 + odds)
            sides = [{key: n * abs(other - belief[(k, *key)]) for key, n in own.items()} for other in (0, 1)]
            share = (sum(sides[0].values()) + typical * prior) / (total + prior)
            rates = tuple([(sum(n for key, n in side.items() if key[v]) + mean * prior) / (sum(side.values()) + prior)
                           for v in range(len(VOTES))] for side, mean in zip(sides, (0.8, 0.1)))
    return belief


def columns_of(kind: int, votes: tuple[int, ...], looks: tuple[int, ...]) -> list[int]:
    """The classifier's inputs that are 1: the kind, its positive votes and each look."""
    begins = np.cumsum([len(KINDS) * (1 + len(VOTES)), *LOOKS.values()])
    return [kind, *(len(KINDS) * v + kind for v, vote in enumerate(votes, 1) if vote), *(int(b) + look for b, look in zip(begins, looks))]


def fit_classifier(rows: list[tuple[tuple[int, ...], int, float]]) -> np.ndarray:
    """Logistic weights from (kind, votes, looks), counts and estimated labels."""
    size = len(KINDS) * (1 + len(VOTES)) + sum(LOOKS.values())
    if not rows:
        return np.zeros(size)
    x = np.zeros((len(rows), size))
    for i, (key, _, _) in enumerate(rows):
        x[i, columns_of(key[0], key[1:1 + len(VOTES)], key[1 + len(VOTES):])] = 1
    n, label = (np.array(c, float) for c in list(zip(*rows))[1:])
    weights = np.zeros(size)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(size)
        weights -= np.clip(np.linalg.solve(curve, x.T @ (n * (p - label)) + weights), -3, 3)
    return weights


def find_spans(docs: DataFrame, *keep: Column, threshold: float = 0.5) -> DataFrame:
    """The ``keep`` columns of every row, and its ``spans``: an array of (start, kind,
    end), in code points, ends exclusive, kinds as numbered in ``KINDS``. NULL and
    empty texts have none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stored(docs.select(F.struct(*keep).alias("row"), candidates(text).alias("found")), "private_candidates")
    combined = found.select(F.explode("found").alias("x")).groupBy("x.kind", *(f"x.{v}" for v in (*VOTES, *LOOKS))).count().collect()
    votes: dict[tuple[int, ...], int] = {}
    for r in combined:
        votes[tuple(r)[:4]] = votes.get(tuple(r)[:4], 0) + r["count"]
    belief = estimate_labels(votes)
    weights = fit_classifier([(tuple(r)[:-1], r["count"], belief[tuple(r)[:4]]) for r in combined])
    table = F.lit([float(w) for w in weights])
    cut = math.log(threshold / (1 - threshold))

    def accepted(x: Column) -> Column:
        score, begin = F.get(table, x["kind"]), len(KINDS) * (1 + len(VOTES))
        for v, vote in enumerate(VOTES, 1):
            score += x[vote] * F.get(table, F.lit(v * len(KINDS)) + x["kind"])
        for look, values in LOOKS.items():
            score += F.get(table, F.lit(begin) + x[look])
            begin += values
        return score > cut

    spans = F.filter("found", lambda x: (x["kind"] < sum(k.certain for k in KINDS)) | accepted(x))
    return found.select("row.*", F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"])).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets;
    of overlapping spans the first is named and all are covered."""
    names = F.lit([f"[{k.name}]" for k in KINDS])
    found = find_spans(docs, F.struct("*").alias("doc"))

    def put(acc: Column, x: Column) -> Column:
        text, fresh = F.col("doc.text"), x["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, F.greatest(x["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], F.array(gap, F.get(names, x["kind"])))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS ARRAY<STRING>)").alias("out"))
    clean = F.aggregate("spans", start, put, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring("doc.text", acc["at"] + 1, F.length("doc.text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, a digest of
    their spans, and all spans as kind:start:end."""
    names = F.lit([k.name for k in KINDS])
    certain = [k.name for k in itertools.takewhile(lambda k: k.certain, KINDS)]

    def listing(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return find_spans(read_documents(spark, data_dir), F.col("doc_id")).select(
        "doc_id", *(number(k).alias(f"n_{name}") for k, name in enumerate(certain)),
        F.sha2(listing(F.filter("spans", lambda x: x["kind"] < len(certain))), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
