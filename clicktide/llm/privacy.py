"""Personal data in text: labelers vote on candidate spans, and the weight of each vote is learned without labels.

Five kinds are found: email, ip, card, phone and secret (keys, tokens and passwords). Exact patterns give the base
spans of the first four, which always count. Looser patterns give further candidates of all kinds but ip: addresses that
spell out "at" and "dot", numbers that may or may not be a phone or card, and long strings of letters and digits, which
may be a secret or just the name of a file. Three labelers vote on each candidate:

* regex: the candidate has the strict form of its kind, a valid checksum, or the length of a key in hexadecimal digits;
* gazetteer: it holds a known mail host ending, area format, card issuer prefix or prefix of a service's keys;
* context: a word that announces the kind stands just before it.

Expectation-maximisation over the counts of each vote pattern estimates how reliable the labelers are; base spans are
known to be right and anchor it. A logistic model on the votes, the span's form and what stands before it is then fitted
to the resulting probabilities and decides on the candidates. Only the table of distinct patterns, a few hundred rows at
any input size, is brought to the driver.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.rows import documents, packed, unpacked

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
#: Strict patterns. A match starts where the last one ended or after a character that cannot begin one earlier.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![\w.@])[a-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[a-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]{1,63}+){1,4}+",
    "card": r"(?<![0-9+.-])[0-9]{4}(?:[./_\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.,:/-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9.-])",
    "secret": r"(?<![\w/+.@-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[\w/+-]{16,512}+={0,2}+(?![@=])",
}
#: A part of each loose pattern that is quick to look for; texts without it are not searched.
HINT = {"email": r"(?i)[(\[]at[)\]]", "card": r"[0-9]{4}[./_\x20-]?[0-9]{4}[./_\x20-]?[0-9]{4}",
        "phone": r"[0-9][-.][0-9]{4}(?![0-9])", "secret": r"[\w/+-]{16}"}
#: Lengths that keys and digests have in hexadecimal digits.
HEX_KEY = r"^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$"
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\(?[2-9][0-9]{2}",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|eyJ)",
}
ANNOUNCED = {
    "email": r"(?i)(?:mail|contact|write|reach|address|correo|courriel)\W*+(?:\w++\W++){0,2}$",
    "card": r"(?i)(?:card|visa|master|credit|payment|karte|carte|tarjeta)\W*+(?:\w++\W++){0,2}$",
    "phone": r"(?i)(?:phone|call|tel|mobile|cell|fax|dial|sms|contact|telefon|appel)\w*+\W*+(?:\w++\W++){0,2}$",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|pwd|credentials?|bearer|api[_-]?key|access[_-]?key|private[_-]?key)\W*+$",
}
#: Characters before a candidate that the context labeler sees.
BEFORE = 40
VOTES = ("regex", "gazetteer", "context")
#: What else the final classifier sees: the span is long, follows "=" or ":", switches often between letters and digits.
FORMS = ("long", "assigned", "mixed")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """True if the digits, every second one from the right doubled, add up to a multiple of ten."""
    digits = F.reverse(_digits(match))

    def worth(i: Column) -> Column:
        one = F.substring(digits, i, F.lit(1)).cast("int")
        double = F.when(one > 4, one * 2 - 9).otherwise(one * 2)
        return F.when(i % 2 == 0, double).otherwise(one)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + worth(i))
    return (F.length(digits) > 0) & (total % 10 == 0)


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(16, 19), _luhn(match)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


NO_SPANS = "array<struct<kind:string,start:int,end:int,match:string,base:boolean>>"


def _valid_span(kind: str, span: Column) -> Column:
    return _valid(kind, span["match"])


def _spans(kind: str, text: str, found: str, base: bool) -> Column:
    """Matches with their positions in code points.

    Splitting the text at the pattern gives the pieces between the matches, so lengths add up to positions.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        one = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("match"), F.lit(base).alias("base"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    pattern = STRICT[kind] if base else LOOSE[kind]
    pairs = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), F.col(found).alias("match")), lambda p: p["match"].isNotNull())
    located = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, located).otherwise(F.array().cast(NO_SPANS))


def _candidates(rows: DataFrame) -> DataFrame:
    """Add base (valid strict matches) and loose (other candidates that overlap none of these) to rows with text."""
    hints = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    none = F.array().cast("array<string>")
    found = {f"_{k}": F.when(hints.get(k, F.lit(True)), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
             for k, p in STRICT.items()}
    found |= {f"_loose_{k}": F.when(F.col("text").rlike(HINT[k]), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
              for k, p in LOOSE.items()}
    valid = {k: F.filter(f"_{k}", partial(_valid, k)) for k in BASE_KINDS}
    matched = rows.withColumns(found).withColumns({f"_any_{k}": F.size(v) > 0 for k, v in valid.items()})
    base = [F.when(F.col(f"_any_{k}"), F.filter(_spans(k, "text", f"_{k}", True), partial(_valid_span, k)))
            .otherwise(F.array().cast(NO_SPANS)) for k in BASE_KINDS]
    loose = [_spans(k, "text", f"_loose_{k}", False) for k in LOOSE]
    both = matched.withColumns({"base": F.concat(*base), "loose": F.concat(*loose)}).drop(*found, *[f"_any_{k}" for k in BASE_KINDS])
    apart = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return both.withColumn("loose", F.when(F.size("loose") > 0, apart).otherwise(F.col("loose")))


def _votes(span: Column, text: Column) -> dict[str, Column]:
    """1 or 0 from each labeler, for each of FORMS, and for each kind that has candidates."""
    def by_kind(patterns: dict[str, str], value: Column) -> Column:
        vote = F.lit(0)
        for kind, pattern in patterns.items():
            vote = F.when(span["kind"] == kind, value.rlike(pattern).cast("int")).otherwise(vote)
        return vote

    left = F.greatest(span["start"] - BEFORE, F.lit(0))
    before = F.substring(text, left + 1, span["start"] - left)
    checked = F.when(span["kind"] == "card", _luhn(span["match"])).when(span["kind"] == "secret", span["match"].rlike(HEX_KEY)).otherwise(False)
    return {
        "regex": (span["base"] | checked).cast("int"),
        "gazetteer": by_kind(KNOWN, span["match"]),
        "context": by_kind(ANNOUNCED, before),
        "long": (F.length(span["match"]) > 24).cast("int"),
        "assigned": before.rlike(r"[=:]\s*+[\"'`]?$").cast("int"),
        "mixed": span["match"].rlike(r"(?:[A-Za-z]++[0-9]++){3}").cast("int"),
        **{kind: (span["kind"] == kind).cast("int") for kind in LOOSE},
    }


def estimate_reliability(patterns: list[dict], rounds: int = 50) -> list[float]:
    """Probability that a candidate is personal data, for each vote pattern (regex, gazetteer, context, n; kind, base).

    Two classes; each labeler has a rate of votes within either class, and each kind its own share of true candidates.
    Starting from the share of votes, the rates and the probabilities are estimated in turn, with one imagined vote
    each way. Patterns marked base are true.
    """
    belief = [1.0 if p.get("base") else (sum(p[v] for v in VOTES) + 0.5) / (len(VOTES) + 1) for p in patterns]
    for _ in range(rounds):
        true, false = ([p["n"] * abs(side - b) for p, b in zip(patterns, belief, strict=True)] for side in (0, 1))
        share = {}
        for p, t, f in zip(patterns, true, false, strict=True):
            if not p.get("base"):
                for_it, against = share.get(p.get("kind"), (1, 1))
                share[p.get("kind")] = (for_it + t, against + f)
        odds = [math.log(for_it / against) for for_it, against in (share.get(p.get("kind"), (1, 1)) for p in patterns)]
        for v in VOTES:
            rate = [(sum(m * p[v] for m, p in zip(mass, patterns, strict=True)) + 1) / (sum(mass) + 2) for mass in (false, true)]
            rate[1] = max(rate[1], rate[0])  # a vote never speaks against its own claim
            for i, p in enumerate(patterns):
                odds[i] += math.log(rate[1] / rate[0]) if p[v] else math.log((1 - rate[1]) / (1 - rate[0]))
        belief = [1.0 if p.get("base") else 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for p, o in zip(patterns, odds, strict=True)]
    return belief


def fit_span_classifier(patterns: list[dict], belief: list[float], steps: int = 500, rate: float = 0.5) -> dict[str, float]:
    """Weights of a logistic model on votes and form, fitted to the estimated probabilities."""
    names = [*VOTES, *FORMS, *LOOSE]
    total = sum(p["n"] for p in patterns) or 1
    weights = dict.fromkeys(["offset", *names], 0.0)
    for _ in range(steps):
        slope = dict.fromkeys(weights, 0.0)
        for p, b in zip(patterns, belief, strict=True):
            z = weights["offset"] + sum(weights[n] * p.get(n, 0) for n in names)
            miss = p["n"] / total * (1 / (1 + math.exp(-z)) - b)
            slope["offset"] += miss
            for n in names:
                slope[n] += miss * p.get(n, 0)
        weights = {n: w - rate * (4 * slope[n] + 1e-3 * w) for n, w in weights.items()}
    return weights


def learn_span_classifier(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Weights for :func:`find_personal_data`, learned from the candidates in all ``docs`` without labels."""
    rows = _candidates(docs.select(F.col(text).alias("text")).where(F.col(text).rlike("[0-9@]|(?i)[(\\[]at[)\\]]")))
    spans = rows.select(F.explode(F.transform(F.concat("base", "loose"), lambda s: F.struct(
        s["kind"].alias("kind"), s["base"].alias("base"), *[v.alias(n) for n, v in _votes(s, F.col("text")).items()]))).alias("v")).select("v.*")
    keys = ["kind", "base", *VOTES, *FORMS, *LOOSE]
    patterns = [r.asDict() for r in spans.groupBy(*keys).agg(F.count("*").alias("n")).orderBy(*keys).collect()]
    open_ones = [(p, b) for p, b in zip(patterns, estimate_reliability(patterns), strict=True) if not p["base"]]
    return fit_span_classifier([p for p, _ in open_ones], [b for _, b in open_ones])


def find_personal_data(docs: DataFrame, weights: dict[str, float], text: str = "text") -> DataFrame:
    """The input rows with ``personal_data``: an array of (kind, start, end, base), by kind and start.

    Positions count code points; end is exclusive. base marks matches of a strict pattern that pass its checks; the
    others are candidates that the classifier with ``weights`` accepts. Spans of different kinds can overlap. A null or
    empty text has none. A column named personal_data in the input is replaced.
    """
    def likely(span: Column) -> Column:
        return F.lit(weights["offset"]) + sum(weights[n] * v for n, v in _votes(span, F.col("text")).items()) > 0

    rows = _candidates(packed(docs, text=F.coalesce(F.col(text), F.lit(""))))
    added = F.when(F.size("loose") > 0, F.filter("loose", likely)).otherwise(F.col("loose"))
    order = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.transform(F.concat("base", added), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))))
    spans = F.transform(every, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return unpacked(rows.withColumn("personal_data", spans), docs.columns, ["personal_data"])


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first to start counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        put = F.struct((-s["back"]).alias("at"), F.concat(state["out"], before, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))
        rest = F.struct(F.greatest(state["at"], -s["back"]).alias("at"), state["out"].alias("out"))
        return F.when(s["start"] >= state["at"], put).otherwise(rest)

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)


def _base_of(kind: str, span: Column) -> Column:
    return span["base"] & (span["kind"] == kind)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: base matches counted by kind and as a digest, and all spans.

    n_secret and n_spans count the secrets and all spans.
    """
    docs = documents(spark, base_dir).select("doc_id", "text")
    found = find_personal_data(docs, learn_span_classifier(docs)).drop("text")
    base = F.filter("personal_data", lambda s: s["base"])
    counts = {f"n_{k}": F.size(F.filter("personal_data", partial(_base_of, k))).cast("long") for k in BASE_KINDS}
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()],
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("personal_data")).alias("spans"),
                        F.size(F.filter("personal_data", lambda s: s["kind"] == "secret")).cast("long").alias("n_secret"),
                        F.size("personal_data").cast("long").alias("n_spans"))
