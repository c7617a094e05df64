"""Personal data in text: weak labellers, weighed against each other without hand labels.

Patterns propose spans. Three labellers vote on each of them: its own format,
gazetteers of top-level domains, dialling codes, card issuers and countries,
and the words before it. Expectation-maximisation estimates how reliable each
labeller is from how they agree, and the resulting beliefs train a logistic
span classifier. All of it is DataFrame work; only counts of equal vote
patterns, at most a few thousand rows, come to the driver.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.common import documents, hex_digest, written

#: Patterns of the certain kinds, then of those that only the classifier admits. Possessive quantifiers and the
#: look-behinds keep long runs linear; \G lets a match begin where the last one ended, inside such a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![+0-9().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
CERTAIN = ["email", "ip", "card", "phone"]

_DIGITS = "regexp_replace(hit, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + element_at(
    if(i % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9)), int(substring({_DIGITS}, -i, 1)) + 1)) % 10 = 0"""
#: What a match must be besides, for the kinds that ask for more.
CHECKS = {
    "ip": r"hit rlike r'^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|\z)){4}\z'",
    "card": f"length({_DIGITS}) <= 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 9 and 15",
}
#: Labellers by kind: 1 where the expression is true, else -1; kinds without one get no vote (0).
FORMAT = {
    "email": r"hit rlike r'^[A-Za-z0-9].*\.[A-Za-z]{2,}\z'", "ip": r"not hit rlike r'^(0|10|127|192\.168)\.'", "card": "not hit rlike '^0'",
    "phone": "hit rlike '[ ().-]'", "local_phone": r"hit rlike r'^\(?[2-9]'", "account": "length(replace(hit, ' ', '')) between 15 and 34",
}
GAZETTEER = {
    "email": r"hit rlike r'\.(com|org|net|edu|gov|info|io|uk|de|fr|es|it|eu|nl|ch|at|us|ca|au)\z'",
    "card": "hit rlike '^(4|5[1-5]|2[2-7]|3[47]|6011|65)'", "phone": r"hit rlike r'^\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])'",
    "account": "hit rlike '^(AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE)'",
}
CONTEXT = {
    "email": "mail|contact|write|schreib|correo|courriel", "ip": "ip|server|host|address|login", "card": "card|visa|karte|carte|tarjeta",
    "phone": "tel|phone|call|fax|mobil|anruf|appel|llam", "local_phone": "tel|phone|call|fax|mobil", "account": "iban|account|konto|compte|cuenta",
}
NOT_PERSONAL = "version|order|invoice|isbn|serial|part no|build"
BEFORE = 24


def _found(kind: str) -> str:
    """SQL for the spans of one kind, from the matches, their ends and the characters before each."""
    votes = ", ".join(
        f"{f'if({table[kind]}, 1, -1)' if kind in table else '0'} as {name}" for name, table in (("format", FORMAT), ("gazetteer", GAZETTEER))
    )
    context = f"case when lower(before) rlike '{NOT_PERSONAL}' then -1 when lower(before) rlike '{CONTEXT[kind]}' then 1 else 0 end as context"
    span = f"struct(m.{kind}_end - length(m.{kind}) as start, m.{kind}_end as end, m.{kind} as hit, m.{kind}_before as before)"
    spans = f"transform(arrays_zip({kind}, {kind}_end, {kind}_before), m -> {span})"
    fields = f"'{kind}' as kind, m.start as start, m.end as end, {_of_span(votes)}, {_of_span(context)}, least(7, length(m.hit) div 5) as size"
    return f"if(size({kind}) = 0, cast(array() as {_SPANS}), transform(filter({spans}, m -> {_of_span(CHECKS.get(kind, 'true'))}), m -> struct({fields})))"


_SPANS = "array<struct<kind: string, start: int, end: int, format: int, gazetteer: int, context: int, size: int>>"


def _of_span(sql: str) -> str:
    """The expression with ``hit`` and ``before`` taken from the span m."""
    return re.sub(r"(?<![\w.'])(hit|before)(?![\w'])", r"m.\1", sql)


#: Where each match ends, from the lengths of matches and gaps. A fold copies what it has gathered at every step, so
#: sums run within blocks as long as the root of the number of matches, then over the blocks.
ENDS = {
    "length": "zip_with({k}, slice({k}_gaps, 1, size({k})), (hit, gap) -> length(gap) + length(hit))",
    "sums": """transform(sequence(0, greatest(0, size({k}_length) - 1), greatest(1, int(sqrt(size({k}_length))))), at -> aggregate(
        slice({k}_length, at + 1, greatest(1, int(sqrt(size({k}))))), array(0), (sums, n) -> concat(sums, array(element_at(sums, -1) + n))))""",
    "end": """flatten(zip_with({k}_sums, slice(aggregate({k}_sums, array(0), (sums, block) -> concat(sums, array(element_at(sums, -1) + element_at(block, -1)))),
        1, size({k}_sums)), (block, earlier) -> transform(slice(block, 2, size(block) - 1), n -> n + earlier)))""",
}


def find_candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``kept`` (a struct of the columns in ``keep``) and ``found``: all candidate spans with their votes, by kind and start."""
    text = docs.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text"))
    hits = text.select("kept", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()])
    none = F.array(F.lit(""))
    found = hits.select("kept", *PATTERNS, *[F.when(F.size(k) > 0, F.split("text", p, -1)).otherwise(none).alias(f"{k}_gaps") for k, p in PATTERNS.items()])
    # The last match and the gap before each one, then twice as many each time: eight are longer than BEFORE.
    last = "zip_with(slice(concat(array(''), {k}), 1, size({k})), slice({k}_gaps, 1, size({k})), (hit, gap) -> right(concat(hit, gap), {n}))"
    found = found.withColumns({f"{k}_before": F.expr(last.format(k=k, n=BEFORE)) for k in PATTERNS})
    more = "zip_with(slice(concat(array_repeat('', {by}), {k}_before), 1, size({k})), {k}_before, (earlier, near) -> right(concat(earlier, near), {n}))"
    for by in (1, 2, 4):
        found = found.withColumns({f"{k}_before": F.expr(more.format(k=k, n=BEFORE, by=by)) for k in PATTERNS})
    for part, sql in ENDS.items():
        found = found.withColumns({f"{k}_{part}": F.expr(sql.format(k=k)) for k in PATTERNS})
    return found.select("kept", F.concat(*[F.expr(_found(k)) for k in PATTERNS]).alias("found"))


VOTES = ["format", "gazetteer", "context"]


def _beliefs(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray, steps: int = 50) -> np.ndarray:
    """How likely each vote pattern marks personal data, by expectation-maximisation over the labellers' reliabilities."""
    belief = np.clip(0.6 + 0.15 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(steps):
        odds = np.zeros(len(n))
        for k in np.unique(kinds):
            own = kinds == k
            share = (1 + (n * belief)[own].sum()) / (2 + n[own].sum())
            odds[own] = np.log(share / (1 - share))
        for j in range(votes.shape[1]):
            for value in (-1, 1):  # an abstention says nothing
                here, voted = votes[:, j] == value, votes[:, j] != 0
                yes = (1 + (n * belief)[here].sum()) / (2 + (n * belief)[voted].sum())
                no = (1 + (n * (1 - belief))[here].sum()) / (2 + (n * (1 - belief))[voted].sum())
                odds[here] += np.log(yes / no)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def train_classifier(candidates: DataFrame) -> dict[tuple[str, object], float]:
    """Weights of a logistic span classifier by (feature, value), trained on the labellers' combined beliefs."""
    features = ["kind", *VOTES, "size"]
    rows = candidates.select(F.inline("found")).groupBy(*features).count().collect()  # bounded by the values that features take
    names = sorted({(f, r[f]) for r in rows for f in features}, key=str)
    if not rows:
        return {}
    x = np.array([[r[f] == v for f, v in names] for r in rows], dtype=float)
    n = np.array([r["count"] for r in rows], dtype=float)
    target = _beliefs(np.array([[r[v] for v in VOTES] for r in rows]), np.array([r.kind for r in rows]), n)
    w = np.zeros(len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (n * (target - p)) - w)
        w += step / max(1.0, np.abs(step).max())
    return dict(zip(names, w.tolist(), strict=True))


def classify(candidates: DataFrame, weights: dict[tuple[str, object], float], least: float = 0.5) -> DataFrame:
    """Spans with their ``score``; those of uncertain kinds stay only from ``least`` on."""

    def score(s: Column) -> Column:
        total = F.lit(0.0)
        for (feature, value), w in weights.items():
            total = total + F.when(s[feature] == value, w).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    scored = F.transform("found", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), score(s).alias("score")))
    return candidates.select("kept", F.filter(scored, lambda s: s.kind.isin(CERTAIN) | (s.score >= least)).alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by certain kind, a digest of their spans, and all spans. Null texts have none."""
    candidates = written(find_candidates(documents(spark, source_dir), ["doc_id"]), "personal-data")
    found = F.col("found")
    counts = [F.size(F.expr(f"filter(found, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in CERTAIN]
    base = F.filter(found, lambda s: s.kind.isin(CERTAIN))
    return classify(candidates, train_classifier(candidates)).select("kept.doc_id", *counts, hex_digest(_listed(base)).alias("base_sha256"), _listed(found).alias("spans"))
