"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from lectern.llm import collocations


def brute_force(docs, least, reported):
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *words), a in found.items():
        longer = (b for (other, *w), b in found.items() if other == lang and len(w) > len(words) and words in (w[:2], w[1:]))
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, score, a, " ".join(words), left, right))
    rows.sort(key=lambda r: (r[0], -r[1], -r[2], r[3].encode()))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in rows:
        rank[lang] += 1
        if rank[lang] <= reported:
            out.append((lang, rank[lang], phrase, a, left, right, sizes[lang], score))
    return out


def _docs():
    rng = random.Random(5)
    vocabulary = ["San", "Francisco", "bay", "area", "été", "a", "b", " ", "new-york", "1,5"]
    passage = "the quick brown fox jumps over the lazy dog and runs away from the very angry farmer of the old farm"
    docs = [(rng.choice(["en", "de", None]), rng.choice([" ", "  ", "\t"]).join(rng.choices(vocabulary, k=rng.randrange(60)))) for _ in range(60)]
    docs += [("en", passage + rng.choice([".", "!", " ok"]) + "\n" + passage) for _ in range(12)]
    docs += [("en", None), ("en", ""), (None, "..."), ("fr", "once only"), ("de", "na " * 5000), ("en", "San Francisco. " * 30)]
    return docs


@pytest.mark.parametrize("reported", [2000, 7])
def test_collocations_equal_a_full_count(spark, reported):
    docs = _docs()
    df = spark.createDataFrame([(i, t, lang, 1) for i, (lang, t) in enumerate(docs)], "doc_id long, text string, lang string, n long").repartition(5)
    found = collocations.collocations(df, reported=reported)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, 10, reported))


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
