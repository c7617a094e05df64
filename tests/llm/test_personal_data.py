"""Personal data: spans against plain regular expressions. All addresses and numbers here are made up."""

import hashlib
import random
import re
import time

from lectern.llm import personal_data


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, right) in kinds.items() for m in re.finditer(p, text or "") if right(m)]


def check(spark, folder):
    plain = [(str(r.doc_id), plain_spans(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = sorted((doc, hashlib.sha256(",".join(spans).encode()).hexdigest(), len(spans)) for doc, spans in plain)
    got = personal_data.document_personal_data(spark, folder).collect()
    assert sorted((str(r.doc_id), r.base_sha256, r.n_email + r.n_ip + r.n_card + r.n_phone) for r in got) == want
    return {r.doc_id: r for r in got}


def test_small_tables(spark, medium_dir):
    check(spark, medium_dir)


def test_words_before_each_match(spark):
    rng = random.Random(6)
    pieces = ["a@b.c", "+1 2", "+49 30 1234567", " ", "mail ", "order ", "tel é😀 ", "x" * 30, "10.0.0.1", "server "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = personal_data.find_candidates(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"]).collect()
    seen = set()
    for r in rows:
        for s in r.found:
            before = r.kept.text[max(0, s.start - personal_data.BEFORE) : s.start].lower()
            want = -1 if re.search(personal_data.NOT_PERSONAL, before) else int(bool(re.search(personal_data.CONTEXT[s.kind], before)))
            assert s.context == want
            seen.add((s.kind, want))
    assert len(seen) >= 9


def test_text_with_very_many_matches(spark, tmp_path):
    text = "".join(f"user{i}@example.org, " for i in range(100_000))
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    started = time.monotonic()
    assert check(spark, str(tmp_path))[1].n_email == 100_000
    assert time.monotonic() - started < 60  # copying all earlier matches for each one takes many minutes


def test_odd_texts(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "😀 a@b.c_d@e.f.g", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.0004", "4539 1488 0343 6467", "+1 (212) 555-0100, call 212-555-0100", "7" * 50_000, "a." * 50_000, "a" * 50_000 + "@b.c", "x@y" + ".z" * 20_000]
    texts += ["".join(rng.choice(["a@b", ".c", "_", "1", "22", "4", ".", " ", "-", "+", "(", "é"]) for _ in range(80)) for _ in range(500)]
    texts += ["4539148803436467 4539 1488 0343 6467" * 20, "DE89 3704 0044 0532 0130 00 is the account"]
    spark.createDataFrame([*enumerate(texts), (1, "a@b.c")], "doc_id long, text string").selectExpr("*", "'x' kept", "1 card").write.parquet(f"{tmp_path}/documents.parquet")
    assert "local_phone" in check(spark, str(tmp_path))[5].spans
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert personal_data.document_personal_data(spark, f"{tmp_path}/none").count() == 0
