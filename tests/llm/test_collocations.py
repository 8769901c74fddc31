"""Phrase collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from keelson.llm.collocations import collocations

DOCS = "doc_id long, text string, lang string, phrase string, n string, w1 string"  # last three clash with own names


def brute_force(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inner = {p[i:i + k] for p, n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if n == count[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_collocations_match_brute_force(spark):
    draw = random.Random(3)
    vocabulary = ["New", "new", "york", "city", "the", "a", "é", "x\x1cy", "of", "of-the", "ZÉ"]
    docs = [(i, "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(60)),
             draw.choice(["en", "en", "e n\v", "", None]), None, None, None) for i in range(120)]
    docs += [(200, None, "en", None, None, None), (201, "", None, None, None, None), (202, " .\t;", "zz", None, None, None),
             (203, "new york city hall " * 4000, "en", None, None, None), (203, "new york city hall " * 4000, "en", None, None, None)]
    for least, top in ((1, 40), (9, 2000)):
        found = collocations(spark, spark.createDataFrame(docs, DOCS), least, top)
        assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, least, top)


def test_no_collocations_without_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert collocations(spark, empty).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collocations(spark, empty).count() == 0
    assert collocations(spark, spark.createDataFrame([(1, None, None, None, None, None)], DOCS), 1).count() == 0
