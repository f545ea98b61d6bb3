"""Spelling variants of made-up words against a comparison of all pairs."""

import random
import re
from collections import Counter

from tidewater.llm import spellings

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)) for i in range(len(b)))


def expected(texts):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if one_edit(w, o))
        near[w] = len(others)
        forms[w] = others[0][1] if others and -others[0][0] >= 10 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, near[w], counts.get(forms[w])))
    return rows


def variants(df, **options):
    return [tuple(r) for r in spellings.spelling_variants(df, **options).collect()]


def test_variants_match_all_pairs_for_any_block_size(spark):
    pick = random.Random(5)
    base = ["".join(pick.choices("abÀ", k=pick.randint(7, 10))) for _ in range(150)] + ["prefixes" + "".join(pick.choices("ab", k=4)) for _ in range(60)]
    words = [w for w in base for _ in range(pick.choice([1, 2, 3, 40]))]
    words += ["accommodate"] * 3000 + ["accomodate"] * 200 + ["acomodate"] * 10 + ["z" * 3000] * 30 + ["z" * 2999] * 2 + ["ACCOMMODATE", "Éclairs", "éclairs"] * 2
    pick.shuffle(words)
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)] + [None, "", "1 2, - _", "short words only"]
    df = spark.createDataFrame([(None, t, "clash", 1) for t in texts], SCHEMA).repartition(3)
    want = expected(texts)
    for block_words in (20, 50_000):
        found = variants(df, block_words=block_words)
        assert len(found) == len(want) and set(found) == want
    assert ("acomodate", "accomodate", "accommodate", 10, 1, 200) in want


def test_no_words_no_variants(spark):
    assert variants(spark.createDataFrame([], SCHEMA)) == []
    assert variants(spark.createDataFrame([(1, None, "", 0)], SCHEMA)) == []
