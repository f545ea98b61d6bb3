"""Each operator on small tables with odd rows, against a plain version of the same rule."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import anchors, byte_repeats, exact_copies, fingerprints, languages, mixing, near_copies, packing, passages, quality, web_archives
from tidewater.llm.tables import alternating_weights
from tidewater.operators import joins

SCHEMA = "doc_id long, text string, lang string, source string, bucket string, _id long"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, periodic text, and null, empty, blank and very short ones."""
    base, shared = sentence(1, 200), sentence(2, 40)
    edited = base.split()
    edited[50] = "changed"
    out = [base, base, " ".join(edited), base.upper(), None, "", "  \n ", "a", "a b", "to " * 300, "é" * 700, sentence(3, 4000)]
    return out + [f"{sentence(s, 60)} {shared} {sentence(s + 50, 60)}" for s in range(10, 16)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i + 1, t, "xx", f"s{i % 4}" if i % 5 else None, "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(params=["sent to every task", "joined"])
def either_way(request, monkeypatch):
    """Runs a test with lookup tables broadcast, and again with none small enough for that."""
    if request.param == "joined":
        monkeypatch.setattr(anchors, "MAX_SHIPPED_ANCHORS", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(passages, "COMMON_PART", 1)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_keep_the_largest_id(docs, nothing, texts, either_way):
    found = by_id(exact_copies.exact_copies(docs, capacity=3))
    counts = Counter(t or "" for t in texts)
    for i, text in enumerate(texts, 1):
        same = [j for j, t in enumerate(texts, 1) if (t or "") == (text or "")]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), counts[text or ""], i == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    repeated = docs.union(docs)
    kept = exact_copies.drop_copies(repeated)
    assert kept.count() == len(counts) and kept.columns == docs.columns
    assert exact_copies.drop_copies(nothing).count() == 0


def test_near_copies_match_all_pairs(docs, nothing, texts, either_way):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(near_copies.near_copies(docs))
    assert [(found[i + 1]["n_shingles"], found[i + 1]["component_id"]) for i in range(len(sets))] == [
        (len(s), c + 1) for s, c in zip(sets, label, strict=True)
    ]
    assert near_copies.drop_near_copies(docs).count() == len(set(label))
    assert near_copies.near_copies(nothing).count() == 0


def test_one_near_copy_stays_without_ids_of_their_own(spark):
    rows = [(doc_id, f"{sentence(seed, 100)} end{i}") for doc_id, seed in ((None, 90), (7, 91)) for i in range(3)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["7", "None"]


def test_groups_larger_than_a_block_keep_every_link(spark):
    """Chains and a dense cluster of made-up texts that all share words; the answer is the same whatever the block size."""
    pick = random.Random(9)
    base = sentence(80, 120).split()
    rows, chain = [], base
    for i in range(60):
        words = list(base)
        words[pick.randrange(120)] = f"w{i}"
        rows.append((i, " ".join(words)))
    for i in range(60, 90):
        chain = [*chain[3:], f"c{i}", f"d{i}", f"e{i}"]
        rows.append((i, " ".join(chain)))
    rows += [(i, " ".join(base[:40] + sentence(i, 80).split())) for i in range(90, 110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {i: r["component_id"] for i, r in by_id(near_copies.near_copies(docs)).items()}
    assert whole == {i: 0 if i < 90 else i for i in range(110)}
    assert {i: r["component_id"] for i, r in by_id(near_copies.near_copies(docs, block_sets=7)).items()} == whole


def test_similar_sets_search_equals_comparison_of_all():
    draw = np.random.default_rng(5)
    base = np.unique(draw.integers(0, 2**60, 60).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[draw.random(len(base)) < 0.93], draw.integers(0, 2**60, 3).astype(np.uint64)])) for _ in range(40)]
    parent = list(range(40))

    def linked(pairs):
        label = parent.copy()
        for _ in range(40):
            for i, j in pairs:
                label[i] = label[j] = min(label[i], label[j])
        return label

    every = [(i, j) for i in range(40) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert linked(near_copies.similar_sets(sets)) == linked(every)


def test_passages_of_earlier_documents_go(docs, nothing, texts, either_way):
    first = {}
    split = [(t or "").split() for t in texts]
    for i, words in enumerate(split):
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), i)
    found = by_id(passages.without_passages(docs))
    for i, words in enumerate(split):
        cut = {k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < i for k in range(j, j + 13)}
        row = found[i + 1]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(cut))
        assert row["kept"] == " ".join(w for k, w in enumerate(words) if k not in cut)
    assert passages.without_passages(nothing).count() == 0


def test_repeated_strings_go_wherever_they_are(docs, nothing, texts, either_way):
    data = [(t or "").encode() for t in texts]
    found_at = Counter(d[j : j + 200] for d in data for j in range(len(d) - 199))
    found = by_id(byte_repeats.without_repeats(docs))
    for i, d in enumerate(data):
        cut = np.zeros(len(d) + 1, bool)
        for j in range(len(d) - 199):
            if found_at[d[j : j + 200]] > 1:
                cut[j : j + 200] = True
        row = found[i + 1]
        assert bytes(row["kept"]) == bytes(b for b, gone in zip(d, cut, strict=False) if not gone)
        assert row["n_spans"] == int(np.count_nonzero(np.diff(np.concatenate([[False], cut]).astype(int)) == 1))
    assert byte_repeats.without_repeats(nothing).count() == 0


def test_shared_runs_leave_common_marks(spark):
    shared = sentence(4, fingerprints.guaranteed_units())
    rows = spark.createDataFrame([(f"{sentence(5, 70)} {shared} {sentence(6, 30)}", f"{sentence(7, 9)} {shared} {sentence(8, 50)}")], "a string, b string")
    a, b = (fingerprints.mark_hashes(fingerprints.marks(rows[c])) for c in "ab")
    assert rows.select(fingerprints.likeness(a, b)).first()[0] > 0
    assert rows.select(fingerprints.likeness(a, a)).first()[0] == 1
    empty = spark.createDataFrame([(None,), ("",), (" ",)], "a string").select(fingerprints.marks("a").alias("m"))
    assert all(r["m"] == [] for r in empty.collect())


def test_marks_are_the_smallest_hash_of_every_window(spark, docs, texts):
    """Against a plain search of all windows, with the hashes of all grams as given; periodic texts hold many ties."""
    rows = docs.select("doc_id", fingerprints.marks(docs["text"], window=1).alias("grams"), fingerprints.marks(docs["text"]).alias("marks")).collect()
    for row in rows:
        grams = [(m >> 32, 2**31 - 1 - (m & (2**32 - 1))) for m in row["grams"]]
        assert [place for _, place in grams] == list(range(len(grams)))
        windows = [grams[i : i + fingerprints.WINDOW] for i in range(max(len(grams) - fingerprints.WINDOW + 1, min(len(grams), 1)))]
        want = {min(window, key=lambda g: (g[0], -g[1])) for window in windows}
        assert {(m >> 32, 2**31 - 1 - (m & (2**32 - 1))) for m in row["marks"]} == want
    assert len(rows) == len(texts)


def test_text_without_blanks_stays_alike_when_it_shifts(spark):
    """Made-up strings of Chinese characters, one with a character more at its start."""
    pick = random.Random(3)
    text = "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(400))
    rows = spark.createDataFrame([(text, "一" + text)], "a string, b string")
    a, b = (fingerprints.mark_hashes(fingerprints.marks(rows[c])) for c in "ab")
    assert rows.select(fingerprints.likeness(a, b)).first()[0] > 0.9


def test_water_filling_respects_caps():
    assert mixing.water_fill([10, 100, 100], [5, 1, 1], 120, 2) == [20, 50, 50]
    assert mixing.water_fill([10, 0], [1, 1], 500, 2) == [20, 0]


def test_mix_meets_targets(docs, nothing):
    plan = mixing.mixing_plan(docs, alternating_weights, 1.5, 2.0)
    rows = mixing.mixed_sizes(docs, plan).collect()
    taken = Counter()
    for row in rows:
        taken[row["target"]] += row["taken"]
        assert row["taken"] <= 2 * row["size"]
    targets = Counter(r["target"] for r in plan.collect())
    assert all(abs(taken[t] - t * n) <= 2 * n for t, n in targets.items())
    mixed = mixing.mix_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixing.mix_documents(nothing, mixing.mixing_plan(nothing, alternating_weights)).count() == 0


def test_mix_splits_one_document_of_a_source_at_most(spark):
    texts = [f" {i}\n\n" + "\n".join(sentence(i, 40).split()) for i in range(60)]
    docs = spark.createDataFrame([(None, t, "s") for t in texts], "doc_id long, text string, source string")
    mixed = [r["text"] for r in mixing.mix_documents(docs, mixing.mixing_plan(docs, lambda sources: [1.0], 0.51, 1.0)).collect()]
    parts = [t for t in mixed if t not in texts]
    assert len(parts) == 1 and any(t.startswith(parts[0] + "\n") for t in texts)
    assert abs(sum(len(t.split()) for t in mixed) - 0.51 * 60 * 41) <= 2


def test_packing_keeps_every_token_once(docs, nothing, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_file())
    pieces = packing.pack_documents(docs, packing.tokenizer_file(), 256).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts, 1):
        ids = [int(t) for p in pieces if p["doc_id"] == i for t in np.frombuffer(p["tokens"], np.uint16)]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
    places = sorted((p["sequence_id"] * 256 + p["offset"], p["length"]) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))
    assert packing.pack_documents(nothing, packing.tokenizer_file()).count() == 0


def test_single_words_get_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_file())
    words = packing.WordTokens(whole, np.uint16)
    letters = [chr(c) for c in range(0x21, 0x250) if chr(c).isalpha()]
    for word in ["nº", "µm", "1ª,", "J\u030cx", "\u095c!", *letters, *[f"N{c}a." for c in letters]]:
        assert np.frombuffer(words[word.encode()], np.uint16).tolist() == whole.encode(word, add_special_tokens=False).ids, word


def test_remembered_words_are_bounded_by_their_bytes():
    from tokenizers import Tokenizer

    words = packing.WordTokens(Tokenizer.from_file(packing.tokenizer_file()), np.uint16, limit=20_000)
    ids = [words[("\u6f22\u5b57" * 200 + str(i)).encode()] for i in range(40)]
    assert words.held <= 20_000 and len(words) < 20
    assert ids[3] == words[("\u6f22\u5b57" * 200 + "3").encode()]


def test_hilbert_neighbours_touch():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert np.abs(np.diff(order, axis=0)).sum(axis=1).max() == 1


def test_archives_round_trip(spark):
    pages = [(1, "http://x/ a\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", "é\r\n\r\n" * 50), (5, "v", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = web_archives.write_archives(df, web_archives.archive_folder(df))
    found = {r["page_id"]: r for r in web_archives.read_archives(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None),
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id]["payload_digest"] == web_archives.payload_digest(payload)
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload"] is None or bytes(found[page_id]["payload"]) == payload


def test_archive_folders_of_object_stores_are_understood():
    paths = {"s3a://b/a.warc.gz": "s3://b/a.warc.gz", "file:///x/y": "/x/y", "file:/x": "/x", "hdfs://n/x": "hdfs://n/x"}
    assert {p: web_archives.storage_address(p) for p in paths} == paths


def test_languages_are_told_apart(spark, docs):
    vocabularies = {lang: sentence(seed, 80).split() for lang, seed in (("v", 100), ("c", 200))}
    rows = [(i, " ".join(random.Random(i).choices(vocabularies[lang], k=60)), lang) for i, lang in enumerate(["v", "c"] * 30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = languages.language_samples(df.where("doc_id < 40"))
    found = by_id(languages.identify_languages(df, samples))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    odd = by_id(languages.identify_languages(docs, samples))
    assert {odd[i]["lang_pred"] for i in (5, 6, 7)} == {languages.UNKNOWN}


def test_languages_are_learned_from_whole_texts(spark):
    rows = [(i, "0123 " * 300 + f"{sentence(i, 400)} {lang * 9}", lang) for i, lang in enumerate(["v", "c"] * 5)]
    samples = languages.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang, sample in samples.items():
        want = {" " + text.lstrip("0123 ") for _, text, of in rows if of == lang}
        assert set(sample.decode().split("\n")) == want


def test_vowel_signs_stay_in_their_words_and_narrow_leads_are_rejected(spark):
    df = spark.createDataFrame([(1, "\u0939\u093f\u0928\u094d\u0926\u0940 Caf\u00e9, 12 e\u0301t\u00e9!")], "doc_id long, text string")
    assert df.select(languages.plain_words(df["text"])).first()[0].split() == ["\u0939\u093f\u0928\u094d\u0926\u0940", "caf\u00e9", "e\u0301t\u00e9"]
    samples = {"a": sentence(1, 300).encode(), "b": sentence(2, 300).encode()}
    texts = spark.createDataFrame([(1, sentence(1, 300)), (2, sentence(1, 150) + " " + sentence(2, 150))], "doc_id long, text string")
    found = by_id(languages.identify_languages(texts, samples, min_margin=0.3))
    assert (found[1]["lang_pred"], found[2]["lang_pred"]) == ("a", languages.UNKNOWN)


def test_quality_learns_from_examples(spark, docs):
    rows = [(i, sentence(i, 50) if i % 2 else "BUY!! " * (20 + i), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    statistics = quality.statistics_table(df)
    model = quality.fit_quality(statistics, df.where("doc_id < 200"))
    scores = by_id(quality.score_quality(statistics, model))
    assert np.mean([(scores[i]["score"] >= 0.5) == bool(label) for i, _, label in rows[200:]]) > 0.95
    assert {r["quality"] for r in quality.keep_good(df, model).collect()} == {1}
    unlearned = quality.fit_quality(quality.statistics_table(docs), df.limit(0))
    assert all(r["score"] == 0.5 for r in quality.score_quality(quality.statistics_table(docs), unlearned).collect())


def test_isotonic_fit_rises():
    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])
