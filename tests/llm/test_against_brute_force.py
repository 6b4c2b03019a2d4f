"""Operations compared with plain-Python versions over small rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import (
    chat_format, decontamination, jaccard_join, language_id, license_scan, mixing, repeats, sharding, url_rules, vector_links,
)
from tidewatch.llm.stored import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _prose(seed, n):
    return [f"w{(seed * 7919 + i * i * 31 + i * seed) % 997}" for i in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, and null, empty, blank, short and very long texts."""
    base, passage = _prose(1, 120), _prose(99, 45)
    texts = [" ".join(base), " ".join(base), None, "", " \t\n ", "one", "One", "a b c", " ".join(base[:60] + ["new"] + base[61:])]
    texts += [" ".join(_prose(s, 50) + passage + _prose(s + 1, 30)) for s in range(2, 8)]
    texts += [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 120, 10)]
    texts += ["again and " * 200, " ".join(_prose(5, 60_000)), "É  ç\vß\u00a0x " * 9, "x" * 300_000]
    rows = [(i, t, ["en", "fr", None][i % 3], None if i % 5 == 0 else f"s{i % 4}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _groups(sets, linked):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and linked(sets[a], sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def test_similar_documents(documents):
    def shingles(text):
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    groups = _groups(sets, lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents).collect()}
    assert got == {i: (len(s), groups[i]) for i, s in sets.items()}


def test_pivots_divide_sets_and_lose_no_link(monkeypatch):
    import numpy as np

    # Made-up sets: groups of near copies of very different sizes, sets on the border between two, and unlike ones.
    random = np.random.default_rng(5)
    sets = []
    for size in (400, 150, 60, *[12] * 40, *[1] * 200):
        base = random.integers(0, 2**63, 60).astype(np.uint64)
        for _ in range(size):
            own = base.copy()
            own[random.integers(0, 60, random.integers(0, 9))] = random.integers(0, 2**63, 1).astype(np.uint64)
            sets.append(np.unique(own))
    sets += [np.unique(np.concatenate([sets[i][:k], sets[i + 400][k:]])) for i in range(0, 100, 5) for k in (20, 30, 55)]
    compared = []
    compare_all = jaccard_join._compare_all
    monkeypatch.setattr(jaccard_join, "_compare_all", lambda part, percent: compared.append(len(part)) or compare_all(part, percent))
    for percent in (80, 85):
        compared.clear()
        got = {(min(p), max(p)) for p in zip(*(side.tolist() for side in jaccard_join.link_sets(sets, percent)))}
        plain = [set(one.tolist()) for one in sets]
        want = {(i, j) for i, a in enumerate(plain) for j in range(i + 1, len(plain))
                if 100 * len(common := a & plain[j]) >= percent * (len(a) + len(plain[j]) - len(common))}
        assert got == want and len(sets) > 1_000 and len(want) > 1_000
        assert len(compared) > 10 and sum(n * n for n in compared) < len(sets) ** 2 / 2


def test_common_codes_are_found_in_any_bucket(spark, documents, monkeypatch):
    want = sorted(map(tuple, jaccard_join.similar_documents(documents).collect()))
    monkeypatch.setattr(jaccard_join, "BUCKET_CODES", 100)
    assert sorted(map(tuple, jaccard_join.similar_documents(documents).collect())) == want


def test_unlike_documents_take_little_disk(spark, monkeypatch):
    # Made-up texts without a common shingle; only a few numbers of each need to be kept.
    texts = [" ".join(f"{i}x{k}" for k in range(2_000)) for i in range(60)]
    kept = []
    monkeypatch.setattr(jaccard_join, "stored", lambda table: kept.append(stored(table)) or kept[-1])
    jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    size = sum(table.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0 for table in kept)
    assert size < sum(map(len, texts)) / 20


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = {str(file) for file in disk.getAllFiles().mkString("\n").split("\n")}
    table = stored(spark.range(10_000).repartition(3, "id"))
    for _ in range(50):
        left = {str(file) for file in disk.getAllFiles().mkString("\n").split("\n")} - before
        if not any("shuffle_" in file for file in left):
            break
        time.sleep(0.2)
    assert not any("shuffle_" in file for file in left) and table.count() == 10_000


def test_similar_documents_in_many_blocks_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(jaccard_join.F, "broadcast", lambda table: pytest.fail("the table grows with the documents"))
    base = _prose(1, 120)
    rows = [(i, " ".join(base[:4 * i] + ["other"] + base[4 * i + 1:])) for i in range(20)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 20_000])
def test_repeated_windows_are_removed(documents, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2 * group_bytes)
    seen, want = set(), {}
    for row in documents.orderBy("doc_id").collect():
        words = _words(row.text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[row.doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(documents).collect()}
    assert got == want


def test_repeats_in_rows_without_or_with_equal_ids(spark):
    passage = " ".join(_prose(3, 30))
    rows = [(None, passage), (None, None), (4, passage), (4, passage), (2, "short"), (2, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 30, 30), (2, 0, 0), (2, 1, 0), (4, 30, 0), (4, 30, 30)]


def test_linked_vectors(spark):
    import numpy as np

    random = np.random.default_rng(3)
    base = random.normal(size=(6, 16))
    rows = [(i, [float(x) for x in base[i % 6] + random.normal(size=16) * 0.09], i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, rows[0][1], None), (203, None, 1), (204, [0.0] * 16, 1),
             (205, [float("nan")] + [1.0] * 15, 1), (206, [None] + [1.0] * 15, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    vectors = {i: (l, np.array(v, np.float32).astype(float)) for i, v, l in rows}

    def linked(a, b):
        if a[0] is None or a[0] != b[0]:
            return False
        size = np.linalg.norm(a[1]) * np.linalg.norm(b[1]) if a[1].shape == b[1].shape == (16,) else 0
        return bool(size and np.isfinite(size) and a[1] @ b[1] / size >= 0.98)

    groups = _groups(vectors, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(table).collect()}
    want = {i: (sum(linked(v, w) for j, w in vectors.items() if j != i), groups[i], groups[i] == i) for i, v in vectors.items()}
    assert got == want and max(n for n, _, _ in got.values()) > 2


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns, some made of template control strings.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> <\\/s> <|im_end|>" + "\n</s>\n"), (1, 2, None, None),
            (2, 0, "assistant", "é\n"), (2, 0, "assistant", "é\n"), (2, None, "a%0A\nb", "x"), (3, 5, "user", "")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(70)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv))
        told = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_the_best_scored_branch_is_formatted(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", None), (2, 8, 9, "user", "circle", 1.0), (2, 9, 8, "user", "circle", 1.0),
            (3, 5, 77, "user", "orphan", 1.0)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.branch): r.turns for r in chat_format.format_conversations(table, branches=2).select(
        "tree_id", "branch", chat_format.read_turns("formatted").alias("turns")).collect()}
    assert [t.text for t in got[1, 1]] == ["q", "good", "thanks"] and [t.text for t in got[1, 2]] == ["q", "bad"]
    assert [t.text for t in got[3, 1]] == ["orphan"] and len(got) == 3


def test_long_threads_and_replies_below_circles(spark):
    # Made-up thread of 3,000 turns; in tree 2, message 5 replies to a circle and 6 to itself.
    rows = [(1, i, i - 1 if i > 1 else None, "user", f"turn {i}", 1.0) for i in range(1, 3_001)]
    rows += [(2, 3, 4, "user", "a", 1.0), (2, 4, 3, "user", "b", 1.0), (2, 5, 4, "user", "c", 1.0), (2, 6, 6, "user", "d", 1.0)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    leaves, ancestors = chat_format.scored_leaves(table)
    assert [tuple(r) for r in leaves.collect()] == [(1, 3_000, 3_000.0)] and len(ancestors) <= 13
    (only,) = chat_format.format_conversations(table).select(chat_format.read_turns("formatted").alias("turns")).collect()
    assert [t.text for t in only.turns] == [f"turn {i}" for i in range(1, 3_001)]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")]
    cases = {"http://a.example.com/en/1": "example.com/en/", "HTTP://WWW.Example.COM/en/?q": "www.example.com/en/", "x://b.com/": "com/",
             "x://com": None, "x://b.net/estate#f": "net/es", "x://anet/es": None, "no address": None, None: None, "": None}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)] * 2, "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(cases) and all(r.rule == cases[r.url] for r in got)


def test_shards_are_balanced_and_gapless(documents):
    rows = sharding.shard_index(documents, 5).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        d.doc_id: (len((d.text or "").encode()) + 8, zlib.crc32((d.text or "").encode())) for d in documents.collect()
    }
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    placed = {r.doc_id: r.shard for r in sharding.shard_documents(documents, 5).collect()}
    assert placed == {r.doc_id: r.shard for r in rows}


def test_copies_share_a_shard_unless_they_are_too_many(spark):
    texts = ["long " * 300] + [f"text {i // 6} " * 20 for i in range(600)] + ["many copies"] * 4000
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_index(documents, 9).collect()
    sizes, places = {}, {}
    for row in rows:
        sizes[row.shard] = sizes.get(row.shard, 0) + row.size
        places.setdefault(row.text_crc32, set()).add(row.shard)
    assert len(sizes) == 9 and max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert [text for text in set(texts) if len(places[zlib.crc32(text.encode())]) > 1] == ["many copies"]


def test_groups_of_copies_that_fit_stay_whole(spark):
    # Seven groups of a third to nearly all of a shard's size, and small texts that fill the rest.
    texts = [f"group {k} " * 100 for k, n in enumerate([20, 30, 40, 50, 55, 22, 35]) for _ in range(n)]
    texts += [f"small {i} " * 10 for i in range(2_500)]
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, shard string, pieces string")
    rows = sharding.shard_index(documents, 8).collect()
    assert len({(r.text_crc32, r.shard) for r in rows}) == len(set(texts))
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(8)]
    assert max(sizes) < 1.02 * min(sizes)
    assert {r.doc_id: r.shard for r in sharding.shard_documents(documents, 8).collect()} == {r.doc_id: r.shard for r in rows}


def test_a_tiny_source_changes_no_other_rates(spark):
    rows = [(i, "word " * 20, "en", f"s{i % 5}", None) for i in range(5_000)]

    def share(rows):
        rated = mixing.with_sampling_rates(spark.createDataFrame(rows, DOCUMENTS), keep=0.9)
        found = {r.source: (r.kept, r.least) for r in rated.groupBy("source").agg(
            F.avg(F.col("sampled").cast("int")).alias("kept"), F.min("rate").alias("least")).collect()}
        return rated.selectExpr("avg(int(sampled))").first()[0], found

    before, _ = share(rows)
    after, sources = share([*rows, (9_999, "word", "en", "tiny", None)])
    assert abs(before - 0.9) < 0.02 and abs(after - before) < 0.01 and sources["tiny"] == (1.0, 1.0)


def test_mixing_meets_given_targets(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "fr", f"s{i % 3}", None) for i in range(6000)]
    rated = mixing.with_sampling_rates(spark.createDataFrame(rows, DOCUMENTS), {"lang": {"en": 0.5, "fr": 0.5}}, evenness=0.0)
    shares = {r.lang: r.n for r in rated.where("sampled").groupBy("lang").agg({"tokens": "sum"}).toDF("lang", "n").collect()}
    assert abs(shares["en"] / sum(shares.values()) - 0.5) < 0.04


def test_every_small_source_has_its_own_target(spark):
    rows = [(i, "word " * (1 + i % 150), "en" if i % 7 else "fr", f"s{i % 150}", None) for i in range(3000)]
    rated = mixing.with_sampling_rates(spark.createDataFrame(rows, DOCUMENTS), evenness=1.0)
    sums = [r.n for r in rated.selectExpr("source", "tokens * rate AS n").groupBy("source").agg({"n": "sum"}).toDF("source", "n").collect()]
    assert len(sums) == 150 and max(sums) < 1.001 * min(sums)


def test_licences_and_benchmark_items(spark, documents):
    item = "Anna has 3 apples and gives 2 kg of them to her brother Tom before lunch"
    other = "Berta has 5 apples and gives 4 km of them to her brother Uwe before lunch"
    mixed = "Anna has 3 apples and gives 3 kg of them to her brother Anna before lunch"
    rows = [(1, f"so {item} it is", None, None, None), (2, f"so {other} it is", None, None, None), (3, "apples before lunch", None, None, None),
            (4, "text\nReleased under the MIT licence, or License.\nmore", None, None, None), (5, "a\nReleased under the MIT License\n", None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    found = decontamination.find_items(table, spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}
    found = decontamination.find_items(table, spark.createDataFrame([(7, mixed)], "item_id long, text string"))
    assert found.count() == 0  # the item's equal slots are filled with different words
    assert {r.doc_id: r.license for r in license_scan.find_notices(table).collect()} == {1: None, 2: None, 3: None, 4: None, 5: "MIT"}


def test_every_known_notice_is_told_from_its_relatives(spark):
    rows, want = [], set()
    for k, (license, notice) in enumerate(license_scan.NOTICES):
        for j, text in enumerate((notice, f"# made-up header\n# {notice}\n\nimport tide", f"The tide rises. {notice} The tide falls again.")):
            rows.append((3 * k + j, text, None, None, None))
            want.add((3 * k + j, license))
    found = license_scan.find_notices(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {(r.doc_id, r.license) for r in found} == want


def test_benchmark_items_are_found_in_any_letter_case(spark):
    items = [" ".join(w.translate(str.maketrans("0123456789w", "aeioubcdfgh")) for w in _prose(k, 12)).capitalize() + f" Anna took {k} km." for k in range(20)]
    cases = [(i, change(text)) for i, text in enumerate(items) for change in (str, str.lower, str.upper, str.title)]
    rows = [(k, f"before it {text} and after", None, None, None) for k, (_, text) in enumerate(cases)]
    others = [(1_000 + k, " ".join(reversed(text.split())), None, None, None) for k, (_, text) in enumerate(cases)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(rows + others, DOCUMENTS), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, i) for k, (i, _) in enumerate(cases)} and len(found) == len(cases)


def test_a_long_quote_from_a_benchmark_item_is_found(spark):
    item = _prose(4, 90)
    plain = " ".join("".join(chr(97 + int(d)) for d in w[1:]) + "x" for w in item).split()
    texts = [plain[30:55], plain[30:40] + ["other"] + plain[41:55], plain[:12] + plain[60:72]]
    table = spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_items(table, spark.createDataFrame([(7, " ".join(plain))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 7)]


def test_one_conflicting_slot_does_not_hide_a_benchmark_item(spark):
    item = "The boat left early and nobody on board knew why. The crew was still asleep"
    copies = [item.replace("The crew", "A crew"), item.replace("The boat", "A boat")]
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = decontamination.find_items(table, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {0, 1}


def test_every_licence_is_found_also_within_a_line(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = {"Copyright 2020 Foo. Licensed under the MIT License.": {"MIT"}, "Licensed under the MIT License. See LICENSE for details.": {"MIT"},
             f"Some prose and then\nLicensed under the MIT\nLicense. {gpl} More prose": {"MIT", "GPL-3.0"}, gpl: {"GPL-3.0"}, "a\n\nReleased under\nthe MIT\n \nb": {"MIT"},
             gpl.replace("License,", "License,\n").replace("3", "2"): {"GPL-2.0"}, "so released under the MIT\nbanner": {None},
             "The MIT course is under the old roof": {None}, "": {None}, "word": {None}}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in license_scan.find_notices(table).collect()]
    assert sorted(got, key=str) == sorted(((i, l) for i, want in enumerate(texts.values()) for l in want), key=str)
    short = spark.createDataFrame([("Unlicense", "Unlicense")], "license string, text string")
    table = spark.createDataFrame([(1, "a\nUnlicense\nb"), (2, "Unlicense"), (3, "licence")], "doc_id long, text string")
    assert {r.doc_id: r.license for r in license_scan.find_notices(table, short).collect()} == {1: "Unlicense", 2: "Unlicense", 3: None}


def test_languages_are_told_apart(spark):
    said = {"en": "the house and the garden were there with all of them", "fr": "la maison et le jardin sont avec tous les autres"}
    rows = [(i, " ".join(said[lang].split()[k:] + said[lang].split()[:k]), lang, None, None) for i, (lang, k) in
            enumerate((lang, k) for lang in said for k in range(10))]
    rows += [(100, None, "en", None, None), (101, "12 34", "fr", None, None), (102, "", None, None, None)]
    got = {r.doc_id: r for r in language_id.held_out_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(got[i].lang_pred == (lang if i < 100 else "und") for i, _, lang, _, _ in rows)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in got)


def test_copies_do_not_shrink_the_sample_of_a_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 2)
    rows, pieces = [("ab ab abc", "en"), ("cb cab", "fr")], ["a", "b", "c", "ab"]
    once = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"), pieces)
    often = language_id.learn_languages(spark.createDataFrame(rows * 3000, "text string, lang string"), pieces)
    assert (once.chances == often.chances).all() and len(set(often.chances[0])) > 2


def test_languages_without_spaces_are_told_apart(spark):
    import pyarrow as pa

    said = {"ja": "私たちは毎日学校へ行きます。", "th": "เราไปโรงเรียนทุกวัน", "zh": "我们每天都去学校上课学习。"}
    table = spark.createDataFrame([(text * 5, lang) for lang, text in said.items()], "text string, lang string")
    model = language_id.learn_languages(table, sorted(set("".join(said.values()))))
    assert list(model.predict(pa.array([text * 3 for text in said.values()], pa.large_string()))["lang_pred"]) == list(said)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_join.similar_documents(none), repeats.kept_words(none), sharding.shard_index(none), mixing.mix_documents(none),
                   sharding.shard_documents(none), decontamination.contamination(none, items), license_scan.find_notices(none),
                   language_id.held_out_languages(none), language_id.keep_identified(none), jaccard_join.drop_similar(none)):
        assert result.count() == 0
