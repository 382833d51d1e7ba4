"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bag_minhash,
    exact_copies,
    fingerprints,
    labelled_pages,
    language_id,
    mixing,
    near_copies,
    page_text,
    piece_coding,
    quality,
    sharding,
    shingles,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size string, label string"


def words(n, seed, pool=5000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(pool)}" for _ in range(n))


def rows():
    """Odd documents: nulls, an empty text, repeated rows, copies, near copies, and a very long text."""
    base = words(300, 1)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [None, "", "  ", "!!", "one two", "One, two", base, base, near, words(300, 2), words(20_000, 3), base + " end"]
    out = [(i, t, "en", f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    out += [(6, base, "en", "s0"), (None, "no id", None, None), (None, None, None, "s1")]
    return [(a, t, b, c, len(t or ""), "r", "s", "l") for a, t, b, c in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(text):
    found = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", text.lower())
    return Counter(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def likeness(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_shingles_match_a_plain_count():
    texts = [words(200, 4, 20), "a b", "", words(30, 5)]
    _, counts, starts = shingles.shingle_counts(texts)
    for i, t in enumerate(texts):
        assert sorted(counts[starts[i] : starts[i + 1]]) == sorted(bag(t).values())


@pytest.mark.parametrize("sign", [
    lambda texts: fingerprints.WeightedSampler(4096).sign(texts),
    lambda texts: bag_minhash.sign_bags(*shingles.shingle_counts(texts), 4096),
])
def test_signatures_agree_as_often_as_bags_overlap(sign):
    for seed in range(4):
        a = (words(100, seed) + " ") * (seed + 1)
        b = a[: len(a) * 3 // 4] + words(60, seed + 50)
        x, y = sign([a, b])
        assert abs((x == y).mean() - likeness(a, b)) < 0.035


def test_edited_texts(docs, none):
    found = fingerprints.fingerprint_edits(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).toPandas()
    texts = [r[1] or "" for r in rows()[:12]]
    assert sorted(found.doc_id) == list(range(12))
    by_id = found.set_index("doc_id")
    import hashlib
    for i, t in enumerate(texts):
        k = len(t) // 4
        edited = t[: len(t) - k] + texts[(i + 1) % 12][:k]
        assert by_id.edited_sha256[i] == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id.fingerprint[6] == by_id.fingerprint[7] != by_id.fingerprint[9]
    assert fingerprints.fingerprint_edits(docs).count() == 15
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_exact_copies(docs, none):
    found = exact_copies.mark_copies(docs).toPandas()
    assert len(found) == 15 and found.kept.sum() == len({r[1] or "" for r in rows()})
    assert set(found[found.doc_id == 7].keep_id) == {7} and set(found[found.doc_id == 7].group_size) == {3}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == found.kept.sum()
    assert exact_copies.mark_copies(none).count() == 0


def test_near_copies_match_brute_force(spark, docs, none):
    found = near_copies.mark_near_copies(docs).toPandas()
    classes = dict(zip(found.doc_id, found.class_id))
    assert classes[6] == classes[7] == classes[8] == classes[11] == 6 and classes[4] == classes[5] == 4
    assert classes[9] == 9 and classes[3] == 3 and len(found) == 15
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.mark_near_copies(none).count() == 0

    texts = []
    for family in range(6):
        base = words(150, 100 + family).split()
        for copy in range(12):
            draw, own = random.Random(family * 100 + copy), list(base)
            for _ in range(draw.randrange(6)):
                own[draw.randrange(150)] = f"x{draw.randrange(9999)}"
            texts.append(" ".join(own))
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and likeness(texts[i], texts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = near_copies.mark_near_copies(table).toPandas().set_index("doc_id").class_id
    assert [got[i] for i in range(len(texts))] == label


def test_large_family_without_its_original(spark):
    base, texts = words(300, 50).split(), []
    for copy in range(2000):
        draw, own = random.Random(copy), list(base)
        for _ in range(draw.randrange(3, 8)):
            own[draw.randrange(300)] = f"x{draw.randrange(10**9)}"
        texts.append(" ".join(own))
    terms = {}
    held = [[terms.setdefault(t, len(terms)) for t in bag(text)] for text in texts]
    has = np.zeros((len(texts), len(terms)), np.float32)
    for row, own in zip(has, held):
        row[own] = 1
    shared, sizes = has @ has.T, has.sum(axis=1)
    near = shared / (sizes[:, None] + sizes - shared) >= 0.8
    label = np.arange(len(texts))
    while (least := np.where(near, label, len(texts)).min(axis=1)).tolist() != label.tolist():
        label = least
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    got = near_copies.mark_near_copies(table).toPandas().set_index("doc_id").class_id
    assert [got[i] for i in range(len(texts))] == label.tolist()


def plain_targets(sizes, share=1.5, most=2):
    """Targets of sources in order of their names, one full source after the other."""
    weights, target, left = [(3, 1, 2)[i % 3] for i in range(len(sizes))], {}, share * sum(sizes)
    while len(target) < len(sizes):
        rest = [i for i in range(len(sizes)) if i not in target]
        level = left / sum(weights[i] for i in rest)
        full = [i for i in rest if level * weights[i] >= most * sizes[i]]
        target |= {i: most * sizes[i] for i in full} if full else {i: level * weights[i] for i in rest}
        left -= sum(most * sizes[i] for i in full)
    return [target[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [0, 10], [5, 1000, 70, 2, 0, 31], [7] * 50, [0], []])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(f"s{i:03d}", n) for i, n in enumerate(sizes)], "name string, source_size bigint")
    found = sorted((r.name, r.target) for r in mixing.source_targets(table).collect())
    assert [t for _, t in found] == pytest.approx(plain_targets(sizes))


def test_mix_meets_the_target_of_every_source(docs, none):
    found = mixing.mixed_words(docs).toPandas()
    assert len(found) == 15 and (found.taken <= 2 * found["size"]).all()
    sizes = found.groupby("source_size").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (sizes["size"] == sizes.index).all() and (sizes.taken - sizes.target).abs().max() <= 0.5
    again = mixing.mixed_words(docs.repartition(5)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert found[key].sort_values(key).values.tolist().__repr__() == again[key].sort_values(key).values.tolist().__repr__()
    texts = mixing.mix_documents(docs)
    assert texts.columns == docs.columns
    assert sum(len(re.findall(mixing.WORD, r.text)) for r in texts.select("text").collect()) == found.taken.sum()
    assert mixing.mixed_words(none).count() == mixing.pack_blocks(none).count() == 0


def test_packed_blocks_hold_the_mix(docs):
    blocks = mixing.pack_blocks(docs).toPandas()
    assert [len(re.findall(mixing.WORD, t)) for t in blocks.text] == blocks.words.tolist() and blocks.words.max() <= mixing.BLOCK_WORDS
    assert blocks.words.sum() == mixing.mixed_words(docs).toPandas().taken.sum()
    assert not blocks.duplicated(["stream", "pass", "block"]).any() and blocks.shard.between(0, mixing.SHARDS - 1).all()
    assert blocks.shard.nunique() == mixing.SHARDS
    mixed = Counter(w for r in mixing.mix_documents(docs).select("text").collect() for w in re.findall(mixing.WORD, r.text))
    assert Counter(w for t in blocks.text for w in re.findall(mixing.WORD, t)) == mixed


def test_very_many_sources_meet_their_targets(spark):
    """More sources than a driver should hold, a third of all rows in one of them."""
    table = spark.range(300_000).selectExpr("id AS doc_id", "repeat('word ', 40) AS text", "IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS source")
    sums = mixing.mix_spans(table).groupBy("stream").agg(
        F.coalesce(F.sum(F.expr("last - first + 1")), F.lit(0)).alias("taken"), F.first("target").alias("target")
    )
    found = sums.agg(F.count(F.lit(1)), F.max(F.abs(F.col("taken") - F.col("target")))).first()
    assert found[0] == 200_001 and found[1] <= 0.5


def test_shards_hold_the_mixture(spark, docs, none):
    table = spark.range(1000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot', CAST(id % 7 AS STRING)) AS source")
    found = sharding.interleave(table, 8).toPandas()
    assert found.groupby("shard").size().tolist() == [125] * 8
    assert all(sorted(g.slot) == list(range(125)) for _, g in found.groupby("shard"))
    mixture = found.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 3
    sizes = sharding.interleave(docs, 4).groupBy("shard").count().toPandas()["count"]
    assert sizes.sum() == 15 and sizes.max() - sizes.min() <= 1
    assert sharding.interleave(none).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    table = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 3 = 0, CAST(id AS STRING), 'hot') AS source")
    small = sharding.interleave(table, 8).where("source <> 'hot'").groupBy("shard").count().toPandas()["count"]
    assert len(small) == 8 and small.min() > 180 and small.max() < 320  # 250 on average


def test_tokens_are_those_of_sentencepiece(docs, none):
    from sentencepiece import SentencePieceProcessor

    model = piece_coding.read_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = ["  two  spaces ", "▁mark", "<s> x </s>", "a\tb\n\nc", "語 é 😀", " ", "def f():\n        return 1"]
    table = docs.sparkSession.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for frame in (table, docs.select("doc_id", "text")):
        coded = piece_coding.encode_texts(frame, model, ["doc_id", "text"])
        counted = token_counts.count_tokens(frame, model, ["text"])
        for row in coded.collect():
            assert row.ids == library.encode(row.text or "") and row.parity
            assert row.round_trip == ("▁" not in (row.text or ""))
        for row in counted.collect():
            assert row.n_tokens == len(library.encode(row.text or "")) and row.n_bytes == len((row.text or "").encode())
    back = piece_coding.decode_ids(piece_coding.encode_texts(table, model, ["text"]).withColumnRenamed("text", "own"), model)
    assert all(r.text == r.own.replace("▁", " ") or "▁" in r.own for r in back.collect())
    assert piece_coding.encode_texts(none, model, ["doc_id"]).count() == 0


def test_languages_on_held_out_documents(spark, sf001, docs, none):
    found = language_id.document_languages(spark, sf001).where("held_out").toPandas().set_index("doc_id")
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id").lang
    assert (found.lang_pred == known.loc[found.index]).mean() > 0.97
    assert {r.text for r in language_id.drop_unknown_languages(docs).collect()}.isdisjoint({None, "", "  ", "!!"})
    assert language_id.drop_unknown_languages(none).count() == 0


def test_texts_stay_where_no_language_is_given(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = sorted(r.text for r in language_id.drop_unknown_languages(unlabelled).collect())
    assert kept == sorted(t for _, t, *_ in rows() if re.search("[a-z]", t or ""))


def test_page_model_on_unseen_layouts():
    model = page_text.train_page_model(labelled_pages.labelled_pages())
    unseen = labelled_pages.labelled_pages(200, seed=77)
    right = [a == b for blocks, labels in unseen for a, b in zip(model.label(blocks), labels)]
    assert np.mean(right) > 0.98
    page = ("<body><nav><a href=/>Home</a></nav><div class=content><p>One &amp; two.<br>Three <b>four</b>.<p>Five, six."
            "<script>x('</p>')</script></div><footer>&copy; us</footer>")
    assert page_text.main_text(page, model) == "One & two. Three four.\n\nFive, six."
    assert page_text.main_text("", model) == ""


SAID = "The council met on Monday and agreed the plan. It will be carried out next year."
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'


@pytest.fixture(scope="module")
def page_model():
    return page_text.train_page_model(labelled_pages.labelled_pages())


@pytest.mark.parametrize("html, text", [
    (f"<body><p>{SAID}</p><p>{SAID}</p></body>", f"{SAID}\n\n{SAID}"),
    (f"{SAID}\n {SAID}", f"{SAID} {SAID}"),
    (f"<body>{MENU}<main><svg/><p>{SAID}</p></main><footer>&copy; us</footer></body>", SAID),
    (f"<body>{MENU}<main><p>{SAID}</p><ul><li>Apples</li><li>Red pears</li></ul></main></body>", f"{SAID}\n\nApples\n\nRed pears"),
    (f"<div>{MENU}<div><h1>Plan agreed</h1><p>{SAID}</p></div><div>&copy; us</div></div>", f"Plan agreed\n\n{SAID}"),
    (f"<body>{MENU}<footer>&copy; us</footer></body>", ""),
])
def test_pages_without_usual_marks_keep_their_article(page_model, html, text):
    assert page_text.main_text(html, page_model) == text


@pytest.mark.parametrize("junk", ["<b>", "<made-up>", "<div>", "</p>", "<li>", "<a>"])
def test_unclosed_tags_take_time_in_proportion(junk):
    import time

    from ledgerloom.llm.page_blocks import page_blocks

    start = time.process_time()
    page_blocks("<div>" + f"{junk}x " * 80_000)
    assert time.process_time() - start < 10  # minutes where each tag looks at all before it


def test_odd_pages(spark, page_model):
    long = f"<main>{'<p>' + SAID + '</p>'}" + f"<p>{SAID}</p>" * 20_000
    table = spark.createDataFrame([(1, None), (2, ""), (3, long), (3, long), (4, "<<<p>")], "page_id bigint, html string")
    found = table.select("page_id", page_text.text_of_page("html", page_model).alias("text")).collect()
    assert [r.text for r in found if r.page_id < 3] == ["", ""]
    assert [r.text.count(SAID) for r in found if r.page_id == 3] == [20_001] * 2
    assert table.limit(0).select(page_text.text_of_page("html", page_model)).count() == 0


def test_quality_against_given_labels(spark, sf001):
    found = quality.document_quality(spark, sf001).toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas().set_index("doc_id").quality
    kept = found.kept.loc[labels.index]
    assert kept[labels == 1].mean() > 0.97 and kept[labels == 0].mean() < 0.5


NEWS = {  # invented reports, the same in every language
    "en": "The city council met on Monday to discuss the new bridge. Work will begin in spring, the mayor said. It should take two years.",
    "zh": "市议会星期一开会讨论新桥的建设。市长说，工程将于春天开始。预计需要两年时间。居民对这个计划表示欢迎，但希望交通不会受到影响。",
    "ja": "市議会は月曜日に新しい橋について話し合った。工事は春に始まると市長は述べた。完成までに二年かかる見込みだ。",
    "th": "สภาเมืองประชุมเมื่อวันจันทร์เพื่อหารือเรื่องสะพานใหม่ นายกเทศมนตรีกล่าวว่างานจะเริ่มในฤดูใบไม้ผลิ คาดว่าจะใช้เวลาสองปี",
    "hi": "नगर परिषद ने सोमवार को नए पुल पर चर्चा की। महापौर ने कहा कि काम वसंत में शुरू होगा। इसमें दो साल लगेंगे।",
    "ar": "اجتمع مجلس المدينة يوم الاثنين لمناقشة الجسر الجديد. وقال رئيس البلدية إن العمل سيبدأ في الربيع. ومن المتوقع أن يستغرق عامين.",
}


def test_ordinary_text_is_kept_in_any_script(spark, sf001):
    model = quality.fitted_scorer(spark.read.parquet(f"{sf001}/documents.parquet"))
    scores = dict(zip(NEWS, model.score(list(NEWS.values()))))
    assert min(scores.values()) > 0.5, scores
    junk = ["|||| $$$$ 123 |||| @@@@ ### " * 20, "买买买！！！！ ||| ￥￥￥ *** ||| ！！！！ " * 20]
    assert model.score(junk).max() < 0.5


def test_quality_of_odd_texts(docs, none):
    scored = docs.select("doc_id", quality.quality_of("text", quality.fitted_scorer(docs)).alias("score")).toPandas()
    assert len(scored) == 15 and scored.score.between(0, 1).all()
    assert scored[scored.doc_id == 6].score.nunique() == 1
    assert none.select(quality.quality_of("text", quality.fitted_scorer(none))).count() == 0


@pytest.mark.parametrize("n", [0, 1, 3, 1023, 1024, 5000])
def test_filters_are_lossless_and_as_large_as_their_keys(n):
    from ledgerloom.llm import quotient_filter

    draw = np.random.Generator(np.random.PCG64(n))
    keys = np.unique(draw.integers(0, 1 << quotient_filter.KEY_BITS, n, dtype=np.uint64))
    counts = draw.integers(1, 4, len(keys))
    row = quotient_filter.pack(7, keys, counts)
    back = quotient_filter.unpack(*row[1:])
    assert np.array_equal(back[0], keys) and np.array_equal(back[1], counts)
    assert sum(map(len, row[1:3])) <= 5 * len(keys) + (n >= 1024) * quotient_filter.RUNS_BYTES


def test_written_shards_are_in_order_and_shared_by_tasks(spark, tmp_path):
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark joins the small partitions of this test into one
    spark.conf.set(joined, "false")
    try:
        sharding.write_shards(spark.range(4000).selectExpr("id AS doc_id", "id % 5 AS source"), str(tmp_path / "s"), shards=2)
    finally:
        spark.conf.unset(joined)
    files = spark.read.parquet(str(tmp_path / "s")).select("shard", "slot", F.input_file_name().alias("file")).toPandas()
    assert len(files) == 4000 and files.groupby("shard").file.nunique().min() > 1
    assert all(group.slot.is_monotonic_increasing for _, group in files.groupby("file"))
