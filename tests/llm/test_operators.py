"""Each operator against a plain version of it on small made-up rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_copies, drop_near_copies
from tablerecon.llm.bloom_dedup import mark_copies
from tablerecon.llm.byte_bpe import decode_ids, encode_text, encode_texts, encoding
from tablerecon.llm.hidden_markov import Sequences, StateTables, score_texts
from tablerecon.llm.language import fit_language_model, has_letter, predict_language
from tablerecon.llm.multi_index import nearest_neighbours
from tablerecon.llm.packing import WordEncoder, pack_tokens
from tablerecon.llm.sharding import shard_by_size
from tablerecon.llm.simhash import covering_masks, near_copies, spanning_links
from tablerecon.llm.surrogates import replace_personal_data
from tablerecon.llm.toxicity import fit_toxicity, score_toxicity, train_machine


def test_packed_tokens_are_whole(odd_docs, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    windows, texts = defaultdict(list), defaultdict(dict)
    for r in pack_tokens(odd_docs, path, size=512).collect():
        texts[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in odd_docs.collect():
        whole = [i for _, ids in sorted(texts[r["doc_id"]].items()) for i in ids]
        assert whole == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_tokens(no_docs, path).count() == 0


def test_shards_are_even_with_one_hot_key(spark, no_docs):
    df = spark.range(4000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"), "id", F.lit("x").alias("shard"))
    rows = shard_by_size(df, "key", F.lit(10), shards=8).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(rows) == 8 and all(abs(r["n"] - 500) <= 1 and r["last"] + 1 == r["n"] == r["slots"] for r in rows)
    assert shard_by_size(no_docs, "doc_id", F.lit(1)).count() == 0


def test_copies_equal_without_white_space(odd_docs, no_docs):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in mark_copies(odd_docs).collect()} == want
    assert mark_copies(no_docs).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    masks = [m & (2**64 - 1) for m in covering_masks(4)]
    random = np.random.default_rng(0)
    for _ in range(2000):
        change = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
        assert any(change & m == 0 for m in masks)


def test_spanning_links_join_what_pairs_would():
    prints = np.array([0, 0b1111, 0b11111111, 1 << 40, (1 << 50) - 1], dtype=np.int64)
    roots = {x: x for x in prints.tolist()}
    for link in spanning_links(prints, 4):
        roots[link["a"]] = link["b"]
    assert roots[0b1111] == roots[0b11111111] == roots[0] == roots[1 << 40] and roots[(1 << 50) - 1] == (1 << 50) - 1


def test_near_copies_of_odd_texts(odd_docs, no_docs):
    found = {r["doc_id"]: r["component_id"] for r in near_copies(odd_docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[4] == found[5] == 4 and found[3] == found[10] == 3
    assert near_copies(no_docs).count() == 0


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies])
def test_copies_are_dropped_by_row_with_repeated_and_null_ids(spark, stage):
    rows = [(3, "apple"), (5, "apple"), (5, "bridge"), (7, "candle"), (7, "candle"), (None, "apple"), (None, "dragon")]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, "apple"), (5, "bridge"), (7, "candle"), (None, "dragon")], key=str)


def test_byte_bpe_round_trip(odd_docs, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    for r in decode_ids(encode_texts(odd_docs, ranks), ranks).join(odd_docs, "doc_id").collect():
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding(ranks).encode_ordinary(r["text"] or "")
    text = "ab " * 40000 + " " * 60000 + "end"
    assert np.frombuffer(encode_text(text, ranks), "<u4").tolist() == encoding(ranks).encode_ordinary(text)


def test_forward_recursion_equals_the_sum_over_all_paths():
    random = np.random.default_rng(1)
    tables = StateTables(*(x / x.sum(axis=-1, keepdims=True) for x in (random.random(2), random.random((2, 2)), random.random((2, 3)))))
    parts = [np.array([0, 2, 1, 1]), np.array([1])]
    for part, got in zip(parts, Sequences(parts).forward(tables)):
        total = 0.0
        for path in product(range(2), repeat=len(part)):
            chance = tables.start[path[0]]
            for t, state in enumerate(path):
                chance *= tables.emits[state, part[t]] * (tables.moves[path[t - 1], state] if t else 1)
            total += chance
        assert abs(np.log10(total) - got) < 1e-9


def test_likelihood_counts(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in score_texts(odd_docs, F.col("doc_id") != 9).collect()}
    words = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in odd_docs.collect()}
    counts = Counter(w for i, text in words.items() if i != 9 for w in text)
    for i, text in words.items():
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in text)
        assert rows[i]["n_tokens"] == len(text) and rows[i]["n_known"] == sum(w in counts for w in text)
        assert abs(rows[i]["base_score"] - base) < 1e-6 * (1 + abs(base)) and rows[i]["score"] < 0
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_neighbours_with_equal_and_unusable_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=8).tolist()) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(40)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    x = np.array([v for _, v in rows[:340]], dtype=np.float32).astype(float)
    hits = 0
    for q in range(0, 340, 20):
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(found[q]) & set(np.lexsort((np.arange(340), -scores))[:5].tolist()))
    assert hits >= 0.9 * 5 * 17 and 400 not in found
    assert nearest_neighbours(df.filter("false"), df, k=5).count() == 0


def test_neighbours_over_many_blocks(spark, monkeypatch):
    from tablerecon.llm import multi_index

    monkeypatch.setattr(multi_index, "BLOCK_ROWS", 64)
    monkeypatch.setattr(multi_index, "MAX_CENTROIDS", 4)
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 6)).astype(np.float32).astype(float)
    x[:200, 4:] = 0
    rows = [(i, v.tolist()[: 4 if i < 200 else 6]) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(dict)
    for r in nearest_neighbours(df, df, k=5).collect():
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for q, near in found.items():
        assert sorted(near) == [1, 2, 3, 4, 5] and len({i for i, _ in near.values()}) == 5
        assert all(abs(scores[q, i] - s) < 1e-9 for i, s in near.values())
        hits += len({i for i, _ in near.values()} & set(np.argsort(-scores[q])[:5].tolist()))
    assert len(found) == 1500 and hits >= 0.9 * 5 * 1500


def test_overfull_ranges_and_identical_rows_are_cut(spark, monkeypatch):
    from tablerecon.llm import sharding

    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    df = spark.range(6000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("_key"), F.lit("x").alias("_row"))
    slim = df.select(F.lit(10).cast("long").alias("_size"), F.col("_key").isNotNull().alias("_known"), F.coalesce("_key", F.lit(0)).alias("_key"),
                     F.xxhash64("_key").alias("_tie"), F.monotonically_increasing_id().alias("_row"))
    bounds, measured = sharding._measured_ranges(slim, 60000, 40)
    assert bounds == sorted(bounds) and sum(n for _, n in measured.values()) == 6000
    assert max(size for size, _ in measured.values()) <= 2 * 60000 / 40 + 10
    shards = shard_by_size(df, "_key", F.lit(10), shards=8).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 8 and all(abs(r["n"] - 750) <= 1 and r["n"] == r["slots"] for r in shards)


def test_large_groups_of_copies_keep_the_longest(spark):
    rows = [(i, "same text" + " " * (i == 7)) for i in range(3000)] + [(3000 + i, f"text {i // 2}") for i in range(2000)]
    found = mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5000 and len({r["doc_id"] for r in found}) == 5000
    for r in found:
        want = (7, 3000) if r["doc_id"] < 3000 else (r["doc_id"] - r["doc_id"] % 2, 2)
        assert (r["keep_id"], r["group_size"]) == want


def test_surrogates_keep_kind_and_coreference(spark, no_docs):
    # Personal data made up for the test.
    texts = ["Mrs. Jane Roe, jane.roe@corp.test, +1 (212) 555-0100.", "Call +1 212-555-0100 or jane.roe@corp.test", None, "no data"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in replace_personal_data(df, "k").collect()}
    mail = re.compile(r"[\w.]+@[\w.]+\w")
    digits = lambda t: re.sub(r"\D", "", mail.sub("", t))
    assert out[2] is None and out[3] == "no data" and "Roe" not in out[0] and "5550100" not in digits(out[0])
    assert mail.search(out[0])[0] == mail.search(out[1])[0] and digits(out[0]) == digits(out[1])
    assert re.match(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+, .*, \+1 \(\d{3}\) \d{3}-\d{4}\.$", out[0])
    assert replace_personal_data(no_docs, "k").count() == 0


def test_names_are_replaced_whole_and_stay_one_person(spark):
    # Persons made up for the test.
    texts = [
        "Mr John Ronald Tarvin came. Tarvin's dog saw TARVIN, Mr Tarvin and Mr John.",
        "Señor Juan García López y Señora Ana de la Vega. Later López met Vega.",
        "Tarvin is a town.",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in replace_personal_data(df, "k").collect()}
    name = "([A-Z][a-z]+)"
    given, middle, family = re.match(f"Mr {name} {name} {name} came", out[0]).groups()
    assert not {given, middle, family} & {"John", "Ronald", "Tarvin"}
    assert out[0] == f"Mr {given} {middle} {family} came. {family}'s dog saw {family.upper()}, Mr {family} and Mr {given}."
    found = re.fullmatch(f"Señor {name} {name} {name} y Señora {name} de la {name}. Later {name} met {name}.", out[1]).groups()
    assert found[2] == found[5] and found[4] == found[6] and not set(found) & {"Juan", "García", "López", "Ana", "Vega"}
    assert out[2] == texts[2]


def _replaced(spark, *texts):
    df = spark.createDataFrame([(None, t, "x", "y") for t in texts], "doc_id long, text string, _at string, row string")
    new = {r["_old"]: r["text"] for r in replace_personal_data(df.withColumn("_old", F.col("text")), "k").collect()}
    return [new[t] for t in texts]


def test_persons_are_found_by_titles_introductions_and_given_names(spark):
    # Persons made up for the test.
    texts = ["Dr John Smith", "Prof. Dr. Jane Doe", "We met Jane Doe there.", "my name is Tarvin", "Mr Παύλος Δήμας", "Г-жа Анна Петрова"]
    out = _replaced(spark, *texts)
    for text, new in zip(texts, out):
        assert not {"John", "Smith", "Jane", "Doe", "Tarvin", "Παύλος", "Δήμας", "Петрова"} & set(re.findall(r"\w+", new)), new
    assert re.fullmatch(r"Dr [A-Z][a-z]+ [A-Z][a-z]+", out[0]) and re.fullmatch(r"We met [A-Z][a-z]+ [A-Z][a-z]+ there\.", out[2])
    assert out[1].removeprefix("Prof. Dr. ") == out[2][7:-7]
    assert re.fullmatch(r"Mr [\u0370-\u03ff]+ [\u0370-\u03ff]+", out[4]) and re.fullmatch(r"Г-жа [\u0400-\u04ff]+ [\u0400-\u04ff]+", out[5])


def test_ordinary_words_stay_outside_names(spark):
    # Persons made up for the test.
    bread, month = _replaced(spark, "Mr Brown likes Brown bread", "Miss Rosa May left in May")
    assert re.fullmatch(r"Mr (?!Brown)[A-Z][a-z]+ likes Brown bread", bread)
    assert re.fullmatch(r"Miss (?!Rosa)[A-Z][a-z]+ (?!May)[A-Z][a-z]+ left in May", month)


def test_surrogates_are_distinct_as_written_and_keep_their_format(spark):
    # Addresses and numbers made up for the test.
    phones = [f"+1 212-555-{i:04d}" for i in range(3000)]
    out = _replaced(spark, *phones, "+12125550007", "Jane.Roe@Corp.test", "jane.roe@corp.test", "DE89 3704 0044 0532 0130 00")
    assert len(set(out[:3000])) == 3000 and not set(out[:3000]) & set(phones)
    assert all(re.fullmatch(r"\+1 \d{3}-\d{3}-\d{4}", p) for p in out[:3000])
    assert out[3000] == re.sub("[ -]", "", out[7])
    assert re.match(r"[A-Z][a-z]{3}\.[A-Z][a-z]{2}@[A-Z]", out[3001]) and out[3001].lower() == out[3002]
    iban = out[3003].replace(" ", "")
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", out[3003]) and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_need_a_key(no_docs):
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(no_docs, "")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, ("the cat and the dog sat " if i % 2 else "der hund und die katze ") * 4 + ("vile" if i % 5 == 0 else ""), "en" if i % 2 else "de", int(i % 5 == 0)) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language_of_odd_texts(labelled, odd_docs, no_docs):
    model = fit_language_model(labelled)
    found = predict_language(labelled, model).join(labelled, "doc_id")
    assert found.filter("lang = lang_pred").count() == 400
    odd = {r["doc_id"]: r["lang_pred"] for r in predict_language(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[6] == "und" and odd[7] != "und"
    assert fit_language_model(no_docs) is None and predict_language(no_docs, None).count() == 0


def test_toxicity_learns_a_word(labelled, odd_docs, no_docs):
    model = fit_toxicity(labelled, labelled)
    found = score_toxicity(labelled, model).join(labelled, "doc_id")
    assert found.filter((F.col("score") >= 0.3) == (F.col("toxic") == 1)).count() == 400
    assert score_toxicity(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    assert score_toxicity(no_docs, None).count() == 0


def test_toxicity_learns_a_pair_of_words_common_in_both_classes():
    # Class 1 has both of the words 1 and 2 or neither, class 0 has one of them.
    random = np.random.default_rng(0)
    pairs = [[1], [1, 2], [2], [3]]
    texts = [np.unique([*pairs[i % 4], *random.integers(10, 3000, 20)]).astype(np.int32) for i in range(4000)]
    labels = np.arange(4000) % 2
    found = train_machine(texts[:3000], labels[:3000], np.ones(3000)).score(texts[3000:])
    assert ((found > 0.5) == labels[3000:]).mean() > 0.95


def test_signs_are_no_letters():
    assert not any(map(has_letter, ["", "½", "² ① Ⅳ", "12_ !?"]))
    assert all(map(has_letter, ["a", "12 é", "漢", "ª"]))


def test_joined_words_have_the_tokenizers_ids(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path)
    words = [token.removesuffix("</w>") for token in tokenizer.get_vocab() if token.endswith("</w>")]
    texts = [" ".join(words), "ΣΑΣ σας ς İx ǅ ªº ŉ ﬁ e\u0301 ab's don't 12a _x_ ß straße ÄÖ żółć. 漢字, ʰa"]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
