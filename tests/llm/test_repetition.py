"""Phrases, aligned tokens and repeated passages against plain versions on
small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablerecon.llm.collocations import document_phrases, mine_phrases
from tablerecon.llm.run_length_index import RunLengthIndex, cut_repeats, documents_without_repeats
from tablerecon.llm.token_alignment import PairHash, align_tokens, aligned_documents, aligner


def plain_phrases(rows, longest, least, top):
    counts, totals, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 2 * a >= f[p[i : i + k]]}
        ranked = []
        for p in found.keys() - inner:
            a = f[p]
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases(spark, odd_docs, no_docs, longest):
    random.seed(longest)
    words = ["the", "Of", "né", "a\tb", "x.", "y,z", "\n", "漢字", "q!?", "new", "york"]
    rows = [(random.choice(["en", "fr", None]), " ".join(random.choices(words, k=random.randint(0, 60)))) for _ in range(80)]
    rows += [(r["lang"], r["text"]) for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, mine_phrases(docs, longest=longest, least=3, top=50).collect())) == plain_phrases(rows, longest, 3, 50)
    assert mine_phrases(no_docs).count() == 0


def test_pairs_are_numbered_without_gaps():
    for size in (0, 1, 2, 5, 4000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**50, size).astype(np.uint64))
        assert sorted(PairHash(keys).numbers(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        PairHash(keys).numbers(np.array([1 << 60], np.uint64))


def test_aligned_tokens(odd_docs, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    paths = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    first, known = Tokenizer.from_file(paths[0]), aligner(*paths)
    first.encode_special_tokens = True
    counts, docs = Counter(), {}
    for r in odd_docs.collect():
        docs[r["doc_id"]] = ([], [], [], "")
        whole = (" " + (r["text"] or "")).encode()
        a, b = first.encode(whole.decode(), add_special_tokens=False).ids, known.b.encode(r["text"] or "")
        spelled = [[sum(map(len, parts[: i + 1])) for i in range(len(parts))] for parts in ([known.a_bytes[i] for i in a], [known.b_bytes[i] for i in b])]
        if not r["text"] or b"".join(known.b_bytes[i] for i in b) != whole:
            continue
        links, groups, from_a, from_b = [], [], 0, 0
        for i, end in enumerate(spelled[0]):
            if end in spelled[1]:
                j = spelled[1].index(end)
                links.append((a[i], b[j]))
                groups.append(",".join(map(str, a[from_a : i + 1])) + "|" + ",".join(map(str, b[from_b : j + 1])))
                from_a, from_b = i + 1, j + 1
        counts.update(links)
        docs[r["doc_id"]] = (a, b, links, ";".join(groups))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = {
        i: (i, len(a), len(b), groups, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (a, b, links, groups) in docs.items()
    }
    assert {r["doc_id"]: tuple(r) for r in align_tokens(odd_docs, *paths).collect()} == want
    assert align_tokens(no_docs, *paths).count() == 0


def plain_cuts(rows, length):
    """Smaller ids first; each text byte by byte."""
    seen, result = set(), {}
    for i, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        text = (text or "").encode()
        covered = np.zeros(len(text) + 2, int)
        for at in range(len(text) - length + 1):
            if text[at : at + length] in seen:
                covered[at : at + length] = 1
            seen.add(text[at : at + length])
        covered = covered[: len(text)]
        kept = bytes(byte for byte, cut in zip(text, covered) if not cut)
        result[i] = (i, len(text), len(text) - len(kept), int((np.diff(covered, prepend=0) == 1).sum()), kept)
    return result


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_passages_are_cut(spark, odd_docs, no_docs, length):
    random.seed(length)
    words = ["".join(random.choices("abcdé", k=random.randint(1, 7))) for _ in range(30)]
    passages = [" ".join(random.choices(words, k=random.randint(10, 60))) for _ in range(8)]
    rows = [
        (i, " ".join(random.choice([random.choice(passages), " ".join(random.choices(words, k=20))]) for _ in range(random.randint(0, 6))))
        for i in range(200)
    ]
    rows += [(None, passages[0] + "end"), (300, "x" * (length + 5)), (301, "abc" * 200)]
    rows += [(400 + r["doc_id"], r["text"]) for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: tuple(r) for r in cut_repeats(docs, length=length).collect()} == plain_cuts(rows, length)
    assert cut_repeats(no_docs).count() == 0


def test_index_measures_matches_at_run_ends_only():
    stretches = [b"one two three four", b"two three four", b"zero two three five", b"three fours"]
    index = RunLengthIndex(stretches)
    text = index.text.tobytes()
    assert len(index.samples) < len(text)
    want = [any(text[q : q + 6] == text[p : p + 6] for q in range(p)) for p in range(len(text))]
    assert [r for r, p in zip(index.repeats(6), range(len(text))) if b"\xff" not in text[p : p + 6]] == [
        w for w, p in zip(want, range(len(text))) if b"\xff" not in text[p : p + 6]
    ]


def test_queries_return_one_row_per_document(spark, sf0001, tokenizer_dir):
    total = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    cut = documents_without_repeats(spark, sf0001)
    assert cut.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"), ("kept_sha256", "string")]
    aligned = aligned_documents(spark, sf0001)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert aligned.dtypes == [("doc_id", "bigint"), *((name, "bigint") for name in numbers), ("groups_sha256", "string")]
    assert cut.count() == aligned.count() == total
    blank = hashlib.sha256(b"").hexdigest()
    assert aligned.filter(f"groups_sha256 = '{blank}'").count() == 0
    phrases = document_phrases(spark, sf0001)
    assert phrases.dtypes == [
        ("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"), ("r", "bigint"), ("n", "bigint"), ("score", "bigint")
    ]
    assert phrases.filter("a < 10 or rank > 2000").count() == 0 < phrases.count()
