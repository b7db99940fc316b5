"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, secrets, labels and chat turns below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supplylens.llm import (
    chat_log,
    class_lm,
    line_alignment,
    line_frequency,
    minhash,
    ngram_classifier,
    packing,
    queries,
    secret_ledger,
    unigram_pieces,
    winnowing,
)

WORDS = "the of and in to a is that it was for on are as with his they at be this".split()
ODD = [None, "", " \n\t ", "one", "one two", "é 😀 ñ", "x" * 70_000, "a b c " * 9_000, "  a  b\n b\t", "\\ <|end|> \\"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    text = [draw.choice(WORDS) + (draw.choice(WORDS) if draw.random() < 0.6 else "") for _ in range(words)]
    return "".join(w + ("\n" if i % 12 == 11 else " ") for i, w in enumerate(text))


def documents(spark, texts, **more):
    """Numbered texts, with a null column and columns named like the operators' own."""
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    named = {c: F.lit("mine") for c in ("id", "word", "lines", "bucket", "host", "row", "n")}
    return frame.withColumns({"nothing": F.lit(None).cast("string"), **named, **more})


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 40 + 13 * i) for i in range(24)]
    edited = [t.replace(" the", " zzz", 1) for t in base[:12]]
    return ODD + base + edited + base[:5] + base[:1] * 20


def components(sets, percent):
    """Smallest index reachable over similar sets, by comparing all pairs."""
    label = list(range(len(sets)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, size):
    got = {r["doc_id"]: r for r in minhash.near_duplicates(documents(spark, texts), size).collect()}
    sets = [minhash.shingles(t, size) for t in texts]
    assert [got[i]["component_id"] for i in range(len(texts))] == components(sets, 80)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_estimate_follows_similarity(spark):
    sketcher = minhash.Sketcher(2)
    a, b = prose(1, 900), prose(1, 900)[:4000] + prose(2, 150)
    sets = minhash.shingles(a, 2), minhash.shingles(b, 2)
    row = spark.createDataFrame([(sketcher.sketch(a)[3], sketcher.sketch(b)[3])], "a array<long>, b array<long>")
    got = row.select(minhash.estimated_similarity(F.col("a"), F.col("b"))).first()[0]
    assert abs(got - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15


def plain_winnow(text, gram, window):
    codes = np.array([ord(c) for c in text or ""], np.uint64)
    if not len(codes):
        return []
    gram = min(gram, len(codes))
    h = [int(winnowing.gram_hashes(codes[i : i + gram], gram)[0]) for i in range(len(codes) - gram + 1)]
    window, kept = min(window, len(h)), []
    for i in range(len(h) - window + 1):
        low = min(h[i : i + window])
        kept.append((low, max(k for k in range(i, i + window) if h[k] == low)))
    return list(dict.fromkeys(kept))


@pytest.mark.parametrize("n", [0, 1, 5, 6, 13, 14, 15, 200])
def test_winnowing_equals_plain_windows(n):
    text = "".join(random.Random(n).choice("ab é😀") for _ in range(n))
    hashes, positions = winnowing.winnow(text, 6, 9)
    assert list(zip(hashes.tolist(), positions.tolist(), strict=True)) == plain_winnow(text, 6, 9)


def test_shared_passage_shares_a_fingerprint(spark):
    passage = prose(5, 40)[: winnowing.GRAM + winnowing.WINDOW - 1]
    rows = documents(spark, [prose(1, 90) + passage + prose(2, 50), prose(3, 70) + passage, None])
    a, b, c = winnowing.fingerprints(rows.select("doc_id", "text"), ["text"]).orderBy("doc_id").collect()
    assert set(a["text_hashes"]) & set(b["text_hashes"]) and c["text_hashes"] == []


def test_packing_places_every_token_once(spark, texts):
    path = packing.tokenizer_file("byte_bpe_50k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    texts = [*texts, "hello <|endoftext|> world", "<|endoftext|><|endoftext|>  a", "字" * 3000]
    rows = packing.pack(documents(spark, texts), path, capacity=128, group_documents=20).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.doc_tokens == len(ids)).all()
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 128
    assert rows.doc_id.nunique() == len(texts)


@pytest.mark.parametrize("coder", [packing, unigram_pieces])
def test_remembered_words_stay_within_their_bound(monkeypatch, coder):
    monkeypatch.setattr(coder, "CACHE_BYTES", 20_000)
    if coder is packing:
        e = packing.Encoder(packing.tokenizer_file("byte_bpe_50k.json"))
        known, encode = e, lambda text: len(e.encode(text))
    else:
        e = unigram_pieces.Encoder(unigram_pieces.encoder(packing.tokenizer_file("piece_bpe_32k.model")).v)
        known, encode = e.known, lambda text: len(e.encode([text])[0])
    texts = ["a " + "字漢"[i % 2] * (100 + i) for i in range(50)]
    first = [encode(t) for t in texts]
    assert len(known) <= 2  # texts without spaces are too long to remember
    for i in range(500):
        encode(f"a w{i}")
    assert len(known) < 120 and [encode(t) for t in texts] == first


def test_chat_log_reads_back_any_turns(spark):
    # Made-up roles and texts, some very long, of the characters that the format gives a meaning.
    draw = random.Random(5)
    odd = lambda n: "".join(draw.choice(["\\", "<|", "|>", "\n", "<|end|>", "a", "é"]) for _ in range(n))
    turns = [(i // 5, i % 5, odd(i % 7), odd(i)) for i in range(60)] + [(99, 0, odd(30_000), odd(60_000)), (99, 1, "assistant", odd(9))]
    messages = spark.createDataFrame(turns, "conv_id long, message int, role string, text string")
    got = chat_log.parse(chat_log.render(messages)).orderBy("conv_id", "message").collect()
    assert [tuple(r) for r in got] == [(*t, t[3] if t[2] == "assistant" else "") for t in turns]


def test_chat_log_folds_and_reads_back(spark):
    events = spark.createDataFrame(
        [
            (1, 1, 1, "delta", "user", "\\ <|end|>\n"), (1, 1, 1, "delta", "user", "\\ <|end|>\n"),
            (1, 1, 2, "delta", None, None), (1, 2, 6, "delta", "assistant", "b"),
            (1, 2, 4, "delta", "assistant", "wrong"), (1, 2, 5, "regenerate", None, None),
            (1, 2, 7, "delta", None, "c"), (2, 1, 1, "delta", None, "x"), (2, 1, 9, "edit", "a\nb", "<|turn|>"),
        ],
        "conv_id long, message int, seq long, kind string, role string, text string",
    )
    segments = chat_log.render(chat_log.fold(events))
    got = [tuple(r) for r in chat_log.parse(segments).orderBy("conv_id", "message").collect()]
    assert got == [(1, 1, "user", "\\ <|end|>\n", ""), (1, 2, "assistant", "bc", "bc"), (2, 1, "a\nb", "<|turn|>", "")]


def plain_secrets(text):
    found = [("assign", m) for m in re.finditer(secret_ledger.ASSIGN.pattern, text) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    return sorted(((m.start(), m.end(), k) for k, m in found), key=lambda x: (x[0], order.index(x[2])))


def test_ledger_scans_each_content_once(spark, tmp_path):
    key = "AKIA" + "ABCDEFGH" * 2
    texts = [*ODD, f"é😀 secret = '{key}' " + "0a" * 15, "token=abc secret:token:abcdef12", f"api_key:{'ab' * 20}"]
    ledger = secret_ledger.blob_ledger(str(tmp_path / "ledger"))
    rules = secret_ledger.RULES[:3]
    rows = documents(spark, texts + texts)
    for _ in range(2):
        for r in secret_ledger.scan(rows, ledger, rules).collect():
            assert [(s["start"], s["end"], s["kind"]) for s in r["spans"]] == plain_secrets(texts[r["doc_id"] % len(texts)] or "")
    assert ledger.read(spark).count() == len({t or "" for t in texts})
    newer = secret_ledger.Rule("hex", r"[0-9a-f]{40,}", version=2)
    kinds = Counter(s["rule"] for r in secret_ledger.scan(rows, ledger, (*rules[:2], newer)).collect() for s in r["spans"])
    assert kinds["hex@2"] == 2 and kinds["hex@1"] == 0
    masked = secret_ledger.scan(rows, ledger, rules).join(rows.select("doc_id", "text"), "doc_id")
    out = masked.select(secret_ledger.redacted(F.col("text"), F.col("spans"))).collect()
    assert not any(key in (r[0] or "") for r in out) and any(r[0] == "é😀 [SECRET]' [SECRET]" for r in out)


def test_many_secrets_in_one_text(spark):
    # Made-up secrets; some spans of different rules overlap.
    text = " ".join(f"é😀 token={'%032x' % (i * 7919)} w password: x{i % 7} " for i in range(700))
    rows = documents(spark, [text]).select("text", F.concat(*(secret_ledger._spans(F.col("text"), r) for r in secret_ledger.RULES)).alias("s"))
    got = rows.select("text", F.sort_array("s").alias("s")).select("s", secret_ledger.redacted(F.col("text"), F.col("s"))).first()
    want = plain_secrets(text)
    assert sorted((s["start"], s["end"], s["kind"]) for s in got[0]) == sorted(want)
    out, at = "", 0
    for start, end, _ in want:
        out, at = out + (text[at:start] + "[SECRET]" if start >= at else ""), max(at, end)
    assert got[1] == out + text[at:]


def test_second_scan_with_a_ledger_scans_nothing(spark, small_dir, tmp_path):
    first, second = (queries.secret_scan(spark, small_dir, str(tmp_path / "ledger")).collect() for _ in range(2))
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    scanned = secret_ledger.blob_ledger(str(tmp_path / "ledger")).read(spark)
    assert scanned.count() == len({r["blob"] for r in first})


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(line_frequency.SYMBOL, text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_line_frequency_rules(spark, texts):
    menu = "\n".join(f"menu entry {i} of this site" for i in range(30))
    pages = [prose(100 + i, 60) + menu for i in range(4)] + [menu + f"\npage {i}" for i in range(20)]
    got = {r["doc_id"]: r for r in line_frequency.judge(documents(spark, texts + pages)).collect()}
    for i, text in enumerate(texts + pages):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_measures(text)
    assert not any(got[len(texts + pages) - 1 - i]["kept"] for i in range(20))
    assert got[len(ODD) + 20]["kept"]
    left = line_frequency.without_furniture(documents(spark, texts + pages))
    left = {r["doc_id"]: r for r in left.collect()}
    menu_lines = set(menu.split("\n"))
    for i, text in enumerate(texts + pages):
        lines = [x for x in (text or "").split("\n") if x not in menu_lines]
        assert left[i]["text"] == (text and "\n".join(lines)) and left[i]["n"] == "mine"
        assert len(got[i]["furniture_lines"]) == (text or "").count("\n") + 1 - len(lines)
        assert got[i]["n_words_left"] == len(re.findall(r"[^\x20\x09-\x0D]+", left[i]["text"] or ""))


def test_furniture_is_a_share_of_large_hosts(spark):
    # 12 texts hold the notice: more than 1 % of a small host, less of a large one.
    pages = [("large" if i < 1300 else "small", f"page {i}" + "\nnotice" * (i % 1300 < 12)) for i in range(1400)]
    rows = spark.createDataFrame(pages, "host string, text string")
    found = line_frequency.furniture_lines(rows).groupBy("host").agg(F.count("*"), F.sum("furniture")).collect()
    assert [tuple(r) for r in found] == [("small", 12, 12)]


def test_pieces_round_trip_and_are_best(spark, texts):
    path = packing.tokenizer_file("piece_bpe_32k.model")
    encoded = unigram_pieces.encode(documents(spark, texts), path)
    got = {r["doc_id"]: r["text"] for r in unigram_pieces.decode(encoded, path).collect()}
    assert [got[i] for i in range(len(texts))] == [t or "" for t in texts]
    e = unigram_pieces.encoder(path)
    v, bytes_ = e.v, set(e.v.byte_ids.tolist())
    pieces = {t: i for i, t in enumerate(v.text_of) if i not in bytes_ and i > 2}
    for word in [b" tokenization", b"  unbelievably", " été😀▁".encode()]:
        best = [0.0] + [-math.inf] * len(word)
        for i in range(len(word)):
            n = 1 + sum(word[i] >= x for x in (0xC0, 0xE0, 0xF0))
            for j in range(i + 1, len(word) + 1):
                score = v.scores[pieces[word[i:j]]] if word[i:j] in pieces else n * v.byte_score if j == i + n else -math.inf
                best[j] = max(best[j], best[i] + score)
        (ids,) = e.viterbi([word])
        assert math.isclose(sum(v.byte_score if i in bytes_ else v.scores[i] for i in ids), best[-1])


def test_piece_encoding_decodes_every_document(spark, small_dir):
    texts = queries.documents(spark, small_dir).select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    got = queries.piece_encoding(spark, small_dir).select("doc_id", "decoded_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, texts.collect()))


def test_shared_passages_leave_the_later_document(spark):
    passage = "\n".join(prose(7, 30).split("\n")[:2])
    texts = [f"start\n{passage}\nend", f"other\n{passage}\nlast", "start\nalone", None, "", f"{passage}"]
    got = line_alignment.drop_shared_passages(documents(spark, texts), least_words=20).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "other\nlast", "start\nalone", None, "", ""]
    assert got[1]["lines"] == "mine" and got[1]["deleted_lines"] == [1, 2]


def test_repeated_and_swapped_passages_leave_the_later_document(spark):
    p, q = ("\n".join(prose(i, 36).split("\n")[:3]) for i in (7, 8))
    texts = [f"x\n{p}\ny\n{p}\nz\n{q}", f"u\n{p}\nv", f"{q}\nk\n{p}\nl\n{p}"]
    got = line_alignment.drop_shared_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "u\nv", "k\nl"]


def test_passage_of_lines_known_from_elsewhere_leaves_the_later_document(spark):
    lines = prose(7, 36).split("\n")[:3]
    passage = "\n".join(lines)
    texts = [*lines, f"x\n{passage}\ny", f"u\n{passage}\nv"]
    got = line_alignment.drop_shared_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [*texts[:4], "u\nv"]


def test_alignment_is_common_and_rising():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ([draw.choice("abcdefgh") for _ in range(draw.randrange(12))] for _ in range(2))
        pairs = line_alignment.patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
    assert line_alignment.patience_align(list("xabcy"), list("abzc")) == [(1, 0), (2, 1), (3, 3)]


def test_classifier_on_held_out_texts(spark):
    texts = [prose(i, 60) if i % 2 else prose(i, 60).replace(" ", " ### ") for i in range(400)] + ODD
    rows = documents(spark, texts)
    labels = rows.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    scores = {r[0]: r[1] for r in ngram_classifier.score(rows, ngram_classifier.train(rows, labels)).collect()}
    assert sum((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400)) >= 98
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    untrained = ngram_classifier.train(rows, labels.limit(0))
    assert ngram_classifier.good(rows, untrained, 0.7).count() == len(texts)


def test_training_examples_are_kept_in_a_few_blocks():
    texts = [f"word{i} and word{i % 7}" for i in range(1000)] + ["", None]
    labels = [i % 2 for i in range(len(texts))]
    blocks = ngram_classifier.example_blocks([pa.RecordBatch.from_pydict({"text": texts, "label": labels})])
    assert len(blocks) == 2
    kept = [
        (found[start:end].tolist(), values[start:end], label)
        for found, values, ends, own in blocks
        for start, end, label in zip([0, *ends[:-1]], ends, own, strict=True)
    ]
    assert [label for *_, label in kept] == labels
    for text, (found, values, _) in zip(texts, kept, strict=True):
        numbers, lengths = ngram_classifier.features(text)
        assert found == numbers.tolist()
        assert np.allclose(values, lengths)


def test_classifier_averages_its_shards(spark):
    # Copies of one text teach every shard of a size the same, in any order.
    text = prose(1, 40)
    learner = ngram_classifier.FollowTheLeader()
    for _ in range(4 * 12):
        learner.learn(*ngram_classifier.features(text), 0)
    rows = documents(spark, [text] * 12)
    labels = rows.select("doc_id", F.lit(0).alias("label"))
    assert np.allclose(ngram_classifier.train(rows, labels), learner.weights(), atol=1e-4)
    split = ngram_classifier.train(rows, labels, shard_documents=3)
    assert np.array_equal(split != 0, learner.weights() != 0)
    assert ngram_classifier.score_text(text, split, ngram_classifier.BITS) < 0.5


def test_neighbours_are_counted_by_class_once_per_word(spark, texts):
    rows = documents(spark, texts).withColumn("taught", F.lit(True)).repartition(3)
    frequent = class_lm.vocabulary(rows.select("text")).frequent[:20]
    of = np.arange(len(frequent)) % class_lm.CLASSES
    groups = F.transform("rare", lambda k: (k % class_lm.ENDINGS % class_lm.CLASSES).cast("int"))
    found = class_lm.neighbour_classes(class_lm.number_words(rows, frequent).withColumn("groups", groups), of)

    known = {w: i for i, w in enumerate(frequent)}
    group = lambda w: known[w] % class_lm.CLASSES if w in known else class_lm.ending(w) % class_lm.CLASSES
    key = lambda w: known[w] if w in known else class_lm.rare_key(w)
    pairs, beside = np.zeros((class_lm.CLASSES, class_lm.CLASSES)), Counter()
    for text in texts:
        words = [class_lm.END, *class_lm.tokens((text or "").encode())]
        for a, b in zip(words, words[1:]):
            pairs[group(a), group(b)] += 1
            beside[key(b) * 2 * class_lm.CLASSES + group(a)] += 1
            beside[key(a) * 2 * class_lm.CLASSES + class_lm.CLASSES + group(b)] += 1
    got = [
        pair for r in found.where("part >= 0").collect()
        for pair in zip(class_lm.unpacked(r["cells"], np.int64).tolist(), class_lm.unpacked(r["n"], np.int64).tolist())
    ]
    assert len(got) == len(beside) and dict(got) == beside
    assert (class_lm.transitions(found) == pairs).all()


def test_numbers_of_a_common_word_pack_small():
    ids = np.random.default_rng(1).zipf(1.3, 50_000) % class_lm.FREQUENT
    assert (class_lm.unpacked_ids(class_lm.packed_ids(ids)) == ids).all()
    assert len(class_lm.packed_ids(ids)) < 1.5 * len(ids)
    assert len(class_lm.unpacked_ids(class_lm.packed_ids(ids[:0]))) == 0


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    # Two made-up languages: a word's class tells which language comes next.
    tongues = [[f"{a}{b}{end}" for a in "bdfgklm" for b in "aeiou"] for end in ("na", "ko")]
    texts = [" ".join(random.Random(i).choices(tongues[i % 2], k=80)) for i in range(200)] + ODD
    rows = documents(spark, texts)
    train = [t for i, t in enumerate(texts) if i % 4]
    model = class_lm.train(rows.where("doc_id % 4 != 0").select("text"))
    got = {r["doc_id"]: r for r in class_lm.score(rows, model).collect()}
    counts = Counter(w for t in train for w in class_lm.tokens((t or "").encode()))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, t in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.5) / total) for w in class_lm.tokens((t or "").encode()))
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
        assert got[i]["n_known"] == sum(w in counts for w in class_lm.tokens((t or "").encode()))
    assert all(got[i]["score"] > got[i]["base_score"] + 10 for i in range(0, 200, 4))


def test_rare_words_learn_their_own_class(spark, monkeypatch):
    # Two made-up languages of 1,500 words each, all with one ending; half of each text is rare words.
    tongues = [[f"{t}{i:04}ing" for i in range(1500)] for t in "ab"]
    often = [50] * 20 + [1] * 1480
    texts = [" ".join(random.Random(i).choices(tongues[i % 2], often, k=300)) for i in range(240)]
    rows = documents(spark, texts)
    got = []
    for frequent in (class_lm.FREQUENT, 1000):
        monkeypatch.setattr(class_lm, "FREQUENT", frequent)
        model = class_lm.train(rows.where("doc_id % 4 > 1").select("text"))
        got.append({r["doc_id"]: r for r in class_lm.score(rows, model).collect()})
    assert sum(got[0][i]["score"] - got[0][i]["base_score"] for i in range(240) if i % 4 < 2) > 120 * 50
    # Words that are joined count like those that every task holds.
    assert all(math.isclose(got[0][i]["score"], got[1][i]["score"], rel_tol=1e-9) for i in range(240))


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert minhash.near_duplicates(none).count() == 0
    assert packing.pack(none, packing.tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert line_frequency.judge(none).count() == 0
    assert line_alignment.drop_shared_passages(none).count() == 0
    assert secret_ledger.scan(none, secret_ledger.blob_ledger(str(tmp_path / "l"))).count() == 0
    assert class_lm.score(none, class_lm.train(none.select("text"))).count() == 0
    assert unigram_pieces.encode(none, packing.tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert winnowing.fingerprints(none.select("doc_id", "text"), ["text"]).count() == 0
