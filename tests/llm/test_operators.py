"""Corpus operators on small rows made up for these tests, against plain restatements of what they find."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktide.llm import chat, mixing, neardup, pieces, privacy, quality, simhash, tokenfiles, toxicity, warc
from clicktide.session import fresh_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"word{i}" for i in range(400)]


def table(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, None) for i, t in enumerate(texts)], DOCS)


def text(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "  ", "one", "one", "ONE"]
    for family in range(12):
        words = text(family).split()
        for _ in range(6):
            changed = [rng.choice(WORDS) if rng.random() < 0.03 * (family % 5) else w for w in words]
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = neardup.near_duplicates(table(spark, texts), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_in_large_regions(spark, monkeypatch):
    monkeypatch.setattr(neardup, "PART_SHINGLES", 2000)
    common = [f"common{i}" for i in range(174)]
    texts = [" ".join(common + [f"pair{n // 2}x{i}" for i in range(4)] + [f"own{n}x{i}" for i in range(22)]) for n in range(120)]
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for t in texts[:4]]
    assert [100 * len(sets[0] & s) >= 80 * len(sets[0] | s) for s in sets] == [True, True, False, False]
    got = neardup.near_duplicates(table(spark, texts), width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {n: n - n % 2 for n in range(120)}


def test_near_duplicates_with_unlike_signatures(spark):
    shared = [f"a13991x{i}" for i in range(178)]
    texts = [" ".join(shared + [f"{own}13991x{i}" for i in range(22)]) for own in "bc"]
    one, other = (neardup.signature(neardup.shingle_set(t, 2)) for t in texts)
    assert (one == other).sum() == 110  # of 160, where a similarity of 0.8 gives 128 on average
    assert {r.component_id for r in neardup.near_duplicates(table(spark, texts), width=2).collect()} == {0}


def test_near_duplicates_of_odd_tables(spark):
    assert neardup.near_duplicates(table(spark, []).limit(0)).count() == 0
    rows = [(None, text(1)), (None, text(1)), (7, text(1)), (7, text(2)), (9, text(2)), (9, text(2))]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == {
        (None, None, True): 2, (7, 7, True): 2, (9, 7, False): 2}


def test_mixing_meets_the_weights_and_repeats_itself(spark):
    docs = table(spark, ["x" * 10] * 3000, "a").union(table(spark, ["y" * 10] * 300, "b")).union(table(spark, [None], None))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).select("doc_id", "source", "copy").collect()
    sizes = Counter(r.source for r in mixed)
    assert abs(sizes["a"] - 1650) < 5 * 1650**0.5 and abs(sizes["b"] - 1650) < 10 * 1650**0.5 and set(sizes) == {"a", "b"}
    assert mixed == mixing.mix_sources(docs, weights).select("doc_id", "source", "copy").collect()
    each = Counter(r.doc_id for r in mixed if r.source == "b")
    assert 3.5 < np.var([each[i] for i in range(300)]) < 8, "a Poisson distribution with mean 5.5"


def test_mixing_replaces_a_clashing_column(spark):
    docs = table(spark, ["x"] * 5).withColumn("Copy", F.lit("old"))
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs), size_factor=40.0)
    assert [c.lower() for c in mixed.columns].count("copy") == 1 and mixed.count() > 100


# Addresses and numbers are made up.
PERSONAL = [
    "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111-1111-1111-1111 +1 (319) 555-5132", "\U0001f600é a@b.co, é 10.0.0.1",
    "+1 ((((( 23456789 +", "1" * 3000 + " " + "1 " * 20000, "a" * 100000 + "@", None, "",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_match_python_patterns_and_are_redacted(spark):
    docs = table(spark, PERSONAL)
    found = privacy.find_personal_data(docs, privacy.learn_span_classifier(docs))
    rows = found.withColumn("clean", privacy.redact(F.col("text"), F.col("personal_data"))).collect()
    for row in rows:
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, row.text or "") if passes(k, m.group())]
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.base] == want
    assert next(r.clean for r in rows if r.doc_id == 3) == "\U0001f600é [EMAIL], é [IP]"
    assert next(r.clean for r in rows if r.doc_id == 7) is None


def test_reliable_labelers_get_weight():
    patterns = [{"regex": r, "gazetteer": g, "context": c, "long": 0, "n": 400 if r == g else 20} for r in (0, 1) for g in (0, 1) for c in (0, 1)]
    belief = privacy.estimate_reliability(patterns)
    weights = privacy.fit_span_classifier(patterns, belief)
    assert belief[-1] > 0.9 > 0.1 > belief[0] and weights["regex"] > abs(weights["context"])


def test_secrets_are_told_from_other_long_strings(spark):
    """Made-up keys, file names and numbers: keys are found by several signs together, and nothing else is."""
    rng = random.Random(8)

    def key(n, letters="0123456789abcdef"):
        return "a1" + "".join(rng.choices(letters, k=n - 2))

    mixed = "0123456789abcdefghijkXYZ"
    secret = [f'word1 token = "{key(40)}" word2' for _ in range(40)] + [f"PASSWORD: {key(20, mixed)}" for _ in range(10)]
    secret += [f"api_key=AKIA{key(16, mixed)}, word3" for _ in range(10)]
    harmless = [f"see reports/{rng.randrange(3000)}/annual-summary-{i} there" for i in range(40)] + [f"build word5-word6-word{i}-final" for i in range(40)]
    odd = [None, "", "token = ", "é" * 40, "ab12" * 5000, "token = word", "someone1234567890@example.com"]
    docs = table(spark, secret + harmless + odd)
    found = privacy.find_personal_data(docs, privacy.learn_span_classifier(docs))
    flagged = {r.doc_id: [r.text[s.start : s.end] for s in r.personal_data if s.kind == "secret"] for r in found.collect()}
    assert [i for i in range(len(secret)) if len(flagged[i]) != 1] == []
    assert flagged[0][0] in secret[0] and len(flagged[0][0]) == 40
    assert not any(flagged[i] for i in range(len(secret), len(flagged)))


def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    rng, rows, labels = random.Random(2), [], []
    for i in range(300):
        words = rng.choices(WORDS, k=60)
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), "gromblex")  # stands for an insult
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, "you gr0mbl3x word1"), (2, "word1 word2"), (3, None), (4, ""), (5, "а GROMBLEXES")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(new, lexicon).orderBy("doc_id").collect()] == [1, 0, 0, 0, 1]
    spared = toxicity.Lexicon({"trash": 5.0}, frozenset({"trash can"}), -2.0, 1.0)
    said = spark.createDataFrame([(1, "the trash can"), (2, "trash")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(said, spared).orderBy("doc_id").collect()] == [0, 1]


def test_fingerprint_search_finds_every_pair(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints] + [0, 1]
    signed = sorted({p - (p >> 63 << 64) for p in prints})
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {(r.query, r.found) for r in simhash.within_distance(rows, rows).collect()}
    assert got == {(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_fingerprints_of_equal_and_empty_texts(spark):
    got = {r.doc_id: r.fingerprint for r in simhash.fingerprint_documents(table(spark, [text(1), text(1), text(2), None, "", " "])).collect()}
    assert got[0] == got[1] != got[2] and got[3] == got[4] == got[5] == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [text(1), None, "It's 3 o'clock,  isn't it?\n\tNo. Été ΣΑΣ \x1c x...", "", "\U0001f600 a.b"]
    shards = tokenfiles.write_token_files(table(spark, texts), fresh_path(spark, "tokens"), path, 1)
    found = [row for shard in shards for row in tokenfiles.shard_documents(shard)]
    want = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [(i, ids.tolist()) for i, _, ids in found] == list(enumerate(want))
    assert [start for _, start, _ in found] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    summary = tokenfiles.token_file_summary(spark, shards).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in summary] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]


def test_chat_masks_cover_the_trained_texts(spark):
    from tokenizers import Tokenizer

    odd = "<|endoftext|> </s> <\\|x <|"  # made-up control strings inside a message
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, None, None), (1, 3, "assistant", " é\U0001f600"), (2, 0, "assistant", ""), (None, 0, "user", "x")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert chat.parse(got[1].formatted) == [("user", odd), ("assistant", odd), ("", ""), ("assistant", " é\U0001f600")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    trained = tokenizer.decode([i for i, m in zip(got[1].token_ids, got[1].loss_mask, strict=True) if m], skip_special_tokens=False)
    assert trained == chat.escape(odd) + " é\U0001f600" and not any(got[2].loss_mask) and None in got
    ids, mask = got[1].token_ids, list(got[1].loss_mask)
    assert chat.trained_texts(ids, mask, tokenizer) == [odd, " é\U0001f600"]
    mask[mask.index(True)] = False
    assert chat.trained_texts(ids, mask, tokenizer) != [odd, " é\U0001f600"]


def test_chat_encodes_a_few_conversations_at_a_time():
    tokenizer, sizes = chat.load_tokenizer(), []

    class Watched:
        def encode_batch(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch(texts, **options)

    turns = [[{"turn": 0, "role": "assistant", "text": f"made-up answer {i}"}] for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"conv_id": list(range(1000)), "turns": turns})
    got = [row for part in chat.encoded_turns(iter([batch]), Watched(), "assistant") for row in part.to_pylist()]
    assert max(sizes) <= chat.ENCODED_AT_ONCE and [r["conv_id"] for r in got] == list(range(1000))
    assert all(chat.parse(r["formatted"]) == [("assistant", f"made-up answer {r['conv_id']}")] for r in got)


def test_pieces_match_the_library_and_viterbi_matches_all_segmentations(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own, rng = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Codec(pieces.read_model(path)), random.Random(3)
    for _ in range(2000):
        said = "".join(rng.choices("aaabbtheiong   \n\t.,é日<0x>1", k=rng.randrange(30)))
        ids = own.encode(said)
        assert ids.tolist() == library.encode(said) and own.decode(ids) == said
    small = pieces.Model((("<unk>", 0.0, pieces.UNKNOWN), *((p, s, pieces.NORMAL) for p, s in [("a", -2.0), ("b", -2.5), ("ab", -3.0), ("ba", -2.0), ("aba", -5.5)])), bpe=False, prefix=False)
    unigram = pieces.Codec(small)

    def best(rest):
        return max((unigram.score[p] + best(rest[len(p) :]) for p in unigram.score if rest.startswith(p)), default=-1e9) if rest else 0.0

    for _ in range(200):
        said = "".join(rng.choices("ab", k=rng.randrange(1, 9)))
        assert sum(unigram.score[p] for p in unigram.segment(said)) == pytest.approx(best(said))
    rows = pieces.encode_texts(table(spark, ["a b", None, "", text(1)]), pieces.read_model(path)).orderBy("doc_id").collect()
    assert all(r.restored for r in rows) and rows[1].piece_ids == []


def test_archives_give_pages_back_from_any_split(spark):
    page = "<p>" + text(3, 300) + "</p>"
    rows = [(1, "http://x/a b\n", page), (2, None, page), (3, "http://y", page), (4, "http://z", None), (5, "http://z", "short"), (6, "http://z", "short"), (None, None, page)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_path(spark, "warc"))
    for split in (100, warc.RANGE):
        got = {r.page_id: r for r in warc.read_archives(files, split).collect()}
        assert len(got) == len(rows)
        assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 3, 2: 3}
        assert bytes(got[3].payload).decode() == page and got[1].payload_digest == got[3].payload_digest
        assert [got[i].payload_bytes for i in (1, 4, 5)] == [len(page), 0, 5]


def test_trees_obey_their_signs_and_separate():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 2))
    good = ((x[:, 0] < 0.5) ^ (rng.random(4000) < 0.05)).astype(float)
    trees = quality.fit_trees(x, good, np.array([-1, -1]))
    line = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all() and (np.diff(trees.score(line[:, ::-1])) <= 1e-12).all()
    assert ((trees.score(x) >= 0.5) == (x[:, 0] < 0.5)).mean() > 0.97


def test_quality_counts_match_their_definition():
    rng = random.Random(6)
    for _ in range(300):
        said = "".join(rng.choices(["a", "b ", "\n", "#", "a b c ", "é ", "\t", "|"], k=rng.randrange(40)))
        words = re.findall("[^\x20\x09-\x0d]+", said)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        marked = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in said.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", said)), len(lines) - len(set(lines)), len(marked))
        assert quality.text_counts(said)[:5] == want


def test_what_a_codec_remembers_is_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    own = pieces.Codec(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    before = own.encode("the frequent word").tolist()
    for i in range(2000):
        own.encode(f"the frequent word and a rare one {i * 7919:x}")
    assert max(len(m) + len(m.older) for m in (own.words, own.stable)) <= 100
    assert "▁frequent" in own.words and own.encode("the frequent word").tolist() == before


def test_held_out_quality(spark, small_dir):
    """The trees never see the labels they are tested with."""
    labels, docs = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("labels", "documents"))
    held_out = toxicity.held_out()
    judged = quality.judge_quality(docs, quality.learn_quality(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id")
    whole = judged.where("not base_failed").toPandas()
    good = whole["quality"] == 1
    assert whole.loc[good, "kept"].mean() > 0.9 and (~whole.loc[~good, "kept"]).mean() > 0.7


def test_held_out_toxicity_in_each_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels, docs = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("labels", "documents"))
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    caught = scored[scored["toxic"] == 1].groupby("lang")["predicted"].mean()
    assert len(caught) == 4 and (caught > 0.8).all(), caught
    assert scored[scored["toxic"] == 0]["predicted"].mean() < 0.03
