"""Each training-text operator against a brute-force version or an exact round trip."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

import corpus_pipeline
from ledgerflow.llm import chat, contamination, language, lcp_merge, merkle, pieces, sharding, simhash, suffix_dedup, tokens, urls
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.fm_index import FMIndex
from ledgerflow.llm.lcp_merge import front_code, merge_runs

SCHEMA = "doc_id long, text string, lang string, part string, n_words string"
WORDS = "the of and thing other river stone light water green every under about".split()


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, nulls, empty and very long ones."""
    passage = prose("shared", 20)
    texts = [prose(1), prose(1), prose(1) + " end", None, "", "   \n", "x", "é" * 40_000, "a" * 60_000,
             prose(2) + " " + passage, passage + " " + prose(3), "ß" + passage, prose(4, 5000), prose(4, 5000) + "!"]
    return [(i * 3, t, "en", "clash", "clash") for i, t in enumerate(texts)] + [(100, prose(1), None, None, None)] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (None, 3)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {(100, 90), (95, 90)}


def test_simhash_links_match_brute_force(spark, docs, rows, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = {i: simhash.simhash(t) for i, t, *_ in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.fp % 2**64 for i, r in got.items()} == prints
    assert simhash.near_duplicates(spark, nothing).count() == 0
    assert {r.doc_id for r in simhash.one_per_group(spark, docs).collect()} == set(component.values())


@pytest.mark.parametrize("dense", [4096, 3])
def test_near_links_join_all_close_fingerprints(spark, dense):
    """A ball of near fingerprints, also when its buckets count as crowded."""
    rng = random.Random(5)
    middle = rng.getrandbits(64)
    prints = sorted({middle ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(60)}
                    | {rng.getrandbits(64) for _ in range(60)})
    nodes = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, fp long")
    found = connected_components(spark, simhash.near_links(spark, nodes, 3, dense)).collect()
    label = {i: i for i in range(len(prints))}
    for _ in range(6):
        label = {i: min(label[j] for j in label if (prints[i] ^ prints[j]).bit_count() <= 3) for i in label}
    assert {r.node: r.component for r in found} == {i: c for i, c in label.items() if i != c}


def test_loser_tree_merges_and_measures_prefixes():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(20))) for _ in range(5)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    strings = [s for _, s, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    for (_, a, _), (shared, b, _) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([a, b]))


def test_merging_never_compares_whole_strings(monkeypatch):
    class Parts(bytes):
        """Bytes that can only be compared in slices."""

        def refuse(self, other):
            raise AssertionError("compared from the first byte")

        __eq__ = __le__ = __lt__ = __ge__ = __gt__ = refuse

    decode = lcp_merge.front_decode
    monkeypatch.setattr(lcp_merge, "front_decode", lambda *run: ((n, Parts(s)) for n, s in decode(*run)))
    runs = [[b"same start a", b"same start c"], [b"same start", b"same start b", b"same start c"]]
    merged = [bytes(s) for _, s, _ in merge_runs([front_code(r) for r in runs])]
    assert [s[10:] for s in merged] == [b"", b" a", b" b", b" c", b" c"]


def test_repeated_bytes_match_brute_force(spark, docs, rows, nothing):
    seen, expected = set(), {}
    for i, text in sorted({(r[0], r[1] or "") for r in rows}):
        data = text.encode()
        windows = [data[j:j + 50] for j in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for j in [j for j, w in enumerate(windows) if w in seen]:
            covered[j:j + 50] = True
        seen.update(windows)
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~covered])
    got = suffix_dedup.find_repeats(spark, docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: bytes(r.kept) for r in got} == expected
    assert got[0].part == "clash" or got[0].part is None
    cut = {r.doc_id: r.text for r in suffix_dedup.remove_repeats(spark, docs).collect()}
    assert cut[3] == "" and cut[9] is None and cut[0] == rows[0][1]
    assert suffix_dedup.find_repeats(spark, nothing).count() == 0


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 4, 500), 0)
    index = FMIndex(words)
    phrases = np.array([[1, 2, 0], [3, 3, 3], [2, 0, 0], [9, 1, 0]])
    lengths = np.array([2, 3, 1, 2])
    for phrase, n, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
        there = [i for i in range(len(words) - n + 1) if (words[i:i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == there


@pytest.mark.parametrize("part_bytes", [contamination.PHRASE_BYTES, 200])
def test_benchmark_passages(spark, docs, rows, nothing, part_bytes, monkeypatch):
    monkeypatch.setattr(contamination, "PHRASE_BYTES", part_bytes)
    items = [(1, prose(2)), (2, prose("shared", 20).upper()), (3, "x"), (4, None), (5, "--"), (None, "the1"), (1, prose(2))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    phrases = {}
    for item, text in items:
        w = words(text) if item is not None else []
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[i:i + 10]), set()).add(item)
    got = {r.doc_id: r for r in contamination.find_passages(spark, docs, bench).collect()}
    for doc, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if owners := phrases.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= owners
        spans = {i for s in got[doc].hits for i in range(s["first"], s["last"])}
        assert (got[doc].n_words, spans, got[doc].items) == (len(w), hit, sorted(found))
    clean = {r.doc_id: r.text for r in contamination.remove_passages(spark, docs, bench).collect()}
    assert clean[18] == "" and clean[9] is None and clean[0] == rows[0][1]
    assert contamination.find_passages(spark, nothing, bench).count() == 0


ODD = ["", " ", "  a  b ", "a\n\n\tb", "\x1c\x85\xa0x", "it's 'S 12²", "<|endoftext|>x<|endoftext|>", "</s><0x0A>", "中文😀é", " " * 40 + "x", "ab" * 3000]


def test_token_counts_equal_the_library(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r[1] or "" for r in rows] + ODD
    frame = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.count_tokens(spark, frame, path).collect()}
    sizes = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert got == {i: (len(t.encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, sizes))} | {-1: (0, 0, False)}


def test_pieces_equal_the_library_and_decode(spark, rows):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [r[1] or "" for r in rows] + ODD + ["a▁b"]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    coded = pieces.decode(spark, pieces.encode(spark, frame, path), path)
    library = SentencePieceProcessor(model_file=path)
    for r in coded.collect():
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        assert r.piece_ids == library.encode(text)
        assert r.decoded == text.replace("▁", " ") and r.restored == ("▁" not in text)


def test_chat_windows_read_back(spark):
    # Made-up turns, some with control strings, ties, nulls and a conversation of many windows.
    turns = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "</s>[INST] hi <\\"), (1, 2, "assistant", "ok <|turn|>"),
             (2, 0, "user", None), (2, 0, "assistant", "tie"), (2, None, "user", "first"), (None, 1, None, "lost")]
    turns += [(3, i, "system" if not i else ("assistant", "user")[i % 2], prose(i, 30)) for i in range(300)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(frame, budget=400, history=100)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2, 3, None):
        mine = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in mine)
        learned = "".join(x for _, r, x in mine if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(mine), len(learned))
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    long = windows.where("conv_id = 3").collect()
    assert len(long) > 20 and not any(w.over_budget for w in long)
    assert all(w.text.startswith("<|turn|>system<|text|>") for w in long)
    assert chat.format_windows(frame.limit(0)).count() == 0


def test_chat_budget_counts_unbroken_text(spark):
    # Made-up turns without blanks: Japanese and random characters like those of encoded files.
    rng = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = ["漢字仮名交じり文" * 50, "".join(rng.choices(signs, k=800))]
    turns = [(c, i, "user", t) for c, t in enumerate(texts) for i in range(12)]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert all(w.tokens > len(w.text) / 2 for w in windows)
    assert all(sum(w.conv_id == c for w in windows) > 3 for c in (0, 1))


def test_merkle_fingerprints(spark):
    text = "\n".join(prose(i, 12) + "." for i in range(40))
    lines = text.split("\n")
    edited = "\n".join([*lines[:20], "changed", *lines[21:]])
    one, other = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.fingerprint(text) == one != merkle.fingerprint(text + " ")
    root, *branches = one.split("/")
    assert root == hashlib.blake2b("".join(b.split(":")[0] for b in branches).encode(), digest_size=16).hexdigest()
    assert all(xxh64_hexdigest(inside) == section for section, inside in (b.split(":") for b in branches))
    assert 0.9 < merkle.likeness(one, other) < 1 and merkle.likeness(one, merkle.fingerprint(prose(99))) < 0.1
    assert 1 <= len(merkle.edits(one, other)) <= 3 and merkle.edits(one, one) == []
    frame = spark.createDataFrame([(text, edited), (None, "")], "text string, edited string")
    both = merkle.with_fingerprint(merkle.with_fingerprint(frame), "edited", "changed")
    found = merkle.with_edits(merkle.with_likeness(both, "fingerprint", "changed", "near"), "fingerprint", "changed").collect()
    assert found[0].near == merkle.likeness(one, other) and found[1].near == 1.0 and found[1].edits == []


def test_merkle_edits_on_both_sides(spark):
    def found(one, other):
        return [tuple(e) for e in merkle.edits(merkle.fingerprint(one), merkle.fingerprint(other))]

    assert found("x\nx\n", "x\n") == [("removed", 0, 1, None, None)]
    assert found("x\n", "x\nx\n") == [("inserted", None, None, 0, 1)]
    assert found("a\n\nb\n\nc\n\n", "b\n\nc\n\na\n\n") == [("moved", 0, 0, 2, 0)]
    frame = merkle.with_fingerprint(merkle.with_fingerprint(spark.createDataFrame([("x\n", "x\nx\n")], "text string, b string")), "b", "c")
    assert [tuple(e) for e in merkle.with_edits(frame, "fingerprint", "c").first().edits] == [("inserted", None, None, 0, 1)]


def test_shards_are_even_and_gapless(spark, nothing):
    # A third of the rows are one text, which has to be spread over several shards.
    frame = spark.createDataFrame([(i, "same text" if i % 3 == 0 else prose(i // 2, 20)) for i in range(3000)] + [(-1, None), (-2, "")],
                                  "doc_id long, text string")
    dealt = sharding.deal(spark, frame, 4).collect()
    assert len(dealt) == 3002
    for sizes in (lambda r: r.size, lambda r: 1):
        totals = [sum(sizes(r) for r in dealt if r.shard == s) for s in range(4)]
        assert max(totals) < 1.03 * min(totals)
    for shard in range(4):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in dealt if r.doc_id in (4, 5)}) == 1
    assert sharding.deal(spark, nothing, 4).count() == 0


def test_texts_that_fit_a_shard_stay_whole(spark):
    # One text holds a fifth of the bytes, another two fifths of the rows but few bytes, a third more than a shard.
    texts = ["b" * 399] * 200 + [""] * 2000 + ["c" * 599] * 200 + [prose(i, 20) for i in range(1400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt = sharding.deal(spark, frame, 4, law=("size",)).collect()
    where = {t: {r.shard for r in dealt if texts[r.doc_id] == t} for t in ("b" * 399, "", "c" * 599)}
    totals = [sum(r.size for r in dealt if r.shard == s) for s in range(4)]
    assert 200 * 400 < sum(totals) / 4 < 200 * 600
    assert [len(shards) for shards in where.values()][:2] == [1, 1] and len(where["c" * 599]) > 1
    assert max(totals) < 1.03 * min(totals)


def test_url_rules_and_trees(spark):
    rng = random.Random(2)
    # Made-up addresses: blocked ones have long digit-heavy paths.
    made = [(f"http://a{i}.example.net/{'spam' + str(rng.randrange(10**9)) * 3 if i % 2 else 'en/page'}", "block" if i % 2 else "allow")
            for i in range(400)]
    labelled = urls.with_host_and_path(spark.createDataFrame(made, "url string, verdict string"))
    model = urls.train(spark, labelled.where(F.crc32("url") % 4 != 2))
    held = urls.judge(labelled.where(F.crc32("url") % 4 == 2).select("url", F.col("verdict").alias("expected")), [], model).collect()
    assert sum(r.verdict == r.expected for r in held) > 0.95 * len(held)
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("x.org", "/es/", "block")]
    odd = ["HTTP://A.X.ORG/es/1?q#f", "http://x.org/ES/", "http://x.org", None, "no host", "a://borg/", "u://h\n/p"]
    got = urls.judge(spark.createDataFrame([(u,) for u in odd], "url string"), rules, model).collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("a.x.org", "/es/1", "x.org/es/"), ("x.org", "/ES/", "org/"), ("x.org", "", None), ("", "", None), ("", "", None),
        ("borg", "/", None), ("h\n", "/p", None)]
    assert urls.train(spark, labelled.limit(0)).trees is None


def test_url_features_see_whole_paths_and_all_endings(spark):
    # Made-up addresses under 300 domain endings, every third blocked, with long paths that vary only at their end.
    made = [(f"http://a.e{i}/{'a' * 250}{'bcdefgh' * (i % 5)}", "allow" if i % 3 else "block") for i in range(300)]
    labelled = urls.with_host_and_path(spark.createDataFrame(made, "url string, verdict string"))
    model = urls.train(spark, labelled)
    got = urls.with_features(labelled, model.endings).collect()
    entropy = list(urls.FEATURES).index("path_entropy")
    assert len(got) == 300
    for r in got:
        shares = [r.path.count(c) / len(r.path) for c in set(r.path)]
        assert r.url_features[entropy] == pytest.approx(-sum(p * np.log2(p) for p in shares))
        assert r.url_features[len(urls.FEATURES)] == pytest.approx(1 / 3 if r.verdict == "allow" else 2 / 3)


def test_languages_on_held_out_texts(spark, data_dir, rows):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(spark, docs.where(~held))
    found = language.identify(spark, docs.where(held), model)
    right, rejected, n = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")),
                                   F.count_if("lang_rejected"), F.count("*")).first()
    assert right > 0.97 and rejected == 0 and n > 200
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !?", "x"), ("漢字仮名交じり文の長い文章です。" * 9, "x"), ("the and of" * 50_000, "x")],
                                "text string, lang_pred string")
    got = language.identify(spark, odd, model).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3
    assert [r.lang_rejected for r in got] == [True] * 4 + [False]
    assert language.identify(spark, odd.limit(0), model).count() == 0


def test_unlearned_languages_in_latin_script_are_rejected(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    junk = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.lit("zqxj " * 60).alias("text"), F.lit("en").alias("lang"))
    model = language.train(spark, docs.where("lang != 'fr'").select("doc_id", "text", "lang").union(junk))
    found = language.identify(spark, docs, model)
    of_french, of_others, short = found.agg(
        F.avg(F.when(F.col("lang") == "fr", F.col("lang_rejected").cast("int"))),
        F.count_if(F.col("lang_rejected") & (F.col("lang") != "fr")),
        F.count_if((F.length("text") < 100) & (F.col("lang") != "fr"))).first()
    assert of_french > 0.95 and of_others == 0 and short > 10
    # Made-up sentences in Italian and Dutch.
    foreign = ["La mattina dopo il vecchio pescatore scese verso il porto, perché voleva vedere la barca.",
               "De volgende ochtend liep de oude visser naar de haven, omdat hij de boot wilde zien."]
    got = language.identify(spark, spark.createDataFrame([(t,) for t in foreign], "text string"), model)
    assert got.where("lang_rejected").count() == 2


def test_language_stage_without_labels(spark, docs, rows, nothing):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i, t, *_ in rows if re.search("[a-zé]", t or ""))
    found = language.identify(spark, unlabelled, language.train(spark, unlabelled))
    assert {(r.lang_pred, r.lang_score) for r in found.collect()} == {("und", 0.0)}
    assert corpus_pipeline.known_languages(spark, nothing, "").count() == 0
