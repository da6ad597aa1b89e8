"""Each operation against a plain version of itself, on small texts made up for the tests, with
null, empty, repeated and very long rows and with extra columns that could clash."""

import gzip
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality_rules,
    sharding,
    token_files,
    url_filter,
    warc_derivatives,
)
from starmart.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, component bigint, block int, shard int"


def texts(n=60, seed=5):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(80)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(n)]
    near = [t + rng.choice([" x", ".", "", " the end"]) for t in base[: n // 2]]
    odd = [None, None, "", " ", "\n\n", "a  b \n\t c ", "12 34", "word " * 30000, "é\n" * 5, "🙂 日本 語"]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", "s", 1, 2, 3) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def text_of(docs):
    return dict(docs.select("doc_id", "text").collect())


def roots(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_path_and_a_large_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(300)] + [(7, 7), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 300)}}


def test_near_duplicates_match_all_pairs(docs, no_docs):
    rows = near_dedup.near_duplicates(docs, 3, 2).collect()
    codes = {i: near_dedup.simhash((t or "").encode(), 3) for i, t in text_of(docs).items()}
    linked = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 2]
    want = roots(codes, linked)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{codes[i]:016x}", want[i]) for i in codes
    }
    assert near_dedup.near_duplicates(no_docs).collect() == []


def test_gray_index_finds_all_within_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 500, np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:200] ^ np.uint64(5), codes[:100] ^ np.uint64(1 << 60)]))
    codes = codes[np.argsort(near_dedup.gray_rank(codes))]
    found = {(a, b) for who, node in near_dedup.GrayIndex(codes).search(codes, 2) for a, b in zip(who, node)}
    far = np.bitwise_count(codes[:, None] ^ codes)
    assert found == set(zip(*np.nonzero(far <= 2)))


def test_gray_index_searches_a_crowd_of_near_copies_in_pieces():
    rng = np.random.default_rng(4)
    flips = [sum(1 << int(b) for b in rng.choice(14, 3, replace=False)) for _ in range(3000)]
    codes = np.unique(np.uint64(0xABCDEF0123456789) ^ np.array(flips, np.uint64))
    queries = np.repeat(codes, 4)
    found = list(near_dedup.GrayIndex(codes).search(queries, 2))
    assert max(len(who) for who, _ in found) <= 16 * near_dedup.NODES_AT_ONCE
    pairs = {(a, b) for who, node in found for a, b in zip(who.tolist(), node.tolist())}
    near = np.nonzero(np.bitwise_count(queries[:, None] ^ codes) <= 2)
    assert pairs == set(zip(*(x.tolist() for x in near)))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, no_docs, tmp_path):
    path = token_files.default_tokenizer()
    parts = token_files.write_token_files(docs, str(tmp_path / "ids"), path, length=64)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, parts).collect()}
    tokenizer, start, stream = Tokenizer.from_file(path), 0, []
    for i, text in sorted(text_of(docs).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
        stream += ids
    first = parts.orderBy("part").first()
    file = token_files.SequenceFile(first["path"] + ".tokens.arrow")
    assert file[1][0].tolist() == stream[64:128] and file[len(file) - 1][1].true_count <= 64
    none = token_files.write_token_files(no_docs, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, none).collect() == []


@pytest.mark.parametrize("most_words", [0, 20, 100_000])
def test_encoder_encodes_each_distinct_word_of_a_group_once(monkeypatch, most_words):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeé本") for _ in range(6)) for _ in range(500)]
    # Made up: every kind of white space, alone and in runs, beside words, stops and the end mark.
    odd = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000", "it's", "a.", "12", "🙂", "<|endoftext|>", "b", " "]
    plain = [" ".join(rng.choices(words, k=100)) for _ in range(2000)]
    mixed = ["".join(rng.choices(odd, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = token_files.TextEncoder(token_files.default_tokenizer(), most_words)
    for group in (plain, mixed + plain[:9], [""], ["one"], plain[:50] + mixed[:500]):
        want = encoder.tokenizer.encode_batch(group, add_special_tokens=False)
        given, encode = [], encoder._encode
        with monkeypatch.context() as m:
            m.setattr(encoder, "_encode", lambda texts: given.extend(texts) or encode(texts))
            found = encoder.encode(pa.array(group))
        assert [np.frombuffer(f, encoder.dtype).tolist() for f in found] == [w.ids for w in want]
        if group is plain:
            assert sum(map(len, given)) <= 2 * sum(len(w) + 1 for w in words)
    assert len(encoder.words) == len(encoder.ids) <= most_words


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(1)
    common = {
        "en": "the of and to in is that for it was", "de": "der die und das ist nicht mit von zu ein",
        "fr": "le la les des et une que pour dans est", "es": "el los las y en del se con una por",
    }
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=30)), lang) for i in range(200) for lang in [list(common)[i % 4]]]
    made = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", "en"), (902, "", None)], "doc_id bigint, text string, lang string")
    model = language_id.train(made.where(~language_id.held_out()))
    found = {r.doc_id: r for r in language_id.predict_languages(made, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(right) > 20 and sum(right) / len(right) > 0.95
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.predict_languages(no_docs, language_id.train(no_docs)).collect() == []


def test_benchmark_items_are_found_whole_or_with_a_changed_word(spark, no_docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = {i: [word() for _ in range(60)] for i in range(8)}
    changed = [*items[1][:30], "other", *items[1][31:]]
    filler = [word() for _ in range(300)]
    rows = [
        (1, " ".join(filler[:50] + items[0] + filler[50:])), (2, " ".join(filler + changed).upper()),
        (3, " ".join(filler)), (4, " ".join(items[2][:30])), (5, None), (6, ""),
        (7, " ".join(items[3] + filler + items[3])), (8, "short item"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(20, None), (21, ""), (22, "Short item!")]
    bench = spark.createDataFrame(bench, "item_id bigint, text string")
    for per_pass in (50_000, 3):
        hits = decontamination.benchmark_hits(docs, bench, items_per_pass=per_pass).collect()
        found = sorted((h.doc_id, h.item_id, h.start_word) for h in hits)
        assert found == [(1, 0, 50), (2, 1, 300), (7, 3, 0), (7, 3, 360), (8, 22, 0)]
    assert decontamination.benchmark_hits(no_docs, bench).collect() == []
    assert decontamination.benchmark_hits(docs, bench.limit(0)).collect() == []


def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered.update(range(i, i + 8) if counts[w] > 1 else ())
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_plain_counts(spark, docs, no_docs):
    more = [(1, "a b c d e f g h x a b c d e f g h c d e f g h x a\n\n#1 $|\n#1 $|", None, None, 1, 1, 1)]
    docs = docs.union(spark.createDataFrame(more, SCHEMA))
    for r in quality_rules.judge(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and not r.broken_rules)
    assert quality_rules.judge(no_docs).collect() == []


def test_budget_flows_to_siblings_before_other_families(spark, no_docs):
    leaves = spark.createDataFrame([("a", "x", 10, 1), ("a", "y", 1000, 1), ("b", "z", 30, 1), ("b", "w", 500, 1)], "d string, s string, tokens bigint, rows bigint")
    budgets = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {("b", "w"): 0.0}, 400, 1).collect()}
    assert budgets == pytest.approx({"x": 10, "y": 360, "z": 30, "w": 0})
    rows = [(i, "big" if i % 3 else None, 1 + i % 7) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, n_tokens int")
    got = mixing.mix(docs, ["source"], {}, share=1.0, max_epochs=3).collect()
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.n_tokens
    total = sum(n for *_, n in rows)
    assert all(abs(taken[s] - total / 2) <= 7 for s in ("big", "unknown"))
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    empty = no_docs.withColumn("n_tokens", F.lit(1))
    assert mixing.mix(empty, ["lang", "source"], {}).collect() == []


def test_new_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id")
    for n in (24, 25):
        rows = sharding.with_shard(keys, "doc_id", sharding.even_tree(n))
        rows = sharding.with_shard(rows, "doc_id", sharding.even_tree(n + 1), "grown")
        rows = sharding.with_slots(rows, "doc_id").collect()
        assert all(r.grown in (r.shard, n) for r in rows)
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert len(slots) == n and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(abs(len(s) - 20000 / n) < 6 * (20000 / n) ** 0.5 for s in slots.values())


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {
        "https://a.example.net/en/1": ("example.net/en/", "allow"), "http://A.NET/x?y": ("net/", "block"),
        "http://example.com/de/": ("example.com/de/", "block"), "http://x.org/fr/1#a": ("org/fr/", "allow"),
        "http://notexample.com/de/": (None, "allow"), "http://net": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_mined_rules_match_only_whole_combinations(spark):
    rows = [(["bad", "ads"], True)] * 30 + [(["bad", "news"], False)] * 30 + [(["ads", "news"], False)] * 30
    labelled = spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    rules = url_filter.mine_rules(labelled)
    assert [r for r, _ in rules] == [frozenset({"bad", "ads"})]


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_lines_match_all_pairs(spark, no_docs):
    rng = random.Random(4)
    lines = set()
    for _ in range(30):
        base = "".join(rng.choice("abé ") for _ in range(rng.randint(4, 30)))
        for _ in range(6):
            cut = rng.randrange(len(base))
            lines.add(base[:cut] + rng.choice(["", "b", "zz"]) + base[cut + rng.randint(0, 2) :])
    lines = sorted(x for x in lines if len(x) >= 4)
    frame = spark.createDataFrame([(x,) for x in lines * 2], "line string").withColumn("line_id", F.xxhash64("line"))
    ids = dict(frame.collect())
    got = {frozenset(r) for r in line_dedup.similar_lines(frame, 2).collect()}
    assert got == {frozenset((ids[a], ids[b])) for a in lines for b in lines if a < b and plain_edits(a, b) <= 2}
    assert line_dedup.repeated_lines(no_docs).collect() == []


def test_repeated_lines_are_taken_out_once(spark):
    line = "a line that is long enough to count as one of its own"
    rows = [(1, f"{line}\nshort"), (2, f"short\n{line}!\n{line}"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = line_dedup.repeated_lines(docs)
    assert {r.doc_id: r.repeated for r in found.collect()} == {1: [], 2: [0, 1, 2], 3: [], 4: []}
    assert text_of(line_dedup.without_lines(docs, found)) == {1: rows[0][1], 2: "", 3: None, 4: ""}


@pytest.mark.parametrize("common", [1e-4, 0.05, 2.0])
def test_common_and_rare_lines_repeat_alike(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", common)
    rng = random.Random(9)
    lines = ["All rights reserved.", *(f"made-up line {'x' * i}" for i in range(12))]
    rows = [(d, "\n".join(rng.choices(lines, [20] + [1] * 12, k=rng.randrange(8))), [d]) for d in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, repeated array<bigint>").repartition(5)
    seen, want = set(), {}
    for doc_id, text, _ in rows:
        want[doc_id] = []
        for i, line in enumerate(text.split("\n")):
            if line in seen:
                want[doc_id].append(i)
            elif line:
                seen.add(line)
    found = line_dedup.repeated_lines(docs, max_edits=1, chars_per_edit=100)
    assert {r.doc_id: r.repeated for r in found.collect()} == want
    left = line_dedup.without_lines(docs, found)
    assert left.columns == docs.columns
    assert sorted(x for x in "\n".join(text_of(left).values()).split("\n") if x) == sorted(seen)


def test_short_lines_repeat_with_fewer_edits(spark):
    notice, name = "Released under the MIT License.", "Chapter 1"
    rows = [
        (1, f"{notice}\n{name}\n---\n\nok"),
        (2, f"{notice}\n{name}\n---\n\nok"),
        (3, f"{notice[:-1]}\nChapter 2\nReleased under the BSD License.\nOK"),
    ]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: (r.n_lines, r.repeated) for r in found.collect()} == {
        1: (3, []), 2: (3, [0, 1, 4]), 3: (4, [0])
    }


def test_similar_lines_allow_edits_by_length(spark):
    rng = random.Random(6)
    lines = set()
    for n in [*range(16, 24), *range(36, 44)] * 3:
        base = "".join(rng.choice("abé ") for _ in range(n))
        for _ in range(6):
            cut = rng.randrange(n)
            lines.add(base[:cut] + rng.choice(["", "b", "zz"]) + base[cut + rng.randint(0, 2) :])
    frame = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("line_id", F.xxhash64("line"))
    ids = dict(frame.collect())
    got = {frozenset(r) for r in line_dedup.similar_lines(frame, 2, 20).collect()}
    assert got == {
        frozenset((ids[a], ids[b]))
        for a in lines for b in lines
        if a < b and plain_edits(a, b) <= min(2, min(len(a), len(b)) // 20)
    }


def test_derived_records_refer_to_their_response(spark):
    page = b"<html><head><title>T</title></head><body><p>One &amp; two<script>x</script><p>three</body>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Made-Up: yes\r\n\r\n" + page
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a/"), ("WARC-Payload-Digest", "sha1:P")]
    rows = [(1, warc_derivatives.record(fields, http)), (2, None), (3, b""), (4, b"junk"), (5, b"WARC/1.0\r\nWARC-Type: warcinfo\r\n\r\n")]
    made = warc_derivatives.derivatives(spark.createDataFrame(rows, "page_id bigint, record binary"), "page_id").collect()
    notes, text = sorted(made, key=lambda r: r.record_type, reverse=True)
    assert {r.refers_to for r in made} == {"<urn:uuid:1>"} and {r.page_id for r in made} == {1}
    _, _, block = warc_derivatives.split_headers(text.record)
    assert block == b"One & two\nthree\r\n\r\n"
    content = notes.record.decode()
    assert text.record_id in content and "source-payload-digest: sha1:P" in content and "x-made-up: yes" in content


def test_a_head_without_end_tag_hides_only_itself():
    head = (
        "<html><head><meta charset=utf-8><meta name=d content='a > b'>\n<title>T</title>"
        "<script>'<p>no</p>'</script><!-- <p>no --><link rel=x>"
    )
    for rest in ("<body>One<p>two", "</head><body>One<p>two", "<div>One</div>two", "One<p>two", "<header>One</header>two"):
        assert warc_derivatives.plain_text(head + rest) == "One\ntwo"
    assert warc_derivatives.plain_text("<head><title>T</head><p>One") == "One"


def test_all_gzip_members_of_a_body_are_decoded():
    fields = [("Content-Encoding", "gzip")]
    body = gzip.compress(b"one ") + gzip.compress(b"") + gzip.compress(b"two")
    assert warc_derivatives.decoded(fields, body) == b"one two"
    assert warc_derivatives.decoded(fields, body + bytes(8)) == b"one two"
    assert warc_derivatives.decoded(fields, b"plain") == b"plain"


def test_pipeline_keeps_documents_with_null_or_repeated_ids(spark):
    rng = random.Random(8)
    common = {"en": "the of and to in is that for it was", "de": "der die und das ist nicht mit von zu ein"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=60)), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    nameless = [(None, " ".join(rng.choices(common["en"].split(), k=60)), None) for _ in range(2)]
    odd = [rows[3], rows[3], *nameless, nameless[0], (None, rows[5][1], None), (None, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    known = spark.createDataFrame(corpus_pipeline.identify_languages(spark, docs, "").collect(), docs.schema)
    assert Counter(r.text for r in known.collect()) == Counter(text for _, text, _ in rows + odd if text)
    left = corpus_pipeline.drop_near_duplicates(spark, known, "").collect()
    assert sorted(r.text for r in left) == sorted({text for _, text, _ in rows + nameless})
    assert {r.doc_id for r in left if r.doc_id < 40} == set(range(40)) and len({r.doc_id for r in left}) == 42
