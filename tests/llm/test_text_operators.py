"""The text operators against plain versions of the same rules, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeworks.llm import bpe, chat, decontamination, neighbours, pii, quality, sharding, simhash, urls

DOCS = "doc_id bigint, text string, id string, fingerprint string, __spans string"
random.seed(3)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(1, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


def frame(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], DOCS)


PASSAGE = prose(40)
ODD = [None, "", " \n\t", "a", "A b", PASSAGE, PASSAGE, PASSAGE + " end", prose(20) + " " + PASSAGE[:90] + " " + prose(20),
       "Ünder ÉÉ 漢字 x", prose(30_000), "x" * 50_000, "the the the the the the the the the the the the the"]


# --- near copies

def test_components_equal_a_plain_search(spark):
    texts = ODD + [prose(60) for _ in range(30)]
    texts += [t + " " + random.choice(WORDS) for t in texts[-10:]]
    got = {r.doc_id: r for r in simhash.duplicate_report(frame(spark, texts)).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    for i, text in enumerate(texts[:9]):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [simhash.xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert prints[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [got[i].component_id for i in range(len(texts))] == least


@pytest.mark.parametrize("tree_size", [8192, 7])
def test_trees_connect_all_near_fingerprints(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(40)}
    for p in list(points)[:12]:  # chains, whose ends are far apart
        for _ in range(8):
            for bit in rng.sample(range(64), 3):
                p ^= 1 << bit
            points.add(p)
    points = sorted(points)
    signed = [int(np.uint64(p).astype(np.int64)) for p in points]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    group = {p: p for p in signed}
    for _ in points:
        for a, p in zip(points, signed):
            group[p] = min(group[q] for b, q in zip(points, signed) if (a ^ b).bit_count() <= 3)
    assert {p: roots.get(p, p) for p in signed} == group


def test_one_copy_stays_with_its_columns(spark):
    docs = frame(spark, ODD)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 5, 8} <= ids and not {1, 2, 6} & ids


# --- rows that share an id, or have none

def test_rows_are_judged_by_their_own_text(spark):
    # Made-up rows: number 7 names three texts, two rows repeat, and two have no number.
    private, leak = "write to me@x.org", prose(12)
    rows = [(7, private), (7, leak), (7, prose(50)), (8, prose(50)), (None, private + " now"), (None, prose(50))]
    docs = spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows + rows[2:4]], DOCS)
    texts = lambda df: sorted(r.text for r in df.collect())
    every = sorted(t for _, t in rows + rows[2:4])

    assert texts(simhash.drop_near_duplicates(docs)) == sorted(t for _, t in rows)
    bench = spark.createDataFrame([(1, leak)], "item_id bigint, text string")
    assert texts(decontamination.drop_leaking(docs, bench)) == [t for t in every if t != leak]
    assert sorted(r.n_hit for r in decontamination.leak_report(docs, bench).collect()) == [0] * 7 + [12]
    assert texts(pii.mask_spans(docs)) == sorted(t.replace("me@x.org", "[EMAIL]") for t in every)
    assert sorted((r.n_email, r.doc_id or 0) for r in pii.span_report(docs).collect() if r.n_email) == [(1, 0), (1, 7)]
    assert quality.drop_poor(docs, spark.createDataFrame([], "doc_id bigint, quality int")).count() == len(every)
    for kept in (simhash.drop_near_duplicates(docs.limit(0)), pii.mask_spans(docs.limit(0))):
        assert kept.columns == docs.columns and kept.count() == 0


# --- benchmark passages

def test_leaks_equal_a_plain_search(spark):
    items = [(1, PASSAGE[:120]), (2, "A B"), (3, None), (4, ""), (5, "the the the the the the the the the the"), (6, PASSAGE[:120]), (7, prose(30))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    texts = ODD + [items[6][1].upper().replace(" ", " -- "), "x a b y a, b"]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in decontamination.leak_report(frame(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        words, hit, found = find(text), set(), set()
        for item, passage in items:
            wanted = find(passage)
            n = min(10, len(wanted))
            windows = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if n and tuple(words[k:k + n]) in windows:
                    found.add(str(item))
                    hit.update(range(k, k + n))
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(found), bool(hit)), i
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_a_shared_stem_adds_one_row_for_each_place(spark):
    stem = " ".join(PASSAGE.split()[:12])
    bench = spark.createDataFrame([(i, f"{stem} w{i}") for i in range(200)], "item_id bigint, text string")
    docs = frame(spark, [f"so {stem} it was", f"{stem} w7", "none"])
    _, leaks, sources = decontamination.find_leaks(docs, bench)
    assert sorted((r.id, r.start) for r in leaks.collect()) == [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]
    assert sources.where("size(items) > 1").count() == 1
    got = {r.doc_id: (r.n_items, r.n_hit) for r in decontamination.leak_report(docs, bench).collect()}
    assert got == {0: (200, 12), 1: (200, 13), 2: (0, 0)}


def test_nothing_leaks_from_an_empty_benchmark(spark):
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.drop_leaking(frame(spark, ODD), bench).count() == len(ODD)


# --- personal data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
#: Made-up addresses and numbers.
PRIVATE = ["é😀 me@x.org, a@b.com_x@y.com", "x@y.z.@d.e", "+1 (555) 010-9999 and 10.0.0.256 10.0.0.255.1.2.3.4 000.1.02.3",
           "4111 1111 1111 1111 4111-1111-1111-1111 4111111111111112", "1" * 5000, "a.b." * 3000 + "@x.y", "5 5 5 5 " * 2000, "@@@.@a@b.c"]


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")), "card": 14 <= len(digits) <= 19 and luhn,
            "phone": 10 <= len(digits) <= 15}[kind]


def test_fixed_forms_equal_plain_patterns(spark):
    texts = ODD + PRIVATE
    got = {r.doc_id: r for r in pii.span_report(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, p) in enumerate(FORMS.items())
                       for m in re.finditer(p, text or "") if _valid(k, m[0]))
        assert got[i].base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(), text[:60]


def test_contexts_of_known_keys_find_others(spark):
    # Made-up keys: the last has no form of its own.
    texts = [f'{prose(5)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {prose(5)}' for i in range(9)] + ['so token = "Zq7-unseen-Key" it is', "room 12345678 b"]
    docs = frame(spark, texts)
    masked = {r.doc_id: r for r in pii.mask_spans(docs).collect()}
    assert masked[9].text == 'so token = "[SECRET]" it is' and masked[10].text == texts[10] and masked[9].id == "x"


def test_contexts_reach_back_to_the_last_word(spark):
    # Made-up keys far behind their word; the last one has no form that says so.
    gap = " " + "-" * 90 + " "
    texts = [f"{prose(5)} token{gap}{random.Random(i).getrandbits(160):040x} end" for i in range(8)] + [f"{prose(5)} token{gap}zz-made-up-77 end"]
    spans = pii.find_spans(frame(spark, texts)).where("kind = 'secret'").collect()
    assert {r.id for r in spans} == set(range(9))
    assert {texts[r.id][r.start:r.end] for r in spans if r.id == 8} == {"zz-made-up-77"}


def test_contexts_of_fixed_forms_find_others(spark):
    # Made-up numbers and addresses: the last of each has no fixed form.
    texts = [f"{prose(5)} phone: +49 30 {1234567 + i} {prose(5)} mail to user{i}2345@example.org {prose(5)}" for i in range(9)]
    texts += ["my phone: 0301234567 is new", "so mail to user-12345 at home", "room 12345678 b"]
    masked = [r.text for r in pii.mask_spans(frame(spark, texts)).orderBy("doc_id").collect()]
    assert masked[9:] == ["my phone: [PHONE] is new", "so mail to [EMAIL] at home", "room 12345678 b"]


def test_overlapping_spans_are_masked_once(spark):
    got = [r.text for r in pii.mask_spans(frame(spark, [None, "call +4111111111111 now", "a@b.com +1 (555) 010-9999."])).orderBy("doc_id").collect()]
    assert got[0] is None and "4111" not in got[1] and got[2] == "[EMAIL] [PHONE]."


# --- encoding

def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    letters = "abcdeéß漢 \u0085\x1c \n\t'sdmt12½²٣_-–.,!😀ª"
    texts = ODD + ["".join(random.choices(letters, k=50)) for _ in range(200)] + ["<|endoftext|>x<|endoftext|>", "-" * 3000, "it's we'll " * 5]
    got = {r.doc_id: r for r in bpe.encoding_report(frame(spark, texts), path).collect()}
    for i, e in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert got[i].n_tokens == len(e.ids) and got[i].ids_sha256 == hashlib.sha256(np.array(e.ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()


# --- shards

def test_shards_are_even_and_keep_copies_together(spark):
    texts = ODD[:9] + [prose(random.randint(1, 60)) for _ in range(600)] + ["copy " * 20] * 60 + ["hot " * 30] * 500
    rows = sharding.shard_report(frame(spark, texts)).collect()
    load, slots, homes = [0] * 16, [[] for _ in range(16)], {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(load) < 1.05 * min(load)
    assert all(len(s) == 1 for t, s in homes.items() if not t.startswith("hot"))  # the hot text alone exceeds a shard
    assert sharding.shard_report(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("ranges", [1, 64])
def test_copies_beside_a_hot_key_stay_together(spark, ranges):
    # Key 5000 holds a third of all bytes; every other key has three records.
    rows = [(i, i // 3, 1) for i in range(30000)] + [(30000 + i, 5000, 1) for i in range(15000)]
    records = spark.createDataFrame(rows, "id bigint, key bigint, size bigint")
    dealt = sharding.deal(records, 4, "id", F.col("key"), F.col("size"), {"of": F.col("key")}, ranges, drawn=2048)
    homes = {r.of: r.n for r in dealt.groupBy("of").agg(F.count_distinct("shard").alias("n")).collect()}
    assert homes.pop(5000) > 1 or ranges == 1
    assert set(homes.values()) == {1}


# --- quality

def test_held_out_documents_are_told_apart(spark):
    junk = lambda: random.choice([prose(50).upper().replace(" ", "!! "), prose(40).replace(" ", " | "), (random.choice(WORDS) + " ") * 60])
    texts = [prose(random.randint(20, 90)) if i % 3 else junk() for i in range(900)] + ODD[:4]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)], "doc_id bigint, quality int")
    rows = quality.quality_report(frame(spark, texts), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) > 0.97 * len(held)
    assert {r.score for r in quality.quality_report(frame(spark, ODD[:3]), labels.limit(0)).collect()} == {0.5}


def test_isotonic_pools_neighbours_out_of_order():
    assert quality.isotonic(np.array([1.0, 3, 2, 4]), np.array([1.0, 1, 3, 1])).tolist() == [1, 2.25, 2.25, 4]


# --- pages


# --- addresses

def test_longest_rule_decides_and_names_of_spam_hosts_teach(spark):
    hosts = [f"http://{w}.example.org/{i}" for i, w in enumerate(WORDS)] + [f"http://cheap-pills-{i}.example.org/" for i in range(60)]
    odd = ["https://WWW.example.com/en/1?x=/de/", "http://example.com/en/2", "http://example.com", "http://badexample.net/es/", None, "", "no/scheme"]
    pages = spark.createDataFrame(list(enumerate(odd + hosts)), "page_id bigint, url string")
    got = {r.page_id: r for r in urls.url_report(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/2", "example.com/en/"), ("example.com", "", None),
        ("badexample.net", "/es/", "net/es/"), ("", "", None), ("", "", None), ("", "", None)]
    assert [got[i].verdict for i in (0, 1, 3)] == ["allow", "block", "block"]
    verdicts = [got[i].verdict for i in range(7, len(got))]
    assert verdicts[:400].count("allow") > 390 and verdicts[400:].count("block") > 55


# --- chats

def test_events_fold_into_messages_and_render_reversibly(spark):
    events = [(1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", None, "lo"), (1, 0, 1, "delta", None, "lo"), (1, 1, 0, "delta", "assistant", "no"),
              (1, 1, 1, "regenerate", None, None), (1, 1, 3, "delta", None, "\\</s>"), (1, 1, 2, "delta", None, "<\\/s>[/OUT]"),
              (1, 2, 0, "edit", "tool", "a\nb"), (2, 0, 0, "seen", "user", "x"), (3, 0, 0, "edit", None, None)]
    log = spark.createDataFrame(events, "conv_id bigint, message int, seq int, kind string, role string, text string")
    folded = chat.fold_events(log)
    assert {(r.conv_id, r.message): (r.role, r.text) for r in folded.collect()} == {
        (1, 0): ("user", "Hello"), (1, 1): ("assistant", "<\\/s>[/OUT]\\</s>"), (1, 2): ("tool", "a\nb"), (3, 0): (None, "")}
    whole = "".join(r.rendered for r in chat.render(folded).where("conv_id = 1").orderBy("message").collect())
    assert chat.read_turns(whole) == [("user", "Hello"), ("assistant", "<\\/s>[/OUT]\\</s>"), ("tool", "a\nb")]
    digest = {r.conv_id: r for r in chat.chat_report(log).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"<\\/s>[/OUT]\\</s>").hexdigest() and digest[1].formatted_chars == len(whole)


def test_roles_of_any_form_come_back(spark):
    # Made-up roles with line ends, backslashes and the template's own marks.
    roles = ["a\nb", "a\\nb", "\\", "\n", "[INST]", "[\\INST]\n</s>", "x\\\n"]
    rows = spark.createDataFrame([(1, i, role, "said\n\\n") for i, role in enumerate(roles)], "conv_id bigint, message int, role string, text string")
    whole = "".join(r.rendered for r in chat.render(rows).orderBy("message").collect())
    assert chat.read_turns(whole) == [(role, "said\n\\n") for role in roles]


# --- vectors

@pytest.mark.parametrize("blocks", [None, (37 * 8, 11, 4096), (1 << 24, 65536, 9)])
def test_nearest_equal_a_full_search(spark, monkeypatch, blocks):
    if blocks:
        for name, value in zip(("CELLS", "QUERIES", "LEAST"), blocks):
            monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(1)
    vectors = [v.astype(np.float32).tolist() for v in rng.normal(size=(150, 8))] + [[1.0] * 8] * 50
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    rows = spark.createDataFrame([*enumerate(vectors + odd), *enumerate(vectors[:30])], "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 10 == 0, 7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    x = np.array(vectors, float)
    assert sorted(got) == list(range(0, 200, 10))
    for q, found in got.items():
        scores = (x * x[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:7]
        assert [(r, v) for r, v, _ in sorted(found)] == list(enumerate(want, 1))


def test_nothing_is_near_in_an_empty_table(spark):
    rows = spark.createDataFrame([], "vec_id bigint, embedding array<float>, score string")
    assert neighbours.nearest(rows, F.lit(True), 3).collect() == []


def test_blocks_use_all_cores_and_then_few_copies():
    assert neighbours._blocks(0, 0, 1, 8) == (1, 1)
    assert neighbours._blocks(10_000, 500, 64, 8) == (2, 1)
    assert neighbours._blocks(100_000, 5_000, 64, 8) == (8, 1)
    assert neighbours._blocks(100_000_000, 5_000_000, 64, 8) == (382, 77)
