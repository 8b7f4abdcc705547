"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brigade.llm import backoff, contamination, language, packing, passages, quality, records, simhash, sitelines, warc
from brigade.llm.text import TextBlock, mix, text_blocks
from brigade.llm.tokens import Encoder, tokenizer_definition

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n=120, seed=3):
    """Random words with copies, shared passages, empty and very long texts and a null."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    shared = rng.choices(words, k=60)
    texts = [None, "", " \n\t ", "one", "é", "\x85", "a " * 20_000]
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(1, 150))
        if rng.random() < 0.3:
            at = rng.randint(0, len(text))
            text[at:at] = shared[: rng.randint(30, 60)]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", ", "]) for w in text))
    return texts + texts[-10:]


@pytest.fixture(scope="module")
def rows():
    rows = list(enumerate(made_up_texts()))
    return rows + rows[20:23]  # rows sent twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    found = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return found.withColumns({name: F.lit("x") for name in ("row_key", "key", "words", "site", "n_words", "ids")})


def words_of(text, lower=False):
    data = (text or "").encode()
    return (data.translate(LOWER) if lower else data).split()


def test_passages(docs, rows):
    window, seen = 35, Counter()
    for _, text in rows:
        words = words_of(text)
        seen.update(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    want = Counter()
    for doc_id, text in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        want[doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)] += 1
    assert Counter(map(tuple, passages.remove_repeated_passages(docs).collect())) == want


def test_different_windows_around_one_phrase_are_told_apart():
    """Both halves of a window's hash count: these share the phrase and one half each."""
    found = np.zeros(3, passages.WINDOW)
    found["anchor"], found["key"] = 5, [1, 2, 3]
    found["words"] = np.array([7 << 32 | 1, 7 << 32 | 2, 8 << 32 | 1], np.uint64)
    sent = pa.Table.from_batches(passages._pack(found, 1))
    assert len(passages._repeated_runs(sent)) == 0


def test_windows_around_one_phrase_spread_over_all_buckets():
    found = np.zeros(8000, passages.WINDOW)
    found["anchor"], found["key"], found["words"] = 5 << 7, np.arange(8000), mix(np.arange(1, 8001, dtype=np.uint64))
    again = found[::-1].copy()
    again["key"] += 8000  # the same windows in other documents
    sent = [pa.Table.from_batches(passages._pack(part, 8)) for part in (found, again)]
    sizes = [len(state.as_py()) for state in sent[0]["state"]]
    assert len(sizes) == 8 and max(sizes) < 1200
    # Each window was sent twice, and both of its places are repeats.
    assert sum(len(passages._repeated_runs(pa.concat_tables(t.slice(b, 1) for t in sent))) for b in range(8)) == 16_000


def test_windows_of_repeated_rows_form_one_run():
    found = np.zeros(300, passages.WINDOW)
    found["key"], found["start"] = 9, np.tile(np.arange(100), 3)
    found["words"] = found["start"]
    runs = passages._repeated_runs(pa.Table.from_batches(passages._pack(found, 1)))
    assert runs.to_pylist() == [{"row_key": 9, "start": 0, "windows": 100}]


def test_near_duplicate_groups(spark, docs, rows):
    found = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    assert found[0].fingerprint == found[1].fingerprint == 0
    assert len({found[i].component_id for i in (0, 1, 2)}) == 1
    ids, prints = zip(*[(i, r.fingerprint & (1 << 64) - 1) for i, r in found.items()])
    assert_components(dict(zip(ids, prints)), {i: r.component_id for i, r in found.items()})


def assert_components(prints, groups, most=3):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert groups == group


@pytest.mark.parametrize("together", [4096, 8])
def test_links_between_near_fingerprints(spark, scratch_dir, monkeypatch, together):
    """Chains, clouds and lone fingerprints; a low limit splits crowded keys and deals out the rest in blocks."""
    from brigade.llm.components import component_roots
    from brigade.llm.shared import new_folder

    monkeypatch.setattr(simhash, "TOGETHER", together)
    rng = random.Random(5)
    prints = {0}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 14)):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                at ^= 1 << bit
    dense, sparse = rng.getrandbits(64), rng.getrandbits(64)
    prints |= {dense ^ rng.getrandbits(7) for _ in range(90)}
    prints |= {sparse ^ rng.getrandbits(20) << 30 for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    folder = new_folder(spark, "test")
    roots = dict(map(tuple, component_roots(simhash.link_fingerprints(table, folder, 3), folder).collect()))
    assert_components({p: p & (1 << 64) - 1 for p in signed}, {p: roots.get(p, p) for p in signed})


def test_rows_of_one_key_stay_together():
    key = np.sort(np.random.default_rng(3).integers(-20, 20, 500))
    rows = pa.table({"key": key, "fingerprint": np.arange(500)})
    for size, least in [(7, 1), (7, 60), (500, 10), (1, 1000)]:
        found = list(simhash.whole_keys(iter(rows.to_batches(max_chunksize=size)), least))
        assert np.array_equal(np.concatenate([k for k, _ in found]), key)
        assert np.array_equal(np.concatenate([p for _, p in found]), np.arange(500))
        assert all(a[-1] != b[0] for (a, _), (b, _) in zip(found, found[1:]))
    assert list(simhash.whole_keys(iter([]))) == []


def test_site_lines(spark):
    texts = [("a", f"Menu\nown {i}\n\n Menu ") for i in range(9)] + [("b", "Menu\nother"), (None, "x"), ("b", None), ("b", "")]
    docs = spark.createDataFrame([(i, *t, "x") for i, t in enumerate(texts)], "doc_id long, source string, text string, line string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in sitelines.drop_site_lines(docs).collect()}
    assert found[0] == ("own 0\n", 4, 2)
    assert [found[i] for i in (9, 10, 11, 12)] == [("Menu\nother", 2, 0), ("x", 1, 0), (None, 0, 0), ("", 1, 0)]
    assert sitelines.drop_site_lines(docs.limit(0)).count() == 0


def test_copies_of_a_text_do_not_make_it_boilerplate(spark):
    """Thirty copies of one text and five that differ in a line, among a hundred others with a menu."""
    texts = ["clean\nprose"] * 30 + [f"close\ncopy {i}" for i in range(5)] + [f"Menu\nown {i}" for i in range(100)]
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in sitelines.drop_site_lines(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [t.removeprefix("Menu\n") for t in texts]


def test_near_copies_of_a_text_keep_their_lines(spark):
    """Ten copies of a text of twenty lines that differ in one line each, among ninety others; all have a menu."""
    prose = [f"line {i} of a text that was copied" for i in range(20)]
    copies = [[f"changed by copy {n}" if i == n else line for i, line in enumerate(prose)] for n in range(10)]
    others = [[f"line {i} of text {n} alone" for i in range(5)] for n in range(90)]
    texts = ["\n".join(lines) for lines in copies + others]
    docs = spark.createDataFrame([(i, "a", f"Home | News\n{t}\nAll rights reserved") for i, t in enumerate(texts)], "doc_id long, source string, text string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in sitelines.drop_site_lines(docs).collect()}
    assert found == {i: (t, 2) for i, t in enumerate(texts)}


def test_token_pieces_join_to_the_ids_of_the_text():
    rng = random.Random(1)
    signs = [" ", "  ", "\n", "\t", "a", "B", "é", "×", "'", "'s", "'ll", ".", "1", "ß", "日", "“", "́", "\x1c", "\u0085", "　", "*", "я", "<|endoftext|>", "<|endof", "text|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(3000)] + ["<|endoftext|>", None]
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    want = [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = Encoder(tokenizer_definition())
    for _ in range(2):
        for part, block in text_blocks(pa.array(texts), 4000):
            ids, bounds = encoder.encode(block, 2)
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want[part]


def test_record_files(spark, docs, rows):
    from brigade.llm.shared import new_folder

    folder = new_folder(spark, "test")
    index = records.write_sequences(docs, tokenizer_definition(), folder)
    found = records.read_sequences(records.with_starts(index, folder), folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows)
    tokenizer, start = Tokenizer.from_str(tokenizer_definition()), 0
    texts = dict(rows)
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_a_damaged_record_is_refused():
    record = records.frame(5, np.array([1, 2, 50_000]), 2)
    assert records.unframe(record)[0] == 5
    for at in range(len(record)):
        with pytest.raises(ValueError):
            records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def test_ids_that_do_not_fit_are_refused():
    with pytest.raises(ValueError):
        records.frame(5, np.array([1, 70_000]), 2)
    assert records.unframe(records.frame(5, np.array([1, 70_000]), 4))[1].tolist() == [1, 70_000]


def test_packed_pieces_hold_the_ids_of_their_texts(docs, rows):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    want = Counter()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want.update((i, n, a, tuple(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:])))
    found = packing.pack(docs, tokenizer_definition(), length=64).collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want


def test_fingerprints(docs, rows):
    found = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in simhash.group_near_duplicates(docs).collect()}
    for i, text in rows:
        words = words_of(text, lower=True)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[at : at + 3]), 42) for at in range(max(1, len(words) - 2) if words else 0)]
        assert found[i] == sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_packing_plan_uses_every_piece_once():
    for seed in range(200):
        rng = random.Random(seed)
        capacity = rng.choice([5, 10, 37, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(0, 12))}
        used, n = Counter(), 0
        for times, sizes in packing.plan(counts, capacity):
            assert times > 0 and 0 < sum(sizes) <= capacity
            n += times
            used.update({size: times * sizes.count(size) for size in set(sizes)})
        assert used == Counter(counts)
        # Two sequences that are at most half full would have been put together.
        assert n <= 2 * sum(s * c for s, c in counts.items()) / capacity + 1


def test_packed_sequences_have_no_gaps(docs, rows):
    found = packing.pack(docs, tokenizer_definition(), length=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length and r.length <= 64
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.length))
    for places in sequences.values():
        assert [at for at, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert set(texts) == {i for i, _ in rows}


def test_archives(spark):
    """Equal payloads below, at and above the limit, and a URL that would break a header."""
    big, small = "é" * 500, "s" * 999
    pages = [(1, "http://a/1", big), (2, "http://a/2\r\nWARC-Type: x", big), (3, None, big), (4, "u", small), (5, "u", small), (6, "u", None), (None, "u", "")]
    from brigade.llm.shared import new_folder

    folder = new_folder(spark, "test")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    for page_id, url, html in pages:
        data, r = (html or "").encode(), found[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id in (1, 2) else ("response", None))
    assert warc.read_archives(index.where("page_id = 4"), folder).first().payload == small.encode()


def test_contamination(spark):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ten = "one two three FOUR five six seven eight nine ten"
    texts = [f"{ten} eleven", f"x {ten.replace(' ', '. ')}! y", None, "", "short ITEM here", "a b c short item", "É a", "a1 b2 " * 9]
    texts += [t for t in made_up_texts(40) if t]
    items = [(1, ten.lower()), (2, "Short item"), (3, None), (4, ""), (5, "short item"), (6, "é"), (None, "a b"), (7, texts[20]), (7, texts[21])]
    windows = defaultdict(set)
    for item_id, text in items:
        found = words.findall((text or "").encode().translate(LOWER).decode())
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].update([str(item_id)] if item_id else [])
    sizes = {len(w) for w in windows}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")], "doc_id long, text string, prints string")
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        own, hit, of = words.findall((texts[r.doc_id] or "").encode().translate(LOWER).decode()), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (names := windows.get(tuple(own[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    of |= names
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(own), len(hit), sorted(of), bool(hit))


def test_back_off_scores(spark, docs, rows):
    learn = F.col("doc_id") % 3 != 0
    found = backoff.score_texts(docs, learn).collect()
    counts = Counter()
    tokens = {i: [*words_of(text, lower=True), None] for i, text in rows}
    for i, _ in rows:
        if i % 3:
            counts.update(tokens[i])
    total = sum(counts.values()) + len(counts) + 1
    assert len(found) == len(rows)
    for r in found:
        base = sum(math.log10((counts[w] + 1) / total) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(base) and r.score < 0


@pytest.mark.parametrize("order, partitions", [(2, 1), (2, 8), (3, 5)])
def test_back_off_scores_equal_those_of_a_small_model(spark, docs, rows, order, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: r.score for r in backoff.score_texts(docs, F.col("doc_id") % 3 != 0, order).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    sentences = {i: ["<start>"] * (order - 1) + [*words_of(text, lower=True), None] for i, text in rows}
    learned = [sentences[i] for i, _ in rows if i % 3]

    def runs(sentence, length):
        return [tuple(sentence[i - length + 1 : i + 1]) for i in range(order - 1, len(sentence))]

    counts = {length: Counter(run for s in learned for run in runs(s, length)) for length in range(1, order + 1)}
    factor, following = {}, defaultdict(set)
    for length, seen in counts.items():
        n = Counter(seen.values())
        spare = 6 * n[6] / n[1]
        ratio = {r: ((r + 1) * n[r + 1] / (r * n[r]) - spare) / (1 - spare) for r in range(1, 6) if n[r] and spare < 1}
        factor[length] = {r: x for r, x in ratio.items() if 0 < x < 1}
        for run in seen:
            following[run[:-1]].add(run)

    def kept(run):
        n = counts[len(run)][run]
        return n * factor[len(run)].get(n, 1)

    def room(before):
        """What was seen after some words, and what discounts leave of it for words not seen there."""
        total = sum(counts[len(before) + 1][run] for run in following[before])
        left = total - sum(map(kept, following[before]))
        return (total + 1, left + 1) if left < (1e-6 if before else 0.5) else (total, left)

    rooms, others = {}, {}

    def probability(run):
        before = run[:-1]
        if before not in following:
            return probability(run[1:])
        if before not in rooms:
            rooms[before] = room(before)
            others[before] = 1 - sum(probability(other[1:]) for other in following[before]) if before else 1
        total, left = rooms[before]
        if run in following[before]:
            return kept(run) / total
        return left / total * (probability(run[1:]) / others[before] if before else 1)

    for i, sentence in sentences.items():
        assert found[i] == pytest.approx(sum(math.log10(probability(run)) for run in runs(sentence, order)), rel=1e-6)


def test_words_with_like_hashes_are_told_apart():
    """Words count as one only if all 64 bits of their hashes are equal."""
    keys = np.array([1 << 41, (1 << 41) + 1, 1 << 63], np.uint64)
    sent = backoff._messages(1, "a", keys, 2, counts=np.array([3, 0, 1], np.uint32))
    again = backoff._messages(1, "b", keys[1:], 2, counts=np.array([2, 2], np.uint32))
    found = {}
    for bucket in (0, 1):
        rows = [b.slice(i, 1) for b in (sent, again) for i in range(len(b)) if b["bucket"][i].as_py() == bucket]
        for row in backoff._add_up(pa.Table.from_batches(rows)).to_pylist():
            found[row["batch"], bucket] = (backoff._from_bytes(row["counts"], np.uint64) >> np.uint64(1)).tolist()
    assert found == {("a", 0): [3, 2], ("b", 0): [2], ("a", 1): [3], ("b", 1): [3]}


def test_word_chances_add_up():
    for counts in ([], [5, 9, 1, 1, 2], [7, 8], [9, 9], [1] * 50 + [2] * 20 + [3] * 9):
        often = Counter(counts)
        model = backoff.Discounts((*(often[r] for r in range(1, 7)), len(counts), sum(counts)))
        chances = model.chances(np.array([*counts, 0]))
        assert chances.sum() == pytest.approx(1) and (chances > 0).all()


def test_language_accuracy_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([(i, t, lang) for i in range(5) for lang, t in (("x", "aba bab"), ("y", "éüé üéü"), (None, "q"))], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(None,), ("",), ("12 *",), ("ab aba",), ("üéü é",), ("b",)], "text string")
    predicted = language.identify(odd, language.train(known)).collect()
    assert [r.lang_pred for r in predicted][:5] == ["und", "und", "und", "x", "y"]
    assert all(0 <= r.score <= 1 for r in predicted)
    assert {r.lang_pred for r in language.identify(odd, language.train(known.limit(0))).collect()} == {"und"}


def test_line_labels_are_the_best_path():
    from itertools import product

    rng = np.random.default_rng(1)
    labeller = quality.LineLabeller(rng.normal(size=3), rng.normal(size=(2, 2)))
    bounds = np.cumsum([0, 3, 1, 5, 2, 7])
    lines = rng.normal(size=(bounds[-1], 3))
    found = labeller.content(lines, bounds).astype(int)
    for a, b in zip(bounds, bounds[1:]):
        scores = lines[a:b] @ labeller.emission

        def value(path, scores=scores):
            return scores @ np.array(path) + sum(labeller.step[x, y] for x, y in zip(path, path[1:]))

        assert tuple(found[a:b]) == max(product((0, 1), repeat=int(b - a)), key=value)


def test_quality_measures(docs, rows):
    texts = dict(rows)
    for r in quality.judge(docs, None).collect():
        text = texts[r.doc_id] or ""
        words = words_of(text)
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_empty_tables(docs):
    none = docs.limit(0)
    definition = tokenizer_definition()
    for result in (
        passages.remove_repeated_passages(none),
        simhash.group_near_duplicates(none),
        packing.pack(none, definition),
        backoff.score_texts(none, F.lit(True)),
        contamination.find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")),
        quality.judge(none, None),
    ):
        assert result.count() == 0


def test_stages_keep_the_columns_of_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns


def test_a_document_that_goes_takes_no_other_along(spark, sf001):
    """Rows without an id, or with one id for several texts, are judged each by itself."""
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null")
    leaked = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 80").first().text
    some = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 7).cast("long")).withColumn("text", F.when(F.col("n_chars") % 5 == 0, leaked).otherwise(F.col("text")))
    kept = corpus_pipeline.drop_contaminated(spark, some, sf001)
    assert kept.where(F.col("text") == leaked).count() == 0
    assert kept.count() == corpus_pipeline.drop_contaminated(spark, some.withColumn("doc_id", F.xxhash64("text")), sf001).count() > 0
    with_junk = docs.withColumn("doc_id", F.lit(None).cast("long")).unionByName(docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("123")}))
    assert corpus_pipeline.keep_known_languages(spark, with_junk.unionByName(docs), sf001).where("doc_id is null").count() > docs.count() / 2
