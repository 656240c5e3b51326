"""Corpus jobs on small made-up documents, against brute force, exact round trips or held-out rows."""

import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from compare import assert_same
from hostlens.llm import (components, decontamination, exact_dedup, mixing, near_dedup, repeated_passages, secrets,
                          surrogates, token_ids, toxicity)
from hostlens.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ran", "to", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages, odd rows and a very long one."""
    rng = random.Random(5)
    texts = [_words(rng, rng.randint(1, 250)) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), texts[4] + " end", texts[5].replace(" ", "\n\t")]
    texts += [f"{_words(rng, 20)} {texts[6]} {_words(rng, 30)}", None, "", " \n ", "one", "ONE", "ab " * 400, _words(rng, 9000)]
    return [(i, t, "xx", f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(rows):
    con = duckdb.connect()
    con.register("documents", pa.table({"doc_id": [r[0] for r in rows], "text": pa.array([r[1] for r in rows], pa.string())}))
    con.register("benchmark", pa.table({"item_id": [1, 2, 3, 4, 5], "text": [
        " ".join(rows[6][1].split()[:30]), "not there", None, "One", " ".join(rows[7][1].split()[2:5])]}))
    return con


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups_match_sql_even_with_a_poor_hash(docs, tables):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    for content_hash in (F.md5, lambda text: F.md5(F.left(text, F.lit(1)))):
        found = exact_dedup.exact_groups(docs, "max", content_hash).select(*columns)
        assert_same(found, tables, exact_dedup.EXACT_DUPLICATES_SQL)


def test_leaks_match_sql(spark, docs, tables):
    items = spark.createDataFrame(tables.execute("SELECT * FROM benchmark").fetchall(), "item_id long, text string")
    leaked = decontamination.leaked_texts(docs, items)
    found = docs.withColumn("text_key", decontamination.text_key(F.col("text"))).join(leaked, "text_key").select(
        "doc_id", "item_id", "n_shared", "n_shingles", "containment")
    assert_same(found, tables, decontamination.BENCHMARK_LEAKS_SQL)
    clean = decontamination.without_leaks(docs.withColumn("text_key", F.lit(1)), items)
    assert clean.count() == docs.count() - found.select("doc_id").distinct().count()


@pytest.mark.parametrize("block_texts", [1024, 3])
def test_near_duplicates_match_all_pairs(spark, rows, block_texts):
    # One more group: texts that differ from a common one in a few words, linked closely, in chains or not at all.
    rng = random.Random(6)
    common = _words(rng, 120).split()
    rows = rows + [(1000 + k, " ".join(rng.choice("xyz") + w if rng.random() < k / 1500 else w for w in common), "xx", "s", 1)
                   for k in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", _fold(text))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_dedup.similar_documents(docs, 3, 85, block_texts).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_gather_no_table_in_one_process(docs, monkeypatch, capsys):
    write = near_dedup.written
    for module in (near_dedup, components):
        monkeypatch.setattr(module, "written", lambda df, label: (df.explain(), write(df, label))[1])
    near_dedup.without_near_duplicates(docs.select("doc_id", "text"), 3, 85).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for n, letters in ((0, 2), (1, 1), (300, 1), (400, 2), (400, 9)):
        data = rng.integers(97, 97 + letters, n).astype(np.uint8)
        text = data.tobytes()
        assert suffix_array(data, max(n, 1)).tolist() == sorted(range(n), key=lambda i: text[i:])


@pytest.mark.parametrize("bucket_bytes", [repeated_passages.BUCKET_BYTES, 1])
def test_repeated_passages_match_brute_force(docs, rows, bucket_bytes):
    size, seen = 60, {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for text in texts.values():
        for k in range(len(text) - size + 1):
            seen[text[k:k + size]] = seen.get(text[k:k + size], 0) + 1
    want = set()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - size + 1):
            if seen[text[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        want.add((i, len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(text, gone) if not g)))
    found = repeated_passages.without_repeats(docs, size, bucket_bytes).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_packed_ids_come_back():
    rng = np.random.default_rng(2)
    for n in (0, 1, 61, 5000):
        ids = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 64, n, dtype=np.uint64)
        ids[::7] = 2**64 - 1
        assert (token_ids.unpack(token_ids.pack(ids)) == ids).all()


def test_token_files_hold_the_tokenizers_ids(docs, rows):
    tokenizer, texts, start = Tokenizer.from_file(TOKENIZER), {r[0]: r[1] or "" for r in rows}, 0
    for r in token_ids.encoded(docs, TOKENIZER).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += r.n_tokens


def test_mixture_keeps_all_and_respects_the_limit(docs):
    mixed = mixing.mix(docs, max_repeats=1.5, block_rows=10)
    assert mixed.select("doc_id").distinct().count() == docs.count()
    shares = mixing.source_totals(docs).alias("a").join(mixing.source_totals(mixed).alias("b"), F.expr("a.source <=> b.source"))
    assert all(1 <= r[0] <= 1.8 for r in shares.select(F.expr("b.n_tokens / a.n_tokens")).collect())


def test_toxic_words_are_learnt_and_marked(spark):
    rng = random.Random(3)  # the insult is invented for the test
    texts = [_words(rng, 40) for _ in range(200)]
    labelled = [(t.replace(" ", " zurk ", 3) if k % 4 == 0 else t, int(k % 4 == 0)) for k, t in enumerate(texts)]
    model = toxicity.learn(*map(list, zip(*labelled[:150])))
    held = spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(labelled[150:])] + [(98, None, 0), (99, "", 0)],
                                 "doc_id long, text string, toxicity int")
    truth = {k: y for k, (_, y) in enumerate(labelled[150:])} | {98: 0, 99: 0}
    for r in toxicity.scored(held, model).collect():
        assert (r.toxicity >= 0.5) == truth[r.doc_id]
        assert all(r.text[s.start:s.end] == "zurk" for s in r.toxic_spans)


def test_toxic_words_are_known_by_their_beginning(spark):
    rng = random.Random(6)  # the insult and its endings are invented for the test; no form of it comes twice
    texts = [_words(rng, 40) for _ in range(400)]
    labelled = [(t.replace(" ", f" zurkel{_words(rng, 1)}{k} ", 1) if k % 4 == 0 else t, int(k % 4 == 0)) for k, t in enumerate(texts)]
    model = toxicity.learn(*map(list, zip(*labelled[:300])))
    held = spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(labelled[300:])], "doc_id long, text string, toxic int")
    for r in toxicity.scored(held, model).collect():
        assert (r.toxicity >= 0.5) == r.toxic
        assert all(r.text[s.start:s.end].startswith("zurkel") for s in r.toxic_spans)


def test_rare_toxic_labels_are_enough(spark):
    rng = random.Random(9)  # texts and insult are invented for the test; one in a hundred is toxic
    rows = [(k, _words(rng, 15) + (" zurk " + _words(rng, 3) if k % 100 == 0 else ""), int(k % 100 == 0)) for k in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_from(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.col("doc_id") < 6000, sample_docs=400)
    held = toxicity.scored(docs.where("doc_id >= 6000"), model).collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in held)


def test_secrets_keep_every_pattern_match(spark):
    # Made-up credentials.
    texts = ['é token = "abcdefgh12" x', "password: short", "AKIA" + "Q7" * 8, "f" * 32 + " g", None, "", "plain words only"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.secret_spans(docs, secrets.learn_from(docs)).collect():
        spans = [(s.start, secrets.KINDS.index(s.kind), s.end) for s in r.spans]
        assert set(secrets.pattern_spans(texts[r.doc_id] or "")) <= set(spans)


def test_surrogates_keep_format_and_identity(spark):
    # Made-up people and numbers.
    text = "Call +1 (556) 555-7508 or (556) 555-7508, Mrs. Anna Smith. a.b@mail.example.com 4111111111111111 10.2.3.4"
    docs = spark.createDataFrame([(1, text), (2, "10.2.3.4"), (3, None), (4, "nothing")], "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "key").collect()}
    shape = lambda t: re.sub(r"\d+", "0", re.sub(r"(?<=\()\d{3}", "0", t))
    assert new[3] is None and new[4] == "nothing" and new[1].endswith(new[2]) and new[2] != "10.2.3.4"
    assert len(set(re.findall(r"\(\d{3}\) \d{3}-\d{4}", new[1]))) == 1 and "Mrs. " in new[1] and "Anna Smith" not in new[1]
    assert shape(new[1]).count("0") == shape(text).count("0")


def test_phone_numbers_are_found_in_all_notations(spark):
    # Made-up numbers.
    phones = ["555-123-4567", "+1 555 123 4567", "(555) 123 4567", "555.123.4567", "1-555-123-4567", "+1 (555) 123-4567", "+49 30 1234567",
              "+49 (0)30 1234567", "030 1234567", "(030) 1234567", "030/1234567", "06 12 34 56 78", "+33 6 12 34 56 78", "+4930123456",
              "(017) 555-7713", "+1 (017) 555-7713"]
    others = ["2023-01-02 10:30", "01.02.2023 10:30", "01/02/2023", "02-03-2023", "1234567", "1,234,567.89", "0.123456789", "2019-2023",
              "1234567890", "12 345 678", "978-0-306-40615-7", "+5 points"]
    docs = spark.createDataFrame([(k, f"at {t}, then") for k, t in enumerate(phones + others)], "doc_id long, text string")
    new = [r.text[3:-6] for r in sorted(surrogates.with_surrogates(docs, "key").collect())]
    assert [t for t, n in zip(phones, new) if n == t or re.sub(r"\d", "0", n) != re.sub(r"\d", "0", t)] == []
    assert new[len(phones):] == others
    national = [re.sub(r"\D", "", n) for n in new]
    assert len({n[-10:] for n in national[:6]}) == 1 and len({n[-9:] for n in national[6:11]}) == 1 and national[11][-9:] == national[12][-9:]
    assert national[14] == national[15][-10:]


def test_found_names_are_replaced_whole_and_everywhere_in_a_document(spark):
    # Made-up people.
    texts = ["Mr John McDonald-Jones came. John McDonald-Jones left, and Mr McDonald-Jones's dog, too.", "Dr. O'Brien and Frau Łucja Żak, Żak again",
             "Mr Иван Петров, Петров", "Smith and John stay"] + [f"Mrs {g} Li" for g in ("Ada", "Bea", "Cleo", "Dora", "Edda", "Fee", "Gry", "Hedda", "Ida", "Jo", "Kim", "Lea")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(surrogates.with_surrogates(docs, "key").collect())
    new = [r.text for r in rows]
    given, family = re.fullmatch(r"Mr (\S+) (\S+) came\. \1 \2 left, and Mr \2's dog, too\.", new[0]).groups()
    assert not re.search("John|Mc|Donald|Jones", new[0]) and re.fullmatch("[A-Z][a-z][A-Z][a-z]{5}-[A-Z][a-z]{4}", family)
    assert not re.search("Brien|Łucja|Żak|Иван|Петров", " ".join(new)) and new[3] == texts[3]
    assert len(set(new[4:])) == 12 and [r["__n_replaced"] for r in rows[:4]] == [3, 3, 2, 0]


def test_surrogates_keep_the_script_and_never_run_out(spark):
    # Made-up people and addresses. Every address of one letter or digit is taken, so their surrogates must be longer.
    names = ["Mr Иван Петров", "Mrs Ελένη Παππά", "Mr 山田", "Mrs Anna Smith", "Mr David Stone", "Mrs Emma Stone"]
    taken = [f"{a}@{b}.com" for a in range(10) for b in range(10)]
    docs = spark.createDataFrame(list(enumerate(names + taken)), "doc_id long, text string")
    new = [r.text for r in sorted(surrogates.with_surrogates(docs, "key").collect())]
    assert re.fullmatch("Mr [А-Я][а-я]{3,} [А-Я][а-я]{5,}", new[0]) and re.fullmatch("Mrs [Α-Ω][α-ω]+ [Α-Ω][α-ω]+", new[1])
    assert re.fullmatch("Mr [\u4e00-\u9fff]{2,}", new[2])
    assert not any(set(a.split()[1:]) & set(b.split()[1:]) for a, b in zip(names, new))
    assert len(set(new)) == len(new) and not set(new) & set(taken)
