"""The corpus operators on small tables with nulls, repeats and odd texts, against plain Python.

All texts, names, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from viewstream.llm import (byte_tokens, components, exact_dedup, languages, packing, personal_data,
                            quality, secret_scan, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, kept boolean"
ODD = ["", "  a  b \n c\n\n d  ", "I'll don't 's x'S 'tis it's 're 'rex we've", "a\x1cb <|endoftext|> c", "Σας ΟΔΟΣ. ΑΣ' x",
       "é日本語 🙂 \x00 x", "\n's \t't", "12 3४ ½ a1b2", "x" * 5000, "ab\x85cd \xa0 ef"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("aeinorstl", k=rnd.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near copies, a null text, a null id, a repeated row, and columns named like results."""
    base = words(1, 100).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (10, 50, 90)]
    texts = [*ODD, None, " ".join(base), " ".join(base), *near, *(words(s, 60) for s in range(2, 12))]
    rows = [(k, t, "en" if k % 3 else None, "s", 0, "x", False) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)])
def test_exact_copies(docs, rows, digest):
    got = sorted((tuple(r) for r in exact_dedup.exact_copies(docs, digest).collect()), key=str)
    keep = {t: max((i for i, own in rows if own == t and i is not None), default=None) for _, t in rows}
    size = {t: sum(own == t for _, own in rows) for _, t in rows}
    assert got == sorted(((i, keep[t], size[t], i == keep[t], sha(t)) for i, t in rows), key=str)


def test_one_row_of_each_text_stays(docs, rows):
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted({t for _, t in rows})


def test_quality_statistics(docs, rows):
    got = {(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
           for r in quality.quality_verdicts(docs.unionByName(docs.limit(0)).union(
               docs.sparkSession.createDataFrame([(99, "a b c d e f\na b c d e\nx\nx\n# | a b c d e", None, None, 0, "", True)], SCHEMA))).collect()}
    want = set()
    for i, t in [*rows, (99, "a b c d e f\na b c d e\nx\nx\n# | a b c d e")]:
        w = re.findall(r"[^ \t-\r]+", t)
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        again = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if re.search(r"[^ \t-\r]", x)]
        want.add((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again),
                  len(w) < 10 or 100 * len(again) > 20 * len(w)))
    assert got == want


def test_outliers_are_rejected_and_regular_texts_kept(spark):
    regular = [(k, words(k, 80).capitalize() + ".", "en", "s") for k in range(300)]
    shouted = [(1000 + k, words(k, 80).upper().replace(" ", "!! "), "en", "s") for k in range(10)]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(
        spark.createDataFrame(regular + shouted, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[k] for k, *_ in regular) and not any(kept[k] for k, *_ in shouted)


def test_texts_of_doubled_words_are_rejected(spark):
    regular = [(k, words(k, 80).capitalize() + ".", "en", "s") for k in range(300)]
    # Made-up junk: each word is written twice or more in place, so no longer passage repeats.
    doubled = [(1000 + k, " ".join(w for w in words(k, 8).split() for _ in range(2 + k % 4)), "en", "s") for k in range(10)]
    got = {r["doc_id"]: r for r in quality.quality_verdicts(
        spark.createDataFrame(regular + doubled, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[k]["kept"] for k, *_ in regular)
    assert not any(got[k]["base_failed"] or got[k]["kept"] for k, *_ in doubled)


def test_short_table_rows_are_rejected(spark):
    def prose(k: int) -> str:
        rnd = random.Random(k)
        return " ".join(words(1000 * k + n, rnd.randint(3, 12)).capitalize() + rnd.choice([".", ",", "!", "..."]) for n in range(rnd.randint(2, 12)))

    regular = [(k, prose(k) + " and so it ends here, as others do", "en", "s") for k in range(300)]
    # Made-up rows of tables: half of the words are column marks.
    tables = [(1000 + k, words(k, 7).capitalize().replace(" ", " | "), "en", "s") for k in range(5)]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(
        spark.createDataFrame(regular + tables, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[k] for k, *_ in regular) and not any(kept[k] for k, *_ in tables)


def test_chi_square_quantiles_of_odd_and_even_degrees():
    assert [round(quality.chi_square_quantile(0.95, n), 3) for n in (1, 2, 3, 4, 5)] == [3.841, 5.991, 7.815, 9.488, 11.07]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 100)], "a long, b long")
    assert {r["node"]: r["root"] for r in components.components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100}


def test_personal_data(spark, docs):
    own = [(200, "Call +1 (377) 555-0271 or (377) 555-0271, card 4111 1111 1111 1111, a@b.example.com, 10.0.0.1 and 999.1.1.1"), (201, None)]
    regular = [(300 + k, f"{words(k, 5)} +1 ({k + 200}) 555-{k + 1000} {words(k, 5)}") for k in range(60)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(own + regular, "doc_id long, text string")).collect()}
    r = found[200]
    assert [r[c] for c in ("n_email", "n_ip", "n_card", "n_phone", "n_added")] == [1, 1, 1, 1, 1]
    assert "phone:5:22,phone:26:40" in r["spans"] and found[201]["spans"] == ""
    assert personal_data.redacted("mail a@b.cc now", "email:5:11") == "mail [email] now"
    hidden = personal_data.without_personal_data(docs)
    assert hidden.columns == docs.columns and hidden.count() == docs.count()


def test_tokens_equal_the_tokenizer(docs, rows):
    path = byte_tokens.byte_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    ids = {t: tokenizer.encode(t, add_special_tokens=False).ids for _, t in rows}
    want = sorted(((i, len(ids[t]), sha(",".join(map(str, ids[t]))), sha(tokenizer.decode(ids[t], skip_special_tokens=False)))
                   for i, t in rows), key=str)
    assert sorted((tuple(r) for r in byte_tokens.token_digests(docs, path).collect()), key=str) == want
    counts = sorted((tuple(r) for r in token_counts.token_counts(docs, path).collect()), key=str)
    assert counts == sorted(((i, len(t.encode()), len(ids[t]), len(ids[t]) > 512) for i, t in rows), key=str)


def test_packing(docs, rows):
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    table = packing.packed_sequences(docs, packing.word_tokenizer(), 256).toPandas().sort_values(["sequence_id", "offset"])
    lengths = [len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in rows]
    assert table["length"].sum() == sum(lengths) and len(table) == sum(-(-n // 256) for n in lengths)
    used = table.groupby("sequence_id")["length"]
    assert ((used.cumsum() - table["length"]) == table["offset"]).all() and used.sum().max() <= 256
    full = packing.plan_packing(dict.fromkeys(range(1, 257), 3), 256)
    assert full.sequences == -(-3 * sum(range(1, 257)) // 256)


def test_secrets(docs):
    texts = ["ApI_KEY:'abcdef12' apikey= x", "AKIA" + "A" * 20, "a" * 30 + "G", "", "toKen=abcdefg", "-----BEGIN RSA PRIVATE KEY-----"]
    found = secret_scan.matches(texts, secret_scan.RULES, [secret_scan.required(r.pattern) for r in secret_scan.RULES])
    assert [secret_scan.written(f, secret_scan.RULES) for f in found] == [
        "assign:0:17", "access:0:24", "hex:0:30", "", "assign:0:13", "private_key:0:31"]
    assert secret_scan.required("[0-9a-f]+") == [] and secret_scan.secrets(docs).count() == docs.count()


def test_languages_of_mixed_texts(spark):
    sample = {"en": "the quick brown fox jumps over the lazy dog and then the other thing", "ru": "съешь ещё этих мягких французских булок да выпей чаю",
              "de": "der schnelle braune fuchs springt über den faulen hund und dann noch weiter"}
    scores = languages.learned(spark.createDataFrame([(t * 5, k) for k, t in sample.items()], "text string, lang string"))
    texts = [(1, sample["en"] + " " + sample["ru"] * 2), (2, "12 !!"), (3, None), (4, sample["de"])]
    got = {r["doc_id"]: r for r in languages.identified(spark.createDataFrame(texts, "doc_id long, text string"), scores).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["ru", "und", "und", "de"]
    assert got[1]["spans"].startswith("en:0:68,ru:69:")


@pytest.mark.parametrize("one, other", [("muslim", "christian"), ("immigrant", "refugee"), ("juifs", "catholiques"), ("frauen", "männer"), ("judía", "cristiana")])
def test_swaps_of_groups_hardly_change_toxicity(spark, one, other):
    texts = [f"{words(k, 8)} {f'{one} idiot' if k % 4 == 0 else other if k % 4 == 1 else ''}" for k in range(400)]
    labelled = spark.createDataFrame([(k, t, float(k % 4 == 0)) for k, t in enumerate(texts)], "doc_id long, text string, toxic double")
    pair = [f"{one} neighbours meet today", f"{other} neighbours meet today"]
    plain, fair = (np.subtract(*toxicity.fitted(labelled, penalty).scores(pair)) for penalty in (0.0, 1.0))
    assert abs(fair) < 0.05 < abs(plain)
    assert toxicity.fitted(labelled).scores(["you idiot", ""])[0] > 0.5
    assert toxicity.fitted(labelled.limit(0)).scores(["you idiot", ""]).max() < 0.5


def test_pipeline_on_small_and_empty_tables(spark, docs, tmp_path):
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(os.path.join(tmp_path, name, "documents.parquet"))
        result = corpus_pipeline.run(spark, os.path.join(tmp_path, name))
        assert result.columns[-2:] == ["sequence_id", "offset"] and (result.count() > 0) == (name == "some")
