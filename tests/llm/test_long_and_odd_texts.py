"""Texts without letters, with letters that grow in lower case, and very long ones. All names and keys are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from viewstream.llm import languages, personal_data, secret_scan
from viewstream.llm.letters import Words


def test_marks_make_no_words():
    words = Words(["❤️ 123 ́", "été x", "́a"])
    assert list(zip(words.text.tolist(), words.begin.tolist(), words.end.tolist())) == [(1, 9, 14), (1, 15, 16), (2, 17, 19)]


def test_texts_without_letters_have_no_language(spark):
    rows = [(k, text) for k, text in enumerate(["the house is here", "❤️ 123", "1 2 3", None, "", "das haus ist hier"])]
    learned = languages.learned(spark.createDataFrame([("the house is here and there", "en"), ("das haus ist hier und dort", "de")],
                                                      "text string, lang string"))
    got = {r["doc_id"]: r["lang_pred"] for r in languages.identified(
        spark.createDataFrame([*rows, rows[1], rows[0]], "doc_id long, text string"), learned).collect()}
    assert got == {0: "en", 1: "und", 2: "und", 3: "und", 4: "und", 5: "de"}


def nodes(text: str) -> set[str]:
    return {text[start:end] for start, end, *_ in personal_data.tokens(text, personal_data.pattern_spans(text))}


def test_repeated_names_are_found_beside_any_letter():
    text = "mail jane.doe77@example.com now, user Jane.Doe77 is back"
    assert "Jane.Doe77" in nodes(text) and "Jane.Doe77" in nodes("İ " + text)


def seconds(search, text: str) -> float:
    """The least time of three runs."""
    times = []
    for _ in range(3):
        start = time.perf_counter()
        search(text)
        times.append(time.perf_counter() - start)
    return min(times)


def test_time_grows_with_the_text():
    part = "write to jane.doe77@example.com or ask jane.doe77 for 10.0.0.1 again. "
    assert seconds(nodes, part * 4000) < 9 * seconds(nodes, part * 1000)
    rule = re.compile(next(r.pattern for r in secret_scan.MORE_RULES if r.kind == "web_token"))
    assert seconds(rule.findall, "eyJ" * 80000) < 9 * seconds(rule.findall, "eyJ" * 20000)
    assert rule.findall("x eyJab.eyJcd.ef y")


def test_patterns_equal_plain_expressions():
    """The fixed patterns on random texts of the characters that matter to them."""
    rnd = random.Random(6)
    for _ in range(3000):
        text = "".join(rnd.choices(["a", "b7", ".", "@", "-", " ", "+", "(", "12", "4111 1111 1111 1111", "10.0.0.1", "+1 377 555 0271"], k=rnd.randint(1, 25)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) < 256 for p in m[0].split("."))]
        want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                 if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 12 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0:
                want.append((m.start(), 2, m.end()))
        assert personal_data.pattern_spans(text) == sorted(want)
