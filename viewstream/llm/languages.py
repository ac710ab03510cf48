"""Languages of texts and of the spans of mixed texts.

The script of a word narrows the languages that it may be in. Letter trigrams
score the word in each of them, and a Viterbi search with a penalty for every
switch of language labels all words of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents
from viewstream.llm.letters import Words, pieces

# First code points of script blocks: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai and
# neighbours, Hangul jamo, Latin and Greek additions, kana, Han, Hangul, others.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x1100, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0])
SAME_SCRIPT = np.array([0, 1, 2, 3, 4, 5, 6, 7, 12, 0, 10, 11, 12, 13])
GRAMS = 1 << 16
SWITCH_PENALTY = 12.0
# A language is written in a script if it has this share of the language's words.
SCRIPT_SHARE = 0.02
# Labelled texts that the scores are learned from, the ones of lowest hash.
TRAINING_TEXTS = 20_000


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the trigram that ends at each letter or right after a word, and where each word's trigrams begin."""
    codes = np.concatenate([[0, 0], words.codes]).astype(np.uint64)
    mix = codes[2:] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA6B) + codes[:-2] * np.uint64(0xC2B2AE35)
    near = np.zeros(len(words.codes) + 1, bool)
    near[:-1] = words.codes > 0
    near[words.end] = True
    place = np.flatnonzero(near[:len(words.codes)])
    return ((mix[place] ^ (mix[place] >> np.uint64(17))) % np.uint64(GRAMS)).astype(np.int64), np.searchsorted(place, words.begin)


def script(words: Words) -> np.ndarray:
    return SAME_SCRIPT[np.searchsorted(SCRIPTS, words.codes[words.begin], "right") - 1]


class LanguageScores:
    """Log probabilities of trigrams and the scripts of each language, from counts."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.grams = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * GRAMS)).astype(np.float32)
        self.scripts = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)

    def of(self, words: Words) -> np.ndarray:
        """Score of each word in each language; languages of other scripts are out, unless no language has the script."""
        gram, first = grams(words)
        score = np.add.reduceat(self.grams[gram], first, axis=0) if len(first) else np.zeros((0, len(self.languages)))
        may = self.scripts[script(words)]
        return np.where(may | ~may.any(1, keepdims=True), score, -1e4)


def best_labels(scores: np.ndarray, text: np.ndarray, texts: int, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best sequence of labels for the words of each text; all texts advance together."""
    size = np.bincount(text, minlength=texts)
    order = np.argsort(-size, kind="stable")
    begin, size = (np.cumsum(size) - size)[order], size[order]
    alive = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    total = np.zeros((texts, scores.shape[1]))
    source = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    for t, n in enumerate(alive):
        top = total[:n].argmax(1)
        switched = total[np.arange(n), top] - penalty
        stay = total[:n] >= switched[:, None]
        source[begin[:n] + t] = np.where(stay, own, top[:, None])
        total[:n] = np.where(stay, total[:n], switched[:, None]) + scores[begin[:n] + t]
    label = np.zeros(len(scores), np.int64)
    now = total.argmax(1)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        label[begin[:n] + t] = now[:n]
        now[:n] = source[begin[:n] + t, now[:n]]
    return label


def learned(labelled: DataFrame) -> LanguageScores:
    """Scores from ``labelled`` texts (text, lang): counts of trigrams and scripts for each language."""
    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs.tolist()):
                texts = [t for t, own in zip(batch.column("text").to_pylist(), langs, strict=True) if own == lang]
                for part in pieces(texts):
                    words = Words(part)
                    for kind, values in (("gram", grams(words)[0]), ("script", script(words))):
                        value, n = np.unique(values, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(n), pa.string()), pa.array([kind] * len(n), pa.string()),
                             pa.array(value, pa.int64()), pa.array(n, pa.int64())], ["lang", "kind", "value", "n"])

    rows = (labelled.select("lang", "text").mapInArrow(count, "lang string, kind string, value long, n long")
            .groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toPandas())  # at most GRAMS rows a language
    languages = sorted(rows["lang"].unique())
    counts = {"gram": np.zeros((GRAMS, len(languages))), "script": np.zeros((len(SCRIPTS), len(languages)))}
    for kind, table in counts.items():
        part = rows[rows["kind"] == kind]
        table[part["value"], np.searchsorted(languages, part["lang"])] = part["n"]
    return LanguageScores(languages, counts["gram"], counts["script"])


def identified(docs: DataFrame, scores: LanguageScores) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred (the language of most letters, or ``und`` for a text
    without letters), score (its share of the letters) and spans, the runs of one
    language as lang:start:end in code points. Repeated rows are treated alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(scores)

    def label(batches):
        known = model.value
        size = len(known.languages)
        for batch in batches:
            first = 0
            for part in pieces(batch.column("text").to_pylist()):
                words = Words(part)
                lang = best_labels(known.of(words), words.text, len(part)) if size else np.zeros(len(words.begin), np.int64)
                letters = np.bincount(words.text * max(size, 1) + lang, words.end - words.begin, len(part) * max(size, 1))
                letters = letters.reshape(len(part), -1)
                some = letters.sum(1) > 0
                new = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
                spans: list[list[str]] = [[] for _ in part]
                if size:
                    last = np.append(new[1:], len(lang)) - 1
                    offset = words.starts[words.text[new]]
                    for t, k, a, b in zip(words.text[new].tolist(), lang[new].tolist(), (words.begin[new] - offset).tolist(),
                                          (words.end[last] - offset).tolist(), strict=True) if len(new) else ():
                        spans[t].append(f"{known.languages[k]}:{a}:{b}")
                names = [known.languages[k] if s and size else "und" for k, s in zip(letters.argmax(1), some, strict=True)]
                share = letters.max(1) / np.maximum(letters.sum(1), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(names, pa.string()), pa.array(share, pa.float64()),
                     pa.array([",".join(s) for s in spans], pa.string())], ["doc_id", "lang_pred", "score", "spans"])
                first += len(part)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(label, "doc_id long, lang_pred string, score double, spans string"))


def held_out(fold: int, folds: int) -> Column:
    """Whether a document is kept from learning: its id's checksum falls in ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder, "doc_id", "text", "lang")
    labelled = docs.where(~held_out(2, 4) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS).distinct()
    scores = learned(labelled.join(F.broadcast(chosen), "doc_id", "left_semi"))
    return identified(docs, scores).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score", "spans")
