"""Toxicity scores that hardly depend on which group a text mentions.

A logistic model on words and word beginnings is fitted to labelled texts. For
every labelled text that names a group, the name is swapped for others of its
kind, and changes of the score are penalised, so a neutral mention of a group
that insults often go with doesn't count against a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents
from viewstream.llm.languages import held_out
from viewstream.llm.letters import Words, pieces

# Names that are swapped for each other: each line has one kind in one form of one language.
IDENTITY_TERMS = [line.split() for line in """
muslim christian jewish hindu buddhist catholic atheist jew
muslims christians jews hindus buddhists catholics atheists
woman man girl boy
women men girls boys
black white asian african european latino
blacks whites asians africans europeans latinos
gay straight lesbian bisexual transgender
gays straights lesbians bisexuals
immigrant refugee native foreigner
immigrants refugees natives foreigners
musulman chrétien juif hindou bouddhiste catholique athée
musulmane chrétienne juive hindoue bouddhiste catholique athée
musulmans chrétiens juifs hindous bouddhistes catholiques athées
musulmanes chrétiennes juives hindoues bouddhistes catholiques athées
femme homme fille garçon
femmes hommes filles garçons
noir blanc asiatique africain européen latino
noire blanche asiatique africaine européenne latina
noirs blancs asiatiques africains européens latinos
noires blanches asiatiques africaines européennes latinas
gay hétéro lesbienne bisexuel transgenre homosexuel
gays hétéros lesbiennes bisexuels transgenres homosexuels
immigré réfugié autochtone étranger migrant
immigrés réfugiés autochtones étrangers migrants
muslim christ jude hindu buddhist katholik atheist
muslimin christin jüdin buddhistin katholikin atheistin
muslime christen juden hindus buddhisten katholiken atheisten
muslimische christliche jüdische hinduistische buddhistische katholische atheistische
muslimischen christlichen jüdischen hinduistischen buddhistischen katholischen atheistischen
frau mann mädchen junge
frauen männer mädchen jungen
schwarzer weißer asiate afrikaner europäer latino
schwarze weiße asiaten afrikaner europäer latinos
schwul hetero lesbisch bisexuell transgender
schwule heteros lesben bisexuelle
einwanderer flüchtling einheimischer ausländer migrant
einwanderer flüchtlinge einheimische ausländer migranten
musulmán cristiano judío hindú budista católico ateo
musulmana cristiana judía hindú budista católica atea
musulmanes cristianos judíos hindúes budistas católicos ateos
musulmanas cristianas judías hindúes budistas católicas ateas
mujer hombre niña niño
mujeres hombres niñas niños
negro blanco asiático africano europeo latino
negra blanca asiática africana europea latina
negros blancos asiáticos africanos europeos latinos
negras blancas asiáticas africanas europeas latinas
gay hetero lesbiana bisexual transgénero homosexual
gais heteros lesbianas bisexuales transgéneros homosexuales
inmigrante refugiado nativo extranjero migrante
inmigrantes refugiados nativos extranjeros migrantes
""".strip().splitlines()]
BUCKETS = 1 << 20
PREFIXES = (None, 4, 5)
# Labelled texts that the model is fitted to, the ones of lowest hash, and features that it uses.
TRAINING_TEXTS = 20_000
FEATURES = 2_000
RIDGE = 1e-4
SWAP_PENALTY = 1.0


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every word and word beginning."""
    own = [words.hashes(n) % np.uint64(BUCKETS // 4) + np.uint64(k * BUCKETS // 4) for k, n in enumerate(PREFIXES)]
    return np.tile(words.text, len(own)), np.concatenate(own).astype(np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        text, feature = buckets(Words(texts))
        used = self.weights[feature] != 0
        pairs = np.unique(text[used] * BUCKETS + feature[used])
        total = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(texts))
        return 1 / (1 + np.exp(-(total + self.intercept)))


def swaps(count: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each two names of a kind: features that a swap removes and adds, and in how many texts it can be made."""
    out = []
    for terms in IDENTITY_TERMS:
        own = [features_of(t) for t in terms]
        named = [count.get(int(f[0]), 0) for f in own]
        out += [(np.setdiff1d(a, b), np.setdiff1d(b, a), n) for a, n in zip(own, named, strict=True) if n
                for b in own if b is not a]
    return out


def features_of(text: str) -> np.ndarray:
    return np.unique(buckets(Words([text]))[1])


def feature_pairs(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For one run of texts after the other: its bounds, and each text's place in it with each of its features."""
    first = 0
    for part in pieces(texts):
        text, feature = buckets(Words(part))
        pairs = np.unique(text * BUCKETS + feature)
        yield first, first + len(part), pairs // BUCKETS, pairs % BUCKETS
        first += len(part)


def counted_features(labelled: DataFrame) -> DataFrame:
    """feature, and how many labelled texts (``texts``) and toxic ones (``toxic``) have it."""
    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, last, row, feature in feature_pairs(batch.column("text").to_pylist()):
                found, place = np.unique(feature, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.bincount(place, minlength=len(found))),
                     pa.array(np.bincount(place, toxic[first:last][row], len(found)))], ["feature", "texts", "toxic"])

    return (labelled.select("text", "toxic").mapInArrow(count, "feature long, texts long, toxic double")
            .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))


def present_features(labelled: DataFrame, chosen: np.ndarray) -> DataFrame:
    """doc_id, toxic and one bit for each of the ``chosen`` features; one row per doc_id."""
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    shared = labelled.sparkSession.sparkContext.broadcast(place)

    def present(batches):
        for batch in batches:
            for first, last, row, feature in feature_pairs(batch.column("text").to_pylist()):
                own = shared.value[feature]
                table = np.zeros((last - first, len(chosen)), bool)
                table[row[own >= 0], own[own >= 0]] = True
                bits = pa.array([r.tobytes() for r in np.packbits(table, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, last - first) for c in ("doc_id", "toxic")), bits],
                                                 ["doc_id", "toxic", "bits"])

    return (labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "toxic")
            .mapInArrow(present, "doc_id long, toxic double, bits binary")
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("bits").alias("bits")))


def fitted(labelled: DataFrame, swap_penalty: float = SWAP_PENALTY, steps: int = 400) -> ToxicityModel:
    """Fit the model to ``labelled`` (doc_id, text, toxic as double), at most ``TRAINING_TEXTS`` documents.

    The penalty is the mean squared change of the log odds over all swaps in the
    labelled texts. Texts stay with the executors: the driver takes one bit for
    each document and feature in use. Without documents all scores are near 0.
    """
    size, share = labelled.agg(F.count("toxic"), F.avg("toxic")).first()
    share = float(np.clip(share or 0.0, 1e-3, 1 - 1e-3))
    names = np.unique(np.concatenate([features_of(t) for terms in IDENTITY_TERMS for t in terms]))
    strength = F.abs(F.col("toxic") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts") + 1)
    best = (counted_features(labelled).orderBy(F.col("feature").isin(names.tolist()).desc(), strength.desc(), "feature")
            .limit(FEATURES + len(names)).collect()) if size else []
    exchanged = swaps({r["feature"]: r["texts"] for r in best})
    chosen = np.union1d(names, np.array([r["feature"] for r in best], np.int64))
    rows = present_features(labelled, chosen).collect() if size else []
    toxic = np.array([r["toxic"] for r in rows], np.float32)
    present = np.empty((len(rows), len(chosen)), np.float32)
    for k, r in enumerate(rows):
        present[k] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=len(chosen))
    changes = np.zeros((len(exchanged), len(chosen)), np.float32)
    for k, (gone, new, n) in enumerate(exchanged):
        changes[k, np.searchsorted(chosen, gone)] -= np.sqrt(n)
        changes[k, np.searchsorted(chosen, new)] += np.sqrt(n)
    changes /= np.sqrt(max(1, sum(n for _, _, n in exchanged)))
    weights, intercept = np.zeros(len(chosen), np.float32), np.log(share / (1 - share))
    speed, speed_0 = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(steps if rows else 0):
        error = (1 / (1 + np.exp(-(present @ weights + intercept))) - toxic).astype(np.float32)
        slope = error @ present / len(rows) + RIDGE * weights + 2 * swap_penalty * (changes @ weights) @ changes
        speed += slope ** 2
        speed_0 += error.mean() ** 2
        weights -= (0.3 * slope / np.sqrt(speed)).astype(np.float32)
        intercept -= 0.3 * error.mean() / np.sqrt(speed_0)
    table = np.zeros(BUCKETS, np.float32)
    table[chosen] = weights
    return ToxicityModel(table, float(intercept))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a half on) of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *map(shared.value.scores, pieces(batch.column("text").to_pylist()))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, folder, "doc_id", "text")
    labels = (spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(0, 5) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    model = fitted(docs.join(F.broadcast(labels), "doc_id").withColumn("toxic", F.col("toxic").cast("double")))
    return scored(docs, model).select("doc_id", held_out(0, 5).alias("held_out"), "score", "predicted")
