"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Tokens that hold a digit or an at sign, and repeats of a mail address's own
name, are the nodes of the field. Neighbours are linked in a chain, and each
token is linked to the last similar one of the document, however far away.
Potentials are log ratios of counts over the whole corpus, with the pattern
matches as labels. Loopy message passing then makes labels consistent across
each document: a number written without its prefix, or a name that was part
of an address, takes the label of what it repeats.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.corpus import read_documents, saved

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
EDGE = "\"'.,;:!?#*$%&|<>[]{}"
# Shapes of tokens are counted under so many hash values.
SHAPES = 1 << 16
# Digits at the end of a number by which it is taken for another number.
SHARED_DIGITS = 7
# Two tokens are neighbours if at most so many characters lie between them.
NEAR = 2
# Message passing steps, and the probability from which a token is labelled.
STEPS = 12
CERTAIN = 0.9


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses, from each at sign outwards, so long runs of letters cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not NOT_LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the fixed patterns find, in that order."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if CLUE.search(text):
        if "." in text:
            spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                      if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 12 <= m.end() - m.start() and 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def stable_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "big")


def tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Nodes of the field: start, end, label by pattern (0: none), hash of what makes tokens similar, shape."""
    found: dict[int, int] = {}
    clue = CLUE.search(text)
    last = 0
    while clue:
        start = clue.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, clue.end())
        last = space.start() if space else len(text)
        found[start] = last
        clue = CLUE.search(text, last)
    names = {n for a, kind, b in spans if kind == 0
             if len(n := text[a:text.index("@", a)].lower()) >= 5 and re.search(r"[a-z]", n) and re.search(r"[0-9._-]", n)}
    if names:
        # The only letter whose lower-case form is longer, which would shift all places behind it.
        lower, taken = text.replace("\u0130", "\u0131").lower(), sorted(found)
        for m in re.finditer("|".join(map(re.escape, sorted(names, key=len, reverse=True))), lower):
            before = bisect_left(taken, m.end())
            if not before or found[taken[before - 1]] <= m.start():
                found[m.start()] = m.end()
    out, at = [], 0
    for start, end in sorted(found.items()):
        token = text[start:end]
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        label = next((kind + 1 for a, kind, b in spans[at:at + 4] if a < end and start < b), 0)
        digits = re.sub("[^0-9]", "", token)
        name = token.lower().strip(EDGE).partition("@")[0]
        key = digits[-SHARED_DIGITS:] if len(digits) >= SHARED_DIGITS and "@" not in token else name
        shape = re.sub(r"[^\W0-9_]+", "a", re.sub("[0-9]", "9", token.strip(EDGE)))
        if token.strip(EDGE):
            start, end = start + len(token) - len(token.lstrip(EDGE)), end - len(token) + len(token.rstrip(EDGE))
        out.append((start, end, label, stable_hash(key), stable_hash(shape) % SHAPES))
    return out


FOUND = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
         "starts array<int>, ends array<int>, labels array<int>, similar array<long>, shapes array<int>")


def scan(part: pa.RecordBatch) -> pa.RecordBatch:
    """Pattern matches and nodes of the texts of a batch."""
    rows = []
    for text in part.column("text").to_pylist():
        spans = pattern_spans(text or "")
        nodes = tokens(text or "", spans)
        base = written(spans)
        kinds = [kind for _, kind, _ in spans]
        rows.append((*map(kinds.count, range(len(KINDS))), hashlib.sha256(base.encode()).hexdigest(), base,
                     *([n[k] for n in nodes] for k in range(5))))
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(t) for t in (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32())]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], [c.split()[0] for c in FOUND.split(", ")])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def scanned(docs: DataFrame) -> DataFrame:
    """Pattern matches and nodes of every text."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: map(scan, slices(batches)), FOUND))


def graph(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All nodes of a batch as one graph: document, start, end, label, shape, chain links and skip links."""
    start, end, label, key, shape = (
        batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("starts", "ends", "labels", "similar", "shapes"))
    doc = np.repeat(np.arange(batch.num_rows), batch.column("starts").value_lengths().to_numpy(zero_copy_only=False))
    chain = np.flatnonzero((doc[1:] == doc[:-1]) & (start[1:] - end[:-1] <= NEAR)) if len(doc) else np.zeros(0, int)
    order = np.lexsort((start, key, doc))
    same = np.flatnonzero((doc[order][1:] == doc[order][:-1]) & (key[order][1:] == key[order][:-1])) if len(doc) else chain
    return doc, start, end, label, shape, np.c_[chain, chain + 1], np.c_[order[same], order[same + 1]]


def potentials(found: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log potentials of shapes, of chain links and of skip links, from counts over all documents."""
    def count(batches):
        for batch in batches:
            _, _, _, label, shape, chain, skip = graph(batch)
            for part, a, b in ((0, shape, label), (1, *label[chain].T), (2, *label[skip].T)):
                pairs, n = np.unique(np.c_[a, b].astype(np.int64), axis=0, return_counts=True)
                if len(n):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part)), *map(pa.array, pairs.T.copy()), pa.array(n)],
                                                     ["part", "a", "b", "n"])

    size = len(KINDS) + 1
    counts = [np.zeros((SHAPES, size)), np.zeros((size, size)), np.zeros((size, size))]
    rows = (found.where("size(starts) > 0").mapInArrow(count, "part long, a long, b long, n long")
            .groupBy("part", "a", "b").agg(F.sum("n").alias("n")))
    for part, a, b, n in rows.collect():  # at most one row for each shape and label
        counts[part][a, b] = n
    prior = counts[0].sum(0) + 1
    unary = np.log((counts[0] + prior / prior.sum()) / (counts[0].sum(1, keepdims=True) + 1))
    pair = []
    for c in counts[1:]:
        both = c + c.T + np.outer(prior, prior) / prior.sum() ** 2 + np.eye(size)
        pair.append(np.log(both / both.sum()) - np.log(both.sum(1, keepdims=True) / both.sum()) - np.log(both.sum(0) / both.sum()))
    return unary, pair[0], pair[1]


def marginals(unary: np.ndarray, links: np.ndarray, pair: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Label probabilities of each node by loopy message passing; ``pair`` has the log potentials of each link."""
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    through = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.r_[np.arange(len(links)) + len(links), np.arange(len(links))]
    messages = np.zeros((len(source), unary.shape[1]))

    def beliefs() -> np.ndarray:
        total = unary.copy()
        np.add.at(total, target, messages)
        return total

    for _ in range(steps if len(links) else 0):
        out = (beliefs()[source] - messages[back])[:, :, None] + through
        top = out.max(1, keepdims=True)
        new = np.log(np.exp(out - top).sum(1)) + top[:, 0]
        messages = (messages + new - new.max(1, keepdims=True)) / 2
    total = beliefs()
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def all_spans(found: pa.RecordBatch, field: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[list[str], list[int]]:
    """All spans of each text of a scanned batch, and how many of them the field adds."""
    shapes, near, far = field
    doc, start, end, known, shape, chain, skip = graph(found)
    unary = shapes[shape].copy()
    unary[known > 0] = -20.0
    unary[np.flatnonzero(known), known[known > 0]] = 0.0
    pair = np.concatenate([np.broadcast_to(p, (len(x), *p.shape)) for p, x in ((near, chain), (far, skip))])
    chance = marginals(unary, np.concatenate([chain, skip]), pair)
    best = chance.argmax(1)
    added: dict[int, list[list[int]]] = {}
    for i in np.flatnonzero((known == 0) & (best > 0) & (chance.max(1) >= CERTAIN)).tolist():
        own = added.setdefault(int(doc[i]), [])
        if own and own[-1][1] == best[i] - 1 and start[i] - own[-1][2] <= 1:
            own[-1][2] = int(end[i])
        else:
            own.append([int(start[i]), int(best[i]) - 1, int(end[i])])
    spans = found.column("base").to_pylist()
    for d, own in added.items():
        spans[d] = written(sorted(read(spans[d]) + [tuple(s) for s in own]))
    return spans, [len(added.get(d, ())) for d in range(found.num_rows)]


def read(spans: str) -> list[tuple[int, int, int]]:
    """The reverse of ``written``."""
    return [(int(a), KINDS.index(k), int(b)) for k, a, b in (s.split(":") for s in spans.split(",") if s)]


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns doc_id, the number of pattern matches of each kind, base_sha256 of
    their list, ``spans`` with all spans as kind:start:end (code points, end
    exclusive, by start), and n_added, how many of them the field added. Null
    and empty texts have none. Repeated rows are treated alike. Only doc_id and
    text are read.
    """
    found = saved(scanned(docs), "pattern-matches")
    field = potentials(found)

    def label(batches):
        for batch in batches:
            spans, added = all_spans(batch, field)
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(spans, pa.string()), pa.array(added, pa.int64())],
                                             [*batch.schema.names[:6], "spans", "n_added"])

    return found.mapInArrow(label, FOUND.partition(", base string")[0] + ", spans string, n_added long")


def redacted(text: str | None, spans: str) -> str | None:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans one mark remains."""
    out, free = [], 0
    for start, kind, end in read(spans):
        if start >= free:
            out += [text[free:start], f"[{KINDS[kind]}]"]
        free = max(free, end)
    return "".join([*out, text[free:]]) if out else text


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by the name of its kind; other columns stay as they were."""
    field = potentials(saved(scanned(docs), "pattern-matches"))
    place = docs.columns.index("text")

    def hide(batches):
        for part in slices(batches):
            found = scan(pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("text")], ["doc_id", "text"]))
            texts = map(redacted, part.column("text").to_pylist(), all_spans(found, field)[0])
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.column("text").type))

    return docs.mapInArrow(hide, docs.schema)


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole text of every document."""
    return personal_data(read_documents(spark, folder, "doc_id", "text"))
