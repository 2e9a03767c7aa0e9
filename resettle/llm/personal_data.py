"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

The field labels every token with a digit or an ``@``; all other tokens are fixed as ordinary. Besides
neighbours, occurrences of the same or a similar token anywhere in a document share a potential, so a
telephone number that is written in full once is also found where only its last part stands. Loopy
message passing carries the labels along both kinds of links. The weights are fitted to the pattern
matches of a bounded sample.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from resettle.llm.batches import id_and_text, small_slices

Span = tuple[str, int, int]

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
#: Documents and tokens that the field is fitted to, at most.
SAMPLE_DOCS = 2_000
SAMPLE_TOKENS = 50_000
#: Belief from which a token is reported.
SURE = 0.95
ROUNDS = 10
#: Log-potential that similar tokens have the same label, before any are seen.
AGREEMENT = 4.0

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]\S*")
INNER = re.compile(r"[A-Za-z0-9+(].*[A-Za-z0-9)]|[A-Za-z0-9]", re.DOTALL)


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def emails(text: str) -> Iterator[Span]:
    """Address matches, found from each ``@`` outwards: long runs of letters cost one pass."""
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            past = domain.end()
        at = text.find("@", max(at + 1, past))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns as (kind, start, end) in code points, by start."""
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if is_ip(m[0])]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class Tokens(NamedTuple):
    """Tokens of one document that could be personal data."""

    places: list[tuple[int, int]]
    features: list[list[float]]
    labels: list[int]
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int]]


def features(token: str) -> list[float]:
    digits = digits_of(token)
    n = len(digits)
    letters = any(c.isalpha() for c in token)
    return [
        1.0,
        "@" in token and "." in token.partition("@")[2],
        "@" in token,
        is_ip(token) if token.count(".") == 3 and re.fullmatch("[0-9.]+", token) else False,
        token.count(".") == 3,
        0 < n <= 3, 3 < n <= 6, 6 < n <= 9, 9 < n <= 13, 13 < n <= 19, 19 < n,
        token[0] == "+",
        token[0] == "(" and token[-1] == ")",
        letters,
        13 < n <= 19 and not letters and luhn(digits),
        "-" in token,
    ]


def likeness(token: str) -> str:
    """What similar tokens share: the last seven digits, or else the token's letters and digits in lower case."""
    digits = digits_of(token)
    return digits[-7:] if len(digits) >= 7 else re.sub(r"[\W_]", "", token.lower())


def tokens_of(text: str, spans: list[Span]) -> Tokens:
    out = Tokens([], [], [], [], [])
    last_seen: dict[str, int] = {}
    last_end, after = -1, 0
    covering = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in spans)
    for hit in MARKED.finditer(text):
        first = hit.start()
        while first > last_end + 1 and not text[first - 1].isspace():
            first -= 1
        adjacent, last_end = first == last_end + 1, hit.end()
        if not (inner := INNER.search(text, first, last_end)):
            continue
        start, end = inner.span()
        while after < len(covering) and covering[after][1] <= start:
            after += 1
        node = len(out.places)
        out.places.append((start, end))
        out.features.append([float(f) for f in features(inner[0])])
        out.labels.append(next((label for a, b, label in itertools.islice(covering, after, after + 8) if a < end and b > start), 0))
        if adjacent and node:
            out.chain.append((node - 1, node))
        if len(key := likeness(inner[0])) >= 4:
            if key in last_seen:
                out.skips.append((last_seen[key], node))
            last_seen[key] = node
    return out


class Field(NamedTuple):
    """Log-potentials: of a token's features, of neighbouring labels, and of similar tokens' labels."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_field(rows: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 1e-3) -> Field:
    """Fit by pseudo-likelihood: each token's label given its features and its linked tokens' labels.

    A row has the label, the features, then counts of labels on the left, on the right and among similar tokens.
    """
    k = len(LABELS)
    y, x = rows[:, 0].astype(int), rows[:, 1:]
    n = x.shape[1] - 3 * k
    unary, left, right, skips = x[:, :n], x[:, n : n + k], x[:, n + k : n + 2 * k], x[:, n + 2 * k :]
    priors = [np.zeros((n, k)), np.zeros((k, k)), AGREEMENT * np.eye(k)]
    weights = [p.copy() for p in priors]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        logits = unary @ weights[0] + left @ weights[1] + right @ weights[1].T + skips @ weights[2]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = p / p.sum(axis=1, keepdims=True)
        error[np.arange(len(y)), y] -= 1
        error /= max(1, len(y))
        skip = skips.T @ error
        for w, prior, (m, v), slope in zip(weights, priors, moments, [unary.T @ error, left.T @ error + (right.T @ error).T, (skip + skip.T) / 2]):
            slope = slope + penalty * (w - prior)
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Field(*weights)


def beliefs(field: Field, documents: list[Tokens]) -> list[np.ndarray]:
    """Label probabilities of every token, by loopy message passing over all documents at once."""
    sizes = [len(d.places) for d in documents]
    base = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    if not base[-1]:
        return [np.zeros((0, len(LABELS))) for _ in documents]
    unary = np.concatenate([np.array(d.features).reshape(len(d.places), -1) for d in documents if d.places]) @ field.unary
    links = [np.array([(a + b, a + c) for a, d in zip(base, documents) for b, c in getattr(d, kind)], dtype=int).reshape(-1, 2) for kind in ("chain", "skips")]
    # Neighbours that are fixed as ordinary have one possible message.
    follows, followed = np.zeros(base[-1], bool), np.zeros(base[-1], bool)
    follows[links[0][:, 1]] = followed[links[0][:, 0]] = True
    unary = unary + ~follows[:, None] * field.chain[0] + ~followed[:, None] * field.chain[:, 0]
    sender = np.concatenate([links[0][:, 0], links[0][:, 1], links[1][:, 0], links[1][:, 1]])
    receiver = np.concatenate([links[0][:, 1], links[0][:, 0], links[1][:, 1], links[1][:, 0]])
    a, b = len(links[0]), len(links[1])
    back = np.concatenate([np.arange(a) + a, np.arange(a), np.arange(b) + 2 * a + b, np.arange(b) + 2 * a])
    potential = np.concatenate([np.repeat(m[None], n, axis=0) for m, n in ((field.chain, a), (field.chain.T, a), (field.skip, 2 * b))])
    messages = np.zeros((len(sender), len(LABELS)))
    total = unary
    for _ in range(ROUNDS if len(sender) else 0):
        told = (total[sender] - messages[back])[:, :, None] + potential
        top = told.max(axis=1)
        sent = top + np.log(np.exp(told - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        total = unary.copy()
        np.add.at(total, receiver, messages)
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return np.split(p / p.sum(axis=1, keepdims=True), base[1:-1])


def added_spans(text: str, tokens: Tokens, belief: np.ndarray) -> list[Span]:
    """Spans of surely labelled tokens outside the pattern matches, adjacent ones of a kind joined."""
    spans: list[Span] = []
    joins = {b for _, b in tokens.chain}
    last = -2
    for i in np.flatnonzero((belief[:, 1:].max(axis=1) >= SURE) & (np.array(tokens.labels) == 0)) if tokens.places else []:
        kind = LABELS[int(belief[i].argmax())]
        start, end = tokens.places[i]
        if i == last + 1 and i in joins and spans[-1][0] == kind:
            start = spans.pop()[1]
        spans.append((kind, start, end))
        last = i
    return spans


def training_rows(docs: DataFrame) -> DataFrame:
    """One row of numbers for each candidate token, for ``fit_field``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_hot = np.eye(len(LABELS))
        for batch in small_slices(batches):
            for text in batch.column("text").to_pylist():
                tokens = tokens_of(text, pattern_spans(text))
                if not tokens.places:
                    continue
                labels = one_hot[tokens.labels]
                left, right, skips = np.tile(one_hot[0], (len(labels), 1)), np.tile(one_hot[0], (len(labels), 1)), np.zeros_like(labels)
                for a, b in tokens.chain:
                    left[b], right[a] = labels[a], labels[b]
                for a, b in tokens.skips:
                    skips[a] += labels[b]
                    skips[b] += labels[a]
                table = np.hstack([np.array(tokens.labels)[:, None], tokens.features, left, right, skips])
                yield pa.RecordBatch.from_arrays([pa.array(table.tolist(), pa.list_(pa.float64()))], ["row"])

    return id_and_text(docs).mapInArrow(rows, "row array<double>")


def train_field(docs: DataFrame) -> Field:
    """Fit the field to the pattern matches of at most ``SAMPLE_DOCS`` documents, chosen by a hash of their id."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    ids = [r[0] for r in chosen.collect() if r[0] is not None]
    rows = training_rows(docs.where(F.col("doc_id").isin(ids)).limit(SAMPLE_DOCS)).limit(SAMPLE_TOKENS).collect()
    width = 1 + len(features("0")) + 3 * len(LABELS)
    return fit_field(np.array([r[0] for r in rows]).reshape(-1, width))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def all_spans(texts: list[str], field: Field) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, its pattern matches, and those with what the field adds."""
    base = [pattern_spans(t) for t in texts]
    tokens = [tokens_of(t, spans) for t, spans in zip(texts, base)]
    for text, spans, found, belief in zip(texts, base, tokens, beliefs(field, tokens)):
        yield spans, sorted(spans + added_spans(text, found, belief), key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: counts and a digest of the pattern matches, and all spans.

    Null and empty texts have none; repeated rows stay; an empty table gives no rows.
    """
    field = train_field(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = list(all_spans(batch.column("text").to_pylist(), field))
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, digests, pa.array([joined(spans) for _, spans in found], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    return id_and_text(docs).mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind, overlapping spans as one."""
    parts, past = [], 0
    for kind, start, end in spans:
        if start >= past:
            parts += [text[past:start], f"<{kind}>"]
        past = max(past, end)
    return "".join([*parts, text[past:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind; null texts stay null.

    ``n_chars``, where the table has it, follows the new text.
    """
    field = train_field(docs)

    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            given = batch.column(at).to_pylist()
            found = all_spans([t or "" for t in given], field)
            texts = [None if t is None else redact(t, spans) for t, (_, spans) in zip(given, found)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(clean, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
