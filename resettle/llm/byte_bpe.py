"""Byte-level BPE encoding and decoding, as relational steps in a DuckDB of each worker.

Encoding starts from one row for each byte of each new word. A recursive query joins neighbouring
tokens with the merge table and contracts the leftmost pair of lowest rank in every word until no
pair is left. Decoding joins ids with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from resettle.llm.batches import id_and_text, small_slices
from resettle.llm.splitting import split_pieces

#: Words that a worker keeps with their ids; past that it starts over, which costs time and no result.
CACHE_WORDS = 600_000

#: New words are encoded in groups of about this many characters, which bounds the memory of the recursion.
GROUP_CHARACTERS = 100_000

#: Rows that the recursion may keep; words that need more steps go through it again from where they are.
STEP_ROWS = 4_000_000

#: ``symbols`` has the bytes of all words in order, ``pos`` counting through. A pair's key orders by
#: rank, then position, so its minimum is the leftmost pair of lowest rank.
ENCODE = """
WITH RECURSIVE steps AS (
    SELECT word, pos, id, 0 AS step,
           CASE WHEN lead(word) OVER following = word THEN lead(id) OVER following END AS next_id,
           lead(pos) OVER following AS next_pos
    FROM symbols WINDOW following AS (ORDER BY pos)
    UNION ALL
    SELECT word, pos, id, step,
           CASE WHEN lead(word) OVER following = word THEN lead(id) OVER following END,
           lead(pos) OVER following
    FROM (
        SELECT s.word, s.pos, CASE WHEN s.pos = best.pos THEN best.merged ELSE s.id END AS id, s.step + 1 AS step
        FROM steps s JOIN (
            SELECT word, min(merged) AS merged, min(merged * 1099511627776::BIGINT + pos) % 1099511627776::BIGINT AS pos,
                   min_by(next_pos, merged * 1099511627776::BIGINT + pos) AS gone
            FROM steps JOIN merges ON pair = id * 4294967296::BIGINT + next_id
            GROUP BY word
        ) best ON s.word = best.word
        WHERE s.pos <> best.gone AND s.step < $steps
    ) WINDOW following AS (ORDER BY pos)
)
SELECT word, id, step FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step) ORDER BY pos
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


class Codec:
    """Encoder and decoder of one rank file (lines of base64 token and rank).

    Its database opens when it is needed. ``close`` gives back the memory, which would otherwise stay
    with the worker during later jobs; known words are kept, and the codec can be used again.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.merges = pa.table({"pair": pa.array([m[0] for m in merges], pa.int64()), "merged": pa.array([m[1] for m in merges], pa.int32())})
        self.vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [token.hex() for token in ranks]})
        self.forget()

    @functools.cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        for name in ("merges", "vocabulary"):
            db.register("given", getattr(self, name)).execute(f"CREATE TABLE {name} AS FROM given")
        db.unregister("given")
        return db

    def close(self) -> None:
        if "db" in vars(self):
            self.db.close()
            del self.db

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words not met before; one that is itself a token keeps that id."""
        raw = [w.encode() for w in words]
        lengths = np.ones(len(raw), dtype=np.int64)
        ids = [np.array([self.ranks.get(r, -1)], dtype=np.int32) for r in raw]
        open_words = np.array([i for i, r in enumerate(raw) if r not in self.ranks], dtype=np.int64)
        word = np.repeat(open_words, [len(raw[i]) for i in open_words])
        symbols = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in open_words), dtype=np.uint8)]
        while len(word):
            given = pa.table({"word": word, "pos": np.arange(len(word)), "id": symbols})
            steps = max(32, STEP_ROWS // len(word))
            found = self.db.register("symbols", given).sql(ENCODE, params={"steps": steps}).to_arrow_table()
            word, symbols, step = (found[c].to_numpy() for c in ("word", "id", "step"))
            done = step < steps
            firsts = np.flatnonzero(np.diff(word[done], prepend=-1))
            for i, part in zip(word[done][firsts].tolist(), np.split(symbols[done], firsts[1:])):
                ids[i] = part
                lengths[i] = len(part)
            word, symbols = word[~done], symbols[~done]
        known = len(self.words)
        self.words.update((w, known + i) for i, w in enumerate(words))
        self.ids = np.concatenate([self.ids, *ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets at which each text begins and ends."""
        pieces = [split_pieces(t) for t in texts]
        if len(self.words) > CACHE_WORDS:
            self.forget()
        new = list(set().union(*pieces).difference(self.words))
        group = np.cumsum([len(w) for w in new], dtype=np.int64) // GROUP_CHARACTERS
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(new)]):
            self.learn(new[start:end])
        counts = np.array([len(p) for p in pieces], dtype=np.int64)
        word = np.fromiter((w for p in pieces for w in map(self.words.__getitem__, p)), dtype=np.int64, count=counts.sum())
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[word] - (ends - sizes), sizes)]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Bytes of each run of ids between two offsets."""
        tokens = pa.table({"text": np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), "pos": np.arange(len(ids)), "id": ids})
        found = self.db.register("tokens", tokens).sql(DECODE).to_arrow_table()
        texts = [b""] * (len(offsets) - 1)
        for i, text in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            texts[i] = bytes.fromhex(text)
        return texts


@functools.cache
def codec(path: str) -> Codec:
    """The worker's own codec for a rank file."""
    return Codec(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text.

    ``ranks`` is a rank file that every executor can read. Null and empty texts give an empty
    array; repeated rows stay; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(codec(ranks)) as bpe:
            for batch in small_slices(batches):
                ids, offsets = bpe.encode(batch.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), lists], ["doc_id", "n_tokens", "token_ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Texts of ``token_ids``, as bytes: ids of a cut text need not end on a whole character."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(codec(ranks)) as bpe:
            for batch in batches:
                lists = batch.column("token_ids").fill_null([])
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                texts = bpe.decode(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text_bytes"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text_bytes binary")


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every whole text; return token counts and digests of the ids and of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(codec(ranks)) as bpe:
            for batch in small_slices(batches):
                ids, offsets = bpe.encode(batch.column("text").to_pylist())
                decoded = bpe.decode(ids, offsets)
                listed = (",".join(map(str, ids[a:b].tolist())) for a, b in zip(offsets, offsets[1:]))
                columns = [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([hashlib.sha256(i.encode()).hexdigest() for i in listed]),
                    pa.array([hashlib.sha256(d).hexdigest() for d in decoded]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
