"""Byte-level BPE encoding and decoding with recursive SQL inside Spark tasks.

Spark deals the documents to tasks. In each task the distinct words of a block
of texts become rows of single-byte tokens. A recursive DuckDB query joins
neighbouring tokens with the merge table and contracts each word's leftmost
pair of least rank, round by round, until no pair of the word can merge. An
ordered aggregate over the token table turns the ids back into bytes.

The query keeps the tokens of every round, so its rows grow with the square of
a word's length. Very long words are merged in the same order with a heap.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from zonelog.llm.tables import whole_rows
from zonelog.llm.text import blocks
from zonelog.sources.tables import load_table

#: How the public byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 4 << 20
KEPT_WORDS = 200_000
#: Words of one recursive query. It keeps the tokens of every round until it ends.
QUERY_WORDS = 20_000
#: Bound on the sum of its words' squared lengths, twice the most rows it can keep.
QUERY_SQUARES = 3_000_000
#: Words of more bytes than this are merged with a heap.
LONG_WORD = 256

# Each token row keeps its follower and the pair they make. A pair's rank, place and first size
# share one number, so one minimum finds the pair to merge. A merge changes the pairs of two rows.
ENCODE_SQL = """
WITH RECURSIVE steps(word, spot, size, token, follower, least, done) AS (
    SELECT a.word, a.spot, 1::BIGINT, a.token, b.token, (m.merged << 40) | (a.spot << 8) | 1, false
    FROM start a LEFT JOIN start b ON b.spot = a.spot + 1
    LEFT JOIN merges m ON m.pair = (a.token << 20) | b.token
    UNION ALL
    (WITH live AS MATERIALIZED (SELECT * FROM steps WHERE NOT done),
    pick AS (
        SELECT word, least >> 40 AS merged, (least >> 8) & 4294967295 AS spot, least & 255 AS size
        FROM (SELECT word, min(least) AS least FROM live GROUP BY word) WHERE least IS NOT NULL
    ),
    pairs AS MATERIALIZED (
        SELECT p.word, p.merged, p.spot, p.spot + p.size AS gone, p.size + b.size AS size, b.follower
        FROM live b JOIN pick p ON b.spot = p.spot + p.size
    ),
    moved AS (
        SELECT l.word, l.spot, p.word IS NULL AS done,
            l.spot = p.spot OR l.spot + l.size = p.spot AS changed,
            CASE WHEN l.spot = p.spot THEN p.size ELSE l.size END AS size,
            CASE WHEN l.spot = p.spot THEN p.merged ELSE l.token END AS token,
            CASE WHEN l.spot = p.spot THEN p.follower WHEN l.spot + l.size = p.spot THEN p.merged ELSE l.follower END AS follower,
            l.least
        FROM live l LEFT JOIN pairs p ON l.word = p.word
        WHERE p.word IS NULL OR l.spot <> p.gone
    )
    SELECT x.word, x.spot, x.size, x.token, x.follower,
        CASE WHEN x.changed THEN (m.merged << 40) | (x.spot << 8) | x.size ELSE x.least END, x.done
    FROM moved x LEFT JOIN merges m ON m.pair = CASE WHEN x.changed THEN (x.token << 20) | x.follower END)
)
SELECT word, spot, token FROM steps WHERE done
"""

DECODE_SQL = """
SELECT word, string_agg(token::VARCHAR, ' ' ORDER BY spot) AS ids,
    string_agg(piece, '' ORDER BY spot) AS bytes
FROM encoded JOIN pieces USING (token)
GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged_tokens(tokens: np.ndarray, merges: dict[int, int]) -> list[int]:
    """``tokens`` once no pair can merge; the leftmost pair of least rank always goes first.

    ``merges`` maps a pair, as in ``ENCODE_SQL``, to its token. The time grows
    as n log n with the number of tokens.
    """
    end = len(tokens)
    # The place after the last token holds -1, as merged ones do; no pair has it.
    ids = array("q", [*tokens.tolist(), -1])
    before, after = array("q", range(-1, end)), array("q", range(1, end + 2))
    pairs = ((tokens[:-1] << 20) | tokens[1:]).tolist()
    heap = [(merges[pair] << 40) | at for at, pair in enumerate(pairs) if pair in merges]
    heapify(heap)
    while heap:
        merged, at = divmod(heappop(heap), 1 << 40)
        gone = after[at]
        if ids[at] < 0 or merges.get((ids[at] << 20) | ids[gone]) != merged:
            continue  # one of the two has merged with another token since
        ids[at], ids[gone] = merged, -1
        after[at] = after[gone]
        before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and (found := merges.get((ids[left] << 20) | ids[after[left]])) is not None:
                heappush(heap, (found << 40) | left)
    return [x for x in ids if x >= 0]


class Coder:
    """Encodes and decodes words with one vocabulary; ``ranks`` maps tokens to ids.

    Every single byte must be a token, no token may be longer than 255 bytes,
    and ids must stay below 65,536.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = [
            ((ranks[token[:i]] << 20) | ranks[token[i:]], merged)
            for token, merged in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pair, merged = zip(*pairs, strict=True) if pairs else ((), ())
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        tables = {
            "merges": {"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int64())},
            "pieces": {
                "token": pa.array(ranks.values(), pa.int64()),
                "piece": pa.array([x.hex() for x in ranks]),
            },
        }
        for name, columns in tables.items():
            self.sql.register("given", pa.table(columns))
            self.sql.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.sql.unregister("given")
        self.ids: dict[str, str] = {}
        self.pieces: dict[str, bytes] = {}
        self.long: list[str] = []

    @cached_property
    def merges(self) -> dict[int, int]:
        return dict(self.sql.execute("SELECT pair, merged FROM merges").fetchall())

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def learn(self, words: list[str]) -> None:
        """Encode and decode ``words`` and keep the results in ``ids`` and ``pieces``."""
        for x in self.long:  # they would fill the memory
            del self.ids[x], self.pieces[x]
        asked = dict.fromkeys(words)
        if len(self.ids) > KEPT_WORDS:
            # Words that come up again and again stay known from block to block.
            self.ids = {x: self.ids[x] for x in asked if x in self.ids}
            self.pieces = {x: self.pieces[x] for x in self.ids}
        words = [x for x in asked if x not in self.ids]
        sizes = np.array([len(x.encode()) for x in words], np.int64)
        self.long = [words[i] for i in np.flatnonzero(sizes > LONG_WORD)]
        for x in self.long:
            found = merged_tokens(self.bytes[np.frombuffer(x.encode(), np.uint8)], self.merges)
            self.ids[x] = " ".join(map(str, found))
            self.pieces[x] = b"".join(map(self.tokens.__getitem__, found))
        words = [words[i] for i in np.flatnonzero(sizes <= LONG_WORD)]
        squares = np.append(0, np.cumsum(sizes[sizes <= LONG_WORD] ** 2))
        at = 0
        while at < len(words):
            fits = int(np.searchsorted(squares, squares[at] + QUERY_SQUARES, "right")) - 1
            end = min(fits, at + QUERY_WORDS)
            self._encode(words[at:end])
            at = end

    def _encode(self, words: list[str]) -> None:
        raw = [x.encode() for x in words]
        word = np.repeat(np.arange(len(raw)), [len(x) for x in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        # One free place between words keeps their tokens from being neighbours.
        start = {"word": word, "spot": np.arange(len(data)) + word, "token": self.bytes[data]}
        self.sql.register("start", pa.table(start))
        self.sql.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {ENCODE_SQL}")
        found = self.sql.execute(DECODE_SQL).fetchall()
        for text, (_, ids, piece) in zip(words, found, strict=True):
            self.ids[text] = ids
            self.pieces[text] = bytes.fromhex(piece)


@lru_cache(maxsize=1)
def _coder(ranks) -> Coder:
    """The coder of broadcast ``ranks``; a worker keeps it, and the words it knows, between tasks."""
    return Coder(ranks.value)


def _coded(ranks, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, split = _coder(ranks), regex.compile(pattern)
        for batch in blocks(batches, limit=BLOCK_BYTES):
            texts = [split.findall(x.as_py() or "") for x in batch.column("text")]
            coder.learn([word for words in texts for word in words])
            ids = [" ".join(map(coder.ids.__getitem__, words)) for words in texts]
            decoded = [b"".join(map(coder.pieces.__getitem__, words)) for words in texts]
            table = pa.table({"token_ids": pa.array(ids, pa.string()), "decoded": pa.array(decoded, pa.binary())})
            table = table.append_column(batch.schema.field("row"), batch.column("row"))
            yield from table.to_batches()

    return run


def _encoded(rows: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``token_ids, decoded, row`` of ``rows``, which have a ``row`` and a ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    out = StructType([
        StructField("token_ids", StringType()), StructField("decoded", BinaryType()), rows.schema["row"]
    ])
    return rows.select("row", "text").mapInArrow(_coded(shared, pattern), out)


def encoded_documents(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with ``token_ids`` (ids joined by spaces) and ``decoded`` (their bytes).

    Texts are cut by ``pattern`` and each piece is encoded by itself, without
    special tokens. Null and empty texts give an empty list and no bytes. Rows
    stay as they are, repeated ones too; columns of ``docs`` that are named
    like one of the two new ones are replaced.
    """
    rows = whole_rows(docs.drop("token_ids", "decoded"), F.col("text"))
    return _encoded(rows, ranks, pattern).select("token_ids", "decoded", "row.*")


@cache
def _ranks(folder: str) -> dict[bytes, int]:
    return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` and their ``token_ids`` under the 50k vocabulary.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; without it the
    environment variable TOKENIZER_DIR names the folder. Null and empty texts
    have no ids. Rows stay as they are; a column named ``token_ids`` is replaced.
    """
    ranks = _ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    rows = whole_rows(docs.drop("token_ids"), F.col("text"))
    return _encoded(rows, ranks).select("token_ids", "row.*")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the decoded bytes."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encoded_documents(docs, _ranks(os.environ["TOKENIZER_DIR"]))
    count = F.when(F.col("token_ids") == "", 0).otherwise(F.size(F.split("token_ids", " ")))
    return coded.select(
        "doc_id",
        count.cast("long").alias("n_tokens"),
        F.sha2(F.col("token_ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
