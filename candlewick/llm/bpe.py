"""Byte-level BPE: texts to token ids by a local rank file and back to the exact bytes.

A long text is cut before encoding, but only where the split pattern always begins a new match: after
a letter or digit that is followed by ASCII white space or punctuation. No alternative of the pattern
goes on from a letter or digit to such a character, so the pieces give the ids of the whole text.
A text without such a place stays in one piece, except at very long white space: of a run before another
character the pattern takes all but the last one as one match, which is encoded as it is. Null texts are
empty and have no ids.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 50_000
SAFE_CUT = re.compile(r"""(?<=[^\W_])(?=[ \n\t.,;:!?()"'-])""")
#: The pattern's white space, in runs that its backtracking could not get through.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")
ENCODED = "ids binary, decoded binary"

_encodings: dict[int, tiktoken.Encoding] = {}


def read_ranks(path: str) -> bytes:
    """The rank file as it is; under 1 MB, so it travels with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for the contents of a rank file, built once a task."""
    key = hash(ranks)
    if key not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def pieces(text: str, size: int = PIECE_CHARS):
    """The text in order, cut at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, enc: tiktoken.Encoding) -> np.ndarray:
    """Token ids as little-endian unsigned 32-bit integers."""
    text, ids, start = text or "", [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > PIECE_CHARS // 3 else ():
        end = run.end() - (run.end() < len(text))
        ids += [enc.encode_ordinary(p) for p in pieces(text[start : run.start()])]
        ids.append(enc._encode_single_piece(text[run.start() : end]))
        start = end
    ids += [enc.encode_ordinary(p) for p in pieces(text[start:])]
    return np.concatenate([np.asarray(i, "<u4") for i in ids])


def decode(ids: np.ndarray, enc: tiktoken.Encoding) -> bytes:
    """The bytes behind the ids; a part of a text may end inside a character."""
    return enc.decode_bytes(ids.tolist())


def encoder(spark: SparkSession, rank_file: str, decoded: bool = True):
    """A column function ``text -> struct<ids, decoded>``: ids packed as 32-bit integers, and the bytes they decode to.

    ``decoded`` is null where it is not asked for.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.pandas_udf(ENCODED)
    def encoded(text: pd.Series) -> pd.DataFrame:
        enc = encoding(ranks.value)
        ids = [encode(t, enc) for t in text]
        return pd.DataFrame({"ids": pd.Series([i.tobytes() for i in ids], dtype=object),
                             "decoded": pd.Series([decode(i, enc) if decoded else None for i in ids], dtype=object)})

    return encoded


def n_tokens(ids) -> F.Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed 32-bit integers), ``n_tokens`` and ``decoded`` (the bytes read back).

    Columns of these names that are there already are replaced.
    """
    rest = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "decoded")]
    out = docs.select(F.struct(*[f"`{c}`" for c in rest]).alias("row"), encoder(docs.sparkSession, rank_file)("text").alias("tokens"))
    return out.select("row.*", F.col("tokens.ids").alias("token_ids"), n_tokens("tokens.ids").alias("n_tokens"),
                      F.col("tokens.decoded").alias("decoded"))


def token_round_trip(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the bytes read back."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
