"""Exact token counts of texts under a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from hanok.llm.bpe import SPLIT


def default_ranks() -> str:
    """The rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("counts", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def count_tokens(rows: DataFrame, ranks: str | None = None) -> DataFrame:
    """Replace the column ``text`` by its number of tokens, ``n_tokens``; a null text has none."""
    path = ranks or default_ranks()
    kept = [c for c in rows.columns if c not in ("text", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(counts, pa.int64())], names=[*kept, "n_tokens"])

    return rows.select(*kept, "text").mapInArrow(run, rows.select(*kept).schema.add("n_tokens", "long"))
