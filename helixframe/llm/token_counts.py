"""Token counts of whole documents without materialising their ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from helixframe.llm.mapping import map_texts
from helixframe.llm.remembering import kept_by_worker
from helixframe.llm.tokenizing import TokenCounts


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, keep: list[str] | None = None) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``) to ``docs``.

    ``tokenizer_file`` is a byte-level tokenizer in the tokenizers library's JSON
    format, on the driver. Counts equal the library's for the whole text, without
    added begin or end tokens. Each task counts the tokens of a pre-token once and
    joins them to the pre-tokens of its documents; nothing is shuffled. A null text
    counts as empty. ``keep`` names the columns of ``docs`` to return (all).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        data = f.read()

    def count(texts: list[bytes]) -> list[pa.Array]:
        tokens = [*map(kept_by_worker(TokenCounts, data), texts)]
        return [pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_())]

    return map_texts(docs, count, "n_bytes long, n_tokens long, over_limit boolean", keep)
