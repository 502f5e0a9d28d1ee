"""Compute exact token counts and aggregate them into a document length histogram.

The corpus is tokenized once, and each task shuffles only one row per distinct length. The histogram
stays small because ``n`` distinct lengths require at least about ``n * n / 2`` tokens. Totals,
quantiles and truncation statistics for any context limit are derived from its suffix sums.
"""

import base64
import functools
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from trendlake.llm.texts import TextBatch, map_texts
from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LENGTH_BUCKET_SIZE = 256
# tiktoken's regex engine overflows on very long whitespace runs, so they are encoded separately.
_LONG_WHITESPACE_THRESHOLD = 100_000
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)(\s{{{_LONG_WHITESPACE_THRESHOLD},}})(?!\S)"
)


def token_counts(
    docs: DataFrame, tokenizer_path: str | os.PathLike | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. Null or empty text has zero tokens.

    ``tokenizer_path`` is a ``.tiktoken``, tokenizers ``.json`` or SentencePiece ``.model`` file on
    the driver. It defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    No special tokens are added, and any that appear in the input are encoded as ordinary text.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"A vocabulary file ends in one of {sorted(_COUNTER_FACTORIES)}, not {path.name}."
        )
    counter_factory = _COUNTER_FACTORIES[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(texts: TextBatch) -> dict:
        count_tokens = counter_factory(content.value)
        lengths = [count_tokens(text.decode(errors="replace")) for text in texts]
        return {"doc_id": texts.ids, "n_tokens": pa.array(lengths, pa.int64())}

    return map_texts(docs, count_batch_tokens, "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`token_counts` to one row per ``n_tokens``, counting duplicate rows too.

    ``n_docs`` is the number of documents of that length. ``longer_docs`` and ``longer_tokens``
    count the longer documents and their tokens. With that length as the context limit,
    ``truncated_tokens`` is the number of tokens retained and ``quantile`` is the fraction of
    documents that fit untruncated. Every row includes ``total_docs`` and ``total_tokens``.
    """
    histogram = materialize(
        counts.groupBy("n_tokens").agg(*aliased_exprs(n_docs="count(*)")), "lengths"
    )
    bucketed_df = histogram.selectExpr(
        "*",
        "n_tokens * n_docs AS tokens",
        f"n_tokens DIV {_LENGTH_BUCKET_SIZE} AS band",
    )
    bucket_window = Window.orderBy(desc("band"))
    bucket_totals = (
        bucketed_df.groupBy("band")
        .agg(*aliased_exprs(docs="sum(n_docs)", tokens="sum(tokens)"))
        .select(
            "band",
            (F.sum("docs").over(bucket_window) - col("docs")).alias("docs_beyond"),
            (F.sum("tokens").over(bucket_window) - col("tokens")).alias(
                "tokens_beyond"
            ),
            *aliased_exprs(
                total_docs="sum(docs) OVER ()", total_tokens="sum(tokens) OVER ()"
            ),
        )
    )
    length_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    cumulative_df = bucketed_df.join(bucket_totals, "band").withColumns(
        {
            "longer_docs": F.sum("n_docs").over(length_window)
            + expr("docs_beyond - n_docs"),
            "longer_tokens": F.sum("tokens").over(length_window)
            + expr("tokens_beyond - tokens"),
        }
    )
    return cumulative_df.selectExpr(
        "n_tokens",
        "n_docs",
        "longer_docs",
        "longer_tokens",
        "total_tokens - longer_tokens + n_tokens * longer_docs AS truncated_tokens",
        "(total_docs - longer_docs) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each requested fraction (``share``) of documents."""
    exploded_df = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    return (
        exploded_df.where("quantile >= share")
        .groupBy("share")
        .agg(*aliased_exprs(n_tokens="min(n_tokens)"))
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_docs``, ``kept_tokens`` and ``cut_tokens`` for each ``context_limit``."""
    limit_col = explode(lit(list(limits)).cast("array<long>"))
    exploded_df = histogram.withColumn("context_limit", limit_col)
    over_limit_template = "max(if(n_tokens > context_limit, {}, 0))"
    over_limit_totals = exploded_df.groupBy("context_limit", "total_tokens").agg(
        *aliased_exprs(
            cut_docs=over_limit_template.format("longer_docs + n_docs"),
            their_tokens=over_limit_template.format(
                "longer_tokens + n_tokens * n_docs"
            ),
        )
    )
    report_df = over_limit_totals.selectExpr(
        "*", "their_tokens - cut_docs * context_limit AS cut_tokens"
    )
    return report_df.selectExpr(
        "context_limit",
        "cut_docs",
        "total_tokens - cut_tokens AS kept_tokens",
        "cut_tokens",
    )


@functools.lru_cache(maxsize=1)
def _tiktoken_counter(content: bytes) -> Callable[[str], int]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @functools.cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_THRESHOLD
            else [text]
        )
        return sum(
            len(get_encoding(r"\s+" if i % 2 else SPLIT_PATTERN).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count_tokens


@functools.lru_cache(maxsize=1)
def _tokenizers_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@functools.lru_cache(maxsize=1)
def _sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _tiktoken_counter,
    ".json": _tokenizers_counter,
    ".model": _sentencepiece_counter,
}
