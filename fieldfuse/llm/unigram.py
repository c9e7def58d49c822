"""Word unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from fieldfuse.llm.frames import scratch, repartition_if_small, stored, select_texts
from fieldfuse.llm.key_tables import count_keys, sum_weights
from fieldfuse.llm.words import Words

END_KEY = 0


def unigram_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each document with the unigram model.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens` and the log10 probability `base_score`.
    Tokens are the ASCII-lowercased words plus one end token. Given N training tokens and vocabulary size V, a token
    seen c times has probability (c + 1) / (N + V + 1). Rows are handled as in `context_tree.score_documents`.
    """
    texts = repartition_if_small(
        select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    )
    with scratch(docs.sparkSession) as store:
        counts = store(count_keys(texts, _tokenize))
        in_vocab = col("n_train") > 0
        n_train_tokens, vocab_size = counts.agg(
            coalesce(F.sum("n_train"), lit(0)), count_if(in_vocab)
        ).first()
        weights = counts.select(
            "key",
            "n_all",
            in_vocab.cast("double").alias("n_known"),
            log10((col("n_train") + 1) / (n_train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
        scores = sum_weights(texts, _tokenize, weights, store).select(
            "doc_id",
            "held_out",
            col("n_keys").alias("n_tokens"),
            col("n_known").cast("bigint"),
            lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
        )
        return stored(scores, "unigram-scores")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    keys = np.insert(words.hashes.view(np.int64), words.bounds[1:], END_KEY)
    return keys, words.bounds + np.arange(len(words.bounds))
