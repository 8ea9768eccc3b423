"""Sum word vectors per text, for a vocabulary of any size."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.matrices import (
    to_contiguous,
    flatten_lists,
    index_within_run,
    chunk_slices,
    to_lists,
    to_matrix,
)
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.sums import sum_vectors
from shelflens.sources.staging import stage

_WORD_BATCH_SIZE = 2**15


class WordVectors:
    """Lookup table from unique `word` to `weights`. Broadcast if its measured size allows, and joined otherwise."""

    def __init__(self, table: DataFrame, width: int):
        self.table = stage(table.select("word", "weights"))
        self.width = width

    def add_sums(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Sum the vectors of `words` into `output_col` (array<double>). Unknown words are ignored; nulls propagate."""
        if self.table.fits_broadcast:
            return df.withColumn(output_col, self._summed_in_task(words))

        staged = stage(
            df.withColumn("_words", words).withColumn(
                "_text", F.sha2(F.array_join("_words", " "), 256)
            )
        )
        distinct_texts_df = staged.rows.select("_text", "_words").dropDuplicates(
            ["_text"]
        )
        exploded_df = distinct_texts_df.select(
            "_text", F.explode("_words").alias("word")
        )
        sums_df = sum_vectors(
            skew_aware_join(exploded_df, {"word": self.table}, "inner"),
            "_text",
            "weights",
        )
        joined_df = skew_aware_join(
            staged, {"_text": sums_df.toDF("_text", output_col)}
        )
        zero_vector = F.when(
            F.col("_text").isNotNull(), F.array_repeat(F.lit(0.0), self.width)
        )
        return joined_df.withColumn(
            output_col, F.coalesce(output_col, zero_vector)
        ).drop("_text", "_words")

    @cached_property
    def _shared(self) -> Broadcast:
        table = self.table.rows.toArrow()
        weights = to_matrix(table["weights"], self.width).astype(np.float64)
        return self.table.rows.sparkSession.sparkContext.broadcast(
            (to_contiguous(table["word"]), weights)
        )

    def _summed_in_task(self, words: Column) -> Column:
        vectors_bc = self._shared

        @F.arrow_udf("array<double>")
        def sum_words(texts: pa.Array) -> pa.Array:
            vocabulary, weights = vectors_bc.value
            row_indices, flat_words = flatten_lists(texts)
            word_ids = pc.index_in(flat_words, vocabulary).fill_null(-1).to_numpy()
            row_indices = row_indices[word_ids >= 0]
            word_ids = word_ids[word_ids >= 0]
            sums = np.zeros((len(texts), weights.shape[1]))
            for chunk in chunk_slices(len(word_ids), _WORD_BATCH_SIZE):
                run_starts = np.flatnonzero(index_within_run(row_indices[chunk]) == 0)
                sums[row_indices[chunk][run_starts]] += np.add.reduceat(
                    weights[word_ids[chunk]], run_starts
                )
            return to_lists(sums, texts.is_valid().to_numpy(zero_copy_only=False))

        return sum_words.asNondeterministic()(words)
