"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the corpus than it does is repeated, one
that should make up less is thinned. Each document's number of copies is drawn
from a Poisson distribution whose mean is its source's repetition rate, by
inverting the distribution at a hash of the document: no state, no random
generator, the same result on every run and on every retry.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.storage import materialize

SEED = 17
# Exponent of the source sizes: 1 keeps the corpus as it is, 0 evens all sources out.
TEMPER = 0.7
# Sources whose rates are sent to every executor; with more, the join shuffles.
BROADCAST_SOURCES = 100_000


def poisson_quantile(u: np.ndarray, mean: float) -> np.ndarray:
    """The smallest k for each u with P(X <= k) > u, X being Poisson with the given mean."""
    most = int(mean + 12 * np.sqrt(mean) + 30)
    k = np.arange(1, most + 1)
    log_pmf = np.concatenate([[0.0], np.cumsum(np.log(mean / k))]) - mean if mean > 0 else np.zeros(1)
    return np.searchsorted(np.cumsum(np.exp(log_pmf)), u, side="right")


def tempered_weights(docs: DataFrame, temper: float = TEMPER) -> DataFrame:
    """Target weights from the corpus itself: each source's characters to the power ``temper``."""
    return (docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("size"))
            .select("source", F.pow(F.col("size").cast("double"), F.lit(temper)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: float = 1.0) -> DataFrame:
    """How often each source must be repeated to meet its weight.

    ``weights`` has source and weight; weights need not sum to 1. The mixture has
    ``total`` times the corpus's characters. A source without a weight (or with
    null, zero or a negative one) gets rate 0; so does one without any text.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("size"))
    wanted = (weights.groupBy("source").agg(F.max(F.greatest(F.col("weight"), F.lit(0.0))).alias("weight")))
    joined = (sizes.alias("s").join(wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
              .select("s.source", "size", F.when(F.col("size") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight")))
    sums = joined.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") * float(total * (sums.size or 0) / (sums.weight or 1))
    return joined.select("source", F.coalesce(F.try_divide(share, F.col("size")), F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, weights: DataFrame, total: float = 1.0, seed: int = SEED) -> DataFrame:
    """The corpus mixed to target weights, in one global random order.

    ``docs`` needs doc_id, text and source; every column is kept. Adds copy (1,
    2 ... for each document's copies) and mix_key, the random number that orders
    the mixture: rows are dealt to partitions by it and sorted by it in each. A
    null source is a source of its own. Equal rows get equal numbers of copies.
    """
    @F.pandas_udf("int")
    def copies(rate: pd.Series, u: pd.Series) -> pd.Series:
        counts = np.zeros(len(rate), dtype="int32")
        for mean in rate.unique():
            own = (rate == mean).to_numpy()
            counts[own] = poisson_quantile(u[own].to_numpy(), float(mean))
        return pd.Series(counts)

    rates = materialize(repetition_rates(docs, weights, total).toDF("_mix_source", "_mix_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (docs.join(rates, docs["source"].eqNullSafe(rates["_mix_source"]))
            .withColumn("_mix_copies", copies("_mix_rate", draw))
            .where("_mix_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
            .withColumn("mix_key", F.xxhash64("doc_id", "copy", F.lit(seed + 1)))
            .drop("_mix_source", "_mix_rate", "_mix_copies")
            .repartition("mix_key").sortWithinPartitions("mix_key"))
