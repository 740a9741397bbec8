"""Train a byte-level convolutional network on document quality labels and use it to score a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from airledger.llm.byte_network import ByteNetwork, split_into_chunks, fit_network
from airledger.llm.tables import aggregate_quality_labels, text_bytes
from airledger.llm.tasks import map_values, sample_by_hash

_WEIGHTS_SCHEMA = "name string, shape array<int>, weights array<float>"


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Document quality classifier backed by a trained network of roughly 10 KB."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        steps: int = 500,
        seed: int = 42,
    ) -> QualityClassifier:
        """Train a classifier to predict ``labels.quality`` from document text only.

        At most ``max_examples`` labelled documents are sampled by id hash. Training uses every chunk
        of each document regardless of length, so lower the limit for long documents such as books.

        Null ids and labels are skipped, conflicting labels are averaged, and examples are deduplicated
        by id. With no training examples, every text scores 0.5.
        """
        matched_labels = aggregate_quality_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels = sample_by_hash(
            matched_labels, xxhash64(lit(seed), "doc_id"), max_examples
        )
        texts = docs.select("doc_id", text_bytes().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = sorted(
            texts.groupBy("doc_id", "quality")
            .agg(F.min("text").alias("text"))
            .collect()
        )
        chunks = [split_into_chunks(example.text) for example in examples]
        return cls(
            fit_network(
                chunks, np.array([example.quality for example in examples]), steps, seed
            )
        )

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality, using the full text. Null is treated as empty.

        Scoring reads no other columns and requires no shuffle.
        """
        return map_values(text_bytes(), self.network.probability, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new Parquet directory."""
        rows = [
            (name, weights.shape, weights.ravel().tolist())
            for name, weights in self.network._asdict().items()
        ]
        spark.createDataFrame(rows, _WEIGHTS_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by :meth:`save`."""
        rows = spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).collect()
        return cls(
            ByteNetwork(
                **{
                    name: np.array(weights, np.float32).reshape(shape)
                    for name, shape, weights in rows
                }
            )
        )
