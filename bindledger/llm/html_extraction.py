"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

The labeller processes a page's leaf blocks in both directions, so each prediction uses the context of
the whole document (Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling
Model", 2020). It is trained once on a bounded sample, then applied to each partition on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.llm import lstm
from bindledger.llm.frames import bounded_sample
from bindledger.llm.html_blocks import block_vectors, join_blocks, split_blocks
from bindledger.llm.html_examples import Example, build_training_examples
from bindledger.llm.workers import prepare_workers, to_utf8_bytes

# Maximum training sequence length, in blocks. Longer pages are chunked for training, never for inference.
_TRAINING_RUN = 128


@dataclass(frozen=True)
class Training:
    """Training configuration for the block labeller.

    Up to ``sample_pages`` pages of at most ``sample_page_bytes`` each are sampled, and ``layouts``
    synthetic pages are generated from their text. The network has ``hidden`` units per layer and is
    trained for ``steps`` batches.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 500_000
    layouts: int = 2400
    hidden: int = 24
    steps: int = 500
    seed: int = 42


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier. Its weights take up tens of kilobytes."""

    weights: lstm.Weights

    @classmethod
    def fit(
        cls, examples: Sequence[Example], config: Training = Training()
    ) -> BlockLabeller:
        """Train on (blocks, labels) pairs, where a label is True for main text."""
        sequences = [
            (
                block_vectors(blocks[i : i + _TRAINING_RUN]),
                np.float32(labels[i : i + _TRAINING_RUN]),
            )
            for blocks, labels in examples
            for i in range(0, len(blocks), _TRAINING_RUN)
        ]
        return cls(lstm.train(sequences, config.hidden, config.steps, config.seed))

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """Return the main text of each page, with blocks separated by blank lines."""
        pages = list(map(split_blocks, htmls))
        if not any(pages):
            return [""] * len(pages)
        lengths = np.array(list(map(len, pages)))
        is_main = (
            lstm.predict_log_odds(
                self.weights, block_vectors(list(chain.from_iterable(pages))), lengths
            )
            > 0
        )
        return list(map(join_blocks, pages, np.split(is_main, np.cumsum(lengths))))


def train_labeller(
    pages: DataFrame,
    config: Training = Training(),
    id_col: str = "page_id",
    html_col: str = "html",
) -> BlockLabeller:
    """Train a labeller on a deterministic sample of ``pages``, which needs no labels and may be empty."""
    html_df = pages.select(
        F.col(id_col).alias("page_id"), to_utf8_bytes(html_col).alias("html")
    )
    size_filter = f"length(html) BETWEEN 1 AND {config.sample_page_bytes}"
    sample = bounded_sample(
        html_df, "page_id", config.sample_pages, config.seed, size_filter
    )
    htmls = [row.html.decode(errors="replace") for row in sample]
    return BlockLabeller.fit(
        build_training_examples(htmls, config.layouts, config.seed), config
    )


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with each page's main text. Does not trigger a shuffle.

    The main text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. HTML entities are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined in document order with a blank line.

    Pages are processed in full regardless of length or nesting depth, and unclosed or truncated markup
    is tolerated. Null or empty pages, and pages without main text, yield an empty string. Each input
    row, including duplicates, produces one output row with its other columns unchanged. Empty input
    produces empty output.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        decoded = [html.decode(errors="replace") for html in htmls.to_pylist()]
        return pa.array(labeller.main_texts(decoded), pa.string())

    return pages.withColumn(text_col, main_text(to_utf8_bytes(html_col)))
