"""Main content extraction for web pages.

A page is parsed into a sequence of leaf blocks. A linear-chain conditional random field labels each
as main text or boilerplate, based on its ancestors' tags, its text and its neighbours' labels.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.corpus import Columns, Corpus, as_bytes, as_columns, map_blocks
from shipmeter.llm.crf import LabelledSequence, LinearChainCRF
from shipmeter.llm.html_blocks import LeafBlock, parse_leaf_blocks, blocks_to_text
from shipmeter.llm.html_features import extract_block_features
from shipmeter.llm.html_layouts import generate_training_pages
from shipmeter.llm.html_marks import BOILERPLATE_TAGS


def fit_extractor(
    pages: DataFrame, max_pages: int = 400, max_page_chars: int = 200_000
) -> LinearChainCRF:
    """Train on synthetic pages plus a bounded sample of the labelled pages in `pages.html`.

    Manual labels use the `data-main` attribute, with `data-main="false"` to exclude a nested
    element. Otherwise, labels are inferred from `<article>` or `<main>` tags. The sample is the
    `max_pages` labelled pages with the lowest hashes among those of at most `max_page_chars`, and
    may be empty.
    """
    html_df = Corpus(pages, "html").rows.select("text")
    labelled = html_df.filter(
        (F.length("text") <= max_page_chars)
        & F.col("text").rlike(r"(?i)<article|<main|data-main")
    ).withColumn("digest", F.xxhash64("text"))
    sampled_digests = (
        labelled.select("digest").distinct().orderBy("digest").limit(max_pages)
    )
    sample = labelled.join(F.broadcast(sampled_digests), "digest").distinct()
    examples = map_blocks(
        sample,
        _build_training_examples,
        "items array<array<string>>, labels array<int>",
    )
    return LinearChainCRF.fit(
        [
            *map(labelled_sequence, generate_training_pages()),
            *sorted(examples.collect()),
        ]
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add each page's main `text` (one block per line, in order) and its length `n_chars`.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles,
    controls and hidden elements are always excluded. Each `html` value is parsed in full without a
    shuffle, even if it is long, deeply nested or malformed. Null or empty values and pages with no
    article produce empty text. Duplicate rows each get their text. Ties for the main container go
    to the first candidate, and a block equally likely to be main text or boilerplate is dropped.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    return Corpus(pages, "html").annotate(
        partial(_extract, broadcast_model), "text string, n_chars long"
    )


def main_text(html: str, model: LinearChainCRF) -> str:
    """Extract the main text of a single page."""
    blocks = parse_leaf_blocks(html)
    return blocks_to_text(
        compress(blocks, model.decode(extract_block_features(blocks)))
    )


def labelled_sequence(html: str) -> LabelledSequence:
    """Return the features and labels of a page's blocks, or empty lists if it is unlabelled."""
    blocks = parse_leaf_blocks(html)
    labels = [int(bool(block.element.label)) for block in blocks]
    if not any(labels):
        labels = _labels_from_semantic_tags(blocks)
    return (extract_block_features(blocks), labels) if any(labels) else ([], [])


def _labels_from_semantic_tags(blocks: list[LeafBlock]) -> list[int]:
    """What the sectioning tags say. Names are for the model to judge, so they never give a label.

    A page in whose article a name casts doubt therefore counts as unlabelled.
    """
    for tag in ("article", "main"):
        candidates = {
            b.element for b in blocks if tag == b.element.tag or tag in b.element.within
        }
        if any(element.marked and element.marked.mark.words for element in candidates):
            return []
        # Keep the headline even when it is inside the article's own header.
        main_elements = {
            element
            for element in candidates
            if not element.marked
            or (element.tag == "h1" and element.within & BOILERPLATE_TAGS == {"header"})
        }
        if main_elements:
            return [int(block.element in main_elements) for block in blocks]
    return []


def _decode_pages(block: pa.RecordBatch) -> list[str]:
    return [html.decode(errors="replace") for html in as_bytes(block["text"])]


def _build_training_examples(block: pa.RecordBatch) -> Columns:
    return as_columns(map(labelled_sequence, _decode_pages(block)), "items", "labels")


def _extract(model: Broadcast, block: pa.RecordBatch) -> Columns:
    texts = [main_text(html, model.value) for html in _decode_pages(block)]
    return {"text": texts, "n_chars": [len(text) for text in texts]}
