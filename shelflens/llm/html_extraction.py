"""Extract the main text of web pages by classifying blocks with a tree-structured model trained on labelled pages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.matrices import flatten_lists, to_lists, to_matrix
from shelflens.llm.page_tree import parse_page
from shelflens.llm.rows import bounded_sample, deterministic_uniform
from shelflens.llm.saved_models import load_model, save_model
from shelflens.llm.slices import apply_in_batches
from shelflens.llm.text import text_or_empty
from shelflens.llm.tree_model import (
    Forest,
    PageForest,
    predict_content_probabilities,
    fit_weights,
)


def label_by_markup(pages: DataFrame, max_pages: int = 400) -> DataFrame:
    """Sample up to `max_pages` pages and return `html` and `main_text` for those with a single article element.

    These weak labels allow training an extractor on a crawl without manual annotation.
    """

    def extract_article_text(parsed: PageForest) -> pa.Array:
        is_article = (parsed.tags == "article") & ~parsed.in_boilerplate
        in_single_article = parsed.nearest_above(is_article) & (
            parsed.sum_below(is_article)[parsed.root] == 1
        )
        return pa.array(
            parsed.join_blocks(in_single_article & ~parsed.in_boilerplate), pa.string()
        )

    sample = bounded_sample(
        pages.select("page_id", text_or_empty("html").alias("html")),
        max_pages,
        deterministic_uniform("page_id"),
    )
    return sample.select(
        "html",
        _make_page_udf(extract_article_text, "string")("html").alias("main_text"),
    ).filter("main_text <> ''")


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_nodes: int = 2000
) -> np.ndarray:
    """Fit the model weights on pages with `html` and `main_text` (one block per line).

    Training samples at most `max_pages` pages and skips those with more than `max_nodes` nodes.
    A block is labelled as content if it matches a line of the main text, and an element if most of its text is content.
    """

    def build_training_nodes(parsed: PageForest, main_texts: pa.Array) -> pa.Array:
        lines = [set(text.split("\n")) for text in main_texts.to_pylist()]
        is_main = np.array(
            [text in lines[page] for page, text in zip(parsed.page, parsed.texts)]
        )
        is_content = 2 * parsed.sum_below(parsed.own_chars * is_main) > parsed.chars
        fields = [
            parsed.parent - parsed.root,
            parsed.depth,
            is_content,
            to_lists(parsed.features().T.astype(np.int16)),
        ]
        nodes = pa.StructArray.from_arrays(
            fields, ["parent", "depth", "is_content", "features"]
        )
        return pa.ListArray.from_arrays(
            np.append(np.unique(parsed.root), len(nodes)).astype(np.int32), nodes
        )

    pages = labelled_pages.select(
        *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
    )
    sample = bounded_sample(pages, max_pages, deterministic_uniform("html"))
    node_type = (
        "struct<parent: long, depth: long, is_content: boolean, features: array<short>>"
    )
    nodes_col = _make_page_udf(build_training_nodes, f"array<{node_type}>")(
        "html", "main_text"
    )
    trees = (
        sample.select(nodes_col.alias("nodes"))
        .filter(F.size("nodes") <= max_nodes)
        .toArrow()["nodes"]
    )
    if not len(trees):
        raise ValueError("there is no labelled page to learn from")
    page_idx, nodes = flatten_lists(trees)
    parent, depth, is_content, features = nodes.flatten()
    forest = Forest(
        np.searchsorted(page_idx, page_idx) + parent.to_numpy(), depth.to_numpy()
    )
    return fit_weights(
        forest, to_matrix(features).T, is_content.to_numpy(zero_copy_only=False)
    )


def save_extractor(spark: SparkSession, folder: str, weights: np.ndarray) -> None:
    save_model(spark, folder, "extractor", weights=weights.tolist())


def load_extractor(spark: SparkSession, folder: str) -> np.ndarray:
    return np.array(load_model(spark, folder, "extractor")["weights"])


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Replace `html` with a `text` column of the blocks whose content probability is at least `threshold`.

    Blocks appear in page order, one per line, with character references decoded and whitespace collapsed. Null, empty
    and contentless pages yield an empty string, and malformed HTML is parsed on a best-effort basis. An existing
    `text` column is overwritten, other columns and duplicate rows are preserved, and empty input returns no rows.
    """

    def predict_main_text(parsed: PageForest) -> pa.Array:
        is_content = (
            predict_content_probabilities(parsed, parsed.features(), weights)
            >= threshold
        )
        return pa.array(parsed.join_blocks(is_content), pa.string())

    return pages.withColumn(
        "text", _make_page_udf(predict_main_text, "string")(text_or_empty("html"))
    ).drop("html")


def _make_page_udf(func, return_type: str):
    """Build an Arrow UDF that parses the HTML column and calls `func` with the parsed pages and any other columns."""

    def parse_and_apply(html: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        return func(
            PageForest([parse_page(page.as_py()) for page in html]), *extra_columns
        )

    @F.arrow_udf(return_type)
    def page_udf(*columns: pa.Array) -> pa.Array:
        return apply_in_batches(parse_and_apply, *columns)

    return page_udf
