"""Train and apply a DOM node classifier that extracts the main text of web pages."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from earshot.llm.batches import MB, map_column, map_batches, clean_text
from earshot.llm.corpus import sample_by_hash
from earshot.llm.html.boosting import BoostedTrees
from earshot.llm.html.dom import NODE_FLAGS, DomForest
from earshot.llm.html.features import node_features
from earshot.llm.html.layouts import random_page
from earshot.sources.scratch import materialize

_BOILERPLATE_CUES = ("side_cue", "menu_cue", "notice_cue", "advert_cue", "comment_cue")
_BOILERPLATE_MASK = sum(
    NODE_FLAGS[name] for name in ("margin", "form", *_BOILERPLATE_CUES)
)
_ARTICLE_FLAG = NODE_FLAGS["article"]


def _landmark_texts(pages: pa.Array) -> list:
    forest = DomForest(pages.to_pylist())
    is_content = (forest.marks | forest.inherited) & _BOILERPLATE_MASK == 0
    article_counts = forest.subtree_sums(
        is_content & (forest.marks & _ARTICLE_FLAG > 0)
    )[forest.roots]
    texts = forest.page_texts(is_content & (forest.inherited & _ARTICLE_FLAG > 0))
    return [
        [text if count == 1 else None for text, count in zip(texts, article_counts)]
    ]


def label_by_landmarks(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """Build weakly labelled examples (``html``, ``main_text``) from an unlabelled crawl.

    Samples up to ``max_pages`` pages by hash and keeps those with exactly one ``<article>``. That
    element's text, excluding nodes flagged as boilerplate, is used as the main text.
    """
    sample = sample_by_hash(pages.select(clean_text("html")), max_pages)
    labelled = map_column(
        sample, col("html"), _landmark_texts, "main_text string", ["html"]
    )
    return materialize(labelled.dropna())


def _labelled_nodes(
    pages: Sequence[str], main_texts: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return a feature row and a main-text label for each node whose subtree contains text."""
    forest = DomForest(pages)
    main_lines = [set(text.split("\n")) - {""} for text in main_texts]
    is_main = [text in main_lines[page] for text, page in zip(forest.text, forest.page)]
    has_text = forest.subtree_sums(forest.chars) > 0
    return (
        node_features(forest).T[has_text],
        (forest.subtree_sums(is_main) > 0)[has_text],
    )


def _build_training_rows(examples: pa.RecordBatch) -> list:
    features, labels = _labelled_nodes(
        *[column.to_pylist() for column in examples.columns]
    )
    return [[row.tobytes() for row in features], labels]


def fit_extractor(
    examples: DataFrame,
    *,
    max_pages: int = 2_000,
    max_nodes: int = 100_000,
    random_layouts: int = 1_000,
    trees: int = 90,
    depth: int = 6,
) -> BoostedTrees:
    """Train the extractor on pages (``html``) labelled with ``main_text``, one block per line.

    Uses at most ``max_nodes`` nodes from at most ``max_pages`` pages, both sampled by hash. It adds
    ``random_layouts`` synthetic pages (at least one), so it also works when ``examples`` is empty.
    """
    nodes = map_batches(
        sample_by_hash(
            examples.select(clean_text("html"), clean_text("main_text")), max_pages
        ),
        _build_training_rows,
        "features binary, label boolean",
        sized_by="html",
        limit=MB,
    )
    sample = nodes.orderBy(xxhash64("features", "label")).limit(max_nodes).toArrow()
    features, labels = _labelled_nodes(
        *zip(*map(random_page, range(max(1, random_layouts))))
    )
    sample_features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.uint8)
    features = np.vstack([features, sample_features.reshape(-1, features.shape[1])])
    labels = np.concatenate([labels, sample["label"].to_numpy()])
    return BoostedTrees.fit(np.ascontiguousarray(features.T), labels, trees, depth)


def select_best_subtrees(parents: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set that includes every selected node's ancestors.

    The bottom-up pass scores each node as its logit plus the positive scores of its children. The
    top-down pass selects a node if its score is positive and its parent is selected. Parents must
    precede their children.
    """
    parents = parents.tolist()
    scores = logits.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] >= 0:
            scores[parents[node]] += scores[node]
    selected = []
    for parent, score in zip(parents, scores):
        selected.append(score > 0 and (parent < 0 or selected[parent]))
    return np.array(selected, bool)


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page."""
    forest = DomForest(pages)
    logits = model.logits(node_features(forest)) * (
        forest.subtree_sums(forest.chars) > 0
    )
    return forest.page_texts(select_best_subtrees(forest.parent, logits))


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, *, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace and ``<br>`` within a block collapse to one space,
    and blocks are joined by newlines in document order. Null, empty and text-free pages produce an
    empty string, and malformed markup is parsed on a best-effort basis. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    return map_column(
        pages,
        clean_text("html"),
        lambda batch: [predict_main_texts(batch.to_pylist(), model)],
        "text string",
        keep,
        limit=MB,
    )
