"""Leaf block features for the extraction model, based on ancestors, text and position."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import takewhile
from typing import NamedTuple

from shipmeter.llm.html_blocks import HEADING_TAGS, Element, LeafBlock

# Phrases typical of notices, adverts and comment threads.
_BOILERPLATE_PHRASES = re.compile(
    "©|advertisement|cookies|log in|newsletter|privacy policy|read more|rights reserved|says:"
    "|share this|sign in|sign up|sponsored|subscribe|wrote:"
)
_MAX_NOTICE_CHARS = 300


class _AncestorContext(NamedTuple):
    """An element's lowest common ancestor with the main container (`fork`) and the hints below it.

    Hints that also enclose the main container, such as a form around the whole page, are ignored.
    """

    fork: Element
    by_tag: bool = False
    words: frozenset[str] = frozenset()


def extract_block_features(blocks: list[LeafBlock]) -> list[list[str]]:
    """Return the features of each block in a page."""
    if not blocks:
        return []
    main_container = _find_main_container(blocks)
    region_features = _extract_region_features(blocks)
    contexts = _get_ancestor_contexts(blocks, main_container)
    depths = [context.fork.depth for context in contexts]
    first_main_idx = depths.index(main_container.depth)
    h1_indices = [
        i for i, block in enumerate(blocks) if block.element.block.tag == "h1"
    ]
    title_idx = max(
        h1_indices, key=lambda i: (depths[i], -abs(i - first_main_idx)), default=None
    )
    frame_depth = main_container.depth if title_idx is None else depths[title_idx]

    block_features = []
    for i, (block, context, depth) in enumerate(zip(blocks, contexts, depths)):
        element, order = block.element, _position_relative_to_title(i, title_idx)
        location = (
            "core"
            if depth == main_container.depth
            else "frame" if depth >= frame_depth > 0 else "elsewhere"
        )
        zone = _classify_zone(context, location, main_container.in_content)
        tag = element.block.tag
        link_density_bin = round(3 * block.linked / len(block.text))
        features = [
            "bias",
            f"tag={tag}",
            *(f"within={ancestor_tag}" for ancestor_tag in sorted(element.within)),
            f"content={element.in_content}&marked={bool(element.marked)}",
            f"zone={zone}",
            f"zone={zone}&place={location}",
            f"zone={zone}&order={order}",
            f"order={order}&place={location}",
            f"links={link_density_bin}",
            f"links={link_density_bin}&tag={tag}",
        ]
        if zone != "furniture":
            features += (
                f"{feature}&zone={zone}"
                for feature in _extract_text_features(block.text)
            )
        if zone == "doubtful":
            shape, *other_features = region_features[element.marked]
            features += (shape, *other_features)
            for word in sorted(context.words):
                features += (f"word={word}", f"word={word}&{shape}")
        block_features.append(features)
    return block_features


def _classify_zone(context: _AncestorContext, location: str, has_content: bool) -> str:
    """Classify a block by markup. In the article, a boilerplate keyword may just name a topic."""
    in_article = context.fork.in_content or location != "elsewhere"
    if context.by_tag or context.words:
        return "doubtful" if in_article and not context.by_tag else "furniture"
    if context.fork.in_content:
        return "content"
    return "outside" if has_content else "plain"


def _position_relative_to_title(block_idx: int, title_idx: int | None) -> str:
    if title_idx is None:
        return "untitled"
    return (
        "title"
        if block_idx == title_idx
        else "before" if block_idx < title_idx else "after"
    )


def _extract_text_features(text: str) -> list[str]:
    features = [f"words={min((text.count(' ') + 1).bit_length(), 7)}"]
    if text[-1] in ".!?…。":
        features.append("sentence")
    if _has_boilerplate_phrase(text):
        features.append("phrase")
    return features


def _has_boilerplate_phrase(text: str) -> bool:
    return len(text) <= _MAX_NOTICE_CHARS and bool(
        _BOILERPLATE_PHRASES.search(text.lower())
    )


def _extract_region_features(blocks: list[LeafBlock]) -> dict[Element, list[str]]:
    """Return region-level features for each element with boilerplate keywords, shape first."""
    blocks_by_element = defaultdict(list)
    region_features = {}
    for block in blocks:
        if block.element.marked and block.element.marked.mark.words:
            blocks_by_element[block.element.marked].append(block)
    for element, region_blocks in blocks_by_element.items():
        hint = element.mark
        tags = [block.element.block.tag for block in region_blocks]
        if element.block is not element:
            shape = "code" if "pre" in element.within else "inline"
        elif element.tag in HEADING_TAGS:
            shape = "heading"
        else:
            shape = (
                "section"
                if element.tag == "section" or tags[0] in HEADING_TAGS
                else "box"
            )
        link_density = sum(block.linked for block in region_blocks) / sum(
            len(block.text) for block in region_blocks
        )
        region_features[element] = [
            f"region={shape}&mixed={hint.mixed}",
            f"region={shape}&mixed={hint.mixed}&source={hint.source}",
            f"region={shape}&links={math.ceil(4 * link_density)}",
            f"region={shape}&prose={not HEADING_TAGS.issuperset(tags)}",
            f"region_phrase={any(_has_boilerplate_phrase(block.text) for block in region_blocks)}",
        ]
    return region_features


def _find_main_container(blocks: list[LeafBlock]) -> Element:
    """Return the first container with the most direct non-link text, weighted by markup hints."""
    non_link_chars: Counter[Element] = Counter()
    titled_containers = set()
    for block in blocks:
        element = block.element.block
        is_standalone = element.is_named or element.tag == "td" or not element.parent
        container = (element if is_standalone else element.parent).container
        non_link_chars[container] += len(block.text) - block.linked
        if element.tag == "h1":
            titled_containers.add(container)

    def score_container(container: Element) -> float:
        has_title = (
            container in titled_containers or container.parent in titled_containers
        )
        boost = (20 if container.in_content else 1) * (5 if has_title else 1)
        return math.log10((non_link_chars[container] + 10) * boost) - container.doubt

    return max(non_link_chars, key=score_container)


def _get_ancestor_contexts(
    blocks: list[LeafBlock], main_container: Element
) -> list[_AncestorContext]:
    """Return the ancestor context of each block, computed once per element."""
    cache = {element: _AncestorContext(element) for element in main_container.lineage()}
    for block in blocks:
        uncached = list(
            takewhile(lambda element: element not in cache, block.element.lineage())
        )
        for element in reversed(uncached):
            common_ancestor, by_tag, words = cache[element.parent]
            if hint := element.mark:
                by_tag = by_tag or hint.source in ("tag", "role")
                words = words | hint.words
            cache[element] = _AncestorContext(common_ancestor, by_tag, words)
    return [cache[block.element] for block in blocks]
