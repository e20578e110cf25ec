"""Classify HTML elements as boilerplate or content from their tag, role, class and id."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Tags and class, id and role keywords that commonly indicate main content or boilerplate.
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = {
    "advert": "ad ads adsense advert adverts advertisement advertising promo sponsor sponsored",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "footer": "contentinfo copyright foot footer",
    "masthead": "banner masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination search share"
    " sharing social toolbar",
    "notice": "alert consent cookie cookies dialog gdpr login modal newsletter notice popup signup"
    " subscribe",
    "sidebar": "aside complementary rail recommended related side sidebar widget widgets",
}
_KIND_BY_WORD = {
    word: kind for kind, words in BOILERPLATE_WORDS.items() for word in words.split()
}

# Names containing these words (e.g. "has-sidebar") describe state or topic, not the element's role.
_STATE_WORDS = frozenset("category has layout no tag with without".split())


class BoilerplateHint(NamedTuple):
    """Evidence that an element is boilerplate: the `source` of the match and the matched `words`.

    `mixed` is true if the keywords appear only in names that also contain other words.
    """

    source: str
    words: frozenset[str] = frozenset()
    mixed: bool = False

    @property
    def doubt(self) -> int:
        """Penalty, in orders of magnitude, on the odds that the element contains the article."""
        may_be_wrapper = self.mixed and all(
            _KIND_BY_WORD[w] in ("menu", "sidebar") for w in self.words
        )
        return 1 if may_be_wrapper else 2


@lru_cache(maxsize=1 << 12)
def read_names(
    tag: str, role: str, classes: str, identifier: str
) -> tuple[BoilerplateHint | None, bool]:
    """Return `(hint, False)` if the element looks like boilerplate, else `(None, is_content)`."""
    if tag in BOILERPLATE_TAGS:
        return BoilerplateHint("tag"), False
    is_content = tag in _CONTENT_TAGS
    classes = f"{tag} {classes}" if "-" in tag else classes
    for source, value in {"role": role, "class": classes, "id": identifier}.items():
        token_sets = [
            tokens
            for tokens in map(_tokenize_name, value.split())
            if not tokens & _STATE_WORDS
        ]
        if matched := frozenset().union(*token_sets).intersection(_KIND_BY_WORD):
            has_full_match = any(tokens and tokens <= matched for tokens in token_sets)
            return BoilerplateHint(source, matched, not has_full_match), False
        is_content = is_content or any(tokens & _CONTENT_WORDS for tokens in token_sets)
    return None, is_content


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
