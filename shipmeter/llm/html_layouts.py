"""Synthetic labelled pages that train the extraction model on layouts a sample may lack.

Each page combines common site components in one of three markup styles: semantic tags, descriptive
class names, or neither. Some use table layouts. Articles contain sections, headings and phrases
with the same class and id names as boilerplate, so the model learns how reliable each name is.
The text is placeholder content, since the model only uses its shape.
"""

from __future__ import annotations

from random import Random

from shipmeter.llm.html_marks import BOILERPLATE_WORDS

_TAGS, _CLASSES, _BARE = "tags", "classes", "bare"

_BOILERPLATE_NAMES = {kind: words.split() for kind, words in BOILERPLATE_WORDS.items()}

# Boilerplate keywords that are also plausible as the whole class or id of article content.
_TOPIC_WORDS = (
    "consent copyright discussion foot rail recommended related responses search sharing side"
    " social"
).split()


def generate_training_pages(count: int = 600) -> list[str]:
    """Generate `count` deterministic pages, with their main text labelled by `data-main`."""
    return [_LayoutGenerator(Random(seed)).page() for seed in range(count)]


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice([_TAGS, _CLASSES, _BARE])
        self._box = "td" if self._chance(0.2) else "div"

    def page(self) -> str:
        top = self._some(self._notice(), self._masthead(), self._menu(), self._advert())
        side = self._some(self._sidebar(), self._advert())
        bottom = self._some(self._comments(), self._form(), self._menu())
        article = self._article() if self._style == _BARE or self._chance(0.93) else ""
        middle = (
            side + article + bottom if self._chance(0.3) else article + bottom + side
        )
        if article and self._chance(0.5):
            middle = self._part("main", "content", middle)
        if article and self._chance(0.1):
            middle = f'<div class="{self._random.choice(_BOILERPLATE_NAMES["sidebar"])}-page">{middle}</div>'
        body = top + middle + self._some(self._footer(), self._notice())
        wrapper = self._random.choices(["body", "div", "form"], [6, 3, bool(article)])[
            0
        ]
        return f"<{wrapper}>{body}</{wrapper}>"

    def _article(self) -> str:
        title = f"<h1 data-main>{self._words(1, 12)}</h1>" if self._chance(0.85) else ""
        if self._chance(0.2):
            title = self._part("header", "entry-header", title)
        parts = [self._paragraph()]
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 10])):
            parts.append(
                self._paragraph() if self._chance(0.6) else self._other_content()
            )
            if self._chance(0.12):
                parts.append(
                    self._random.choice([self._advert, self._sidebar, self._form])()
                )
            if self._chance(0.25):
                parts.append(self._topic())
            if self._style != _BARE and self._chance(0.25):
                parts.append(self._insert())
        text = "".join(parts)
        if self._chance(0.3):
            text = self._part("div", "entry-content", text, main=True)
        if self._style != _BARE and self._chance(0.3):
            text += self._some(self._menu(), self._footer(), self._comments())
        return self._part("article", "post", title + text, main=True)

    def _paragraph(self) -> str:
        tag = "p" if self._chance(0.9) else "div"
        prefix = self._link(1, 5) if self._chance(0.2) else ""
        if self._chance(0.12):
            prefix = f"{self._words(1, 20)} {self._named_phrase()}"
        return f"<{tag}>{prefix} {self._words(1, self._random.choice([6, 40, 90, 150]))}.</{tag}>"

    def _named_phrase(self) -> str:
        content = self._link(1, 8) if self._chance(0.3) else self._words(1, 12)
        if self._chance(0.5):
            return f'<span class="{self._name("advert")}" data-main="false">{content}</span>'
        return f'<span class="{self._random.choice(_TOPIC_WORDS)}{self._some("-term")}">{content}</span>'

    def _topic(self) -> str:
        """Generate main text with a class or id that looks like boilerplate."""
        name = self._random.choice(_TOPIC_WORDS)
        attr_name = self._random.choice(["id", "id", "class"])
        if attr_name == "id" and self._chance(0.5):
            name = f"{self._random.choice(self._random.choice(list(_BOILERPLATE_NAMES.values())))}-in-history"
        attribute = f'{attr_name}="{name}"'
        title = self._words(1, 6)
        text = "".join(self._paragraph() for _ in range(self._random.randint(1, 3)))
        return self._random.choice(
            [
                f"<section {attribute}>{self._some(f'<h2>{title}</h2>')}{text}</section>",
                f"<section {attribute}><h3>{title}</h3>{text}</section>",
                f"<div {attribute}><h2>{title}</h2>{text}</div>",
                f"<h2 {attribute}>{title}</h2>{text}",
                f'<pre>{title} <span class="{self._some("code-")}comment">{title}</span></pre>',
            ]
        )

    def _insert(self) -> str:
        """Generate boilerplate that differs from the surrounding article only by class or id."""
        if self._chance(0.2):
            thread = f'<h2>{self._words(1, 3)}</h2><div class="comment">{self._paragraph()}</div>'
            name = self._random.choice(_TOPIC_WORDS)
            return f'<section id="{name}" data-main="false">{thread}</section>'
        kind = self._random.choice(
            ["advert", "comments", "comments", "notice", "sidebar"]
        )
        name = self._random.choice(
            [word for word in _BOILERPLATE_NAMES[kind] if word not in _TOPIC_WORDS]
        )
        attribute = self._random.choice(
            [f'id="{name}"', f'class="{name}{self._some("-box")}"']
        )
        tag = self._random.choice(["div", "div", "section"])
        if tag == "div" and self._chance(0.2):
            return (
                f'<div id="{name}-slot" data-main="false">{self._words(2, 40)}.</div>'
            )
        title = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.4) else ""
        text = "".join(
            f"<p>{self._words(2, 80)}.</p>" for _ in range(self._random.randint(1, 3))
        )
        return f'<{tag} {attribute} data-main="false">{title}{text}</{tag}>'

    def _other_content(self) -> str:
        return self._random.choice(
            [
                f"<h2>{self._words(1, 8)}</h2>{self._paragraph()}",
                f"<section><h3>{self._words(1, 8)}</h3>{self._paragraph()}</section>",
                f"<ul>{''.join(f'<li>{self._words(1, 12)}' for _ in range(3))}</ul>",
                f"<ol>{''.join(f'<li>{self._words(3, 25)}.' for _ in range(3))}</ol>",
                f"<blockquote>{self._paragraph()}</blockquote>",
                f"<pre>{self._words(2, 30)}</pre>",
                f"<figure><figcaption>{self._words(2, 15)}</figcaption></figure>",
                f"<table><tr><th>{self._words(1, 2)}<tr><td>{self._words(1, 4)}</table>",
                f"<p>{self._words(5, 30)} cookies {self._words(1, 20)}.</p>",
            ]
        )

    def _masthead(self) -> str:
        site_name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        tag = self._random.choice(["h1", "div", "div", "p"])
        slogan = self._some(f"<p>{self._words(3, 12)}</p>", self._menu())
        return self._part("header", "masthead", f"<{tag}>{site_name}</{tag}>{slogan}")

    def _menu(self) -> str:
        links = [self._link(1, 3) for _ in range(self._random.randint(2, 6))]
        entries = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )
        return self._part("nav", "menu", entries)

    def _sidebar(self) -> str:
        teasers = "".join(
            f"<li>{self._link(2, 10)}" for _ in range(self._random.randint(1, 4))
        )
        about = self._some(f"<p>{self._words(8, 50)}.</p>")
        return self._part(
            "aside", "sidebar", f"<h3>{self._words(1, 3)}</h3>{about}<ul>{teasers}</ul>"
        )

    def _advert(self) -> str:
        ad_text = f"{self._words(2, 25)}."
        if self._style == _BARE or self._chance(0.3):
            ad_text = (
                self._link(3, 15) if self._chance(0.5) else f"Sponsored: {ad_text}"
            )
        return self._part(
            "div", "advert", f"<p>{ad_text}</p>" if self._chance(0.4) else ad_text
        )

    def _notice(self) -> str:
        return self._part(
            "div", "notice", f"<p>We use cookies {self._words(4, 30)}.</p>"
        )

    def _form(self) -> str:
        return f'<form data-main="false"><p>{self._words(2, 20)}.</p><input></form>'

    def _comments(self) -> str:
        thread = "".join(
            self._part(
                "article",
                "comment",
                f"<div>{self._link(1, 2)} says:</div><p>{self._words(2, 80)}.</p>",
            )
            for _ in range(self._random.randint(1, 4))
        )
        return self._part("div", "comments", f"<h2>{self._words(1, 2)}</h2>{thread}")

    def _footer(self) -> str:
        copyright_notice = f"© {self._words(2, 20)}."
        return self._part(
            "footer",
            "footer",
            self._some(self._menu(), self._paragraph()) + copyright_notice,
        )

    def _part(self, tag: str, name: str, content: str, main: bool = False) -> str:
        has_class = self._style == _CLASSES or (self._style == _TAGS and tag == "div")
        tag = tag if self._style == _TAGS else self._box
        name = self._name(name) if name in _BOILERPLATE_NAMES else name
        markup = f'<{tag} class="{name * has_class}" data-main="{str(main).lower()}">{content}</{tag}>'
        return f"<table><tr>{markup}</tr></table>" if tag == "td" else markup

    def _name(self, kind: str) -> str:
        return self._random.choice(_BOILERPLATE_NAMES[kind]) + (
            "-box" if self._chance(0.3) else ""
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self._random.randint(min_words, max_words))

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._chance(0.55))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
