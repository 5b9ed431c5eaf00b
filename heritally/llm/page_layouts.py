"""Generate synthetic HTML training pages with known main content.

Crawled pages are unlabeled, and training on those with an ``<article>`` does not generalize to the rest.
Instead, an article and typical boilerplate are laid out at random using semantic tags, descriptive class
names or generic markup. All regions share one vocabulary, so the model has to learn from page structure.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from heritally.llm.html_blocks import ROLE_WORDS

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
_INLINE_BOILERPLATE_ROLES = (
    "advert",
    "advert",
    "sidebar",
    "sidebar",
    "form",
    "notice",
    "menu",
    "byline",
)
_NEUTRAL_NAMES = (
    "box block col container grid inner item page panel row wrap wrapper x1 c7".split()
)
# Typical phrases for each boilerplate role.
_PHRASES = {
    "menu": ("Home", "About us", "Contact", "Next page", "Skip to content"),
    "footer": (
        "© All rights reserved",
        "Privacy policy · Terms of use",
        "Copyright",
        "Powered by",
    ),
    "sidebar": ("Related articles", "Most read", "You may also like", "Read more"),
    "notice": (
        "We use cookies",
        "Accept all cookies",
        "Please enable JavaScript",
        "By continuing you agree",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now", "Special offer"),
    "form": (
        "Subscribe to our newsletter",
        "Sign up",
        "Your email",
        "Search",
        "Log in",
    ),
    "comments": ("Comments", "Reply", "wrote:", "says:", "days ago", "Leave a comment"),
    "byline": ("Share this", "Posted by", "Follow us", "min read"),
}


class SyntheticPageGenerator:
    """Generates random pages from ``words``. Output is deterministic for a given seed."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = list(words) or _NEUTRAL_NAMES
        self._random = Random(seed)
        self._style, self._main = "", []

    def compose(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        self._style, self._main = (
            self._random.choice(("tags", "tags", "names", "names", "mute", "mute")),
            [],
        )
        above = self._around(notice=0.25, header=0.7, menu=0.7, advert=0.3, form=0.1)
        left = self._around(sidebar=0.3, menu=0.1)
        right = self._around(sidebar=0.4, advert=0.2)
        middle = self._article() + self._around(
            byline=0.15, advert=0.15, comments=0.5, form=0.2
        )
        below = self._around(form=0.1, menu=0.15, footer=0.85, notice=0.2)
        if self._style != "tags" and self._chance(0.2):
            middle = f"<table><tr><td>{left}</td><td>{middle}</td><td>{right}</td></tr></table>"
        else:
            middle = self._wrapped(left + self._wrapped(middle) + right)
        if self._chance(0.05):
            self._main = []
            above = ""
            middle = self._title() + self._paragraphs()
            below = ""
        body = self._wrapped(above + middle + below)
        body = f"<form>{body}</form>" if self._chance(0.04) else body
        return (
            body if self._chance(0.1) else f"<html><body>{body}</body></html>"
        ), "\n".join(self._main)

    def _article(self) -> str:
        title, body = self._title(), self._paragraphs()
        if self._style != "mute":
            title += self._some(byline=0.15)
            title = self._region("header", title) if self._chance(0.2) else title
            body = (
                self._region("content", body, "names") if self._chance(0.25) else body
            )
            body += self._some(
                byline=0.1, footer=0.1, sidebar=0.1, form=0.1, comments=0.15
            )
        elif self._chance(0.25):
            body = self._region("", body)
        style = "mute" if self._chance(0.15) else self._style
        if self._chance(0.1):
            return title + self._region("content", body, style)
        return self._region("content", title + body, style)

    def _title(self) -> str:
        return (
            self._kept(self._random.choice(("h1", "h1", "h1", "h2")), 1, 14)
            if self._chance(0.85)
            else ""
        )

    def _paragraphs(self) -> str:
        tag, parts = "div" if self._chance(0.15) else "p", []
        for index in range(self._size(1, 30)):
            draw = self._random.random() if index else 0
            if draw < 0.58:
                parts.append(self._kept(tag, 10 if index else 3, 200))
            elif draw < 0.70:
                parts.append(self._kept(tag, 1, 10))
            elif draw < 0.78:
                parts.append(
                    self._kept(
                        self._random.choice(("h2", "h2", "h3", "h4", "h5")), 1, 10
                    )
                )
            elif draw < 0.88:
                parts.append(self._inset())
            elif self._style != "mute":
                parts.append(
                    self._furniture(self._random.choice(_INLINE_BOILERPLATE_ROLES))
                )
            elif draw < 0.9:
                parts.append(self._region("", self._dropped("a", "advert", 2, 30)))
        if self._chance(0.15):
            tag, step = self._random.choice(("section", "div")), self._size(1, 6)
            parts = [
                f"<{tag}>{''.join(parts[start : start + step])}</{tag}>"
                for start in range(0, len(parts), step)
            ]
        return "".join(parts)

    def _inset(self) -> str:
        """Generate a list, quotation, table, code block or figure as part of the main content."""
        outer_tag, inner_tag, max_words = self._random.choice(
            (
                ("ul", "li", 40),
                ("ol", "li", 40),
                ("dl", "dd", 20),
                ("blockquote", "p", 80),
                ("div", "blockquote", 80),
                ("div", "pre", 60),
                ("figure", "figcaption", 20),
                ("tr", "td", 8),
                ("tr", "th", 4),
            )
        )
        items = "".join(
            self._kept(inner_tag, 1, max_words) for _ in range(self._size(1, 6))
        )
        if outer_tag == "div":
            return items
        return (
            f"<table><tr>{items}</tr></table>"
            if outer_tag == "tr"
            else f"<{outer_tag}>{items}</{outer_tag}>"
        )

    def _furniture(self, role: str) -> str:
        tag = self._random.choice(("p", "div", "span"))
        if role == "menu":
            inner = self._links(role, 3)
        elif role == "header":
            inner = self._dropped(
                self._random.choice(("h1", "div", "a")), role, 1, 4
            ) + self._some(menu=0.5, form=0.1)
            inner += self._dropped(tag, role, 3, 20) * self._chance(0.3)
        elif role == "sidebar":
            inner = self._dropped(
                self._random.choice(("h2", "h3", "h4")), role, 1, 4
            ) * self._chance(0.5)
            teasers = [
                self._dropped(tag, role, 6, 70)
                for _ in range(self._random.choice((0, 1, 1, 3)))
            ]
            has_links = not teasers or self._chance(0.35)
            inner += self._links(role, 12) * has_links + "".join(teasers)
        elif role == "comments":
            inner = self._comments(tag)
        elif role == "form":
            inner = f"{self._dropped(tag, role, 1, 30)}<input>{self._dropped('button', role, 1, 2)}"
            inner = inner if self._style == "tags" else f"<form>{inner}</form>"
        else:
            max_words = 12 if role == "byline" else 60
            inner = "".join(
                self._dropped(tag, role, 2, max_words) for _ in range(self._size(1, 2))
            )
            if role == "advert" and self._chance(0.4):
                inner = f'<a href="/">{inner}</a>'
            elif self._chance(0.4):
                inner += (
                    self._dropped("button", role, 1, 2)
                    if role == "notice"
                    else self._links(role, 3)
                )
        if self._style != "mute" and self._chance(0.1):
            inner = self._region("content", inner, "names")
        return self._region(role, inner)

    def _comments(self, tag: str) -> str:
        has_author = self._chance(0.65)
        is_list = self._chance(0.3)
        author_tag = self._random.choice(("a", "b", "div", "h4", "p"))
        style = self._random.choice((self._style, "mute"))
        entry_tag = (
            "article" if style == "tags" and self._chance(0.4) else "li" * is_list
        )
        entries = []
        for _ in range(self._size(1, 10)):
            entry = self._dropped(
                author_tag, "comments", 1, 4
            ) * has_author + self._dropped(tag, "", 4, 120)
            entries.append(
                f"<{entry_tag}>{entry}</{entry_tag}>"
                if entry_tag
                else self._region("comments", entry, style)
            )
        heading = self._dropped(
            self._random.choice(("h2", "h3", "h4")), "comments", 1, 2
        ) * self._chance(0.7)
        return heading + (
            f"<ol>{''.join(entries)}</ol>" if entry_tag == "li" else "".join(entries)
        )

    def _links(self, role: str, max_words: int) -> str:
        links = [
            self._dropped("a", role, 1, max_words) for _ in range(self._size(2, 10))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.65)
            else " | ".join(links)
        )

    def _region(self, role: str, inner: str, style: str | None = None) -> str:
        style = style or self._style
        if style == "tags" and role in _SEMANTIC_TAGS and self._chance(0.9):
            tag = self._random.choice(_SEMANTIC_TAGS[role])
            class_names = ROLE_WORDS[role] if self._chance(0.3) else _NEUTRAL_NAMES
        else:
            tag = "section" if self._chance(0.15) else "div"
            class_names = (
                ROLE_WORDS[role] if role and style != "mute" else _NEUTRAL_NAMES
            )
        prefix = "post-" if style != "mute" and role and self._chance(0.15) else ""
        return (
            f'<{tag} class="{prefix}{self._random.choice(class_names)}">{inner}</{tag}>'
        )

    def _wrapped(self, inner: str) -> str:
        """Randomly leave ``inner`` as is or wrap it in a generic or misleading container, such as ``has-sidebar``."""
        role = self._random.choices((None, "", "content", "sidebar"), (12, 6, 2, 0.3))[
            0
        ]
        if role == "content" and self._style == "tags":
            return f"<main>{inner}</main>"
        return (
            inner
            if role is None
            else self._region(role, inner, "mute" if self._style == "mute" else "names")
        )

    def _some(self, **role_probs: float) -> str:
        return "".join(
            self._furniture(role)
            for role, probability in role_probs.items()
            if self._chance(probability)
        )

    def _around(self, **role_probs: float) -> str:
        """Generate boilerplate outside the article. It may use generic markup even when the article does not."""
        style, parts = self._style, []
        for role, probability in role_probs.items():
            self._style = "mute" if self._chance(0.15) else style
            parts.append(self._some(**{role: probability}))
        self._style = style
        return "".join(parts)

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._phrase(min_words, max_words)
        self._main.append(" ".join(words))
        link_end = (
            self._size(1, len(words) // 3)
            if len(words) > 5 and self._chance(0.2)
            else 0
        )
        return f'<{tag}><a href="/">{escape(" ".join(words[:link_end]))}</a> {escape(" ".join(words[link_end:]))}</{tag}>'

    def _dropped(self, tag: str, role: str, min_words: int, max_words: int) -> str:
        words = self._phrase(min_words, max_words)
        if role in _PHRASES and self._chance(0.3):
            words[0] = self._random.choice(_PHRASES[role])
        return f"<{tag}>{escape(' '.join(words))}</{tag}> "

    def _phrase(self, min_words: int, max_words: int) -> list[str]:
        start = self._random.randrange(len(self._words))
        return [
            self._words[(start + n) % len(self._words)]
            for n in range(self._size(min_words, max_words))
        ]

    def _size(self, min_size: int, max_size: int) -> int:
        return round(min_size * (max_size / min_size) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
